"""Reachability and voyage sessions against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

from pyspark.sql import functions as F

from quayside.operators.graph import shortest_hops
from quayside.operators.sessions import sessionize
from quayside.plans import reports
from quayside.plans.model import Shipping, not_cancelled


def bfs_all(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            adj[a].add(b)
    out = {}
    for s in list(adj):
        seen, dq = {s: 0}, deque([s])
        while dq:
            u = dq.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    dq.append(v)
        out.update({(s, t): h for t, h in seen.items() if t != s})
    return out


def test_shortest_hops_on_small_graph(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("a", "b"), ("e", "e"), ("d", None)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.from_id, r.to_id): r.hops for r in shortest_hops(df).collect()}
    assert got == bfs_all(edges)


def test_port_reachability_matches_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    b = Shipping(spark, root).silver("bookings").where(not_cancelled())
    edges = [(r[0], r[1]) for r in b.select("origin_port_id", "destination_port_id").collect()]
    got = {(r.from_port_id, r.to_port_id): r.hops
           for r in reports.port_network_reachability(spark, root).collect()}
    assert got == bfs_all(edges)


def brute_sessions(events, gap_seconds):
    by = defaultdict(list)
    for ent, ts in events:
        by[ent].append(ts)
    out = {}
    for ent, tss in by.items():
        n, prev = 0, None
        for ts in sorted(tss):
            if prev is None or (ts - prev).total_seconds() > gap_seconds:
                n += 1
            out.setdefault((ent, n), []).append(ts)
            prev = ts
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


def test_sessions_split_on_strict_gaps(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 0, 0)
    ev = [("v", t0), ("v", t0 + dt.timedelta(days=7)), ("v", t0 + dt.timedelta(days=14, seconds=1)),
          ("v", t0 + dt.timedelta(days=14, seconds=1)), ("w", t0), ("w", t0 + dt.timedelta(days=30))]
    df = spark.createDataFrame(ev, "entity string, ts timestamp")
    s = sessionize(df, "entity", "ts", 7 * 86400)
    got = {(r.entity, r.session_number): (r.first, r.last, r.n) for r in
           s.groupBy("entity", "session_number").agg(F.min("ts").alias("first"),
                                                     F.max("ts").alias("last"),
                                                     F.count(F.lit(1)).alias("n")).collect()}
    assert got == brute_sessions(ev, 7 * 86400)


def test_voyages_match_brute_force(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.vessel_id, r.voyage_number): (r.voyage_start, r.voyage_end, r.events)
           for r in reports.vessel_voyage_sessions(spark, root).collect()}
    e = (Shipping(spark, root).silver("cargo_events")
         .where(F.col("vessel_id").isNotNull() & F.col("event_timestamp").isNotNull())
         .groupBy("event_id").agg(F.max_by(F.struct("vessel_id", "event_timestamp"), "_extracted_at").alias("x")))
    events = [(r.x.vessel_id, r.x.event_timestamp) for r in e.collect()]
    assert got == brute_sessions(events, 168 * 3600)
