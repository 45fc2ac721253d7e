"""Duplicate accounts and retention: the same as by plain Python over the cleaned rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from quayside.operators.graph import components
from quayside.plans import customers
from quayside.plans.model import Shipping


def groups_of(links):
    """Smallest member of every node's group, by following links one by one."""
    near, out = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(6)
    links = [(f"c{i:04}", f"c{i + 1:04}") for i in range(300)] + [("hub", f"s{i}") for i in range(500)]
    links += [(f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(250)]
    df = spark.createDataFrame([*links, *links[:20], ("x", "x"), (None, "x")], "src string, dst string")
    got = components(df)
    assert sorted(map(tuple, got.collect())) == sorted(groups_of(x for x in links if x[0] != x[1]).items())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_duplicate_accounts(spark, data_dir, folder):
    m = Shipping(spark, f"{data_dir}/{folder}")
    holders, links = defaultdict(set), []
    accounts = m.raw("accounts").select("account_id", "account_name").collect()
    for r in accounts:
        holders["name", re.sub(" +", " ", (r.account_name or "").strip(" ")).lower()].add(r.account_id)
    holders.pop(("name", ""), None)
    known = {r.account_id for r in accounts}
    for r in m.silver("contacts").select("account_id", "email").collect():
        if r.account_id in known and r.email and "@" in r.email:
            holders["mail", r.email].add(r.account_id)
    for some in holders.values():
        links += [(min(some), x) for x in some if x != min(some)]
    found = groups_of(links)
    expected = sorted((a, g, sum(x == g for x in found.values())) for a, g in found.items())
    assert sorted(map(tuple, customers.account_duplicate_groups(spark, f"{data_dir}/{folder}").collect())) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_retention(spark, data_dir, folder):
    quarters = defaultdict(set)
    rows = Shipping(spark, f"{data_dir}/{folder}").silver("bookings").where("booking_date is not null and booking_status <> 'Cancelled'")
    for r in rows.select("account_id", "booking_year", "booking_month").collect():
        quarters[r.account_id].add(r.booking_year * 4 + (r.booking_month - 1) // 3)
    last, expected = max(max(q) for q in quarters.values()), []
    for first in {min(q) for q in quarters.values()}:
        own = [q for q in quarters.values() if min(q) == first]
        for quarter in range(first, last + 1):
            active = sum(quarter in q for q in own)
            expected.append((first // 4, first % 4 + 1, quarter - first, len(own), active, active / len(own)))
    assert sorted(map(tuple, customers.account_retention_cohorts(spark, f"{data_dir}/{folder}").collect())) == sorted(expected)
