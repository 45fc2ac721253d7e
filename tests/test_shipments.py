"""Booking changes, vessel loads and milestones: the same as by plain Python over the cleaned rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from quayside.plans import shipments
from quayside.plans.model import Shipping

LEAST = date(1, 1, 1)


def merged(rows):
    """Of rows with the latest change date, each column's greatest value."""
    last = max(r["last_modified_date"] or LEAST for r in rows)
    tied = [r for r in rows if (r["last_modified_date"] or LEAST) == last]
    return {c: max((r[c] for r in tied if r[c] is not None), default=None) for c in tied[0]}


def images(m):
    """Per booking its images in order of extract time."""
    found = defaultdict(lambda: defaultdict(list))
    for r in m.silver("bookings").where("booking_id is not null").collect():
        found[r.booking_id][r["_extracted_at"]].append(r.asDict())
    return {b: [merged(times[t]) for t in sorted(times)] for b, times in found.items()}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def model(spark, data_dir, request):
    return Shipping(spark, f"{data_dir}/{request.param}")


def text(value):
    return None if value is None else value.strftime("%Y-%m-%dT%H:%M:%SZ") if isinstance(value, datetime) else str(value)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_change_log(spark, model):
    skipped = {*shipments.IMAGE_COLUMNS, "teu_count_is_corrected", "has_invalid_dates", "booking_year", "booking_month"}
    expected = [(b, datetime.strptime(new["_extracted_at"], "%Y-%m-%dT%H:%M:%SZ"), c, text(old[c]), text(new[c]))
                for b, all_of_it in images(model).items() for old, new in zip(all_of_it, all_of_it[1:])
                for c in new if c not in skipped and old[c] != new[c]]
    assert expected and rows(shipments.booking_change_log(spark, model.landing.root)) == sorted(expected, key=str)


def test_vessel_load(spark, model):
    capacity = defaultdict(list)
    for v in model.history("vessels").collect():
        capacity[v.vessel_id].append((v.valid_from or date.max, v.valid_to or date.max, v.capacity_teu))
    aboard = defaultdict(list)
    for b in (x[-1] for x in images(model).values()):
        day, until = b["actual_departure"] or b["etd"], b["actual_arrival"] or b["eta"]
        if b["booking_status"] in (None, "Cancelled") or not b["vessel_id"] or not day or not until:
            continue
        while day < until:
            aboard[b["vessel_id"], day].append(b["teu_count"])
            day += timedelta(1)
    expected = []
    for (vessel, day), teu in aboard.items():
        total = sum(t for t in teu if t is not None) if any(t is not None for t in teu) else None
        room = next((c for a, z, c in capacity[vessel] if a <= day <= z), None)
        expected.append((vessel, day, len(teu), total, room, None if None in (total, room) else total / room))
    assert rows(shipments.vessel_load_daily(spark, model.landing.root)) == sorted(expected, key=str)


def test_milestones(spark, model):
    events = {}
    for e in model.silver("cargo_events").collect():
        if e.event_id not in events or e["_extracted_at"] > events[e.event_id]["_extracted_at"]:
            events[e.event_id] = e
    of = defaultdict(list)
    for e in events.values():
        if e.booking_id is not None and e.event_timestamp is not None:
            of[e.booking_id].append(e)
    last = {b: x[-1] for b, x in images(model).items()}
    got = {r.booking_id: r for r in shipments.fact_shipment_milestones(spark, model.landing.root).collect()}
    assert got.keys() == last.keys() | of.keys()
    keys = defaultdict(set)
    for r in model.fact_bookings(lookups=("account",)).collect():
        keys[r.booking_id].add(r.account_sk)
    for b, r in got.items():
        def times(kind, own=of[b]):
            return [e.event_timestamp for e in own if e.event_type == kind]

        delays = [e.delay_hours for e in of[b] if e.delay_hours is not None]
        left, came = min(times("Departed"), default=None), max(times("Arrived"), default=None)
        state = last.get(b)
        assert r.has_booking == (state is not None) and r.events == len(of[b])
        assert (r.booking_status, r.booked_at) == ((state["booking_status"], state["booking_date"]) if state else (None, None))
        assert (r.loaded_at, r.departed_at, r.arrived_at) == (min(times("Loaded"), default=None), left, came)
        assert (r.discharged_at, r.delivered_at) == tuple(max(times(k), default=None) for k in ("Discharged", "Delivered"))
        assert r.delay_hours == (sum(delays) if delays else None)
        assert r.transit_hours == (None if None in (left, came) else pytest.approx((came - left).total_seconds() / 3600))
    assert all(r.account_sk in keys.get(b, {None}) for b, r in got.items())
