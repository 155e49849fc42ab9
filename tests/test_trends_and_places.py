"""Corrections, surges, spreads and place lookups against plain versions over the same tables."""

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from blotter.plans import record_jobs, trend_jobs
from blotter.sinks.place_store import FILES_TABLE, files_within
from blotter.sources.tables import CHANGE_RECORD_COLUMNS

FORM = re.compile(r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d (AM|PM)")


def time_of(text):
    try:
        return datetime.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p") if text and FORM.fullmatch(text) else None
    except ValueError:
        return None


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def current_of(incidents):
    latest = {}
    for r in incidents:
        order = time_of(r["updated_on"]) or datetime.datetime.min
        if r["id"] not in latest or (order, r["updated_on"]) > latest[r["id"]][0]:
            latest[r["id"]] = (order, r["updated_on"]), r
    return {i: r for i, (_, r) in latest.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_correction_effects_follow_the_changes_one_by_one(spark, data_root, which):
    folder = f"{data_root}/{which}"
    state = {i: dict(r, op="base") for i, r in current_of(table(spark, folder, "incidents")).items()}
    changes = {c["change_id"]: c for c in table(spark, folder, "incident_changes")}
    columns = [c for c in CHANGE_RECORD_COLUMNS if c not in ("id", "updated_on")]
    same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
    want = {}
    for change in sorted(changes.values(), key=lambda c: (c["received_at"], c["change_id"])):
        old = state.get(change["id"])
        at = lambda r: time_of(r["updated_on"]) or datetime.datetime.min
        fields = []
        if old and at(change) < at(old):
            effect = "outdated"
        else:
            was, stays = bool(old) and old["op"] != "delete", change["op"] != "delete"
            effect = {(True, True): "changed", (False, True): "added", (True, False): "deleted", (False, False): "none"}[was, stays]
            fields = [c for c in columns if not same(change[c], old[c])] if effect == "changed" else []
            state[change["id"]] = change
        want[change["change_id"]] = (change["id"], effect, fields)
    got = {r.change_id: (r.id, r.effect, r.fields) for r in record_jobs.correction_effects(spark, folder).collect()}
    assert got == want
    merged = {r.id for r in record_jobs.incident_change_upsert(spark, folder).select("id").collect()}
    assert merged == {i for i, r in state.items() if r["op"] != "delete"}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_weekly_surges(spark, data_root, which):
    folder = f"{data_root}/{which}"
    counts = Counter()
    for r in current_of(table(spark, folder, "incidents")).values():
        if at := time_of(r["occurred_raw"]):
            counts[r["district"], r["primary_type"], at.date() - datetime.timedelta(at.weekday())] += 1
    first, want = min(week for _, _, week in counts), {}
    for (district, kind, week), n in counts.items():
        expected = sum(counts.get((district, kind, week - datetime.timedelta(7 * k)), 0) for k in range(1, 53)) / 52
        if n >= 3 and n > expected + 3 * math.sqrt(expected) and (week - first).days >= 364:
            want[district, kind, week] = (n, pytest.approx(expected))
    got = {(r.district, r.primary_type, r.week): (r.n, r.expected) for r in trend_jobs.weekly_surges(spark, folder).collect()}
    assert got == want and want


def fits(row, blocks, delays):
    """Whether the estimates of a row are within their stated errors."""
    assert abs(row.approx_blocks - len(set(blocks))) <= 0.05 * len(set(blocks))
    if not delays:
        return row.delay_p90 is None
    places = [i + 1 for i, d in enumerate(sorted(delays)) if d == row.delay_p90]
    return any(abs(p - 0.9 * len(delays)) <= max(1, 0.02 * len(delays)) for p in places)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_spreads_of_trailing_years_and_of_any_days(spark, data_root, which, scratch):
    folder = f"{data_root}/{which}"
    days = defaultdict(list)
    for r in table(spark, folder, "incidents"):
        if at := time_of(r["occurred_raw"]):
            updated = time_of(r["updated_on"])
            days[r["primary_type"], at.date()].append((r["block"], updated and (updated - at).days))
    months = defaultdict(list)
    for (kind, day), found in days.items():
        for k in range(12):
            year, month = divmod(day.year * 12 + day.month - 1 + k, 12)
            months[kind, datetime.date(year, month + 1, 1)].append((k, found))
    rows = trend_jobs.offence_spread_trend(spark, folder, scratch).collect()
    assert {(r.primary_type, r.month) for r in rows} == {key for key, parts in months.items() if any(k == 0 for k, _ in parts)}
    for r in rows:
        found = [x for _, part in months[r.primary_type, r.month] for x in part]
        assert r.n == len(found) and fits(r, [b for b, _ in found], [d for _, d in found if d is not None])

    draw = random.Random(3)
    for _ in range(3):
        first = datetime.date(2003, 1, 1) + datetime.timedelta(draw.randrange(5000))
        last = first + datetime.timedelta(draw.randrange(1, 3000))
        for r in trend_jobs.spread_between(spark.read.parquet(scratch), str(first), str(last)).collect():
            found = [x for (kind, day), part in days.items() if kind == r.primary_type and first <= day <= last for x in part]
            assert r.n == len(found) and fits(r, [b for b, _ in found], [d for _, d in found if d is not None])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_place_lookups_find_the_rows_of_a_full_search_in_few_files(spark, data_root, which, scratch):
    folder = f"{data_root}/{which}"
    current = [(r, time_of(r["occurred_raw"])) for r in current_of(table(spark, folder, "incidents")).values()]

    def ids(south, north, west, east, first, last):
        return sorted(r["id"] for r, at in current if at and r["latitude"] is not None and r["longitude"] is not None
                      and south <= r["latitude"] <= north and west <= r["longitude"] <= east and first <= str(at.date()) <= last)

    for _ in range(2):
        record_jobs.store_incident_places(spark, folder, "places_test", scratch)
    lookups = [(41.8, 41.9, -87.8, -87.7, "2015-01-01", "2015-12-31"), (41.7, 41.75, -87.65, -87.6, "2004-02-29", "2004-08-01"),
               (-90.0, 90.0, -180.0, 180.0, "2001-01-01", "2030-01-01"), (10.0, 11.0, 10.0, 11.0, "2015-01-01", "2015-12-31")]
    for lookup in lookups:
        assert sorted(r.id for r in record_jobs.incidents_within(spark, *lookup, "places_test").collect()) == ids(*lookup)
    every = spark.table(f"places_test.{FILES_TABLE}").count()
    south, north, west, east = lookups[1][:4]
    month = datetime.datetime(2004, 3, 1), datetime.datetime(2004, 3, 31)
    some = files_within(spark, "places_test", {"latitude": (south, north), "longitude": (west, east), "event_time": month})
    assert len(some) <= every / 5
