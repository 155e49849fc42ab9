"""Near repeats against an independent statement and against all pairs of made-up incidents."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from blotter.operators.near_repeats import near_repeats
from blotter.plans import record_jobs as J
from helpers import assert_same_rows, duck


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_near_repeats_match_the_statement(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.exists(folder):
        pytest.skip(f"no {which} tables")
    assert_same_rows(J.near_repeat_incidents(spark, folder), duck(folder), J.NEAR_REPEAT_INCIDENTS_SQL)


def test_crowded_places_and_exact_limits(spark):
    # Made-up incidents on a coarse grid, so places, moments and both limits coincide often.
    draw = random.Random(3)
    start = datetime.datetime(1969, 12, 1)
    rows = [(i, draw.choice("ab"), start + datetime.timedelta(hours=12 * draw.randrange(200)),
             10.0 * draw.choice([0.5, -1, 1, 1, 2, 4]), 10.0 * draw.choice([-1, 1, 1, 2])) for i in range(300)]
    rows += [(900, None, start, 10.0, 10.0), (901, "a", None, 10.0, 10.0)]
    got = near_repeats(spark.createDataFrame(rows, "id long, primary_type string, event_time timestamp_ntz, x double, y double"),
                       days=2, distance=10.0).collect()
    want = set()
    for i, kind, t, x, y in rows[:300]:
        gaps = [t - u for _, k, u, a, b in rows[:300]
                if k == kind and datetime.timedelta(0) < t - u <= datetime.timedelta(days=2) and (x - a) ** 2 + (y - b) ** 2 <= 100]
        if gaps:
            want.add((i, kind, len(gaps), min(gaps).days))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_no_incidents(spark):
    empty = spark.createDataFrame([], "id long, primary_type string, event_time timestamp_ntz, x double, y double")
    assert near_repeats(empty).count() == 0


def test_incidents_are_read_once(spark):
    # Reading may include costly work, such as parsing times, that no step should repeat.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    kind = "id long, primary_type string, event_time timestamp_ntz, x double, y double"
    start = datetime.datetime(2020, 1, 1)
    rows = [(i, "a", start + datetime.timedelta(days=i), 10.0 * (i % 3), 10.0) for i in range(50)]
    assert near_repeats(spark.createDataFrame(rows, kind).mapInArrow(counted, kind)).count() == 49
    assert read.value == 50
