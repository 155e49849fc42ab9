"""Dense areas against an independent statement and against all pairs of made-up incidents."""

from __future__ import annotations

import os
import random

import pytest

from blotter.operators import dense_areas as D
from blotter.plans import record_jobs as J
from helpers import assert_same_rows, duck

SCHEMA = "id long, primary_type string, x double, y double"


def all_pairs(rows, distance, min_n):
    """The areas by comparing every incident with every other."""
    near = {i: [j for j, u, a, b in rows if u == t and (x - a) ** 2 + (y - b) ** 2 <= distance ** 2] for i, t, x, y in rows}
    left = {i for i in near if len(near[i]) >= min_n}
    place = {r[0]: r for r in rows}
    found = set()
    while left:
        todo, area = [min(left)], set()
        while todo:
            i = todo.pop()
            if i in left:
                left.remove(i)
                area.add(i)
                todo += near[i]
        xs, ys = ([place[i][c] for i in area] for c in (2, 3))
        found.add((min(area), place[min(area)][1], len(area), min(xs), max(xs), min(ys), max(ys)))
    return found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hotspots_match_the_statement(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.exists(folder):
        pytest.skip(f"no {which} tables")
    assert_same_rows(J.offence_hotspots(spark, folder), duck(folder), J.OFFENCE_HOTSPOTS_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_areas_of_any_shape(spark, seed):
    # Made-up incidents: a coarse grid, where many lie exactly at the limit, and loose ones around it.
    draw = random.Random(seed)
    spots = [(draw.randrange(-9, 9) * 5.0, draw.randrange(-9, 9) * 5.0) for _ in range(150)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-90, 90)) for _ in range(250)]
    rows = [(i, draw.choice("aab"), x, y) for i, (x, y) in enumerate(spots)]
    got = D.dense_areas(spark.createDataFrame(rows + [(900, None, 1.0, 1.0), (901, "a", None, 1.0)], SCHEMA), 10.0, 4).collect()
    assert {tuple(r) for r in got} == all_pairs(rows, 10.0, 4) and len(got) > 5


def test_crowded_squares_side_by_side(spark):
    # Two made-up crowds whose nearest incidents are 10 apart, and a third one that is barely further away.
    draw = random.Random(5)
    left = [(-draw.uniform(0, 4), draw.uniform(0, 4)) for _ in range(150)] + [(0.0, 2.0)]
    right = [(10 + draw.uniform(0.2, 4), draw.uniform(0, 4)) for _ in range(150)] + [(10.0, 2.0)]
    apart = [(x, y + 14.001) for x, y in left]
    rows = [(i, "a", x, y) for i, (x, y) in enumerate(left + right + apart)]
    got = D.dense_areas(spark.createDataFrame(rows, SCHEMA), 10.0, 5).collect()
    assert {tuple(r) for r in got} == all_pairs(rows, 10.0, 5)


def test_linked_squares_are_not_split(spark, monkeypatch):
    # One made-up crowd over many squares, whose chains leave nothing to find out between its squares.
    draw = random.Random(7)
    rows = [(i, "a", draw.uniform(0, 60), draw.uniform(0, 60)) for i in range(1200)]
    depths, parts = [], D._parts
    monkeypatch.setattr(D, "_parts", lambda crowded, distance, depth: (depths.append(depth), parts(crowded, distance, depth))[1])
    got = D.dense_areas(spark.createDataFrame(rows, SCHEMA), 10.0, 5).collect()
    assert {tuple(r) for r in got} == all_pairs(rows, 10.0, 5)
    assert depths == [0]


def test_no_incidents(spark):
    assert D.dense_areas(spark.createDataFrame([], SCHEMA)).count() == 0
