"""Hard negatives against a plain version, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from blotter.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, VECTOR string, `row` int"


def plain_version(rows, step, positives=5, negatives=10):
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * float(np.float32(x))) for x in vector]
            usable[vec_id] = min(usable.get(vec_id, (label, whole)), (label, whole))
    usable = {i: r for i, r in usable.items() if sum(x * x for x in r[1]) < 1 << 62}
    out = []
    for anchor, (label, vector) in usable.items():
        if anchor % step:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in usable.items())
        for positive, i, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            near = [r for r in ranked if r[2] != label and 30 * -positive <= 100 * -r[0] <= 90 * -positive]
            out += [(anchor, i, k + 1, r[1], -positive, -r[0]) for k, r in enumerate(near[:negatives])]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)


@pytest.mark.parametrize("tile", [4096, 90])
def test_negatives_equal_those_of_a_plain_version(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "_CANDIDATE_TILE", tile)
    monkeypatch.setattr(hard_negatives, "_ANCHOR_TILE", 40)
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0.1, 0.3) for _ in range(37)], draw.choice([0, 0, 0, 1, 2])) for i in range(400)]
    same = [0.25] * 37
    rows += [(1000 + i, same, i % 3) for i in range(60)] + [(1003, same, 0), (1003, [0.5] * 37, 0)]
    rows += [(2000, None, 1), (2010, same, None), (2020, [None] + same[1:], 0), (2030, [math.nan] + same[1:], 0),
             (2040, [math.inf] + same[1:], 0), (2050, [1e30] + same[1:], 0), (None, same, 0), (2060, [], 2), (2070, same[:5], 1)]
    found = hard_negatives.hard_negatives(vectors(spark, rows), anchor_step=10)
    want = plain_version(rows, 10)
    assert len(want) > 1000
    assert sorted(tuple(r) for r in found.collect()) == want


def test_tables_without_anchors_give_no_rows(spark):
    assert hard_negatives.hard_negatives(vectors(spark, [])).count() == 0
    assert hard_negatives.hard_negatives(vectors(spark, [(1, [1.0], 0), (2, [1.0], 1)])).count() == 0
    assert hard_negatives.hard_negatives(vectors(spark, [(100, [1.0], 0)])).count() == 0


def test_product_is_exact_for_any_shape():
    draw = np.random.default_rng(2)
    for m, k, n in ((70, 65, 133), (33, 34, 35), (1, 5, 9), (40, 129, 77)):
        left, right = draw.integers(-10**6, 10**6, (m, k)), draw.integers(-10**6, 10**6, (n, k))
        assert (hard_negatives.product(left, right) == left @ right.T).all()
