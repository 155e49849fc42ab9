"""Hard negatives for training embeddings: rows of other labels that score nearly as high as a positive.

Anchors and candidates are cut into tiles that meet on a grid, one task per pair of tiles.
Scores are exact: components are whole numbers, and a tile's scores are one matrix product
by Strassen's recursion in 64-bit arithmetic.  Each task hands on only the best few rows of
an anchor, and the best of those lists are the best of all.  A first pass finds each
anchor's positives; their scores open the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import pick, staged

POSITIVES = 5
NEGATIVES = 10
# Smallest and largest negative score, in hundredths of the positive score.
WINDOW = (30, 90)
SCALE = 256

_ANCHOR_TILE = 2048
_CANDIDATE_TILE = 4096
_ANCHORS_AT_ONCE = 256
_LEAF = 32
# Squared length up to which any two vectors' product fits into 64 bits.
_LONGEST = float(1 << 62)
_LOWEST = np.iinfo(np.int64).min


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left`` times the transpose of ``right``, whole numbers of 64 bits, by Strassen's recursion.

    Odd sizes are padded with zeros.  Sums may wrap around in between; the result is exact
    whenever it fits into 64 bits.
    """
    (m, k), n = left.shape, len(right)
    if min(m, k, n) <= _LEAF:
        return np.einsum("ik,jk->ij", left, right)
    if m % 2 or k % 2 or n % 2:
        left = np.pad(left, ((0, m % 2), (0, k % 2)))
        right = np.pad(right, ((0, n % 2), (0, k % 2)))
        return product(left, right)[:m, :n]
    i, j, h = m // 2, n // 2, k // 2
    a, b, c, d = left[:i, :h], left[:i, h:], left[i:, :h], left[i:, h:]
    # Quarters of the transposed right side.
    e, g, f, s = right[:j, :h], right[:j, h:], right[j:, :h], right[j:, h:]
    p1, p2, p3 = product(a, f - s), product(a + b, s), product(c + d, e)
    p4, p5 = product(d, g - e), product(a + d, e + s)
    p6, p7 = product(b - d, g + s), product(a - c, e + f)
    out = np.empty((m, n), np.int64)
    out[:i, :j], out[:i, j:] = p5 + p4 - p2 + p6, p1 + p2
    out[i:, :j], out[i:, j:] = p3 + p4, p1 + p5 - p3 - p7
    return out


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; of ties the first columns."""
    masked = np.where(allowed, scores, _LOWEST)
    if masked.shape[1] > count:
        least = np.partition(masked, masked.shape[1] - count, axis=1)[:, -count]
        allowed = allowed & (masked >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    nth = np.arange(len(row)) - np.searchsorted(row, row)
    return row[nth < count], column[nth < count]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _by_tile(anchors: DataFrame, rows: DataFrame, tiles: tuple[int, int], width: int, schema: str,
             choose: Callable[[np.ndarray, pa.Table, pa.Table], dict]) -> DataFrame:
    """``choose(scores, anchors, rows)`` for each pair of an anchor tile and a candidate tile."""
    across, along = tiles
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = anchors.toDF(*anchors.columns).withColumn("across", tile(across)).withColumn("along", every(along))
    right = rows.withColumn("along", tile(along)).withColumn("across", every(across))

    def meet(own: pa.Table, other: pa.Table) -> pa.Table:
        other = other.sort_by("vec_id")
        candidates = _matrix(other["vector"], width)
        parts = [pa.table(choose(np.empty((0, len(other)), np.int64), own.slice(0, 0), other))]
        for at in range(0, len(own) if len(other) else 0, _ANCHORS_AT_ONCE):
            some = own.slice(at, _ANCHORS_AT_ONCE)
            parts.append(pa.table(choose(product(_matrix(some["vector"], width), candidates), some, other)))
        return pa.concat_tables(parts)

    return left.groupBy("across", "along").cogroup(right.groupBy("across", "along")).applyInArrow(meet, schema)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy()


def _first(df: DataFrame, group: list[str], other: str, score: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the highest score, ties by the smaller id, and their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector: components in 256ths, rounded down.

    Rows without an id, a label or a vector, with a NULL or non-finite component, or too
    long for products of 64 bits are left out.  Of rows that share a vec_id the one with the
    smallest label, then vector, stays.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = pick(vectors, "vec_id", "label", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(usable)
    rows = rows.select("vec_id", F.struct("label", whole.alias("vector")).alias("row")).groupBy("vec_id").agg(
        F.min("row").alias("row")).select("vec_id", "row.*")
    return rows.filter(length < _LONGEST)


def hard_negatives(vectors: DataFrame, anchor_step: int = 100, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows whose vec_id is divisible by ``anchor_step``.  A score is the inner
    product with the anchor, in whole numbers (see ``whole_vectors``); higher scores come
    first, ties by the smaller vec_id.  An anchor's positives are its first other rows of
    the same label.  For each, the first rows of other labels are returned whose score is
    within ``window``, in hundredths of the positive score.  A shorter vector counts as if
    followed by zeros.
    """
    rows = staged(whole_vectors(vectors), "whole-vectors")
    is_anchor = F.col("vec_id") % anchor_step == 0
    sizes = rows.agg(F.count(F.when(is_anchor, 1)).alias("anchors"), F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    tiles = sizes["anchors"] // _ANCHOR_TILE + 1, sizes["rows"] // _CANDIDATE_TILE + 1
    low, high = window

    def choose_positives(scores: np.ndarray, own: pa.Table, other: pa.Table) -> dict:
        ids, other_ids = _numbers(own["vec_id"]), _numbers(other["vec_id"])
        same = _numbers(own["label"])[:, None] == _numbers(other["label"])
        row, column = best(scores, same & (ids[:, None] != other_ids), positives)
        return {"anchor_id": ids[row], "positive_id": other_ids[column], "positive_score": scores[row, column]}

    def choose_negatives(scores: np.ndarray, own: pa.Table, other: pa.Table) -> dict:
        ids, other_ids = _numbers(own["vec_id"]), _numbers(other["vec_id"])
        differs = _numbers(own["label"])[:, None] != _numbers(other["label"])
        partners = own["positives"].to_pylist()
        found = []
        for k in range(max(map(len, partners), default=0)):
            having = np.array([i for i, p in enumerate(partners) if len(p) > k])
            positive = [partners[i][k]["positive_id"] for i in having]
            score = [partners[i][k]["positive_score"] for i in having]
            least = np.array([-(-low * s // 100) for s in score])
            most = np.array([high * s // 100 for s in score])
            near = scores[having]
            row, column = best(near, differs[having] & (near >= least[:, None]) & (near <= most[:, None]), negatives)
            found.append((ids[having[row]], np.array(positive, np.int64)[row], np.array(score, np.int64)[row],
                          other_ids[column], near[row, column]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return dict(zip(names, map(np.concatenate, zip(*found)))) if found else {n: np.empty(0, np.int64) for n in names}

    anchors = rows.filter(is_anchor)
    pairs = _by_tile(anchors, rows, tiles, sizes["width"],
                     "anchor_id long, positive_id long, positive_score long", choose_positives)
    partners = staged(_first(pairs, ["anchor_id"], "positive_id", "positive_score", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    with_partners = anchors.join(partners, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    triples = _by_tile(with_partners, rows, tiles, sizes["width"],
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", choose_negatives)
    return _first(triples, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
