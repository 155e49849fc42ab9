"""Periodic runs of words: stretches that repeat one phrase four times or more.

A run of period q with four repeats holds a whole aligned block of every power-of-two
length from q to 2q, and that block occurs again q words further on or back.  So each
aligned block asks for its nearest occurrences on both sides.  The occurrences of a block
are one interval of the suffix array; a wavelet matrix over that array finds the interval's
next larger and next smaller position.  Occurrences in the neighbourhood of a block form an
arithmetic progression, whose step, the distance to the nearest one, is the candidate period.
Each candidate is then extended word by word to the whole run.

Texts are handled many at a time inside the tasks, as one sequence of word numbers in
which no two texts share a number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import pick

SHORTEST_RUN = 6
REPEATS = 4
_WORDS_AT_ONCE = 1 << 18


class WaveletMatrix:
    """Order statistics over intervals of an array of whole numbers from 0."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1 == 1
            zeros_before = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~ones, out=zeros_before[1:])
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[~ones], values[ones]])

    def smaller(self, left: np.ndarray, right: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many values of each interval [left, right) are smaller than ``than``."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            left0, right0 = zeros[left], zeros[right]
            up = (than >> bit) & 1 == 1
            count += np.where(up, right0 - left0, 0)
            left, right = np.where(up, zeros[-1] + left - left0, left0), np.where(up, zeros[-1] + right - right0, right0)
        return count

    def nth(self, left: np.ndarray, right: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones before it in each interval's sorted order."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self.levels:
            left0, right0 = zeros[left], zeros[right]
            up = n >= right0 - left0
            n = np.where(up, n - (right0 - left0), n)
            value |= up.astype(np.int64) << bit
            left, right = np.where(up, zeros[-1] + left - left0, left0), np.where(up, zeros[-1] + right - right0, right0)
        return value


def _repeated_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple]]:
    """The suffix array, and per block length: aligned positions and their occurrences' intervals.

    Suffixes are sorted by their first 1, 2, 4, ... words; only those whose beginning occurs
    again are sorted on.  A suffix's rank is the first place of its group, so a group's
    interval holds for good.  Blocks that occur once are left out.
    """
    n = len(words)
    suffixes = np.argsort(words, kind="stable")
    slots, rank = np.arange(n), np.empty(n, np.int64)
    length, blocks = 0, []
    keys = words[suffixes].astype(np.int64)
    while len(slots):
        opens = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[opens, len(slots)])
        group, size = np.repeat(slots[opens], sizes), np.repeat(sizes, sizes)
        places = suffixes[slots]
        rank[places] = group
        again = size > 1
        slots, places, group, size = slots[again], places[again], group[again], size[again]
        length = max(1, length * 2)
        if length > 1:
            aligned = places % length == 0
            blocks.append((length, places[aligned], group[aligned], group[aligned] + size[aligned]))
        if length * 2 > longest:
            break
        after = places + length
        keys = group * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(keys, kind="stable")
        suffixes[slots], keys = places[order], keys[order]
    return suffixes, blocks


def _candidates(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (period, place): from each place on, as many words as the period recur one period later."""
    suffixes, blocks = _repeated_blocks(words, longest)
    blocks = [b for b in blocks if len(b[1])]
    if not blocks:
        return np.empty((0, 2), np.int64)
    # Only suffixes in some interval are kept, renumbered in the order of the text.
    used = np.zeros(len(words) + 1, np.int64)
    for _, _, left, right in blocks:
        np.add.at(used, left, 1)
        np.add.at(used, right, -1)
    used = np.cumsum(used[:-1]) > 0
    slot_no = np.r_[0, np.cumsum(used)]
    in_text = np.zeros(len(words), bool)
    in_text[suffixes[used]] = True
    place_no, places = np.cumsum(in_text) - 1, np.flatnonzero(in_text)
    index = WaveletMatrix(place_no[suffixes[used]])

    found = []
    for length, place, left, right in blocks:
        left, right = slot_no[left], slot_no[right]
        before = index.smaller(left, right, place_no[place])
        for step in (1, -1):
            has = (before + step >= 0) & (before + step < right - left)
            near = places[index.nth(left[has], right[has], before[has] + step)]
            period = np.abs(near - place[has])
            fits = (period <= length) & (2 * period >= length)
            found.append(np.stack([period[fits], np.minimum(near, place[has])[fits]], axis=1))
    return np.unique(np.concatenate(found), axis=0)


def _agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many places from ``at`` on, in direction ``step``, hold the word found one period later."""
    count, reach = 0, 8
    while True:
        if step > 0:
            low, high = at + count, min(at + count + reach, len(words) - period)
        else:
            low, high = max(0, at - count - reach + 1), at - count + 1
        if high <= low:
            return count
        differs = np.flatnonzero(words[low:high] != words[low + period:high + period])
        if len(differs):
            return count + int(differs[0] if step > 0 else high - low - 1 - differs[-1])
        count, reach = count + high - low, reach * 4


def runs_of(words: np.ndarray, longest: int | None = None, shortest: int = SHORTEST_RUN, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), sorted.

    ``longest`` bounds the length of a run, if that is known to be less than the whole.
    """
    runs, last_period, upto = [], 0, -1
    for period, place in _candidates(words, longest or len(words)).tolist():
        if period == last_period and place < upto:
            continue
        start = place - _agreeing(words, place - 1, period, -1)
        upto, last_period = place + _agreeing(words, place, period, 1), period
        length = upto - start + period
        if length >= max(shortest, repeats * period):
            runs.append((start, length, period))
    return sorted(runs)


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, of each run only the first period."""
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(stays).tolist()] if runs else words)


def _bundles(batch: pa.RecordBatch) -> Iterator[tuple[list, list[list[bytes]]]]:
    """A batch's texts as word lists, some at a time."""
    ids, texts, total = [], [], 0
    for i in range(batch.num_rows):
        words = (batch.column("text")[i].as_py() or "").encode().split()
        ids.append(i)
        texts.append(words)
        total += len(words)
        if total >= _WORDS_AT_ONCE:
            yield ids, texts
            ids, texts, total = [], [], 0
    if ids:
        yield ids, texts


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN, repeats: int = REPEATS) -> DataFrame:
    """One row per document: doc_id, n_words, runs, text.

    ``runs`` holds start (word number from 0), length and period of every stretch of words
    with a smallest period p, at least ``shortest`` words and ``repeats`` periods long, that
    no neighbouring word extends, by start and period.  ``text`` is what stays when each run
    is cut to its first period, words joined by one space; a word in several runs goes if
    any of them drops it.  NULL counts as an empty text and has no runs.  ``repeats`` must
    be at least 4.
    """
    if repeats < 4:
        raise ValueError("repeats must be at least 4")
    rows = pick(docs, "doc_id", "text")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts in _bundles(batch):
                numbers, first = [], 0
                for words in texts:
                    known: dict[bytes, int] = {}
                    numbers += [known.setdefault(w, first + len(known)) for w in words]
                    first += len(known)
                starts = np.cumsum([0] + [len(words) for words in texts])
                by_text: list[list] = [[] for _ in texts]
                for start, length, period in runs_of(
                        np.array(numbers, np.int64), max(map(len, texts)), shortest, repeats):
                    k = int(np.searchsorted(starts, start, side="right")) - 1
                    by_text[k].append((start - int(starts[k]), length, period))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(ids)),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in by_text], run_type),
                    pa.array([_without_repeats(w, r).decode() for w, r in zip(texts, by_text)], pa.string()),
                ], ["doc_id", "n_words", "runs", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        found, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in short: how many, the longest one, and digests of all runs and of the text left.

    Of runs with one length the longest is the first one, then that with the smaller period.
    exponent_milli is length over period in thousandths.
    """
    runs = F.col("runs")
    longest = F.get(F.array_sort(F.transform(runs, lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), F.lit(0))
    found = periodic_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.shorter"), F.col("longest.period")
    lines = F.array_join(F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
