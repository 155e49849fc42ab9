"""Periodic runs of words against a plain search, on made-up word sequences."""

import hashlib
import random

import numpy as np

from blotter.llm import word_runs
from corpora import documents, odd_rows, prose


def plain_runs(words, shortest=6, repeats=4):
    """Every stretch with a smallest period, tried period by period."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[at:end + period]
            if len(run) >= max(shortest, repeats * period) and all(run[p:] != run[:-p] for p in range(1, period)):
                found.append((at, len(run), period))
            at = end + 1
    return sorted(found)


def repetitive(draw):
    words = []
    for _ in range(draw.randrange(9)):
        few = [draw.randrange(3) for _ in range(draw.randrange(1, 9))]
        words += few * draw.choice([1, 1, 4, 5, 7]) + few[:draw.randrange(4)]
    return words


def test_runs_equal_those_of_a_plain_search():
    draw = random.Random(7)
    for _ in range(1500):
        words = repetitive(draw)
        assert word_runs.runs_of(np.array(words, np.int64)) == plain_runs(words)
    assert word_runs.runs_of(np.zeros(50_000, np.int64)) == [(0, 50_000, 1)]


def test_wavelet_matrix_counts_and_selects():
    values = np.random.default_rng(3).permutation(300)
    index = word_runs.WaveletMatrix(values)
    left, right, than = np.array([0, 10, 299]), np.array([300, 250, 300]), np.array([150, 299, 0])
    assert index.smaller(left, right, than).tolist() == [int((values[a:b] < t).sum()) for a, b, t in zip(left, right, than)]
    nth = np.array([299, 100, 0])
    assert index.nth(left, right, nth).tolist() == [int(np.sort(values[a:b])[k]) for a, b, k in zip(left, right, nth)]


def test_documents_keep_their_own_runs(spark):
    draw = random.Random(8)
    rows = [(100 + i, "\t".join(f"é{w}" for w in repetitive(draw))) for i in range(200)] + odd_rows()
    rows += [(900, "same " * 40_000), (901, prose(5, 300)), (902, (prose(6, 700) + "\n") * 5)]
    found = word_runs.periodic_runs(documents(spark, [r[:2] for r in rows])).collect()
    assert len(found) == len(rows)

    def expected(doc_id, text):
        words = (text or "").split()
        runs = [(0, 40_000, 1)] if doc_id == 900 else [] if len(words) > 50_000 else plain_runs(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        return doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)

    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in found]
    assert sorted(got, key=repr) == sorted((expected(*r[:2]) for r in rows), key=repr)


def test_digests_name_the_longest_run(spark):
    rows = [(1, "x " + "a b " * 4 + "y " + "c " * 8 + "z"), (2, None)]
    one, none = word_runs.run_digests(documents(spark, rows)).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 8, 2, 4000, sha("1,8,2\n10,8,1\n"), sha("x a b y c z"))
    assert tuple(none) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert word_runs.run_digests(documents(spark, rows).limit(0)).count() == 0
