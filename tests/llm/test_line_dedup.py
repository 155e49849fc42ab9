"""Shared lines against a plain version, on made-up documents."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from blotter.llm import line_dedup
from corpora import documents, odd_rows, prose

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_version(rows, shortest=40, least=5):
    """(doc_id, kept text, lines before, lines dropped) of each row, rows equal in id and text as one document."""
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text or ""))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = []
        for line in lines:
            docs = holders[key(line)]
            last = max((d for d, _ in docs if d is not None), default=None)
            if len(key(line)) < shortest or len(docs) < least or doc_id == last:
                stays.append(line)
        out.append((doc_id, None if text is None else "\n".join(stays), len(lines), len(lines) - len(stays)))
    return out


def shared_rows():
    """Documents that share lines in different spellings, one line very often."""
    common, rare = "The SAME notice stands at the end of every page É", prose(3, 12)
    rows = [(i, "\n".join([prose(i, 9), f" \t{common if i % 2 else common.replace('SAME', 'same')}\r", prose(i, 4)] * (1 + i % 3)))
            for i in range(120)]
    rows += [(200 + i, f"{rare}\n{'x' * 39}\n\n{rare.upper()}") for i in range(5)]
    rows += [(300 + i, f"{prose(9, 12)}\nshort") for i in range(4)]
    rows += [(400, "\n".join(f"{prose(i, 9)}" for i in range(120)))]
    return rows + [(None, rare), (None, common), (401, rare), (401, rare), (401, f"{rare}\n")]


def test_lines_equal_those_of_a_plain_version(spark):
    rows = shared_rows() + [r[:2] for r in odd_rows()]
    want = sorted(plain_version(rows), key=repr)
    assert sum(r[3] for r in want) > 200
    for support in (0.001, 0.9):
        cut = line_dedup._cut(documents(spark, rows), 40, 5, support)
        got = [tuple(r) for r in cut.select("_column_0", "_column_1", "_n_lines", "_n_dropped").collect()]
        assert sorted(got, key=repr) == want


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = documents(spark, shared_rows())
    cut = line_dedup.without_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert cut.count() == docs.count()
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_query_returns_digests_of_kept_lines(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = {d: (n, dropped, hashlib.sha256((text or "").encode()).hexdigest())
            for d, text, n, dropped in plain_version([tuple(r) for r in docs.select("doc_id", "text").collect()])}
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"])
           for r in line_dedup.lines_of_documents(spark, sf_small).collect()}
    assert got == want
