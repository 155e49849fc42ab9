import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from corpora import documents, odd_rows, prose

from blotter.llm import exact_dedup, passage_dedup, simhash_dedup
from blotter.operators.components import connected_components

SPACE = "[\x20\x09-\x0D]+"


def least(ids):
    known = [i for i in ids if i is not None]
    return min(known) if known else None


@pytest.mark.parametrize("support", [0.001, 0.5])
def test_exact_groups_match_brute_force(spark, support):
    rows = odd_rows() + [(100 + i, "same\ttext") for i in range(300)] + [(500 + i, f"text {i // 2}") for i in range(50)]
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(SPACE, " ", text or "")].append(i)
    want = [(i, least(ids), len(ids), i == least(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids]
    got = exact_dedup.duplicate_groups(documents(spark, rows), support).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_dropping_exact_copies_keeps_one_row_and_all_columns(spark):
    docs = documents(spark, [(3, "a b"), (1, "a  b"), (2, "c"), (4, None), (5, "")])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == [1, 2, 4]


def test_dropping_exact_copies_tells_rows_with_one_id_apart(spark):
    docs = documents(spark, [(3, "a"), (5, "a"), (5, "b"), (5, "b "), (5, "b"), (7, "b"), (None, "c"), (None, "c"), (None, "a")])
    left = exact_dedup.drop_exact_copies(docs).collect()
    assert sorted(str(tuple(r)[:2]) for r in left) == sorted(map(str, [(3, "a"), (5, "b"), (5, "b "), (None, "c")]))


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_match_their_definition():
    for text in [None, "", " ", "One", "one two", "ONE two Three four", "É é", *(prose(i, 5 + 40 * i) for i in range(20))]:
        assert simhash_dedup.fingerprint(text) % (1 << 64) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_exactly_the_close_marks(spark, max_bits):
    import random

    draw = random.Random(5)
    marks = {0, -1, 1, 3, 7, -(1 << 63), (1 << 63) - 1}
    for _ in range(40):
        start = draw.getrandbits(64)
        for _ in range(12):
            marks.add((start := start ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64)) - (1 << 63))
    # Marks with one bit in each of ten segments share a grid point, more than are paired there.
    marks |= {sum(1 + draw.randrange(2) << 4 * i for i in range(10)) for _ in range(250)}
    marks = sorted(marks)
    parent = {m: m for m in marks}

    def root(m):
        while parent[m] != m:
            m = parent[m]
        return m

    for a in marks:
        for b in marks:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits:
                parent[max(root(a), root(b))] = min(root(a), root(b))
    table = spark.createDataFrame([(m,) for m in marks], "mark long")
    found = dict(map(tuple, connected_components(simhash_dedup.near_links(table, max_bits)).collect()))
    assert {m: found.get(m, m) for m in marks} == {m: root(m) for m in marks}


def test_near_duplicates_of_odd_rows(spark):
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash_dedup.near_duplicates(documents(spark, odd_rows())).collect()}
    assert found[(1, "0" * 16)] == found[(2, "0" * 16)] == found[(3, "0" * 16)] == 1
    assert len({component for (i, _), component in found.items() if i in (6, 7)}) == 1
    kept = simhash_dedup.drop_near_copies(documents(spark, [(1, "a b c d"), (2, "A b  c d"), (3, "x y z")]))
    assert sorted(r[0] for r in kept.collect()) == [1, 3]


def test_repeated_passage_is_cut_from_all_but_the_first(spark):
    passage = prose(99, 70)
    rows = [(i, f"{prose(i, 80)} {passage} {prose(100 + i, 50 + i)}") for i in range(1, 9)] + [(20, prose(20, 200))]
    found = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    texts = dict(rows)
    assert found[1].n_removed == 0 and found[20].n_removed == 0
    for i in range(2, 9):
        assert all(texts[i][p.start:p.end] in passage for p in found[i].passages)
        assert found[i].n_removed > len(passage) / 3
        assert len(found[i].text) + found[i].n_removed == len(texts[i])


def test_a_passage_repeated_inside_one_text_is_cut(spark):
    passage = prose(98, 60)
    text = f"{prose(1, 80)} {passage} {prose(2, 80)} {passage} {prose(3, 80)}"
    found, = passage_dedup.drop_repeated_passages(documents(spark, [(1, text)])).collect()
    assert found.text.count(passage) == 1 and found.n_removed >= len(passage)
    assert text.index(passage) < text.rindex(passage) <= found.passages[0].end - len(passage)


def test_whole_passages_of_51_words_are_found(spark):
    passages = {i: prose(1000 + i, 51) for i in range(300)}
    rows = [(i, f"{prose(2000 + i, 40)} {p} {prose(3000 + i, 40)}") for i, p in passages.items()]
    rows += [(1000 + i, f"{prose(4000 + i, 40)} {p} {prose(5000 + i, 40)}") for i, p in passages.items()]
    found = {r.doc_id: r for r in passage_dedup.drop_repeated_passages(documents(spark, rows)).collect()}
    for i, passage in passages.items():
        assert passage in found[i].text
        assert found[1000 + i].n_removed >= len(passage)


def test_texts_that_share_an_id_are_cut_apart(spark):
    passage = prose(97, 60)
    rows = [(1, f"{prose(1, 80)} {passage}"), (5, f"{passage} {prose(2, 80)}"), (5, prose(3, 200)),
            (None, f"{prose(4, 90)} {passage}"), (None, f"{prose(5, 70)} {passage} {prose(6, 9)}")]
    found = passage_dedup.drop_repeated_passages(documents(spark, rows)).collect()
    assert sum(passage in r.text for r in found) == 1
    assert prose(3, 200) in [r.text for r in found]
    assert sum(r.n_removed > 0 for r in found) == 3


def test_chunks_cover_every_text_on_character_boundaries(spark):
    for text in [t or "" for _, t in odd_rows()] + ["漢" * 3000, prose(3, 4000)]:
        data = text.encode()
        cuts = [0, *passage_dedup.chunk_ends(data)]
        assert "".join(data[i:j].decode() for i, j in zip(cuts, cuts[1:])) == text
        assert all(j - i <= passage_dedup.LONGEST_CHUNK for i, j in zip(cuts, cuts[1:]))
    assert passage_dedup.drop_repeated_passages(documents(spark, odd_rows())).count() >= len(odd_rows())


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert passage_dedup.drop_repeated_passages(none).count() == 0
