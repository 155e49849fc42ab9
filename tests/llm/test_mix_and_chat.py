import re
from collections import defaultdict

import pytest
from corpora import documents, odd_rows, prose

from blotter.llm import preference_chat, source_mix


def targets(sizes, total):
    """Shares by weight with the excess over twice a size shared again, step by step."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, free = {}, dict(weight)
    while free:
        level = (total - sum(full.values())) / sum(free.values())
        over = [s for s in free if level * free[s] > 2 * sizes[s] + 1e-9]
        if not over:
            return full | {s: level * w for s, w in free.items()}
        for s in over:
            full[s] = 2 * sizes[s]
            del free[s]
    return full


@pytest.mark.parametrize("block_words", [7, 16_384])
def test_sources_meet_their_targets(spark, block_words):
    rows = [(i, prose(i, i % 37), ["a", "a", "b", "c", "é", None, "d"][i % 7]) for i in range(400)] + [(999, prose(5, 900), "b")]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    want = targets(sizes, 1.5 * sum(sizes.values()))
    found = source_mix.mix(documents(spark, rows), block_words=block_words).collect()
    source_of, taken = {i: s for i, _, s in rows}, defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        source = source_of[r.doc_id]
        assert r.taken <= 2 * r["size"] and r.source_size == sizes[source]
        assert r.target == pytest.approx(want[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_every_stretch_of_the_mix_is_near_the_target_shares(spark):
    rows = [(i, prose(i, 50), "abc"[i % 3]) for i in range(900)]
    mixed = [r.source for r in source_mix.apply_mix(documents(spark, rows), block_words=200).select("source").collect()]
    goals = targets(dict.fromkeys("abc", 300), 1350)
    assert len(mixed) == pytest.approx(1350, abs=12)
    for at in range(0, len(mixed) - 150, 50):
        stretch = mixed[at:at + 150]
        assert all(stretch.count(s) == pytest.approx(150 * goals[s] / 1350, abs=16) for s in "abc")


def test_mix_of_odd_rows_repeats_and_reruns(spark):
    docs = documents(spark, odd_rows())
    first, again = (sorted(map(str, source_mix.mix(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(odd_rows())
    assert source_mix.apply_mix(docs).columns == docs.columns
    assert source_mix.mix(documents(spark, [])).count() == 0


# The conversations below are made up for the test.
TURNS = "conv_id long, turn long, role string, text string, prompt string"


def said(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], TURNS)


def test_common_turns_become_the_prompt(spark):
    shared = [(1, 0, "system", "be kind"), (1, 1, "user", "hi é")]
    chosen = said(spark, [*shared, (1, 2, "assistant", "hello"), (1, 3, "user", "ok"), (1, 4, "assistant", "bye")])
    rejected = said(spark, [*shared, (1, 2, "assistant", "go away")])
    row = preference_chat.format_preferences(chosen, rejected).first()
    assert row.n_common == 2
    assert row.prompt == "<|system|>\nbe kind<|end|>\n<|user|>\nhi é<|end|>\n"
    assert [row.chosen[s.start:s.end] for s in row.chosen_spans] == ["hello<|end|>\n", "bye<|end|>\n"]
    assert [row.rejected[s.start:s.end] for s in row.rejected_spans] == ["go away<|end|>\n"]


def test_odd_conversations(spark):
    turns = [(1, 0, "user", None), (1, 0, "user", None), (2, None, None, "x"), (3, 0, "user", "a"), (3, 1, "assistant", "b"), (None, 0, "user", "q")]
    same = {r.conv_id: r for r in preference_chat.format_preferences(said(spark, turns), said(spark, turns)).collect()}
    assert len(same) == 4 and all(r.chosen == r.rejected == "" for r in same.values()) and same[1].n_common == 1
    one_side = preference_chat.format_preferences(said(spark, turns[3:5]), said(spark, [])).first()
    assert one_side.prompt == one_side.rejected == "" and re.search("assistant", one_side.chosen)
    assert preference_chat.format_preferences(said(spark, []), said(spark, [])).count() == 0
