import os
import zlib

import numpy as np
import pytest
import tiktoken
from corpora import documents, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import byte_bpe, main_text, page_samples, page_tree, recurrent_scorer, toxicity

RANKS = byte_bpe.read_ranks()
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
def test_words_are_merged_as_the_library_does(text):
    import regex

    ids = [i for w in regex.findall(byte_bpe.SPLIT, text) for i in byte_bpe.merge(w.encode(), RANKS)]
    assert ids == LIBRARY.encode_ordinary(text)


def test_documents_encode_and_decode(spark):
    rows = [r for r in odd_rows() if r[0] is not None] + [(50, "a <|endoftext|> b"), (51, "xy" * 30_000)]
    texts = dict(rows)
    coded = byte_bpe.decode(byte_bpe.tokenized(documents(spark, rows), RANKS), RANKS).collect()
    assert len(coded) == len(rows)
    for r in coded:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == LIBRARY.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text and r.n_tokens == len(r.ids) // 4
    assert byte_bpe.tokenized(documents(spark, []), RANKS).count() == 0


def test_network_gradients_match_differences():
    w = {k: v.astype(float) for k, v in recurrent_scorer.new_weights(3, 4).items()}
    draw = np.random.default_rng(1)
    x, filled, y = draw.standard_normal((6, 5, 3)), np.ones((6, 5), bool), np.array([0, 1, 1, 0, 1])
    filled[4:, 0] = False

    def loss():
        logits = recurrent_scorer.forward(w, x, filled)
        return (np.log1p(np.exp(logits)) - y * logits).sum()

    logits, kept = recurrent_scorer.forward(w, x, filled, keep=True)
    g = recurrent_scorer.gradients(w, x, kept, 1 / (1 + np.exp(-logits)) - y)
    for name, values in w.items():
        place = (0,) * values.ndim
        old = values[place]
        values[place] = old + 1e-3
        more = loss()
        values[place] = old - 1e-3
        less = loss()
        values[place] = old
        assert (more - less) / 2e-3 == pytest.approx(g[name][place], abs=2e-2)


def test_toxic_texts_are_found_among_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scores = toxicity.document_toxicity(spark, tables).collect()
    held_out = [r for r in scores if r.held_out and labels.get(r.doc_id) is not None]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held_out)
    right = sum(r.predicted == labels[r.doc_id] for r in held_out) / len(held_out)
    found = [r.predicted for r in held_out if labels[r.doc_id] == 1]
    assert right > 0.95 and sum(found) / len(found) > 0.8


def test_toxicity_of_odd_rows(spark):
    # Made-up insults mark the toxic texts.
    rows = odd_rows() + [(100 + i, prose(i, 60) + (" grumblehead" * 3 if i % 2 else "")) for i in range(80)]
    labels = spark.createDataFrame([(100 + i, i % 2, 1) for i in range(80)] + [(1, None, 1), (None, 1, 1)], "doc_id long, toxic int, text int")
    docs = documents(spark, rows)
    scores = toxicity.toxicity_scores(docs, toxicity.learn(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    late = [r for r in scores if (r.doc_id or 0) >= 100]
    assert sum(r.predicted == r.doc_id % 2 for r in late) > 70
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.score < 0.5 for r in scores)
    assert {r.score for r in toxicity.toxicity_scores(docs, toxicity.learn(docs, labels.limit(0))).collect()} == {0.0}


def test_main_text_of_held_out_layouts():
    forest, right = main_text.trained(), 0
    pages = page_samples.sample_pages(200, seed=7)
    for html in pages:
        want = [text for _, text in page_tree.Page(html).blocks if page_samples.MARK in text]
        right += main_text.texts_of([html], forest) == ["\n\n".join(want)]
    assert right / len(pages) > 0.95


def test_main_text_of_odd_pages(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <article><h1>A &amp; B</h1><p>First  part,
      with <b>bold</b> text.<br>And a line.<p>Second part of the text, somewhat longer.</p><script>var t="</p>";</script></article>
      <div class="comments"><p>I liked it.</p></div><footer>&copy; me</footer>"""
    rows = [(1, "u", html, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<div>" * 3000 + "deep", "x"), (None, "u", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert next(r.text for r in found if r.page_id == 1) == (
        "A & B\n\nFirst part, with bold text. And a line.\n\nSecond part of the text, somewhat longer.")
    assert main_text.extract(pages.limit(0)).count() == 0
