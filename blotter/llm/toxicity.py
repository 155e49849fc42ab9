"""Toxicity scores from a bidirectional gated recurrent network over overlapping windows.

Every word enters with what its spelling and its character sequences say about toxicity in
the training texts; the network reads windows of words in both directions, pools them with
attention, and the strongest windows decide over the document.  Training uses a bounded
sample of labelled documents on the driver; scoring runs over every whole text in tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import recurrent_scorer as network
from blotter.llm.frames import by_place, pick

# Labelled documents of each class used for training, and their longest text.
SAMPLE_PER_LABEL = 1500
LONGEST_SAMPLE_TEXT = 100_000

WINDOW, STRIDE, UNITS = 64, 32, 8
INPUTS = 5
_SLOTS = 1 << 18
_GRAM_SIZES = (5, 7)
_KNOWN_WORDS = 200_000
_WORDS_AT_ONCE = 1 << 17


class Odds(NamedTuple):
    """Log-odds of toxic texts by hashed word and by hashed character sequences."""

    words: np.ndarray
    grams: np.ndarray


class Model(NamedTuple):
    odds: Odds
    weights: network.Weights
    # Log-odds of a document from its best window, its second best and its length.
    decision: np.ndarray


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _gram_slots(line: bytes, size: int) -> np.ndarray:
    """Table slot of the character sequence at each byte of ``line``, -1 where it leaves its word.

    Words are separated by single spaces, which mark the word's edges in the sequences.
    """
    codes = np.frombuffer(line, np.uint8).astype(np.uint32)
    n = len(codes)
    mixed, spaces = np.full(n, size, np.uint32), np.zeros(n, np.int32)
    for k in range(min(size, n)):
        part = codes[k:]
        mixed[:n - k] = mixed[:n - k] * np.uint32(0x01000193) ^ part
        if 0 < k < size - 1:
            spaces[:n - k] += part == 32
    slots = ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(14)).astype(np.int64)
    slots[spaces > 0] = -1
    slots[max(0, n - size + 1):] = -1
    return slots


def _line(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


def learn_odds(texts: list[list[bytes]], labels: np.ndarray) -> Odds:
    """Log-odds from the share of toxic and of other texts that hold a word or a sequence."""
    tables = []
    few = max(1, min(labels.sum(), len(labels) - labels.sum()))
    seen = np.zeros((2, 2, _SLOTS))
    for words, label in zip(texts, labels):
        distinct = list(set(words))
        seen[0, label, np.unique([zlib.crc32(w) % _SLOTS for w in distinct]).astype(np.int64)] += 1
        slots = np.unique(np.concatenate([_gram_slots(_line(distinct), s) for s in _GRAM_SIZES]))
        seen[1, label, slots[slots >= 0]] += 1
    for other, toxic in seen:
        share, rest = toxic / max(1, labels.sum()), other / max(1, len(labels) - labels.sum())
        tables.append(np.log((share + 4 / few) / (rest + 4 / few)).astype(np.float32))
    return Odds(*tables)


def word_inputs(odds: Odds, words: list[bytes]) -> np.ndarray:
    """Network inputs of distinct words: the word's odds, and the extremes over its sequences."""
    out = np.zeros((len(words), INPUTS), np.float32)
    if not words:
        return out
    out[:, 0] = odds.words[[zlib.crc32(w) % _SLOTS for w in words]]
    line = _line(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    for k, size in enumerate(_GRAM_SIZES):
        slots = _gram_slots(line, size)
        values = np.where(slots >= 0, odds.grams[slots], 0)
        out[:, 1 + 2 * k] = np.maximum.reduceat(values, starts)
        out[:, 2 + 2 * k] = np.minimum.reduceat(values, starts)
    return out


class Reader:
    """Turns texts into windows of inputs, keeping the inputs of words it has met."""

    def __init__(self, odds: Odds):
        self.odds, self.places, self.inputs = odds, {}, np.zeros((0, INPUTS), np.float32)

    def rows(self, words: list[bytes]) -> np.ndarray:
        """Inputs of a long list of words."""
        fresh = list(set(words).difference(self.places))
        if len(self.places) + len(fresh) > _KNOWN_WORDS:
            fresh, self.places, self.inputs = list(set(words)), {}, self.inputs[:0]
        if fresh:
            self.places.update(zip(fresh, range(len(self.inputs), len(self.inputs) + len(fresh))))
            self.inputs = np.concatenate([self.inputs, word_inputs(self.odds, fresh)])
        return self.inputs[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]

    def windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs (steps, windows, inputs), filled places, and the text of each window.

        Windows overlap by half and cover every word; a text without words has one empty
        window.
        """
        sizes = np.array([len(t) for t in texts])
        counts = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
        owner = np.repeat(np.arange(len(texts)), counts)
        first = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
        place = first + np.arange(WINDOW)[:, None]
        filled = place < sizes[owner]
        rows = np.concatenate([self.rows([w for t in texts for w in t]), np.zeros((1, INPUTS), np.float32)])
        base = (np.cumsum(sizes) - sizes)[owner]
        return rows[np.where(filled, place + base, len(rows) - 1)], filled, owner


def _strongest(logits: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Decision inputs of each text: 1, best window, second best window, log of the windows."""
    order = np.lexsort((-logits, owner))
    counts = np.bincount(owner, minlength=n)
    first = np.cumsum(counts) - counts
    ranked = logits[order]
    second = ranked[np.minimum(first + 1, first + counts - 1)]
    return np.stack([np.ones(n), ranked[first], second, np.log(counts)], 1)


def _pieces(texts: Iterable[list[bytes]]):
    """Consecutive texts of a bounded number of words, except where one text has more."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text) > _WORDS_AT_ONCE:
            yield piece
            piece, size = [], 0
        piece.append(text)
        size += len(text)
    if piece:
        yield piece


def _logits(weights: network.Weights, x: np.ndarray, filled: np.ndarray, at_once: int = 2048) -> np.ndarray:
    return np.concatenate([network.forward(weights, x[:, i:i + at_once], filled[:, i:i + at_once])
                           for i in range(0, x.shape[1], at_once)])


def fit(texts: list[str | None], labels: list[int], toxic_share: float, rounds: int = 4) -> Model:
    """Train on labelled texts; ``toxic_share`` is the share of toxic texts to expect.

    The odds a training text is read with come from the other half of the texts.  The first
    round trains on the window of each text with the strongest words, the later ones on the
    window the network itself finds strongest, and on another one of each clean text.
    """
    words, y = [_words(t) for t in texts], np.array(labels, np.int64)
    half = np.arange(len(words)) % 2
    x, filled, owner = [], [], []
    for side in (0, 1):
        mine = np.flatnonzero(half == side)
        others = np.flatnonzero(half != side)
        reader = Reader(learn_odds([words[i] for i in others], y[others]))
        for piece in _pieces([words[i] for i in mine]):
            a, b, c = reader.windows(piece)
            x.append(a), filled.append(b), owner.append(mine[c])
            mine = mine[len(piece):]
    x, filled, owner = np.concatenate(x, 1), np.concatenate(filled, 1), np.concatenate(owner)

    draw = np.random.default_rng(0)
    weights = network.new_weights(INPUTS, UNITS)
    logits = np.where(filled, x[..., 0] + x[..., 3], -99).max(0)
    for k in range(rounds):
        best = np.lexsort((logits, owner))[np.cumsum(np.bincount(owner)) - 1]
        extra = draw.permutation(np.flatnonzero(y[owner] == 0))[:len(best) // 2]
        rows = np.concatenate([best, extra])
        network.train(weights, x[:, rows], filled[:, rows], y[owner[rows]], 0.02 if k < rounds // 2 else 0.005, 3, seed=k)
        logits = _logits(weights, x, filled)

    inputs = _strongest(logits, owner, len(words))
    cost = np.where(y == 1, toxic_share / max(y.mean(), 1e-9), (1 - toxic_share) / max(1 - y.mean(), 1e-9))
    decision = np.zeros(4)
    for _ in range(30):  # Newton steps of a weighted logistic regression
        p = 1 / (1 + np.exp(np.clip(-inputs @ decision, -30, 30)))
        slope = inputs.T @ (cost * (p - y)) + 0.1 * decision
        bend = (inputs * (cost * p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(4)
        decision -= np.linalg.solve(bend, slope)
    return Model(learn_odds(words, y), weights, decision)


def score_texts(model: Model, reader: Reader, texts: Iterable[str | None]) -> np.ndarray:
    """Probability of toxicity of each whole text; only the words of a few texts are held at once."""
    found = []
    for piece in _pieces(map(_words, texts)):
        x, filled, owner = reader.windows(piece)
        found.append(_strongest(_logits(model.weights, x, filled), owner, len(piece)) @ model.decision)
    return 1 / (1 + np.exp(np.clip(-np.concatenate(found), -30, 30))) if found else np.zeros(0)


def is_held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Model | None:
    """Train on at most ``per_label`` toxic and as many other documents that are not held out.

    None if either class has no labelled document.
    """
    known = pick(labels, "doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & ~is_held_out())
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    drawn = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for y in (0, 1)]
    sample = (pick(docs, "doc_id", "text").join(F.broadcast(drawn[0].unionAll(drawn[1])), "doc_id")
              .filter(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST_SAMPLE_TEXT)
              .select("doc_id", "text", "toxic").collect())
    sample.sort(key=lambda r: (zlib.crc32(str(r["doc_id"]).encode()), r["doc_id"]))
    if len({r["toxic"] for r in sample}) < 2:
        return None
    return fit([r["text"] for r in sample], [r["toxic"] for r in sample], counts[1] / sum(counts.values()))


def toxicity_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, held_out, score, predicted for every document; all scores are 0 without a model."""
    def run(batches):
        reader = model and Reader(model.odds)
        for batch in batches:
            texts = (t.as_py() for t in batch.column("text"))
            scores = score_texts(model, reader, texts) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = pick(docs, "doc_id", "text")
    scored = rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more, judged row by row where they are read."""
    model = learn(docs, labels)
    place = docs.columns.index("text")

    def run(batches):
        reader = Reader(model.odds)
        for batch in batches:
            scores = score_texts(model, reader, (t.as_py() for t in batch.column(place)))
            yield batch.filter(pa.array(scores < 0.5))

    rows = by_place(docs)
    return rows.mapInArrow(run, rows.schema).toDF(*docs.columns) if model else docs


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the toxicity of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return toxicity_scores(docs, learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
