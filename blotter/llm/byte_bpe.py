"""Byte-level BPE with a published rank file: texts to token ids and back.

Words repeat, so each task folds the ranked merges over the bytes of a word once and looks
the result up from then on.  The ranks travel with the task as one literal map.  Decoding
joins the ids' byte strings.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.frames import pick

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files, with white space spelled out.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words a task remembers before it starts over.
_KNOWN_WORDS = 500_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte strings and their ranks; the default file lies in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: neighbours are merged by lowest rank, leftmost first.

    Parts are chained by their bounds and candidate pairs wait in a heap, so a very long
    word costs little more than its length.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    end, start = list(range(1, n + 1)), list(range(-1, n))
    rank = [ranks.get(word[i:i + 2], -1) for i in range(n - 1)] + [-1]
    waiting = [(r, i) for i, r in enumerate(rank) if r >= 0]
    heapq.heapify(waiting)
    while waiting:
        lowest, i = heapq.heappop(waiting)
        if rank[i] != lowest:
            continue
        middle = end[i]
        last = end[i] = end[middle]
        rank[middle] = -1
        start[last] = i
        for left, right in ((i, end[last] if last < n else 0), (start[i], last)):
            if left >= 0:
                rank[left] = ranks.get(word[left:right], -1) if right else -1
                if rank[left] >= 0:
                    heapq.heappush(waiting, (rank[left], left))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """doc_id and ``ids``: the token ids of each whole text as little-endian 32-bit numbers.

    Special tokens in a text are ordinary text; NULL and empty texts have no ids.
    """
    def run(batches):
        import regex

        split, known = regex.compile(SPLIT).findall, {}
        for batch in batches:
            packed = []
            for text in batch.column("text"):
                words = split(text.as_py() or "")
                for word in set(words).difference(known):
                    known[word] = np.array(merge(word.encode(), ranks), "<u4").tobytes()
                packed.append(b"".join(map(known.__getitem__, words)))
                if len(known) > _KNOWN_WORDS:
                    known = {}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    rows = pick(docs, "doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The columns of ``encoded`` and ``decoded``: the bytes its ``ids`` stand for."""
    names, place = encoded.columns, encoded.columns.index("ids")

    def run(batches):
        pieces = {rank: token for token, rank in ranks.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(pieces, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, decoded binary")


def tokenized(docs: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """One row per document with its ids and their number, as a training job reads them."""
    return encode(docs, ranks or read_ranks()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids again, and report digests of both."""
    ranks = read_ranks(rank_file)
    both = decode(tokenized(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks), ranks)
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
