"""Concatenate and cut: pack token streams into fixed windows.

The first pass tokenises every document once and stores its ids with their
offset inside the task. The token totals of the tasks, one row each, are summed
up into global offsets; the second pass cuts each document where the global
stream crosses a window edge and emits one boundary record per piece. No
document is ever collected, and only the last window is not full.

Defined results: null and empty texts are one end token; ids, repeated rows and
nulls in other columns do not matter, as each row is packed once.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.llm.common import stored

SEQUENCE_TOKENS = 1024
END_ID = 0
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}

# The public split pattern of this vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=SPECIAL)


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, task, start within the task, n_tokens and ids (little-endian 16-bit)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, start = _encoder(ranks.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.append(encoder.encode_to_numpy(t or "", allowed_special="all"), END_ID).astype("<u2") for t in part["text"].to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.full(len(ids), task)), pa.array(ends - sizes), pa.array(sizes), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "task", "start", "n_tokens", "ids"],
                )
                start = int(ends[-1])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, task long, start long, n_tokens long, ids binary")


def pack(docs: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence."""
    tokens = stored(tokenise(docs, tokenizer_dir), "token-ids")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("task_offset"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, first, raw in zip(batch["doc_id"].to_pylist(), batch["global_start"].to_pylist(), batch["ids"], strict=True):
                ids = np.frombuffer(raw.as_buffer(), "<u2").astype("<u4")
                at, n = 0, len(ids)
                while at < n:
                    sequence, offset = divmod(first + at, sequence_tokens)
                    end = min(n, at + sequence_tokens - offset)
                    rows.append((doc_id, at, end - at, zlib.crc32(ids[at:end]), n, sequence, offset))
                    at = end
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7, names=PIECE)

    placed = tokens.join(F.broadcast(offsets), "task").select("doc_id", (F.col("task_offset") + F.col("start")).alias("global_start"), "ids")
    return placed.mapInArrow(cut, ", ".join(f"{c} long" for c in PIECE))


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
