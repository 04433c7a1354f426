"""Alignment of two tokenizers: which tokens of one cover which tokens of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text falls into groups that can be compared. Most groups are one token on each side,
and as long as they are, both lists of token ends agree at a fixed shift between
their indices. Such stretches are jumped by exponential probing; the irregular group
behind each is walked token by token, which gives the next shift.

Two tokens are linked where their bytes overlap. How often two ids are linked in the
whole corpus tells how well they stand for each other. These counts are exact: each
block of documents asks only for the pairs of ids that it holds, so what is shuffled
grows with the blocks' vocabularies and not with the number of tokens.

The first tokenizer is the byte-level one of the rank file, given a space and the
text; the second is the sentence-piece model, which puts that space there itself.

Defined results: null and empty texts have no tokens; neither has a text that a
tokenizer doesn't give back byte by byte. Rows with equal or null ids are aligned
each by themselves.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.llm.hashing import small_batches
from marketweave.llm.packing import RANKS_FILE, SPLIT

PIECES_FILE = "piece_bpe_32k.model"
# Text bytes after which a new block of documents begins.
BLOCK_BYTES = 8 << 20


class _Tokenizer:
    """Ids of a text, and the bytes behind every id."""

    def __init__(self, encode, table: list[bytes]):
        self.encode = encode
        self.table = table
        self.sizes = np.array([len(x) for x in table], np.int32)


def _byte_level(ranks: bytes) -> _Tokenizer:
    import tiktoken

    ids = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
    table = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        table[i] = token
    coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
    return _Tokenizer(lambda texts: [coder.encode_ordinary(" " + t) for t in texts], table)


def _sentence_pieces(model: bytes) -> _Tokenizer:
    import sentencepiece

    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if coder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return _Tokenizer(lambda texts: coder.encode(texts, num_threads=1), table)


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens of each side there are up to the end of every group, and the index pairs of linked tokens.

    Both arrays are 32-bit, rise strictly and end alike.
    """
    a, b = a_ends.tolist(), b_ends.tolist()
    a_raw, b_raw = a_ends.tobytes(), b_ends.tobytes()
    n = len(a)
    a_last, b_last = bytearray(n), bytearray(len(b))
    left, right = [], []
    i = j = 0
    while i < n:
        if a[i] == b[j]:
            # Probe 4, 8, 16 ... more ends at this shift; the lowest bit that differs tells where to stop.
            same, step = 1, 4
            while i + same < n:
                x, y = 4 * (i + same), 4 * (j + same)
                probe, other = a_raw[x : x + 4 * step], b_raw[y : y + 4 * step]
                if probe != other:
                    differing = int.from_bytes(probe, "little") ^ int.from_bytes(other, "little")
                    same += ((differing & -differing).bit_length() - 1) // 32
                    break
                same += len(probe) // 4
                step *= 2
            a_last[i : i + same] = b_last[j : j + same] = b"\1" * same
            i += same
            j += same
            if i == n:
                break
        left.append(i)
        right.append(j)
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
            left.append(i)
            right.append(j)
        a_last[i] = b_last[j] = 1
        i += 1
        j += 1
    a_groups, b_groups = (np.flatnonzero(np.frombuffer(last, np.uint8)) + 1 for last in (a_last, b_last))
    single = (np.diff(a_groups, prepend=0) == 1) & (np.diff(b_groups, prepend=0) == 1)
    return a_groups, b_groups, np.concatenate([a_groups[single] - 1, np.array(left, np.int64)]), np.concatenate([b_groups[single] - 1, np.array(right, np.int64)])


class _Writer:
    """Writes groups as text, `a1,a2|b1;a3|b2,b3`, from ready-made pieces for every id and separator."""

    def __init__(self, a_size: int, b_size: int):
        self.size = max(a_size, b_size)
        self.pieces = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def write(self, a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray) -> str:
        a_counts, b_counts = np.diff(a_groups, prepend=0), np.diff(b_groups, prepend=0)
        a_marked, b_marked = a.copy(), b.copy()
        a_marked[a_groups - 1] += self.size
        b_marked[b_groups - 1] += 2 * self.size
        # Behind the first side's tokens of a group stand the other side's.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_groups - b_counts, a_counts)] = a_marked
        order[np.arange(len(b)) + np.repeat(a_groups, b_counts)] = b_marked
        return "".join(map(self.pieces.__getitem__, order.tolist()))[:-1]


ALIGNED = {
    "block": "long",
    "doc_id": "long",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "groups": "string",
    "pairs": "binary",
    "pair_links": "binary",
}


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's groups, and which pairs of ids it links how often.

    groups is text like `a1,a2|b1;a3|b2,b3`, null without tokens. pairs holds each
    linked pair once, as 64-bit numbers with the first id in the upper half, and
    pair_links its 32-bit number of links. block names a bounded block of documents.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    context = docs.sparkSession.sparkContext
    files = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    shared = context.broadcast(files)

    def rows(texts: list, first: _Tokenizer, second: _Tokenizer, writer: _Writer) -> Iterator[tuple]:
        plain = [t or "" for t in texts]
        for text, a_ids, b_ids in zip(plain, first.encode(plain), second.encode(plain), strict=True):
            data = b" " + text.encode()
            a, b = np.array(a_ids, np.int64), np.array(b_ids, np.int64)
            # Byte-level tokens always give their text back; pieces may not.
            if not text or b"".join(map(second.table.__getitem__, b_ids)) != data:
                yield 0, 0, 0, 0, None, b"", b""
                continue
            a_groups, b_groups, left, right = align(np.cumsum(first.sizes[a], dtype=np.int32), np.cumsum(second.sizes[b], dtype=np.int32))
            pairs, links = np.unique((a[left] << 32) | b[right], return_counts=True)
            written = writer.write(a, b, a_groups, b_groups)
            yield len(a), len(b), len(a_groups), len(left), written, pairs.tobytes(), links.astype(np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(shared.value[0]), _sentence_pieces(shared.value[1])
        writer = _Writer(len(first.table), len(second.table))
        block, filled = TaskContext.get().partitionId() << 32, 0
        for batch in small_batches(batches, most_bytes=1 << 18):
            columns = list(zip(*rows(batch["text"].to_pylist(), first, second, writer), strict=True))
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([block] * batch.num_rows), batch["doc_id"], *arrays], names=list(ALIGNED))
            filled += batch["text"].nbytes
            if filled >= BLOCK_BYTES:
                block, filled = block + 1, 0

    return docs.select("doc_id", "text").mapInArrow(encode, ", ".join(f"{c} {t}" for c, t in ALIGNED.items()))


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, pair, links), each pair of ids about once per block."""

    def counted(block: int, pairs: list, links: list) -> pa.RecordBatch:
        distinct, where = np.unique(np.concatenate(pairs), return_inverse=True)
        sums = np.bincount(where, np.concatenate(links), len(distinct)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), block)), pa.array(distinct), pa.array(sums)], names=["block", "pair", "links"])

    block, pairs, links, held = None, [], [], 0
    for batch in batches:
        for name, p, k in zip(batch["block"].to_pylist(), batch["pairs"], batch["pair_links"], strict=True):
            if pairs and (name != block or held > 4_000_000):
                yield counted(block, pairs, links)
                pairs, links, held = [], [], 0
            block = name
            pairs.append(np.frombuffer(p.as_buffer(), np.int64))
            links.append(np.frombuffer(k.as_buffer(), np.int32))
            held += len(pairs[-1])
    if pairs:
        yield counted(block, pairs, links)


def _supported(docs: pa.Table, known: pa.Table) -> pa.Table:
    """n_best and count_sum of one block's documents, from the corpus counts of its pairs."""
    pairs = known["pair"].to_numpy()
    order = np.argsort(pairs)
    pairs, counts, best = pairs[order], known["links"].to_numpy()[order], known["best"].to_numpy()[order]
    n_best, count_sum = [], []
    for p, k in zip(docs["pairs"], docs["pair_links"], strict=True):
        at = np.searchsorted(pairs, np.frombuffer(p.as_buffer(), np.int64))
        links = np.frombuffer(k.as_buffer(), np.int32).astype(np.int64)
        n_best.append(int(links[best[at]].sum()))
        count_sum.append(int((links * counts[at]).sum()))
    out = docs.drop_columns(["block", "pairs", "pair_links"])
    return out.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def link_support(aligned: DataFrame) -> DataFrame:
    """A stored result of align_tokens with n_best and count_sum in place of the pairs.

    A pair of ids counts as often as it is linked in all documents. count_sum adds up
    the counts of a document's links; n_best is how many of them hold the most linked
    partner of their second id, ties included.
    """
    held = aligned.select("block", "pairs", "pair_links").mapInArrow(_block_pairs, "block long, pair long, links long")
    totals = held.groupBy("pair").agg(F.sum("links").alias("links"))
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    totals = totals.withColumn("best", F.col("links") == F.max("links").over(partners))
    known = held.select("block", "pair").distinct().join(totals, "pair")
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "pair_links")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema) + ", n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_supported, schema)
