"""Substring dedup: drop passages that an earlier document already has.

A window of 50 words is repeated if the same words start in a document with a
smaller doc_id. Each window is routed by its content: the least hash among its
eight-word sequences names its anchor, and neighbouring windows with one anchor
travel as one segment. Equal windows share their anchor, so they meet in one
shard, and anchors that only one document has are dropped at once.

Every shard builds an FM-index over its different segments and searches them
backwards through the wavelet tree, which gives the earliest document of each
window. Equal segments are merged before they move, so a passage that a third of
all documents share travels once per task.

Defined results: null, empty and short texts keep all their words; rows that
share a doc_id never remove each other's words; rows with a null doc_id are left
whole and remove nothing; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import stored
from marketweave.llm.fm_index import FMIndex
from marketweave.llm.hashing import mixed, range_hashes, small_batches, text_partitions, word_hashes

WINDOW = 50
GRAM = 8
SEGMENT_WINDOWS = 64
INDEX_WORDS = 1_000_000


def _segments(texts: pa.Array) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: row of the text, first word in it, windows, anchor, content hash."""
    words, edges = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(edges))
    n = max(len(words) - WINDOW + 1, 0)
    if not n:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "anchor", "segment", "at")} | {"words": words}
    grams = np.full(len(words) - GRAM + 1, GRAM, np.uint64)
    for k in range(GRAM):
        grams = mixed(grams + words[k : k + len(grams)])
    least, span, want = grams, 1, WINDOW - GRAM + 1
    while span < want:
        step = min(span, want - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = row[:n] == row[WINDOW - 1 :]
    fresh = np.ones(n, bool)
    fresh[1:] = (least[1:] != least[:-1]) | (row[1:n] != row[: n - 1]) | (inside[1:] != inside[:-1])
    heads = np.flatnonzero(fresh)
    sizes = np.diff(np.r_[heads, n])
    heads, sizes = heads[inside[heads]], sizes[inside[heads]]
    parts = -(-sizes // SEGMENT_WINDOWS)
    piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    at = np.repeat(heads, parts) + piece * SEGMENT_WINDOWS
    windows = np.minimum(np.repeat(heads + sizes, parts) - at, SEGMENT_WINDOWS)
    return {
        "row": row[at],
        "start": at - edges[row[at]],
        "windows": windows,
        "anchor": least[at].view(np.int64),
        "segment": range_hashes(words, at, at + windows + WINDOW - 1).view(np.int64),
        "at": at,
        "words": words,
    }


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _shared_segments(docs: DataFrame) -> DataFrame:
    """The different segments of anchors that several documents have, with their first document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=16 << 20):
            ids, held = batch["doc_id"].to_numpy(), []
            for part in small_batches(iter([batch])):
                s = _segments(part["text"])
                held.append((s["anchor"], s["segment"], part["doc_id"].to_numpy()[s["row"]]))
            anchor, segment, doc = (np.concatenate(x) for x in zip(*held, strict=True)) if len(ids) else ()
            order = np.lexsort((doc, segment))
            anchor, segment, doc = anchor[order], segment[order], doc[order]
            heads = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])[: len(segment)]
            last = np.r_[heads[1:], len(doc)][: len(heads)] - 1
            yield _batch(anchor=anchor[heads], segment=segment[heads], low=doc[heads], high=doc[last])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b[c].to_numpy() for c in ("anchor", "segment", "low", "high")] for b in batches if b.num_rows]
        if not parts:
            return
        anchor, segment, low, high = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        order = np.lexsort((low, segment, anchor))
        anchor, segment, low, high = anchor[order], segment[order], low[order], high[order]
        heads = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        several = np.minimum.reduceat(low, heads) < np.maximum.reduceat(high, heads)
        keep = np.repeat(several, np.diff(np.r_[heads, len(anchor)]))
        keep &= np.r_[True, (segment[1:] != segment[:-1]) | (anchor[1:] != anchor[:-1])]
        yield _batch(anchor=anchor[keep], segment=segment[keep], doc_id=low[keep])

    parts = docs.mapInArrow(split, "anchor long, segment long, low long, high long").repartition(text_partitions(docs), "anchor")
    return parts.mapInArrow(search, "anchor long, segment long, doc_id long")


def _searched(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Per shared segment its first document and the windows that an even earlier one has."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            s = _segments(batch["text"])
            wanted = batch["segments"]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
            keys = mixed(wanted.flatten().to_numpy().view(np.uint64) + rows.astype(np.uint64))
            own = mixed(s["segment"].view(np.uint64) + s["row"].astype(np.uint64))
            _, first = np.unique(own, return_index=True)
            pick = first[np.isin(own[first], keys)]
            words = s["words"].astype(np.uint32)
            text = [words[a : a + n + WINDOW - 1].tobytes() for a, n in zip(s["at"][pick], s["windows"][pick], strict=True)]
            ids = batch["doc_id"].to_numpy()[s["row"][pick]]
            yield _batch(anchor=s["anchor"][pick], segment=s["segment"][pick], doc_id=ids, words=pa.array(text, pa.binary()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        table = table.sort_by("anchor").combine_chunks()
        anchor, segment, doc = (table[c].to_numpy() for c in ("anchor", "segment", "doc_id"))
        text = table["words"].chunk(0)
        sizes = np.diff(np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1]) // 4
        words = np.frombuffer(text.buffers()[2], np.uint32)[-int(sizes.sum()) :] if text.offset else np.frombuffer(text.buffers()[2], np.uint32)[: int(sizes.sum())]
        ends = np.cumsum(sizes)
        heads = np.r_[np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]), len(anchor)]
        a = 0
        while a < len(anchor):
            # Whole anchors only: equal windows must stand in one index.
            before = ends[a] - sizes[a]
            full = heads[heads > a]
            b = int(full[min(np.searchsorted(ends[full - 1], before + INDEX_WORDS), len(full) - 1)])
            index = FMIndex(words[before : ends[b - 1]], sizes[a:b], doc[a:b], WINDOW)
            least, counts = index.least_owners(), sizes[a:b] - WINDOW + 1
            early = least < np.repeat(doc[a:b], counts)
            which = np.repeat(np.arange(b - a), counts)[early]
            offset = (np.arange(len(least)) - np.repeat(np.cumsum(counts) - counts, counts))[early].astype(np.int32)
            offsets = np.r_[0, np.cumsum(np.bincount(which, minlength=b - a))].astype(np.int32)
            yield _batch(segment=segment[a:b], first=doc[a:b], early=pa.ListArray.from_arrays(pa.array(offsets), pa.array(offset)))
            a = b

    by_doc = shared.groupBy("doc_id").agg(F.collect_list("segment").alias("segments"))
    texts = docs.join(by_doc, "doc_id").select("doc_id", "text", "segments").mapInArrow(fetch, "anchor long, segment long, doc_id long, words binary")
    return texts.repartition(text_partitions(docs), "anchor").mapInArrow(search, "segment long, first long, early array<int>")


def repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, ranges): the word ranges, as start and end one after the other, that repeat earlier documents."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = stored(_searched(docs, stored(_shared_segments(docs), "shared-segments")), "earliest-windows")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            s = _segments(batch["text"])
            yield _batch(segment=s["segment"], doc_id=batch["doc_id"].to_numpy()[s["row"]], start=s["start"].astype(np.int32), windows=s["windows"].astype(np.int32))

    placed = docs.mapInArrow(place, "segment long, doc_id long, start int, windows int").join(found, "segment")
    whole = placed.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + WINDOW).alias("end"))
    part = placed.where("doc_id = first AND size(early) > 0").select("doc_id", "start", F.explode("early").alias("early"))
    ranges = whole.unionByName(part.select("doc_id", (F.col("start") + F.col("early")).alias("start"), (F.col("start") + F.col("early") + WINDOW).alias("end")))
    return ranges.groupBy("doc_id").agg(F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias("ranges"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_removed, and a digest of the kept words joined by single spaces."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist(), strict=True):
                words = (text or "").encode().split()
                kept, at = [], 0
                for a, b in zip((ranges or [])[::2], (ranges or [])[1::2], strict=True):
                    kept += words[at:a]
                    at = max(at, b)
                kept += words[at:]
                rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            n, removed, kept_hash = zip(*rows, strict=True)
            yield _batch(doc_id=batch["doc_id"], n_words=pa.array(n), n_removed=pa.array(removed), kept_sha256=pa.array(kept_hash))

    joined = docs.select("doc_id", "text").join(repeated_words(docs), "doc_id", "left")
    return joined.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
