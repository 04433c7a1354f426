"""Vectorised word and window hashes over Arrow text batches, and shared-key search.

Words are found on the UTF-8 bytes and hashed through prefix sums, so a batch
costs a few passes over its bytes and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Text bytes whose arrays are worked on together, and powers that a worker keeps.
BATCH_BYTES = 1 << 20
_powers: dict[int, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers; a worker keeps those that a usual batch needs, and makes longer rows anew."""
    base = _INVERSE if inverse else _BASE

    def made(size: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    if n > BATCH_BYTES + 1:
        return made(n)
    if base not in _powers:
        _powers[base] = made(BATCH_BYTES + 1)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each values[start:end], equal for equal ranges wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    shifted = (sums[ends] - sums[starts]) * powers(len(values) + 1, inverse=True)[starts]
    return mixed(shifted + (ends - starts).astype(np.uint64))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of limited text, so that arrays over them stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + most_bytes)))
            yield batch.slice(at, stop - at)
            at = stop


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one entry more than texts)."""
    joined = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    edges = offsets - offsets[0]
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    fresh = edges[:-1][edges[:-1] < len(data)]
    opens[fresh] = inside[fresh]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = fresh[fresh > 0] - 1
    closes[last] = inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    values = (_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    return range_hashes(values, starts, ends), np.searchsorted(starts, edges)


def shared_keys(pairs: DataFrame, partitions: int) -> DataFrame:
    """Of the (key, value) rows, those whose key has two or more different values, once each.

    Keys are dealt out by hash and sorted inside each task as plain arrays.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy(), b["value"].to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        keys, values = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])
        keys, values = keys[fresh], values[fresh]
        same = keys[1:] == keys[:-1]
        shared = np.zeros(len(keys), bool)
        shared[1:] |= same
        shared[:-1] |= same
        yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(values[shared])], names=["key", "value"])

    return pairs.repartition(partitions, "key").mapInArrow(search, "key long, value long")


def text_partitions(docs: DataFrame, bytes_per_partition: int = 16 << 20) -> int:
    """Partitions for one row of 16 bytes per few words of docs, from the size of its input.

    Input that isn't read from files has no known size; it gets the session's number.
    """
    spark = docs.sparkSession
    size = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    known = size // bytes_per_partition if size < 1 << 53 else 0
    return max(known, int(spark.conf.get("spark.sql.shuffle.partitions")))
