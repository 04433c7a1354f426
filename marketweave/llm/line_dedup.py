"""Line dedup by deletion neighbourhoods: keep the earliest of lines within one edit.

Two lines are within one edit if they are equal, or if deleting one character
from one or both, at the same place, makes them equal. So each line emits its
one-character deletions as hashed keys; lines meet in equal keys, the deleted
place verifies that one edit is enough, and every key only keeps its earliest
line. No pairs are built, however often a line repeats.

A line of 350 characters has 350 deletions, so only lines that can have a partner
emit them. An edit lies in one quarter of a line; the other three quarters are
then equal. Hashes of the line without each quarter find these lines first.

Order is by doc_id, then line number. A line counts as repeated if any earlier
line is within one edit, whether or not that line itself stays.

Defined results: null and empty texts have no lines to drop; lines without a
letter or digit, blank ones included, only lay out the text and stay, unless they
have `layout_chars` characters or more; rows with a null doc_id stay whole; rows
that share a doc_id are compared like one text and lose the same line numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import let, stored, stored_alone
from marketweave.llm.hashing import mixed, powers, shared_keys, small_batches, text_partitions

LAYOUT_CHARS = 30
QUARTERS = 4
_WORD = re.compile(r"[^\W_]")


def _takes_part(line: str, layout_chars: int) -> bool:
    return len(line) >= layout_chars or _WORD.search(line) is not None


def _line_hash(line: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(line.encode()) >> 1


def _quarter_keys(line: str) -> list[int]:
    """Hashes of the line without one quarter, for a partner as long and for one a character shorter."""
    import xxhash

    keys = []
    for size in (len(line), len(line) - 1):
        for q in range(QUARTERS):
            rest = line[: q * size // QUARTERS] + "\n" + line[len(line) - size + (q + 1) * size // QUARTERS :]
            keys.append(xxhash.xxh3_64_intdigest(rest.encode(), seed=size * QUARTERS + q) >> 1)
    return keys


def _deletions(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line without character i, for every i, and of the whole line."""
    chars = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(chars)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(chars * powers(n + 1)[1:], out=sums[1:])
    without = sums[:-1] + (sums[-1] - sums[1:]) * powers(2, inverse=True)[1]
    return mixed(without + np.uint64(n - 1)), mixed(sums[-1:] + np.uint64(n))


def _lines(docs: DataFrame, layout_chars: int) -> DataFrame:
    """(line, doc_id, line_no) for each line that takes part; line is its hash."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = [
                (_line_hash(line), doc_id, i)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for i, line in enumerate(text.split("\n"))
                if _takes_part(line, layout_chars)
            ]
            yield _columns(rows, ("line", "doc_id", "line_no"))

    return docs.mapInArrow(split, "line long, doc_id long, line_no long")


def _columns(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(names))


def _partnered(docs: DataFrame, layout_chars: int) -> DataFrame:
    """Hashes of the lines that equal another one but for one quarter."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            keys, lines = [], []
            for text in batch["text"].to_pylist():
                for line in text.split("\n"):
                    if _takes_part(line, layout_chars) and (own := _line_hash(line)) not in seen:
                        seen.add(own)
                        found = _quarter_keys(line)
                        keys += found
                        lines += [own] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lines, pa.int64())], names=["key", "value"])

    keys = docs.select("text").mapInArrow(emit, "key long, value long")
    return shared_keys(keys, text_partitions(docs)).select(F.col("value").alias("line")).distinct()


def repeated_lines(docs: DataFrame, layout_chars: int = LAYOUT_CHARS) -> DataFrame:
    """Every line with an earlier line within one edit: its place and the earliest such line's."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    lines = stored(_lines(docs, layout_chars), "lines")
    firsts = stored(lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first")), "first-lines")
    partnered = firsts.join(stored(_partnered(docs, layout_chars), "partnered-lines"), "line")
    wanted = stored(partnered.select("first.doc_id", "first.line_no", "line").groupBy("doc_id").agg(F.collect_list(F.struct("line_no", "line")).alias("wanted")), "wanted-lines")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=1 << 20):
            out: list[tuple] = []
            for doc_id, text, wanted_lines in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
                found = text.split("\n")
                for want in wanted_lines:
                    # With a repeated doc_id, another row of it may hold the line.
                    if want["line_no"] < len(found) and _line_hash(found[want["line_no"]]) == want["line"]:
                        shorter, whole = _deletions(found[want["line_no"]])
                        placed = mixed(shorter + np.arange(1, len(shorter) + 1, dtype=np.uint64))
                        keys = np.concatenate([whole, shorter, placed]).view(np.int64)
                        role = np.repeat(np.array([0, 1, 2], np.int8), [1, len(shorter), len(shorter)])
                        out.append((keys, role, np.full(len(keys), want["line"]), np.full(len(keys), doc_id), np.full(len(keys), want["line_no"])))
            if out:
                columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "role", "line", "doc_id", "line_no"])

    deletions = docs.join(wanted, "doc_id").mapInArrow(emit, "key long, role byte, line long, doc_id long, line_no long")
    keys = deletions.select("key", "role", "line", F.struct("doc_id", "line_no").alias("own"))
    # Whole lines (0) meet deletions (1) of longer ones, and the reverse; equal places (2) meet each other.
    meets = (
        keys.groupBy("key")
        .agg(*[F.min(F.when(F.col("role") == r, F.col("own"))).alias(f"m{r}") for r in range(3)], F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    other = F.when(F.col("role") == 0, F.col("m1")).when(F.col("role") == 1, F.col("m0")).otherwise(F.col("m2"))
    edited = keys.join(meets, "key").where(other < F.col("own")).groupBy("line").agg(F.min(other).alias("near"))

    earliest = stored(
        firsts.join(edited, "line", "left").select("line", "first", F.least("first", F.coalesce("near", "first")).alias("kept")), "earliest-lines"
    )
    return (
        lines.join(earliest, "line")
        .where(F.struct("doc_id", "line_no") > F.col("kept"))
        .select("doc_id", "line_no", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"))
    )


def remove_repeated_lines(docs: DataFrame, layout_chars: int = LAYOUT_CHARS) -> DataFrame:
    """docs without repeated lines; documents of which nothing but white space is left go."""

    def lines_by_document() -> DataFrame:
        return repeated_lines(docs, layout_chars).groupBy("doc_id").agg(F.collect_set(F.col("line_no").cast("int")).alias("_gone"))

    gone = stored_alone(lines_by_document, "repeated-lines")

    def without_gone(lines):
        # array_except looks numbers up by hash, so a long text costs its lines, not their product with those gone.
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    kept = let(F.split("text", "\n"), without_gone)
    cut = docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    return cut.where(F.col("_gone").isNull() | F.col("text").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
