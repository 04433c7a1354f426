"""Benchmark decontamination: find documents that contain test passages.

Both sides are normalised to lower-case words. A test window is 13 consecutive
words of an item (a shorter item is one window). Any occurrence of a window in a
document covers a run of word positions, so it must contain one short n-gram
that starts at a multiple of a fixed stride. Only those n-grams are looked up in
the broadcast hash set of test n-grams; documents with a hit are then compared
window by window, as text, so no hash decides a result.

Test sets are small, and the size of the n-gram set is counted before it is
broadcast; a larger one is joined by shuffle instead.

Defined results: null or empty texts have no words and are never hit; an empty
benchmark hits nothing; rows that share a doc_id share one verdict; a null doc_id
is never hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import stored

WINDOW = 13
GRAM = 5
BROADCAST_ROWS = 2_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    """Words with only A-Z lower-cased; how other letters change may depend on what follows the word."""
    return F.array_remove(F.split(F.coalesce(F.translate(text, _UPPER, _UPPER.lower()), F.lit("")), _SEPARATORS), "")


def _starts(words: str, length: int, step: int = 1) -> Column:
    """0, step, 2 * step, ... as long as `length` words follow; empty for shorter texts."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))


def _gram(words: str, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(F.col(words), start + k) for k in range(length)])


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: n_words, n_hit (words inside test windows), item_ids and the verdict.

    A document is contaminated if at least a twentieth of its words are hit.
    """
    items = stored(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words")).where(F.size("words") > 0),
        "benchmark-items",
    )
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    shortest = min(lengths, default=window)
    gram = min(GRAM, shortest)
    stride = shortest - gram + 1

    grams = stored(
        items.select(F.explode(F.transform(_starts("words", gram), lambda i: _gram("words", i, gram))).alias("gram")).distinct(), "benchmark-grams"
    )

    probes = stored(
        docs.select("doc_id", _words(F.col("text")).alias("words")).select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.transform(_starts("words", gram, stride), lambda i: _gram("words", i, gram)).alias("grams"),
        ),
        "document-grams",
    )
    candidates = stored(
        probes.select("doc_id", F.explode("grams").alias("gram")).join(_small(grams), "gram", "left_semi").select("doc_id").distinct(),
        "contamination-candidates",
    )
    texts = docs.select("doc_id", "text").join(candidates, "doc_id").select("doc_id", _words(F.col("text")).alias("words"))

    def windows(df: DataFrame, key: str, length: int) -> DataFrame:
        return df.select(key, "words", F.explode(_starts("words", length)).alias("start")).select(
            key, "start", F.lit(length).alias("length"), F.array_join(F.slice("words", F.col("start") + 1, F.lit(length)), " ").alias("passage")
        )

    found = None
    for length in sorted(lengths) or [window]:
        own = items.where((F.size("words") == length) | ((F.size("words") > window) & (F.lit(length) == window)))
        tests = windows(own, "item_id", length).select("item_id", "passage").distinct()
        hits = windows(texts, "doc_id", length).join(_small(tests), "passage").select("doc_id", "item_id", "start", "length")
        found = hits if found is None else found.unionByName(hits)
    found = stored(found, "contamination-hits")

    covered = (
        found.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)).alias("word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_hit"))
    )
    matched = found.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return (
        probes.select("doc_id", "n_words")
        .join(covered, "doc_id", "left")
        .join(matched, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the documents that the benchmark contaminates."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(stored(bad, "contaminated"), "doc_id", "left_anti").select(*docs.columns)
