"""Ready-made text queries over a folder of tables; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.llm import (
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    packing,
    personal_data,
    quality_rules,
    substring_dedup,
    token_alignment,
    url_filter,
    web_archive,
)
from marketweave.llm.common import stored
from marketweave.sources.tables import read_table


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of every document once 50-word passages of earlier documents are cut."""
    return substring_dedup.remove_repeated(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict on every document."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.violates("base").alias("base_failed"),
        (~quality_rules.violates("v1")).alias("kept"),
        "failed_rules",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the domain rule that says so."""
    return url_filter.filter_urls(read_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages packed into web archives and read back record by record."""
    return web_archive.archived(read_table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the strict spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
        personal_data.as_text(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    return packing.pack(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines within one edit of an earlier line, with the place of the earliest."""
    return line_dedup.repeated_lines(read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens of every document cover each other, and how usual their links are."""
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"))
    digest = F.coalesce(F.sha2("groups", 256), F.lit(""))
    return token_alignment.link_support(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned"))
