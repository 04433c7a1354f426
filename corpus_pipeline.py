"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), with docs the rows that the stage before
kept and root the folder of tables. All stages but the last return the columns of
the documents table; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketweave.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from marketweave.sources.tables import new_run_dir, read_table


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the current quality policy."""
    return quality_rules.apply_policy(docs)


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier document or line already has, up to one edit."""
    return line_dedup.remove_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return jaccard_join.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and cut it into sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, root)
        path = new_run_dir(spark, "corpus")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
