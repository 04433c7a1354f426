"""Writers for feature, serving and log tables.

Writes are idempotent: a table is replaced as a whole or by partition, and
log appends skip keys already stored, so a retried task or a replayed batch
leaves the same table behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketweave.sources.tables import shared_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def replace_table(df: DataFrame, path: str, sort_cols: Sequence[str] = (), partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write df as Parquet at path, replacing what was there, and return the read-back table.

    Rows are sorted within each task by `sort_cols` so row-group statistics let
    later scans skip data by key.
    """
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    writer = out.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_keys(existing_path: str, rows: DataFrame, key_cols: Sequence[str]) -> int:
    """Append rows whose key is not yet stored at existing_path; returns how many were appended."""
    spark = rows.sparkSession
    fresh = rows.dropDuplicates(list(key_cols))
    if path_exists(spark, existing_path):
        stored = spark.read.parquet(existing_path).select(*key_cols)
        fresh = fresh.join(stored, list(key_cols), "left_anti")
    # Cut lineage before writing into the folder the anti join read from.
    shared_dir(spark)
    staged = fresh.checkpoint(eager=True)
    n = staged.count()
    if n:
        staged.write.mode("append").parquet(existing_path)
    return n
