"""Landed CSV files -> the landed-bars table; layered CSV writes; baseline loading.

Each ticker lands as its own CSV file, `{ticker}_raw.csv`, whose first column is
the bar time whatever its header says, with Open/High/Low/Close/Volume and
sometimes Adj Close in any order and case. Spark's CSV reader binds the columns
of every file by the first file's header position, which would mix layouts, so
files are read as text: each file's header line is found and joined to that
file's lines by the file path, and the values are picked by name. Quoted fields
may hold commas and doubled quotes, but no line breaks. Everything stays distributed; no header or file
list is gathered on the driver.

Repeated header lines, a second header level and blank lines are kept as rows
whose time does not parse; the cleaning step drops them like any bad date.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators.drift import MONITORED_FEATURES
from marketweave.sources.sinks import path_exists

VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
# A file that grows with every landing says of each line which landing brought it.
LANDING_COLUMNS = ("load_id", "landed_at")


def normalize_name(name: Column) -> Column:
    """Lower-case a header, name `adj close` as `adj_close` and `ma_N` as `sma_N`."""
    low = F.lower(F.trim(name))
    low = F.regexp_replace(low, r"^adj close$", "adj_close")
    return F.regexp_replace(low, r"^ma_([0-9]+)$", "sma_$1")


def _unescape(name: Column) -> Column:
    """Special characters are escaped as %XX; a literal '+' must survive the decoding."""
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B"))


def _file_name(path: Column) -> Column:
    """File name of a landed file; a `source_file=NAME` folder (Hive-style layout) names it too."""
    folder = F.regexp_extract(path, r"/source_file=([^/]+)/", 1)
    # The folder's name is escaped itself, and then once more as part of the path.
    return F.when(folder != "", _unescape(_unescape(folder))).otherwise(_unescape(F.regexp_extract(path, r"([^/]+)$", 1)))


def _fields(line: Column) -> Column:
    """The fields of a CSV line; a comma with an odd number of quotes after it is text."""
    parts = F.when(line.contains('"'), F.split(line, r',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)).otherwise(F.split(line, ",", -1))
    return F.transform(parts, lambda x: F.when(x.rlike('^".*"$'), F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def scan_landed_csv(
    spark: SparkSession,
    path: str,
    load_id: Callable[[Column], Column] | None = None,
    landed_at: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read landed CSV files (a folder or glob) into the landed-bars layout, all values as text.

    load_id and landed_at are given by functions of the file path; by default
    they are the line's values in columns of those names (landed_at with its offset
    from UTC). Where these are absent, landed_at is the file's modification time and load_id that time in
    microseconds, so later landings sort later. A file without an Adj Close column gives NULL
    adj_close.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("value").alias("_line"),
    )
    lines = lines.withColumn("_fields", _fields(F.col("_line")))
    names = F.transform(F.col("_fields"), normalize_name)
    # A header line names a close column; the first column is the time whatever its name.
    # A repeated header that landed as a line names fewer columns than the file's own.
    known = F.size(F.array_intersect(names, F.array(*[F.lit(c) for c in LANDING_COLUMNS])))
    headers = lines.where(F.array_contains(names, "close")).groupBy("_path").agg(F.min(F.struct(-known, names.alias("names")))["names"].alias("_names"))
    joined = lines.join(headers, "_path", "left").select(
        "_path", "_modified", "_fields", *[F.array_position("_names", c).alias(f"_p_{c}") for c in (*VALUE_COLUMNS, *LANDING_COLUMNS)]
    )

    def pick(c: str) -> Column:
        p = F.col(f"_p_{c}")
        return F.when(p > 0, F.element_at(F.col("_fields"), p.cast("int")))

    landed = F.coalesce(pick("landed_at").try_cast("timestamp"), F.col("_modified")) if landed_at is None else landed_at(F.col("_path"))
    joined = joined.withColumn("landed_at", landed)
    load = F.coalesce(pick("load_id").try_cast("bigint"), F.unix_micros("landed_at")) if load_id is None else load_id(F.col("_path"))
    out = joined.select(
        _file_name(F.col("_path")).alias("source_file"),
        load.cast("bigint").alias("load_id"),
        "landed_at",
        F.element_at("_fields", 1).alias("bar_time"),
        *[pick(c).alias(c) for c in ("open", "high", "low", "close", "adj_close", "volume")],
    )
    return out.where(F.col("bar_time").isNotNull() & (F.trim(F.col("bar_time")) != ""))


def coalesce_duplicate_columns(df: DataFrame) -> DataFrame:
    """Fold `x`, `x.1`, `x.2`, ... into `x`, taking the first non-null value from the left."""
    groups: dict[str, list[str]] = {}
    for c in df.columns:
        groups.setdefault(c.split(".")[0], []).append(c)
    cols = []
    for base, members in groups.items():
        if len(members) == 1:
            cols.append(F.col(f"`{members[0]}`").alias(base))
        else:
            cols.append(F.coalesce(*[F.col(f"`{m}`") for m in members]).alias(base))
    return df.select(*cols)


def write_layer(df: DataFrame, path: str, layer_format: str = "csv") -> None:
    """Write one layer (raw, cleaned or final bars) partitioned by ticker.

    Only the tickers present in df are replaced (dynamic partition overwrite),
    so a rerun for some tickers leaves the others untouched.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ticker")
    if layer_format == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(layer_format).save(path)


def read_layer(spark: SparkSession, path: str, schema: str, layer_format: str = "csv") -> DataFrame:
    """Read a layer written by write_layer with a declared schema (no inference)."""
    reader = spark.read.schema(schema)
    if layer_format == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(layer_format).load(path)


def load_baseline(spark: SparkSession, path: str) -> DataFrame | None:
    """A drift baseline from Parquet or record-shaped JSON, chosen by extension: the same rows from either.

    Any other extension, or a path that does not exist, means there is no
    baseline (the drift run then reports 'baseline_missing').
    """
    types = {"ticker": "string", "date": "date"} | dict.fromkeys(MONITORED_FEATURES, "double")
    ext = os.path.splitext(path.rstrip("/"))[1].lower()
    if ext in (".parquet", ".json") and path_exists(spark, path):
        if ext == ".json":
            # Declared types: dates are text in JSON, and a feature that is always null isn't written at all.
            return spark.read.schema(", ".join(f"{c} {t}" for c, t in types.items())).option("dateFormat", "yyyy-MM-dd").json(path)
        stored = spark.read.parquet(path)
        return stored.select(*[F.col(c).cast(t).alias(c) for c, t in types.items() if c in stored.columns])
    logging.getLogger(__name__).warning("no drift baseline at %s", path)
    return None
