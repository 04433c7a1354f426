"""Intraday bars as a stream: newest landing wins, touched series are recomputed.

Each micro-batch of landed rows is first stored by series, (ticker, interval),
and batch id (replaced on replay). The series it touches are then cleaned from
all their landed rows and their features recomputed in full, because a
corrected bar changes every later exponential mean; other series are neither
read nor rewritten. Every touched series also gets one row without a date, so
its partition is replaced even when a correction leaves it too short for any
feature row; the view leaves these rows out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.parsing import intraday_interval, intraday_ticker
from marketweave.operators.clean import clean_intraday_bars
from marketweave.operators.indicators import intraday_features
from marketweave.streaming.arrivals import file_stream

LANDED_INTRADAY_SCHEMA = (
    "source_file string, load_id bigint, landed_at timestamp, bar_time string, "
    "open string, high string, low string, close string, volume string"
)
FEATURE_SCHEMA = (
    "date timestamp_ntz, open double, high double, low double, close double, volume double, "
    "return double, sma_5 double, sma_20 double, rsi_14 double, volatility double, ticker string, interval string"
)


def _refresh(spark: SparkSession, out_dir: str):
    raw_path = os.path.join(out_dir, "raw")
    feat_path = os.path.join(out_dir, "features")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns(
            {
                "ticker": intraday_ticker(F.col("source_file")),
                "interval": intraday_interval(F.col("source_file")),
                "batch_id": F.lit(batch_id).cast("long"),
            }
        )
        (
            # One file per series and batch, however many arriving files the series is spread over.
            keyed.repartition("ticker", "interval")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ticker", "interval", "batch_id")
            .parquet(raw_path)
        )
        landed = spark.read.schema(LANDED_INTRADAY_SCHEMA + ", ticker string, interval string, batch_id bigint").parquet(raw_path)
        # The filter on batch_id lets the join prune the partitions of all other series.
        touched = landed.where(F.col("batch_id") == batch_id).select("ticker", "interval").distinct()
        series = landed.join(touched, ["ticker", "interval"], "left_semi").drop("ticker", "interval", "batch_id")
        feats = intraday_features(clean_intraday_bars(series))
        (
            feats.unionByName(touched, allowMissingColumns=True)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ticker", "interval")
            .parquet(feat_path)
        )

    return handle


def start_intraday_merge(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = 1):
    """Start the stream over landed intraday files; processes the available input, then stops."""
    landed = file_stream(spark, source_path, LANDED_INTRADAY_SCHEMA, max_files_per_trigger)
    return (
        landed.writeStream.foreachBatch(_refresh(spark, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def intraday_feature_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).parquet(os.path.join(out_dir, "features")).where(F.col("date").isNotNull())


def run_intraday_merge(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    q = start_intraday_merge(spark, source_path, out_dir, max_files_per_trigger)
    q.awaitTermination()
    return intraday_feature_view(spark, out_dir)
