"""Five-minute price bars from a stream of ticks.

A tick belongs to the bar of its trade time, however late it arrives, so no
watermark could close a bar. Instead of state that never ends, each micro-batch
stores its ticks by trade hour and batch id (replaced on replay) and recomputes
the bars of the hours it touched from all their ticks. Redelivered ticks fall
together there. Other hours are neither read nor rewritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.streaming.arrivals import file_stream
from marketweave.streaming.live_ticks import TICK_SCHEMA

BAR_SECONDS = 300
STORED_SCHEMA = "tick_id bigint, ticker string, ts timestamp, price double, hour bigint, batch_id bigint"
BAR_SCHEMA = "ticker string, bar_start timestamp, open double, high double, low double, close double, ticks bigint, hour bigint"


def tick_bars(ticks: DataFrame) -> DataFrame:
    """Bars of ticks that may repeat; those without a price are left out."""
    seconds = F.unix_seconds("ts")
    bar_start = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(BAR_SECONDS)))
    priced = ticks.where(F.col("price").isNotNull()).select("ticker", bar_start.alias("bar_start"), "ts", "tick_id", "price")
    # Copies of a tick belong to the same bar, so one shuffle by bar serves both steps.
    once = priced.repartition("ticker", "bar_start").dropDuplicates(["ticker", "bar_start", "tick_id"])
    order = F.struct("ts", "tick_id")
    return once.groupBy("ticker", "bar_start").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count("*").alias("ticks"),
    )


def _hour(ts: str):
    return F.floor(F.unix_seconds(ts) / 3600)


def _refresh(spark: SparkSession, out_dir: str):
    ticks_path = os.path.join(out_dir, "ticks")
    bars_path = os.path.join(out_dir, "bars")

    def replace(rows: DataFrame, path: str, *partitions: str) -> None:
        # Few files an hour, and a busy hour still in several tasks.
        spread = rows.hint("rebalance", F.col("hour"))
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        priced = batch.where(F.col("price").isNotNull()).select(
            "tick_id", "ticker", "ts", "price", _hour("ts").alias("hour"), F.lit(batch_id).cast("long").alias("batch_id")
        )
        replace(priced, ticks_path, "hour", "batch_id")
        stored = spark.read.schema(STORED_SCHEMA).parquet(ticks_path)
        # The filter on batch_id lets the join prune the partitions of all other hours.
        touched = stored.where(F.col("batch_id") == batch_id).select("hour").distinct()
        replace(tick_bars(stored.join(touched, "hour", "left_semi")).withColumn("hour", _hour("bar_start")), bars_path, "hour")

    return handle


def start_tick_bars(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = 1):
    """Start the stream over tick files at source_path; runs all available input, then stops."""
    ticks = file_stream(spark, source_path, TICK_SCHEMA, max_files_per_trigger)
    return (
        ticks.writeStream.foreachBatch(_refresh(spark, out_dir))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def run_tick_bars(spark: SparkSession, source_path: str, out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the stream to the end of the available input and return the stored bars."""
    start_tick_bars(spark, source_path, out_dir, max_files_per_trigger).awaitTermination()
    return spark.read.schema(BAR_SCHEMA).parquet(os.path.join(out_dir, "bars")).drop("hour")
