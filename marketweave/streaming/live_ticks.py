"""Live last price per ticker from a stream of ticks.

Each ticker keeps a bounded state: its newest `buffer_size` distinct ticks by
(ts, tick_id). A redelivered tick is recognised against that buffer; a late
tick takes its place by time. While a ticker has fewer than `buffer_size`
ticks every tick is in the buffer, so de-duplication and the count are exact;
beyond that the count is capped anyway and an old redelivery sorts below the
kept ticks and is dropped again. State never grows past the buffer.

A micro-batch merges its ticks with the stored buffers of all tickers at once.
Ticks are ranked where they are read and only those that can still be among a
ticker's newest are shuffled, so a busy ticker is the work of many tasks.

The buffers are stored in two places that take turns: batch N reads what batch
N - 1 left and replaces what N - 2 left. So a replayed batch finds the state
that it started from, and neither storage nor the current view grows with the
number of past batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.streaming.arrivals import file_stream

TICK_SCHEMA = "tick_id bigint, ticker string, ts timestamp, price double, received_at timestamp"
BUFFER_SCHEMA = "ticker string, ts timestamp, tick_id bigint, price double, batch_id bigint"


def newest_ticks(ticks: DataFrame, buffer_size: int) -> DataFrame:
    """Each ticker's newest `buffer_size` distinct ticks; copies of a tick share a rank."""
    order = Window.partitionBy("ticker").orderBy(F.col("ts").desc(), F.col("tick_id").desc())
    return ticks.withColumn("_rank", F.dense_rank().over(order)).where(F.col("_rank") <= buffer_size).dropDuplicates(["ticker", "_rank"]).drop("_rank")


def _buffers_path(out_dir: str, batch_id: int) -> str:
    return os.path.join(out_dir, "buffers", f"turn={batch_id % 2}")


def start_live_ticks(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    buffer_size: int = 100,
    max_files_per_trigger: int | None = 1,
    buckets: int = 8,
):
    """Start the stream over tick files at source_path; runs all available input, then stops.

    The buffers are stored in `buckets` files, by a hash of the ticker."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        ticks = batch.where(F.col("price").isNotNull()).select("ticker", "ts", "tick_id", "price")
        if batch_id:
            held = spark.read.schema(BUFFER_SCHEMA).parquet(_buffers_path(out_dir, batch_id - 1))
            ticks = ticks.unionByName(held.drop("batch_id"))
        kept = newest_ticks(ticks, buffer_size).withColumn("batch_id", F.lit(batch_id).cast("long"))
        kept.repartition(buckets, "ticker").write.mode("overwrite").parquet(_buffers_path(out_dir, batch_id))

    return (
        file_stream(spark, source_path, TICK_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def live_ticks_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per ticker: last tick, the tick before it, change, change percent and buffer size."""
    stored = spark.read.schema(BUFFER_SCHEMA).parquet(os.path.join(out_dir, "buffers"))
    buffers = stored.join(F.broadcast(stored.agg(F.max("batch_id").alias("batch_id"))), "batch_id")
    # At most buffer_size ticks per ticker.
    newest = F.sort_array(F.collect_list(F.struct("ts", "tick_id", "price")), asc=False)
    tickers = buffers.groupBy("ticker").agg(newest.alias("_ticks"))
    last, prev = F.get("_ticks", F.lit(0)), F.get("_ticks", F.lit(1))
    change = F.col("last_price") - F.col("prev_price")
    return tickers.select(
        "ticker",
        last["ts"].alias("last_ts"),
        last["price"].alias("last_price"),
        prev["price"].alias("prev_price"),
        F.size("_ticks").alias("buffered"),
    ).select(
        "ticker",
        "last_ts",
        "last_price",
        "prev_price",
        change.alias("change"),
        F.when(F.col("prev_price") != 0, change / F.col("prev_price") * F.lit(100.0)).alias("change_pct"),
        "buffered",
    )


def run_live_ticks(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    buffer_size: int = 100,
    max_files_per_trigger: int | None = 1,
    buckets: int = 8,
) -> DataFrame:
    """Run the stream to the end of the available input and return the current view."""
    q = start_live_ticks(spark, source_path, out_dir, buffer_size, max_files_per_trigger, buckets)
    q.awaitTermination()
    return live_ticks_view(spark, out_dir)
