"""Incremental loading: which dates each ticker still needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def incremental_ranges(tickers: DataFrame, stored_bars: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per listed ticker: from the day after its last stored bar (else `start`) up to
    an exclusive `end`; tickers with nothing left to load give no row."""
    last = stored_bars.groupBy("ticker").agg(F.max("date").alias("_last"))
    listed = tickers.select("ticker").distinct()
    out = listed.join(last, "ticker", "left").select(
        "ticker",
        F.coalesce(F.date_add(F.col("_last"), 1), F.lit(start).cast("date")).alias("range_start"),
        F.lit(end).cast("date").alias("range_end"),
    )
    return out.where(F.col("range_start") < F.col("range_end"))
