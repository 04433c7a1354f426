"""Filters, sorts, top-k and views over the feature and serving tables.

These answer the questions a model or a dashboard asks of the feature table:
training windows, one ticker's series, the newest rows, the best performers.
Filters are plain predicates so Catalyst pushes them to the scan or below the
indicator windows; top-k uses per-key row_number (planned as a group limit)
or orderBy + limit (planned as TakeOrderedAndProject), never a global sort of
everything followed by a driver-side slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def training_data(features: DataFrame, start: date | str, end: date | str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Feature rows with start <= date <= end, optionally for a ticker list (exact text)."""
    out = features.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    return out


def trailing_training_data(features: DataFrame, ticker: str, as_of: date | str, days: int = 90) -> DataFrame:
    """One ticker's rows with date >= as_of - days (calendar days), ascending."""
    lo = F.date_sub(F.lit(as_of).cast("date"), days)
    return features.where((F.col("ticker") == ticker) & (F.col("date") >= lo)).orderBy("date")


def ticker_series(features: DataFrame, ticker: str, start: date | str | None = None, limit: int | None = None) -> DataFrame:
    """One ticker ascending from an optional start; a positive limit keeps the oldest rows."""
    out = features.where(F.col("ticker") == ticker)
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    out = out.orderBy("date")
    if limit:
        out = out.limit(limit)
    return out


def ticker_range(serving: DataFrame, ticker: str, start: date | str, end: date | str) -> DataFrame:
    """Twelve serving columns of one ticker between two dates, newest first."""
    cols = ["ticker", "date", "open", "high", "low", "close", "volume", "daily_return", "sma_20", "sma_50", "rsi_14", "macd"]
    return (
        serving.where((F.col("ticker") == ticker) & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select(*cols)
        .orderBy(F.col("date").desc())
    )


def changed_since(serving: DataFrame, since: datetime) -> DataFrame:
    """Serving rows with updated_at strictly after `since`; NULL updated_at is excluded."""
    return serving.where(F.col("updated_at") > F.lit(since))


def latest_rows(features: DataFrame) -> DataFrame:
    """Each ticker's row with the greatest date, all columns."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return features.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_ticker(features: DataFrame) -> DataFrame:
    """Newest row of each ticker: ticker, date, close, daily_return, rsi_14, volume, by ticker."""
    return latest_rows(features).select("ticker", "date", "close", "daily_return", "rsi_14", "volume").orderBy("ticker")


def recent_bars(features: DataFrame, ticker: str, n: int = 30) -> DataFrame:
    """A ticker's last n rows, returned oldest first."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return (
        features.where(F.col("ticker") == ticker)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("date", "open", "high", "low", "close", "volume", "rsi_14", "daily_return")
        .orderBy("date")
    )


def top_performers(features: DataFrame, on: date | str | None = None, n: int = 10) -> DataFrame:
    """Top n by daily_return on one date (default: the table's greatest date), ties by ticker."""
    rows = features if on is None else features.where(F.col("date") == F.lit(on).cast("date"))
    # The greatest date's rows come first, so one pass finds them and that date.
    best = rows.orderBy(F.col("date").desc(), F.col("daily_return").desc_nulls_last(), F.col("ticker").asc()).limit(n)
    w = Window.orderBy(F.col("date").desc(), F.col("daily_return").desc_nulls_last(), F.col("ticker").asc())
    # The window runs over at most n rows after the limit.
    ranked = best.select(
        F.row_number().over(w).cast("int").alias("rank"), "ticker", "date", "close", "daily_return", "rsi_14", F.first("date").over(w).alias("_day")
    )
    return ranked.where((F.col("date") == F.col("_day")) & F.col("daily_return").isNotNull()).drop("_day").orderBy("rank")


def rsi_search(features: DataFrame, min_rsi: float = 0.0, max_rsi: float = 100.0, on: date | str | None = None) -> DataFrame:
    """Rows with min_rsi <= rsi_14 <= max_rsi (and on one date if given), by rsi, ticker, date."""
    out = features.where(F.col("rsi_14").between(F.lit(min_rsi), F.lit(max_rsi)))
    if on is not None:
        out = out.where(F.col("date") == F.lit(on).cast("date"))
    return out.select("ticker", "date", "close", "rsi_14").orderBy("rsi_14", "ticker", "date")


def paginate(features: DataFrame, page: int = 0, page_size: int = 100, order_by: str = "date") -> DataFrame:
    """Zero-based page: sort descending by a column (NULLs last), ties by ticker then date."""
    ordered = features.orderBy(F.col(order_by).desc_nulls_last(), F.col("ticker").asc(), F.col("date").asc())
    return ordered.offset(page * page_size).limit(page_size)


def signal_labels(features: DataFrame) -> DataFrame:
    """RSI oversold (0..30), overbought (70..100) or neutral; return up (> 0) or down."""
    rsi = F.col("rsi_14")
    sig = (
        F.when(rsi.isNull(), F.lit(None).cast("string"))
        .when(rsi.between(0, 30), F.lit("oversold"))
        .when(rsi.between(70, 100), F.lit("overbought"))
        .otherwise(F.lit("neutral"))
    )
    ret = F.col("daily_return")
    direction = F.when(ret.isNull(), F.lit(None).cast("string")).when(ret > 0, F.lit("up")).otherwise(F.lit("down"))
    return features.select("ticker", "date", "rsi_14", "daily_return", sig.alias("rsi_signal"), direction.alias("direction"))


def ml_feature_view(
    features: DataFrame,
    tickers: Sequence[str] | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Model-facing names over features computed on the full history, then filtered."""
    out = features
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end).cast("date"))
    return out.select(
        F.col("ticker").alias("Ticker"),
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("daily_return").alias("Return"),
        F.col("sma_20").alias("SMA_20"),
        F.col("sma_50").alias("SMA_50"),
        F.col("rsi_14").alias("RSI_14"),
        F.col("macd").alias("MACD"),
        F.col("volatility").alias("Volatility"),
    )


def lookback_window(features: DataFrame, days: int = 60) -> DataFrame:
    """Rows with date >= M - days, where M is the greatest date over all tickers."""
    top = features.agg(F.max("date").alias("_max_date"))
    return (
        features.join(F.broadcast(top), F.col("date") >= F.date_sub(F.col("_max_date"), days))
        .drop("_max_date")
    )
