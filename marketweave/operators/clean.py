"""Landed text -> typed bars.

Raw files land as text, re-landed and repeated. Each bar key keeps only the
row of its newest landing (greatest load_id, then latest landed_at), and only
then are values parsed: a newer landing with a broken value wins over an older
good one and the bar is dropped, because the newest batch is the truth.

The de-duplication is an aggregation keyed by the full bar key, so it runs as
a partial (map-side) max followed by one shuffle on (ticker, date); it never
gathers a ticker's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.parsing import (
    bar_date,
    bar_local_time,
    daily_ticker,
    intraday_interval,
    intraday_ticker,
    is_number_text,
    parse_number,
)

PRICE_COLS = ("open", "high", "low", "close")
BAR_VALUE_COLS = ("open", "high", "low", "close", "volume")
LANDED_DAILY_COLS = ("source_file", "load_id", "landed_at", "bar_time", "open", "high", "low", "close", "adj_close", "volume")
LANDED_INTRADAY_COLS = ("source_file", "load_id", "landed_at", "bar_time", "open", "high", "low", "close", "volume")


def _newest_per_key(df: DataFrame, key_cols: list[str], payload_cols: list[str]) -> DataFrame:
    """One row per key: the greatest (load_id, landed_at); remaining fields break ties
    deterministically, so exact repeats collapse and reruns agree."""
    order_fields = ["load_id", "landed_at"] + [c for c in payload_cols if c not in ("load_id", "landed_at")]
    newest = F.max(F.struct(*[F.col(c) for c in order_fields])).alias("_newest")
    out = df.groupBy(*key_cols).agg(newest)
    return out.select(*key_cols, *[F.col(f"_newest.{c}").alias(c) for c in order_fields])


def merge_keep_last(landed_bars: DataFrame) -> DataFrame:
    """Collapse re-landed raw daily rows: per (ticker, trimmed bar_time) keep the newest landing.

    Values stay as text. The result is the same for any input order and for input given twice.
    """
    keyed = landed_bars.select(
        daily_ticker(F.col("source_file")).alias("ticker"),
        F.trim(F.col("bar_time")).alias("_bar_key"),
        *LANDED_DAILY_COLS,
    )
    payload = list(LANDED_DAILY_COLS)
    out = _newest_per_key(keyed, ["ticker", "_bar_key"], payload)
    return out.select("ticker", *LANDED_DAILY_COLS)


def _typed_daily(df: DataFrame) -> DataFrame:
    """Parse the value text of newest daily rows and keep only complete bars."""
    parsed = df.select(
        "ticker",
        "date",
        *[parse_number(F.col(c)).alias(c) for c in PRICE_COLS],
        parse_number(F.col("adj_close")).alias("adj_close"),
        parse_number(F.col("volume")).alias("volume"),
        F.col("adj_close").isNull().alias("_adj_absent"),
        is_number_text(F.col("adj_close")).alias("_adj_ok"),
    )
    complete = F.lit(True)
    for c in BAR_VALUE_COLS:
        complete = complete & F.col(c).isNotNull()
    complete = complete & (F.col("_adj_absent") | F.col("_adj_ok"))
    return parsed.where(complete).select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", "volume"
    )


def clean_daily_bars(landed_bars: DataFrame) -> DataFrame:
    """Typed daily bars, one per (ticker, date), newest landing winning.

    Rows whose date does not parse (header lines, 'NaT', markup) are dropped
    first; a bar is dropped when any of open, high, low, close, volume is missing
    or adj_close text is present but not numeric. No price checks.
    """
    keyed = landed_bars.select(
        daily_ticker(F.col("source_file")).alias("ticker"),
        bar_date(F.col("bar_time")).alias("date"),
        *LANDED_DAILY_COLS,
    ).where(F.col("date").isNotNull())
    newest = _newest_per_key(keyed, ["ticker", "date"], list(LANDED_DAILY_COLS))
    return _typed_daily(newest)


def landing_rejects(landed_bars: DataFrame) -> DataFrame:
    """Every landed daily row the cleaning drops, with the first reason that applies:
    'bad_date', 'superseded' (a newer landing of the same bar wins, or an exact
    repeat of the kept row) or 'bad_value'.

    Undated rows need no rank and stay out of the ranking's shuffle, however many
    junk lines a ticker has."""
    keyed = landed_bars.select(
        daily_ticker(F.col("source_file")).alias("ticker"),
        bar_date(F.col("bar_time")).alias("date"),
        *LANDED_DAILY_COLS,
    )
    order = [F.col("load_id").desc(), F.col("landed_at").desc()] + [
        F.col(c).desc() for c in LANDED_DAILY_COLS if c not in ("load_id", "landed_at")
    ]
    w = Window.partitionBy("ticker", "date").orderBy(*order)
    ranked = keyed.where(F.col("date").isNotNull()).withColumn("_rank", F.row_number().over(w))
    good = F.lit(True)
    for c in BAR_VALUE_COLS:
        good = good & parse_number(F.col(c)).isNotNull()
    good = good & (F.col("adj_close").isNull() | is_number_text(F.col("adj_close")))
    reason = F.when(F.col("_rank") > 1, F.lit("superseded")).when(~good, F.lit("bad_value"))
    columns = ("source_file", "load_id", "bar_time", "reason")
    undated = keyed.where(F.col("date").isNull()).withColumn("reason", F.lit("bad_date"))
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns).unionByName(undated.select(*columns))


def clean_intraday_bars(landed_intraday: DataFrame) -> DataFrame:
    """Typed intraday bars keyed by (ticker, interval, local bar time), newest landing winning.

    Same numeric rules as the daily bars; no OHLC checks and no currency conversion.
    """
    keyed = landed_intraday.select(
        intraday_ticker(F.col("source_file")).alias("ticker"),
        intraday_interval(F.col("source_file")).alias("interval"),
        bar_local_time(F.col("bar_time")).alias("date"),
        *LANDED_INTRADAY_COLS,
    ).where(F.col("date").isNotNull())
    newest = _newest_per_key(keyed, ["ticker", "interval", "date"], list(LANDED_INTRADAY_COLS))
    parsed = newest.select(
        "ticker", "interval", "date", *[parse_number(F.col(c)).alias(c) for c in BAR_VALUE_COLS]
    )
    complete = F.lit(True)
    for c in BAR_VALUE_COLS:
        complete = complete & F.col(c).isNotNull()
    return parsed.where(complete)


def consolidate(bar_sets: list[DataFrame]) -> DataFrame:
    """Union bar sets of differing layouts by column name; absent columns become NULL.

    One union per layout, not per ticker; rows are never de-duplicated.
    """
    if not bar_sets:
        raise ValueError("nothing to consolidate")
    out = bar_sets[0]
    for other in bar_sets[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def split_by_layout(landed_bars: DataFrame) -> list[DataFrame]:
    """Cleaned bars in their two landed layouts: with an adj_close column and without one."""
    keyed = landed_bars.select(
        daily_ticker(F.col("source_file")).alias("ticker"),
        bar_date(F.col("bar_time")).alias("date"),
        *LANDED_DAILY_COLS,
    ).where(F.col("date").isNotNull())
    newest = _newest_per_key(keyed, ["ticker", "date"], list(LANDED_DAILY_COLS))
    typed = _typed_daily(newest)
    with_adj = typed.where(F.col("adj_close").isNotNull())
    without_adj = typed.where(F.col("adj_close").isNull()).drop("adj_close")
    return [with_adj, without_adj]
