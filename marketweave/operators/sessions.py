"""Intraday bars rolled up to exchange sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.functions.parsing import RUPEE_SUFFIXES


def _suffix(ticker: Column) -> Column:
    """The listing suffix that names a ticker's exchange; empty text for all others."""
    return F.coalesce(*[F.when(ticker.endswith(s), F.lit(s)) for s in RUPEE_SUFFIXES], F.lit(""))


def _clock_seconds(clock: Column) -> Column:
    """Seconds since midnight of an `HH:mm` text."""
    parts = F.split(clock, ":")
    return parts[0].cast("int") * 3600 + parts[1].cast("int") * 60


def session_bars(bars: DataFrame, sessions: DataFrame) -> DataFrame:
    """One bar per (ticker, interval, session), with how many bars the session should have and lacks.

    Every session between a series' first and last bar has a row, also without bars. Bars before
    the opening or from the close on only count as outside_bars.
    """
    hours = sessions.select(
        "suffix", "session_date", _clock_seconds(F.col("open_time")).alias("opens"), _clock_seconds(F.col("close_time")).alias("closes")
    )
    step = F.regexp_extract("interval", "^([0-9]+)m$", 1).try_cast("int") * 60
    dated = bars.withColumns({"suffix": _suffix(F.col("ticker")), "session_date": F.col("date").cast("date")})

    days = dated.groupBy("ticker", "interval", "suffix").agg(F.min("session_date").alias("first"), F.max("session_date").alias("last"))
    expected = days.select("ticker", "interval", "suffix", F.explode(F.sequence("first", "last")).alias("session_date")).join(
        hours, ["suffix", "session_date"]
    )

    second = F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date")
    inside = (second >= F.col("opens")) & (second < F.col("closes"))
    held = (
        dated.join(hours, ["suffix", "session_date"])
        .withColumns({"inside": inside, "on_time": inside & ((second - F.col("opens")) % step == 0)})
        .groupBy("ticker", "interval", "session_date")
        .agg(
            F.min_by("open", F.when(F.col("inside"), F.col("date"))).alias("open"),
            F.max(F.when(F.col("inside"), F.col("high"))).alias("high"),
            F.min(F.when(F.col("inside"), F.col("low"))).alias("low"),
            F.max_by("close", F.when(F.col("inside"), F.col("date"))).alias("close"),
            F.sum(F.when(F.col("inside"), F.col("volume"))).alias("volume"),
            F.count_if("inside").alias("bars"),
            F.count_if("on_time").alias("on_time"),
            F.count_if(~F.col("inside")).alias("outside_bars"),
        )
    )
    starts = F.greatest(F.ceil((F.col("closes") - F.col("opens")) / step), F.lit(0)).cast("long")
    return expected.join(held, ["ticker", "interval", "session_date"], "left").select(
        "ticker",
        "interval",
        "session_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        starts.alias("expected_bars"),
        (starts - F.coalesce("on_time", F.lit(0))).cast("long").alias("missing_bars"),
        F.coalesce("outside_bars", F.lit(0)).cast("long").alias("outside_bars"),
    )
