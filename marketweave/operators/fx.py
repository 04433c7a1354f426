"""Currency conversion of dollar-priced bars with an as-of join on the rate date.

The rate table has one row per trading day, so its size is bounded by the
calendar, not by the number of tickers or bars. It is expanded to one row per
calendar day (each rate valid until the next one) and joined to the bars by
equality on the date. The expanded calendar is broadcast only after its row
count has been checked against `broadcast_limit`; beyond it the join falls
back to a shuffle join. No inequality join and no per-ticker loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.parsing import is_rupee_listing

BROADCAST_CALENDAR_LIMIT = 2_000_000


def rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last rate: (rate_on, fx_rate).

    Each day carries the close of the latest rate_date at or before it; rates
    with a NULL close are ignored.
    """
    rates = fx_rates.where(F.col("close").isNotNull()).select("rate_date", "close")
    # The rate table is a bounded daily dimension (one row per trading day);
    # ordering it in one partition is cheap and independent of the bar volume.
    nxt = F.lead("rate_date").over(Window.orderBy("rate_date"))
    spans = rates.withColumn("_until", F.coalesce(F.date_sub(nxt, 1), F.col("rate_date")))
    return spans.select(
        F.explode(F.sequence(F.col("rate_date"), F.col("_until"))).alias("rate_on"),
        F.col("close").alias("fx_rate"),
    )


def fx_convert(bars: DataFrame, fx_rates: DataFrame, broadcast_limit: int = BROADCAST_CALENDAR_LIMIT) -> DataFrame:
    """Convert open/high/low/close of dollar-priced tickers with the last rate at or before each bar.

    `.NS` and `.BO` tickers are left alone (fx_rate NULL, converted false). Bars
    after the last rate use the last rate; bars before the first rate take the
    rate of the ticker's earliest bar that has one. Volume and adj_close never
    change. Adds fx_rate and converted.
    """
    spark = bars.sparkSession
    calendar = rate_calendar(fx_rates)
    bounds = fx_rates.where(F.col("close").isNotNull()).agg(
        F.min("rate_date").alias("first"), F.max("rate_date").alias("last")
    ).first()
    last_rate_day = bounds["last"] if bounds is not None else None
    if last_rate_day is not None:
        first_rate_day = bounds["first"]
        calendar_rows = (last_rate_day - first_rate_day).days + 1
        if calendar_rows <= broadcast_limit:
            calendar = F.broadcast(calendar)
        lookup_day = F.least(F.col("date"), F.lit(last_rate_day))
    else:
        calendar = spark.createDataFrame([], "rate_on date, fx_rate double")
        lookup_day = F.col("date")

    dollar = ~is_rupee_listing(F.col("ticker"))
    keyed = bars.withColumn("_rate_on", F.when(dollar, lookup_day))
    joined = keyed.join(calendar, keyed["_rate_on"] == calendar["rate_on"], "left").drop("rate_on", "_rate_on")
    # Leading bars (before the first rate) take the rate of the ticker's earliest matched bar.
    earliest = F.min_by(F.col("fx_rate"), F.when(F.col("fx_rate").isNotNull(), F.col("date"))).over(
        Window.partitionBy("ticker")
    )
    rate = F.when(dollar, F.coalesce(F.col("fx_rate"), earliest))
    joined = joined.withColumn("fx_rate", rate).withColumn("converted", F.col("fx_rate").isNotNull())
    conv = {c: F.when(F.col("converted"), F.col(c) * F.col("fx_rate")).otherwise(F.col(c)) for c in ("open", "high", "low", "close")}
    return joined.withColumns(conv).select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "fx_rate", "converted"
    )


def fx_rate_gaps(bars: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Trading days without a usable rate, and where the dollar bars of those days got theirs.

    cause is 'null_rate' if the day has a rate row without a value, else 'no_row'.
    Every dollar bar of the day counts once: under earlier_bars, later_bars or
    unconverted_bars, as `fx_convert` treats it.
    """
    dollar = ~is_rupee_listing(F.col("ticker"))
    days = fx_convert(bars, fx_rates).groupBy("date").agg(
        F.count_if(dollar).alias("dollar_bars"), F.count_if(dollar & F.col("converted")).alias("_converted")
    )
    rates = fx_rates.select(F.col("rate_date").alias("date"), F.col("close").isNotNull().alias("_usable"))
    # Both sides have a row per calendar day, so one ordered partition stays small.
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    usable_date = F.when(F.col("_usable"), F.col("date"))
    calendar = days.join(rates, "date", "full").withColumn("previous_rate_date", F.max(usable_date).over(before))
    gaps = calendar.where(F.col("dollar_bars").isNotNull() & ~F.coalesce("_usable", F.lit(False)))
    has_earlier = F.col("previous_rate_date").isNotNull()
    return gaps.select(
        "date",
        F.when(F.col("_usable").isNull(), F.lit("no_row")).otherwise(F.lit("null_rate")).alias("cause"),
        "previous_rate_date",
        "dollar_bars",
        F.when(has_earlier, F.col("_converted")).otherwise(F.lit(0)).cast("long").alias("earlier_bars"),
        F.when(has_earlier, F.lit(0)).otherwise(F.col("_converted")).cast("long").alias("later_bars"),
        (F.col("dollar_bars") - F.col("_converted")).alias("unconverted_bars"),
    )
