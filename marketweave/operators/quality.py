"""Data-quality checks over bar series. They report; they never remove a row.

Per-ticker statistics are single aggregations; exact quartiles come from a
sort-based rank (spillable) rather than an in-memory percentile buffer, so a
very long series does not have to fit in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.operators.screens import latest_rows



def ohlc_rules() -> dict[str, Column]:
    """The seven OHLC price rules, by name; a row breaks a rule when its condition is true."""
    return {
        "close_le_zero": F.col("close") <= 0,
        "open_le_zero": F.col("open") <= 0,
        "high_lt_low": F.col("high") < F.col("low"),
        "high_lt_open": F.col("high") < F.col("open"),
        "high_lt_close": F.col("high") < F.col("close"),
        "low_gt_open": F.col("low") > F.col("open"),
        "low_gt_close": F.col("low") > F.col("close"),
    }

OUTLIER_COLS = ("open", "high", "low", "close", "volume")


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Per ticker, counts of bars breaking each of seven OHLC rules; valid when all are 0."""
    rules = ohlc_rules()
    agg = bars.groupBy("ticker").agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])
    valid = F.lit(True)
    for name in rules:
        valid = valid & (F.col(name) == 0)
    return agg.withColumn("valid", valid)


def ohlc_error_rows(df: DataFrame) -> Column:
    """True when a row breaks any OHLC rule."""
    out = F.lit(False)
    for rule in ohlc_rules().values():
        out = out | F.coalesce(rule, F.lit(False))
    return out


def _long_values(bars: DataFrame, cols: Sequence[str], keys: Sequence[str]) -> DataFrame:
    return bars.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select(*keys, "_kv.column", "_kv.value")


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Non-null values are ranked by a sort within each group (spills to disk like
    any sort), the two neighbouring order statistics of each quantile are picked
    out with a conditional max, and the result is lo + (hi - lo) * fraction.
    """
    g = list(group_cols)
    vals = df.where(F.col(value_col).isNotNull())
    w = Window.partitionBy(*g).orderBy(value_col)
    ranked = vals.select(*g, F.col(value_col).alias("_v"), F.row_number().over(w).alias("_rn"), F.count(F.lit(1)).over(Window.partitionBy(*g)).alias("_n"))
    aggs = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo_rank = F.floor(pos) + 1
        hi_rank = F.ceil(pos) + 1
        aggs += [
            F.max(F.when(F.col("_rn") == lo_rank, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(F.col("_rn") == hi_rank, F.col("_v"))).alias(f"_{name}_hi"),
            F.max(pos - F.floor(pos)).alias(f"_{name}_f"),
        ]
    out = ranked.groupBy(*g).agg(*aggs)
    return out.select(
        *g,
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_f")).alias(n)
            for n in probs
        ],
    )


def _iqr_fences(long: DataFrame, k: float, keys: Sequence[str]) -> DataFrame:
    """(keys, column, lo, hi): the fence k interquartile ranges around each column's middle half."""
    q = exact_quantiles(long, [*keys, "column"], "value", {"q1": 0.25, "q3": 0.75})
    reach = F.lit(k) * (F.col("q3") - F.col("q1"))
    return q.select(*keys, "column", (F.col("q1") - reach).alias("lo"), (F.col("q3") + reach).alias("hi"))


def outliers_iqr(bars: DataFrame, k: float = 3.0, cols: Sequence[str] = OUTLIER_COLS, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """(ticker, date, column) values strictly outside [q1 - k*IQR, q3 + k*IQR] of their ticker."""
    long = _long_values(bars, cols, [*keys, "date"])
    out = long.join(_iqr_fences(long, k, keys), [*keys, "column"]).where((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    return out.select(*keys, "date", "column", "value", "lo", "hi")


def outliers_zscore(bars: DataFrame, k: float = 3.0, cols: Sequence[str] = OUTLIER_COLS) -> DataFrame:
    """(ticker, date, column) values with |x - mean| / sd > k; a zero or NULL sd flags nothing."""
    long = _long_values(bars, cols, ["ticker", "date"])
    w = Window.partitionBy("ticker", "column")
    z = F.abs(F.col("value") - F.avg("value").over(w)) / F.stddev_samp("value").over(w)
    sd = F.stddev_samp("value").over(w)
    out = long.withColumn("_sd", sd).withColumn("z", F.when(F.col("_sd") > 0, z))
    return out.where(F.col("z") > k).select("ticker", "date", "column", "value", "z")


def date_gaps(bars: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Consecutive bars of a ticker more than max_gap_days calendar days apart."""
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("date").over(w)
    out = bars.select("ticker", prev.alias("prev_date"), "date")
    out = out.withColumn("gap_days", F.datediff("date", "prev_date"))
    return out.where(F.col("gap_days") > max_gap_days)


def range_warnings(bars: DataFrame, check_gaps: bool = True) -> DataFrame:
    """Per ticker: 'price_le_zero', 'price_over_1e6', 'negative_volume', 'date_gap' as they apply."""
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    low_price = F.least(*prices)
    high_price = F.greatest(*prices)
    aggs = [
        F.count_if(low_price <= 0).alias("_le0"),
        F.count_if(high_price > 1_000_000).alias("_big"),
        F.count_if(F.col("volume") < 0).alias("_negv"),
    ]
    stats = bars.groupBy("ticker").agg(*aggs)
    if check_gaps:
        gaps = date_gaps(bars).groupBy("ticker").agg(F.count(F.lit(1)).alias("_gaps"))
        stats = stats.join(gaps, "ticker", "left")
    else:
        stats = stats.withColumn("_gaps", F.lit(None).cast("long"))
    warnings = F.array_compact(
        F.array(
            F.when(F.col("_le0") > 0, F.lit("price_le_zero")),
            F.when(F.col("_big") > 0, F.lit("price_over_1e6")),
            F.when(F.col("_negv") > 0, F.lit("negative_volume")),
            F.when(F.coalesce(F.col("_gaps"), F.lit(0)) > 0, F.lit("date_gap")),
        )
    )
    return stats.select("ticker", warnings.alias("warnings")).withColumn("valid", F.size("warnings") == 0)


def min_rows_check(daily: DataFrame, intraday: DataFrame, daily_min: int = 50, intraday_min: int = 5) -> DataFrame:
    """One row per series with its row count and whether it is too short for indicators."""
    d = daily.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("daily").alias("kind"), "ticker", F.lit(None).cast("string").alias("interval"), "rows",
        (F.col("rows") < daily_min).alias("too_short"),
    )
    i = intraday.groupBy("ticker", "interval").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("intraday").alias("kind"), "ticker", "interval", "rows", (F.col("rows") < intraday_min).alias("too_short")
    )
    return d.unionByName(i)


def _score(rows: Column, null_cells: Column, ohlc_valid: Column, outlier_cells: Column, range_valid: Column) -> Column:
    s = (
        F.lit(100.0)
        - F.least(F.lit(20.0), F.lit(100.0) * null_cells / rows)
        - F.when(~ohlc_valid, F.lit(30.0)).otherwise(F.lit(0.0))
        - F.least(F.lit(20.0), F.lit(100.0) * outlier_cells / rows)
        - F.when(~range_valid, F.lit(20.0)).otherwise(F.lit(0.0))
    )
    return F.greatest(s, F.lit(0.0))


def _series_quality(bars: DataFrame, keys: Sequence[str], null_cols: Sequence[str], too_long: Column | None, span: tuple[str, str]) -> DataFrame:
    """The quality report of each series: its fences first, then everything else in one aggregate.

    too_long says of a bar, with the time of the one before as `_previous`, that the gap is too long.
    """
    fences = _iqr_fences(_long_values(bars, OUTLIER_COLS, keys), 3.0, keys).groupBy(*keys).agg(
        *[F.max(F.when(F.col("column") == c, F.col(side))).alias(f"_{side}_{c}") for c in OUTLIER_COLS for side in ("lo", "hi")]
    )
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    out_of_range = (F.least(*prices) <= 0) | (F.greatest(*prices) > 1_000_000) | (F.col("volume") < 0)
    rows = bars
    if too_long is not None:
        rows = bars.withColumn("_previous", F.lag("date").over(Window.partitionBy(*keys).orderBy("date")))
        out_of_range = F.coalesce(out_of_range, F.lit(False)) | F.coalesce(too_long, F.lit(False))
    # A series without any value has no fence, but still a report.
    report = rows.join(fences, list(keys), "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias(span[0]),
        F.max("date").alias(span[1]),
        sum(F.count_if(F.col(c).isNull()) for c in null_cols).alias("null_cells"),
        (F.count_if(ohlc_error_rows(bars)) == 0).alias("ohlc_valid"),
        sum(F.count_if((F.col(c) < F.col(f"_lo_{c}")) | (F.col(c) > F.col(f"_hi_{c}"))) for c in OUTLIER_COLS).alias("outlier_cells"),
        (F.count_if(out_of_range) == 0).alias("range_valid"),
    )
    score = _score(F.col("rows"), F.col("null_cells"), F.col("ohlc_valid"), F.col("outlier_cells"), F.col("range_valid"))
    return report.withColumn("score", score)


def quality_report(bars: DataFrame, null_cols: Sequence[str] = ("open", "high", "low", "close", "adj_close", "volume"), check_gaps: bool = True) -> DataFrame:
    """Per ticker: rows, date range, null cells, OHLC and range validity, IQR outlier cells and a 0-100 score."""
    gap = F.datediff("date", "_previous") > 5 if check_gaps else None
    return _series_quality(bars, ["ticker"], null_cols, gap, ("first_date", "last_date"))


def intraday_quality_report(bars: DataFrame, max_gap_hours: int = 120) -> DataFrame:
    """Per series (ticker, interval): rows, time range, null cells, OHLC and range validity,
    IQR outlier cells and a 0-100 score. Intervals of one ticker are judged apart."""
    gap = F.col("date") - F.col("_previous") > F.make_dt_interval(hours=F.lit(max_gap_hours))
    return _series_quality(bars, ["ticker", "interval"], OUTLIER_COLS, gap, ("first_time", "last_time"))


SERVING_NULL_COLS = ("ticker", "open", "high", "low", "close", "adj_close", "volume", "daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")


def recent_quality(serving: DataFrame, n: int = 100) -> DataFrame:
    """Quality of each ticker's newest n serving rows (values as doubles), without the gap rule."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    recent = serving.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    recent = recent.select("ticker", "date", *[F.col(c).cast("double").alias(c) for c in SERVING_NULL_COLS if c != "ticker"])
    rep = quality_report(recent, null_cols=SERVING_NULL_COLS, check_gaps=False)
    width = len(SERVING_NULL_COLS)
    return rep.select(
        "ticker",
        "rows",
        F.round(F.lit(100.0) * F.col("null_cells") / (F.col("rows") * F.lit(width)), 2).alias("null_pct"),
        "ohlc_valid",
        F.col("outlier_cells").alias("outliers"),
        F.round("score", 2).alias("score"),
        F.when(F.round("score", 2) > 80, F.lit("pass")).otherwise(F.lit("fail")).alias("result"),
    )


def column_completeness(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count and percent complete (2 places) per column, plus a '__mean__' row.

    An empty table has no percentages (NULL)."""
    agg = latest.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns])).alias("_kv"),
    ).select("_rows", "_kv.column", "_kv.nulls")
    per_col = long.select(
        "column",
        F.col("nulls").cast("long").alias("nulls"),
        F.round(F.try_divide(F.lit(100.0) * (F.col("_rows") - F.col("nulls")), F.col("_rows")), 2).alias("complete_pct"),
    )
    mean = per_col.agg(F.round(F.avg("complete_pct"), 2).alias("complete_pct")).select(
        F.lit("__mean__").alias("column"), F.lit(None).cast("long").alias("nulls"), "complete_pct"
    )
    return per_col.unionByName(mean)


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def landing_freshness(landed_tickers: DataFrame, config: DataFrame, as_of: datetime, max_age_hours: float = 24.0) -> DataFrame:
    """Per ticker in the landing area or the policy table: last landing, its age and
    'fresh', 'stale' (over max_age_hours) or 'missing'."""
    last = landed_tickers.groupBy("ticker").agg(F.max("landed_at").alias("last_landed"))
    out = last.join(config.select("ticker").distinct(), "ticker", "full")
    age = hours_between(F.lit(as_of), F.col("last_landed"))
    status = (
        F.when(F.col("last_landed").isNull(), F.lit("missing"))
        .when(age > max_age_hours, F.lit("stale"))
        .otherwise(F.lit("fresh"))
    )
    return out.select("ticker", "last_landed", age.alias("age_hours"), status.alias("status"))


def row_freshness(serving: DataFrame, as_of: datetime) -> DataFrame:
    """Newest and oldest updated_at of the serving table and a freshness tier."""
    agg = serving.agg(F.max("updated_at").alias("newest"), F.min("updated_at").alias("oldest"))
    age = hours_between(F.lit(as_of), F.col("newest"))
    tier = (
        F.when(F.col("newest").isNull(), F.lit("no_data"))
        .when(age < 24, F.lit("fresh"))
        .when(age < 72, F.lit("moderately_stale"))
        .otherwise(F.lit("stale"))
    )
    return agg.select("newest", "oldest", age.alias("age_hours"), tier.alias("tier"))


def health_score(serving: DataFrame, config: DataFrame, as_of: datetime, store_error: bool = False) -> DataFrame:
    """Per ticker: age of the newest update, tier, 0-100 score and colour band."""
    last = serving.groupBy("ticker").agg(F.max("updated_at").alias("_newest"))
    out = last.join(config.select("ticker").distinct(), "ticker", "full")
    age = hours_between(F.lit(as_of), F.col("_newest"))
    tier = (
        F.when(F.col("_newest").isNull(), F.lit("no_data"))
        .when(age < 1, F.lit("fresh"))
        .when(age < 24, F.lit("acceptable"))
        .otherwise(F.lit("stale"))
    )
    base = (
        F.when(F.col("tier") == "fresh", 100)
        .when(F.col("tier") == "acceptable", 80)
        .when(F.col("tier") == "stale", 60)
        .otherwise(50)
    )
    out = out.select("ticker", age.alias("age_hours"), tier.alias("tier"))
    out = out.withColumn("score", (base - F.lit(30 if store_error else 0)).cast("int"))
    colour = F.when(F.col("score") >= 80, F.lit("green")).when(F.col("score") >= 50, F.lit("yellow")).otherwise(F.lit("red"))
    return out.withColumn("colour", colour)


def output_gate(features: DataFrame, as_of: date | str, min_rows: int = 1000) -> DataFrame:
    """One-row pass/fail gate: enough rows, required columns, no future dates, OHLC clean.

    A missing column fails the gate; the other checks then go by the columns there are."""
    required = ("ticker", "date", "open", "high", "low", "close", "volume")
    missing = [c for c in required if c not in features.columns]
    columns_ok = not missing
    features = features.withColumns({c: F.lit(None).cast("date" if c == "date" else "double") for c in missing}) if missing else features
    agg = features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date") > F.lit(as_of).cast("date")).alias("future_dates"),
        F.count_if(ohlc_error_rows(features)).alias("ohlc_errors"),
    )
    out = agg.select(
        "rows",
        (F.col("rows") > min_rows).alias("enough_rows"),
        F.lit(columns_ok).alias("columns_ok"),
        "future_dates",
        "ohlc_errors",
    )
    return out.withColumn(
        "passed", F.col("enough_rows") & F.col("columns_ok") & (F.col("future_dates") == 0) & (F.col("ohlc_errors") == 0)
    )


def column_completeness_of_latest(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    return column_completeness(latest_rows(features), columns)
