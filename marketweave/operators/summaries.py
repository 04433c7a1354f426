"""Aggregations over features, run logs and the ticker universe.

Each is a single groupBy with partial (map-side) aggregation, so the shuffle
carries one partial row per key and partition rather than the rows
themselves. Deviations are sample deviations throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.operators.screens import latest_rows


def daily_market_summary(features: DataFrame) -> DataFrame:
    """Per date: distinct tickers, mean and deviation of return, largest volume; newest first."""
    return (
        features.groupBy("date")
        .agg(
            F.countDistinct("ticker").alias("tickers"),
            F.avg("daily_return").alias("avg_return"),
            F.stddev_samp("daily_return").alias("std_return"),
            F.max("volume").alias("max_volume"),
        )
        .orderBy(F.col("date").desc())
    )


def ticker_stats(features: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Per ticker over an inclusive date range: rows, return mean/deviation, mean RSI,
    mean volume (truncated), and first-to-last close change in percent."""
    rows = features.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    agg = rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("daily_return").alias("avg_return"),
        F.stddev_samp("daily_return").alias("std_return"),
        F.avg("rsi_14").alias("avg_rsi"),
        F.avg("volume").cast("long").alias("avg_volume"),
        F.min_by("close", "date").alias("_first_close"),
        F.max_by("close", "date").alias("_last_close"),
    )
    change = (F.try_divide(F.col("_last_close"), F.col("_first_close")) - F.lit(1.0)) * F.lit(100.0)
    return agg.withColumn("price_change_pct", change).drop("_first_close", "_last_close")


def sharpe_ratio(stats: DataFrame) -> DataFrame:
    """Mean return over its sample deviation; 0 unless the deviation is positive. Not annualised."""
    sharpe = F.when(F.col("std_return") > 0, F.col("avg_return") / F.col("std_return")).otherwise(F.lit(0.0))
    return stats.select("ticker", "avg_return", "std_return", sharpe.alias("sharpe"))


def snapshot_summary(features: DataFrame) -> DataFrame:
    """Over each ticker's newest row: ticker count, mean return, mean RSI."""
    return latest_rows(features).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("daily_return").alias("avg_return"),
        F.avg("rsi_14").alias("avg_rsi"),
    )


def feature_profile(df: DataFrame, features: Sequence[str] = ("sma_20", "rsi_14", "volatility")) -> DataFrame:
    """Count, mean, sample deviation, min and max of each feature across all tickers."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("_kv")
    ).select("_kv.feature", "_kv.value")
    return long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def equal_width_histogram(df: DataFrame, bins_by_feature: dict[str, int], group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width histograms of several columns, every bin present (empty ones count 0).

    lo and hi are the min and max of the non-null values; x = hi falls in the
    last bin and hi = lo puts everything in bin 0.
    """
    g = list(group_cols)
    long = df.select(
        *g,
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in bins_by_feature])
        ).alias("_kv"),
    ).select(*g, "_kv.feature", "_kv.value").where(F.col("value").isNotNull())
    k_map = F.create_map(*[x for f, k in bins_by_feature.items() for x in (F.lit(f), F.lit(k))])
    bounds = long.groupBy(*g, "feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn("k", k_map[F.col("feature")]).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("k"))
    # Without groups there is one row of bounds per requested feature.
    binned = long.join(bounds if g else F.broadcast(bounds), [*g, "feature"])
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")), F.col("k") - 1)
    )
    counts = binned.groupBy(*g, "feature", idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = bounds.select(*g, "feature", "lo", "width", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    return (
        all_bins.join(counts, [*g, "feature", "bin"], "left")
        .select(
            *g,
            "feature",
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
            (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def feature_histogram(features: DataFrame) -> DataFrame:
    """Return in 30 bins and RSI in 20 bins over all feature rows."""
    return equal_width_histogram(features, {"daily_return": 30, "rsi_14": 20})


def table_census(features: DataFrame) -> DataFrame:
    """Row count, distinct tickers and whether there is any data."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("ticker").alias("tickers")
    ).withColumn("has_data", F.col("rows") > 0)


def run_summary(requested: DataFrame, features: DataFrame) -> DataFrame:
    """Requested, processed and failed tickers of a feature build; success if any was processed."""
    done = features.select("ticker").distinct().withColumn("_done", F.lit(True))
    joined = requested.select("ticker").distinct().join(done, "ticker", "left")
    failed = F.coalesce(F.col("_done"), F.lit(False)) == F.lit(False)
    return joined.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(~failed).alias("processed"),
        F.count_if(failed).alias("failed"),
        F.coalesce(F.array_sort(F.collect_list(F.when(failed, F.col("ticker")))), F.array().cast("array<string>")).alias("failed_tickers"),
    ).withColumn("success", F.col("processed") > 0)


def run_metrics(run_log: DataFrame) -> DataFrame:
    """Per run: tickers, ok tickers, total rows and seconds, seconds per ticker, rows per
    second and success percent (2 places, half away from zero, 0 when undefined).

    Seconds are summed as exact decimals, so the totals and their rounding do not
    depend on the order in which partial sums meet.
    """
    rows = run_log.distinct()
    secs = F.when(~F.isnan("run_seconds"), F.col("run_seconds")).cast("string").try_cast("decimal(30,9)")
    agg = rows.groupBy("run_id").agg(
        F.countDistinct("ticker").alias("tickers"),
        F.countDistinct(F.when(F.col("ok"), F.col("ticker"))).alias("ok_tickers"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(secs), F.lit(0).cast("decimal(38,9)")).alias("_secs"),
        F.max("finished_at").alias("finished_at"),
    )

    def ratio(num, den):
        return F.coalesce(F.round(F.try_divide(num, F.when(den != 0, den)), 2).cast("double"), F.lit(0.0))

    return agg.select(
        "run_id",
        "tickers",
        "ok_tickers",
        "total_rows",
        F.col("_secs").cast("double").alias("total_seconds"),
        ratio(F.col("_secs"), F.col("tickers").cast("decimal(20,0)")).alias("seconds_per_ticker"),
        ratio(F.col("total_rows").cast("decimal(20,0)"), F.col("_secs")).alias("rows_per_second"),
        ratio(F.col("ok_tickers").cast("decimal(20,0)") * F.lit(100), F.col("tickers").cast("decimal(20,0)")).alias("success_pct"),
        "finished_at",
    )


def ticker_coverage(config: DataFrame, landed: DataFrame, bars: DataFrame, features: DataFrame, ticks: DataFrame) -> DataFrame:
    """Reconcile the ticker universe across policy, landed files, features and ticks.

    `landed` holds one ticker column per landed row; each source is reduced to
    one row per ticker before the full outer joins.
    """
    cfg = config.select("ticker").distinct().withColumn("configured", F.lit(True))
    lnd = landed.select("ticker").distinct().withColumn("landed", F.lit(True))
    bar = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    fea = features.select("ticker").distinct().withColumn("featured", F.lit(True))
    tck = ticks.groupBy("ticker").agg(F.countDistinct("tick_id").alias("ticks"))
    out = cfg.join(lnd, "ticker", "full").join(bar, "ticker", "full").join(fea, "ticker", "full").join(tck, "ticker", "full")
    return out.select(
        "ticker",
        F.coalesce("configured", F.lit(False)).alias("configured"),
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("featured", F.lit(False)).alias("featured"),
        F.col("ticks").isNotNull().alias("ticking"),
        F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
        F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"),
    )
