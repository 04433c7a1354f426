"""Drift detection between a baseline and a current feature table.

All tests work on one long table (ticker, feature, side, date, value) made by
exploding the wide feature rows, so every (ticker, feature) pair is tested in
the same plan:

* KS: counts per distinct value, running counts by a window ordered by value,
  h = max |i*m - j*n|; the exact p-value is computed once per distinct
  (n, m, h) triple.
* PSI: exact baseline deciles (sort-based), bins from the distinct edges,
  shares per bin with empty bins materialised from `sequence`.
* Moment and z-score drift: conditional aggregates.

Every shuffle is keyed by (ticker, feature) or ticker; no step gathers a group
into an array or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.ks import ks_pvalue_udf
from marketweave.operators.quality import exact_quantiles
from marketweave.sources.tables import materialize

MONITORED_FEATURES = ("sma_20", "sma_50", "rsi_14", "macd", "volatility", "daily_return")
BASELINE, CURRENT = "baseline", "current"
DECILES = {f"q{k}": k / 10 for k in range(11)}


def severity(score: Column) -> Column:
    """LOW under 0.3, MEDIUM under 0.6, HIGH under 0.85, else CRITICAL."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score < 0.3, F.lit("LOW"))
        .when(score < 0.6, F.lit("MEDIUM"))
        .when(score < 0.85, F.lit("HIGH"))
        .otherwise(F.lit("CRITICAL"))
    )


def long_values(df: DataFrame, side: str | Column, features: Sequence[str]) -> DataFrame:
    """Wide feature rows -> (ticker, feature, side, date, value) with NULLs dropped."""
    present = [f for f in features if f in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "ticker string, feature string, side string, date date, value double")
    return (
        df.select(
            "ticker",
            "date",
            F.lit(side).alias("side"),
            F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in present])).alias("_kv"),
        )
        .select("ticker", F.col("_kv.feature").alias("feature"), "side", "date", F.col("_kv.value").alias("value"))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def split_sides(features: DataFrame, cutoff: date | str, columns: Sequence[str] = MONITORED_FEATURES) -> DataFrame:
    """Long rows with baseline = date <= cutoff and current = later rows."""
    cut = F.lit(cutoff).cast("date")
    return long_values(features.where(F.col("date") <= cut), BASELINE, columns).unionByName(
        long_values(features.where(F.col("date") > cut), CURRENT, columns)
    )


def sides_from(baseline: DataFrame, current: DataFrame, features: Sequence[str] = MONITORED_FEATURES) -> DataFrame:
    """Long rows from two tables; a feature absent from either table is skipped."""
    both = [f for f in features if f in baseline.columns and f in current.columns]

    def wide(df: DataFrame, side: str) -> DataFrame:
        return df.select("ticker", "date", F.lit(side).alias("side"), *[F.col(f).cast("double").alias(f) for f in both])

    # Every test works within a ticker. One shuffle of the wide rows serves all of
    # them; the long rows, six times as many, then stay where they are.
    return long_values(wide(baseline, BASELINE).unionByName(wide(current, CURRENT)).repartition("ticker"), F.col("side"), both)


def capped_sample(long: DataFrame, min_values: int = 30, cap: int = 5000) -> tuple[DataFrame, DataFrame]:
    """Skip pairs with under `min_values` on a side; keep at most `cap` values per side.

    The sample keeps the values with the smallest seeded hash of their row key,
    so it is the same on every rerun and independent of partitioning.
    Returns (kept long rows, summary per ticker, feature and side).
    """
    side_n = F.count(F.lit(1)).over(Window.partitionBy("ticker", "feature", "side"))
    with_n = long.withColumn("_n", side_n)
    pair = Window.partitionBy("ticker", "feature")
    with_n = with_n.withColumn("_nb", F.max(F.when(F.col("side") == BASELINE, F.col("_n"))).over(pair))
    with_n = with_n.withColumn("_nc", F.max(F.when(F.col("side") == CURRENT, F.col("_n"))).over(pair))
    skipped = (F.coalesce(F.col("_nb"), F.lit(0)) < min_values) | (F.coalesce(F.col("_nc"), F.lit(0)) < min_values)
    with_n = with_n.withColumn("_skipped", skipped)
    order = Window.partitionBy("ticker", "feature", "side").orderBy(
        F.xxhash64(F.lit(42), "ticker", "feature", "side", "date"), "date"
    )
    ranked = with_n.withColumn("_rk", F.row_number().over(order))
    kept = ranked.where(~F.col("_skipped") & (F.col("_rk") <= cap)).select("ticker", "feature", "side", "date", "value")
    summary = ranked.groupBy("ticker", "feature", "side").agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(~F.col("_skipped") & (F.col("_rk") <= cap)).alias("n_kept"),
        F.max("_skipped").alias("skipped"),
    )
    return kept, summary


def ks_test(long: DataFrame) -> DataFrame:
    """Per (ticker, feature) with values on both sides: n, m, statistic D and exact p-value."""
    counts = long.groupBy("ticker", "feature", "value").agg(
        F.count_if(F.col("side") == BASELINE).alias("_cb"), F.count_if(F.col("side") == CURRENT).alias("_cc")
    )
    pair = Window.partitionBy("ticker", "feature")
    running = pair.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.select(
        "ticker",
        "feature",
        F.sum("_cb").over(running).alias("_i"),
        F.sum("_cc").over(running).alias("_j"),
        F.sum("_cb").over(pair).alias("n"),
        F.sum("_cc").over(pair).alias("m"),
    )
    stat = materialize(
        steps.groupBy("ticker", "feature").agg(
            F.first("n").alias("n"),
            F.first("m").alias("m"),
            F.max(F.abs(F.col("_i") * F.col("m") - F.col("_j") * F.col("n"))).alias("h"),
        ).where((F.col("n") >= 1) & (F.col("m") >= 1))
    )
    # Exact p-values are CPU-bound and the triple table is small in bytes; spread it
    # over the cluster's cores explicitly so it is not coalesced into one task.
    spread = max(long.sparkSession.sparkContext.defaultParallelism, 1)
    triples = stat.select("n", "m", "h").distinct().repartition(spread, "n", "m", "h")
    pvals = triples.withColumn("p_value", ks_pvalue_udf("n", "m", "h"))
    out = stat.join(pvals, ["n", "m", "h"], "left")
    return out.select(
        "ticker",
        "feature",
        F.col("n").cast("long").alias("n"),
        F.col("m").cast("long").alias("m"),
        (F.col("h") / (F.col("n") * F.col("m"))).alias("statistic"),
        "p_value",
    )


def psi(long: DataFrame, min_edges: int = 3, floor_share: float = 0.0001) -> DataFrame:
    """Population stability index per (ticker, feature) with values on both sides, on baseline decile bins.

    Bins are [lo, hi) with the last one closed; current values outside the
    baseline range count only in the denominator; zero shares become 0.0001.
    """
    base = long.where(F.col("side") == BASELINE)
    q = exact_quantiles(base, ["ticker", "feature"], "value", DECILES)
    edges = q.select("ticker", "feature", F.array_sort(F.array_distinct(F.array(*[F.col(k) for k in DECILES]))).alias("edges"))
    edges = edges.withColumn("_nb", F.size("edges") - 1)
    side_totals = long.groupBy("ticker", "feature", "side").agg(F.count(F.lit(1)).alias("_total"))
    x = F.col("value")
    last = F.element_at("edges", -1)
    bin_idx = (
        F.when((x < F.element_at("edges", 1)) | (x > last), F.lit(None).cast("int"))
        .when(x == last, F.col("_nb") - 1)
        .otherwise(F.size(F.filter("edges", lambda e: e <= x)) - 1)
    )
    usable = edges.where(F.size("edges") >= min_edges)
    binned = long.join(usable, ["ticker", "feature"]).withColumn("bin", bin_idx).where(F.col("bin").isNotNull())
    counts = binned.groupBy("ticker", "feature", "side", "bin").agg(F.count(F.lit(1)).alias("_c"))
    grid = usable.select(
        "ticker", "feature", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin")
    ).withColumn("side", F.explode(F.array(F.lit(BASELINE), F.lit(CURRENT))))
    shares = (
        grid.join(counts, ["ticker", "feature", "side", "bin"], "left")
        .join(side_totals, ["ticker", "feature", "side"], "left")
        .withColumn("_share", F.coalesce(F.col("_c") / F.col("_total"), F.lit(0.0)))
        .withColumn("_share", F.when(F.col("_share") == 0, F.lit(floor_share)).otherwise(F.col("_share")))
    )
    wide = shares.groupBy("ticker", "feature", "bin").agg(
        F.max(F.when(F.col("side") == BASELINE, F.col("_share"))).alias("_b"),
        F.max(F.when(F.col("side") == CURRENT, F.col("_share"))).alias("_cur"),
    )
    per_pair = wide.groupBy("ticker", "feature").agg(
        F.sum((F.col("_cur") - F.col("_b")) * F.log(F.col("_cur") / F.col("_b"))).alias("psi")
    )
    pairs = edges.select("ticker", "feature").join(side_totals.where(F.col("side") == CURRENT), ["ticker", "feature"], "left_semi")
    return pairs.join(per_pair, ["ticker", "feature"], "left").select(
        "ticker", "feature", F.coalesce(F.col("psi"), F.lit(0.0)).alias("psi")
    )


def drift_score(ks: DataFrame, psi_rows: DataFrame) -> DataFrame:
    """score = 0.7 * (1 - p) + 0.3 * min(psi / 0.3, 1), graded LOW..CRITICAL."""
    joined = ks.join(psi_rows, ["ticker", "feature"])
    score = F.lit(0.7) * (F.lit(1.0) - F.col("p_value")) + F.lit(0.3) * F.least(F.col("psi") / F.lit(0.3), F.lit(1.0))
    return joined.withColumn("score", score).withColumn("severity", severity(F.col("score")))


def feature_drift(
    long: DataFrame,
    alpha: float = 0.05,
    psi_threshold: float = 0.2,
    min_values: int = 30,
    cap: int = 5000,
) -> DataFrame:
    """Per (ticker, feature): sample sizes, KS, PSI, score, severity and the drift verdict."""
    kept, _ = capped_sample(long, min_values, cap)
    kept = materialize(kept)
    scored = drift_score(ks_test(kept), psi(kept))
    return scored.select(
        "ticker",
        "feature",
        F.col("n").cast("int").alias("baseline_sample_size"),
        F.col("m").cast("int").alias("current_sample_size"),
        "statistic",
        "p_value",
        "psi",
        "score",
        "severity",
        ((F.col("p_value") < alpha) | (F.col("psi") >= psi_threshold)).alias("drifted"),
    )


def ticker_drift_summary(drift_rows: DataFrame) -> DataFrame:
    """Per ticker with drift: drifted features (sorted), count, their mean score and its severity."""
    d = drift_rows.where(F.col("drifted"))
    return d.groupBy("ticker").agg(
        F.array_sort(F.collect_list("feature")).alias("features"),
        F.count(F.lit(1)).cast("int").alias("drifted_count"),
        F.avg("score").alias("avg_score"),
    ).withColumn("severity", severity(F.col("avg_score")))


def policy_feature_drift(drift_rows: DataFrame, policy: DataFrame, alpha: float = 0.05, psi_threshold: float = 0.2) -> DataFrame:
    """Drift judged with each ticker's own thresholds; disabled tickers give no rows."""
    pol = policy.select(
        "ticker",
        F.col("enabled").alias("_enabled"),
        F.col("drift_threshold").cast("double").alias("_alpha"),
        F.col("psi_threshold").cast("double").alias("_psi_t"),
    )
    j = drift_rows.join(pol, "ticker", "left").where(F.coalesce(F.col("_enabled"), F.lit(True)))
    a = F.coalesce(F.col("_alpha"), F.lit(alpha))
    t = F.coalesce(F.col("_psi_t"), F.lit(psi_threshold))
    return j.select(
        "ticker",
        "feature",
        "p_value",
        "psi",
        a.alias("alpha"),
        t.alias("psi_threshold"),
        ((F.col("p_value") < a) | (F.col("psi") >= t)).alias("drifted"),
    )


def common_tickers(baseline: DataFrame, current: DataFrame, cap: int | None = None) -> DataFrame:
    """Tickers in both tables, ascending; with a cap, the first `cap` of them."""
    out = baseline.select("ticker").distinct().join(current.select("ticker").distinct(), "ticker", "left_semi").orderBy("ticker")
    return out.limit(cap) if cap else out


def _change(ref: Column, cur: Column) -> Column:
    return (
        F.when(ref.isNull() | cur.isNull(), F.lit(None).cast("double"))
        .when((ref == 0) & (cur == 0), F.lit(0.0))
        .when(ref == 0, F.lit(float("inf")))
        .otherwise(F.abs((cur - ref) / ref))
    )


def _moments(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group..., column, stat, ref, cur) from long rows labelled side 'ref' / 'cur'."""
    g = list(group_cols)
    agg = long.groupBy(*g, "column").agg(
        F.avg(F.when(F.col("side") == "ref", F.col("value"))).alias("ref_mean"),
        F.avg(F.when(F.col("side") == "cur", F.col("value"))).alias("cur_mean"),
        F.stddev_samp(F.when(F.col("side") == "ref", F.col("value"))).alias("ref_std"),
        F.stddev_samp(F.when(F.col("side") == "cur", F.col("value"))).alias("cur_std"),
    )
    return agg.select(
        *g,
        "column",
        F.explode(
            F.array(
                F.struct(F.lit("mean").alias("stat"), F.col("ref_mean").alias("ref"), F.col("cur_mean").alias("cur"), F.lit(0).alias("_o")),
                F.struct(F.lit("std").alias("stat"), F.col("ref_std").alias("ref"), F.col("cur_std").alias("cur"), F.lit(1).alias("_o")),
            )
        ).alias("_s"),
    ).select(*g, "column", "_s.stat", "_s.ref", "_s.cur")


def _numeric_columns(df: DataFrame) -> list[str]:
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint")
    return [name for name, typ in df.dtypes if typ in numeric or typ.startswith("decimal")]


def _long_named(df: DataFrame, cols: Sequence[str], side: str, keys: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv"),
    ).select(*keys, F.lit(side).alias("side"), "_kv.column", "_kv.value")


def moment_drift(reference: DataFrame, current: DataFrame, threshold: float = 0.1, columns: Sequence[str] | None = None) -> DataFrame:
    """Relative change of mean and sample deviation per numeric column of the reference.

    A column absent from the current table gives one row with status 'MISSING'.
    """
    cols = list(columns) if columns is not None else _numeric_columns(reference)
    both = [c for c in cols if c in current.columns]
    missing = [c for c in cols if c not in current.columns]
    spark = reference.sparkSession
    schema = "column string, stat string, ref double, cur double, change double, drifted boolean, status string"
    parts = []
    if both:
        long = _long_named(reference, both, "ref").unionByName(_long_named(current, both, "cur"))
        m = _moments(long, [])
        ch = _change(F.col("ref"), F.col("cur"))
        m = m.withColumn("change", ch).withColumn("drifted", F.coalesce(F.col("change") > threshold, F.lit(False)))
        m = m.withColumn("status", F.when(F.col("drifted"), F.lit("DRIFT")).otherwise(F.lit("OK")))
        parts.append(m.select("column", "stat", "ref", "cur", "change", "drifted", "status"))
    if missing:
        parts.append(
            spark.createDataFrame([(c, None, None, None, None, None, "MISSING") for c in missing], schema)
        )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_half_drift(bars: DataFrame, threshold: float = 0.1, min_rows: int = 100, columns: Sequence[str] = ("open", "high", "low", "close", "adj_close", "volume")) -> DataFrame:
    """Per ticker with at least min_rows bars: first floor(n/2) bars by date against the rest."""
    w = Window.partitionBy("ticker").orderBy("date")
    ranked = bars.withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    ranked = ranked.where(F.col("_n") >= min_rows)
    ranked = ranked.withColumn("_side", F.when(F.col("_rn") <= F.floor(F.col("_n") / 2), F.lit("ref")).otherwise(F.lit("cur")))
    long = ranked.select(
        "ticker",
        F.col("_side").alias("side"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("_kv"),
    ).select("ticker", "side", "_kv.column", "_kv.value")
    m = _moments(long, ["ticker"])
    ch = _change(F.col("ref"), F.col("cur"))
    return m.withColumn("change", ch).withColumn("drifted", F.coalesce(F.col("change") > threshold, F.lit(False)))


def zscore_windows(serving: DataFrame, baseline_rows: int = 30, current_rows: int = 7) -> DataFrame:
    """Each ticker's newest rows labelled 'current' (newest current_rows) and 'baseline'
    (the baseline_rows before them); tickers with fewer rows in total are dropped."""
    total = baseline_rows + current_rows
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    newest = serving.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= total)
    ranked = newest.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("ticker"))).where(F.col("_n") == total)
    return ranked.withColumn("side", F.when(F.col("_rn") <= current_rows, F.lit(CURRENT)).otherwise(F.lit(BASELINE))).drop("_rn", "_n")


def zscore_drift(serving: DataFrame, baseline_rows: int = 30, current_rows: int = 7, threshold: float = 2.0) -> DataFrame:
    """Shift of mean return and mean RSI: newest current_rows against the baseline_rows before."""
    win = zscore_windows(serving, baseline_rows, current_rows)
    ret, rsi = F.col("daily_return").cast("double"), F.col("rsi_14").cast("double")
    is_b, is_c = F.col("side") == BASELINE, F.col("side") == CURRENT
    agg = win.groupBy("ticker").agg(
        F.avg(F.when(is_b, ret)).alias("bmr"),
        F.avg(F.when(is_c, ret)).alias("cmr"),
        F.stddev_samp(F.when(is_b, ret)).alias("bsr"),
        F.avg(F.when(is_b, rsi)).alias("bmi"),
        F.avg(F.when(is_c, rsi)).alias("cmi"),
        F.stddev_samp(F.when(is_b, rsi)).alias("bsi"),
    )

    def z(cur, base, sd):
        return F.when(sd > 0, F.abs((cur - base) / sd)).otherwise(F.lit(0.0))

    zr = z(F.col("cmr"), F.col("bmr"), F.col("bsr"))
    zi = z(F.col("cmi"), F.col("bmi"), F.col("bsi"))
    zz = F.greatest(zr, zi)
    return agg.select(
        "ticker",
        F.round("bmr", 4).alias("base_mean_return"),
        F.round("cmr", 4).alias("cur_mean_return"),
        F.round("bsr", 4).alias("base_std_return"),
        F.round("bmi", 2).alias("base_mean_rsi"),
        F.round("cmi", 2).alias("cur_mean_rsi"),
        F.round("bsi", 2).alias("base_std_rsi"),
        F.round(zr, 3).alias("z_return"),
        F.round(zi, 3).alias("z_rsi"),
        F.round(zz, 3).alias("z"),
        (zz >= threshold).alias("detected"),
        F.when(zz > 3, F.lit("high")).when(zz > 2, F.lit("medium")).otherwise(F.lit("low")).alias("confidence"),
    )
