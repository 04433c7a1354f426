"""Ready-made queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables
(`{root}/{name}.parquet`) and returns a DataFrame. If the daily job keeps its
feature table there too (`{root}/features`), questions about features read it,
and of a date range only the months it touches; else they work the features out
from the landed text. The functions fix the parameters a
daily run uses: the evaluation instant DEFAULT_AS_OF, the drift baseline
cutoff 2024-06-30, and for single-ticker questions the first ticker by name.
Jobs that write (feature build, sync, baseline, drift run, retrain trigger)
write under a fresh folder in the cluster's checkpoint folder and return the
read-back result.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.functions.parsing import bar_date, daily_ticker
from marketweave.operators import alerts as al
from marketweave.operators import clean as cl
from marketweave.operators import drift as dr
from marketweave.operators import indicators as ind
from marketweave.operators import quality as qa
from marketweave.operators import screens as sc
from marketweave.operators import serving as sv
from marketweave.operators import sessions as se
from marketweave.operators import summaries as sm
from marketweave.operators import fx as fxop
from marketweave.plans import jobs
from marketweave.sources.sinks import replace_table
from marketweave.sources.snapshots import SnapshotTable
from marketweave.sources import tables as tb

AS_OF = tb.DEFAULT_AS_OF
AS_OF_DATE = AS_OF.date()
CUTOFF = jobs.BASELINE_CUTOFF
RANGE_START = date(2024, 1, 1)
# When models in use were trained: later changes to what they had seen are restatements.
KNOWN_AT = datetime(2024, 7, 1, tzinfo=timezone.utc)
# Two serving loads: the history up to the baseline cutoff, then everything.
FIRST_LOAD_TS = AS_OF - timedelta(days=183)
SECOND_LOAD_TS = AS_OF - timedelta(hours=2)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tb.read_table(spark, root, name)


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_daily_bars(_t(spark, root, tb.LANDED_BARS))


def _converted(spark: SparkSession, root: str) -> DataFrame:
    return fxop.fx_convert(_bars(spark, root), _t(spark, root, tb.FX_RATES))


def _feature_plan(spark: SparkSession, root: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """The feature table: as stored by the daily job if the folder has it, else as a plan over the landed text.

    A date range is read from the stored months that it touches."""
    table = jobs.feature_table(spark, root)
    if table.exists():
        return table.read(start, end)
    return jobs.daily_feature_plan(_t(spark, root, tb.LANDED_BARS), _t(spark, root, tb.FX_RATES))


def _features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table in stored form, for queries that read it several times."""
    if jobs.feature_table(spark, root).exists():
        return _feature_plan(spark, root)
    return replace_table(_feature_plan(spark, root), _run_dir(spark, "features"), sort_cols=("ticker", "date"))


def _landed_of(spark: SparkSession, root: str, ticker: str) -> DataFrame:
    """Landed daily rows of one ticker. The file-name predicate reaches the Parquet scan, so
    other tickers' row groups are skipped; the second condition keeps it exact."""
    landed = _t(spark, root, tb.LANDED_BARS)
    return landed.where(
        F.col("source_file").isin(f"{ticker}_raw.csv", ticker) & (daily_ticker(F.col("source_file")) == ticker)
    )


def _features_of(spark: SparkSession, root: str, ticker: str) -> DataFrame:
    """One ticker's features. Every indicator is computed per ticker, so restricting the
    input first gives the same rows as filtering the full table afterwards."""
    if jobs.feature_table(spark, root).exists():
        return _feature_plan(spark, root).where(F.col("ticker") == ticker)
    return jobs.daily_feature_plan(_landed_of(spark, root, ticker), _t(spark, root, tb.FX_RATES))


def _serving_rows(spark: SparkSession, root: str) -> DataFrame:
    return sv.to_serving_types(_feature_plan(spark, root))


def _first_daily_ticker(spark: SparkSession, root: str) -> str:
    row = _t(spark, root, tb.LANDED_BARS).select(F.min(daily_ticker(F.col("source_file"))).alias("t")).first()
    return row["t"]


def _first_ticker_of(spark: SparkSession, root: str, name: str) -> str:
    return _t(spark, root, name).agg(F.min("ticker").alias("t")).first()["t"]


def _run_dir(spark: SparkSession, label: str) -> str:
    return tb.new_run_dir(spark, label)


def _default_long(spark: SparkSession, root: str) -> DataFrame:
    return dr.split_sides(_features(spark, root), CUTOFF)


def _default_drift(spark: SparkSession, root: str) -> DataFrame:
    return tb.materialize(dr.feature_drift(_default_long(spark, root)))


def _two_load_serving(spark: SparkSession, root: str) -> DataFrame:
    """Serving table after loading the history to the cutoff, then all feature rows."""
    feats = _features(spark, root)
    first = jobs.preview_load(feats.where(F.col("date") <= F.lit(CUTOFF)), None, FIRST_LOAD_TS).serving
    return jobs.preview_load(feats, first, SECOND_LOAD_TS).serving


# ---- cleaning and features -------------------------------------------------

def clean_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root)


def merge_keep_last(spark: SparkSession, root: str) -> DataFrame:
    return cl.merge_keep_last(_t(spark, root, tb.LANDED_BARS))


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return cl.landing_rejects(_t(spark, root, tb.LANDED_BARS))


def clean_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_intraday_bars(_t(spark, root, tb.LANDED_INTRADAY))


def consolidate(spark: SparkSession, root: str) -> DataFrame:
    return cl.consolidate(cl.split_by_layout(_t(spark, root, tb.LANDED_BARS))).select("ticker", "date", "close", "adj_close")


def fx_convert(spark: SparkSession, root: str) -> DataFrame:
    return _converted(spark, root)


def daily_return(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_return(_bars(spark, root)).select("ticker", "date", "daily_return")


def sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_sma(_bars(spark, root), (20, 50)).select("ticker", "date", "sma_20", "sma_50")


def ema(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_ema(_bars(spark, root), 12).select("ticker", "date", "ema")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_ema_family(_bars(spark, root), rsi_period=14, macd=None).select("ticker", "date", "rsi_14")


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_ema_family(_bars(spark, root), rsi_period=None, macd=(12, 26)).select("ticker", "date", "macd")


def volatility(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_volatility(ind.with_return(_bars(spark, root)), 20).select("ticker", "date", "volatility")


def build_daily_features(spark: SparkSession, root: str) -> DataFrame:
    out = _run_dir(spark, "daily")
    run = jobs.run_daily_job(_t(spark, root, tb.LANDED_BARS), _t(spark, root, tb.FX_RATES), out, AS_OF)
    return run.features


def build_intraday_features(spark: SparkSession, root: str) -> DataFrame:
    return jobs.run_intraday_job(_t(spark, root, tb.LANDED_INTRADAY), _run_dir(spark, "intraday"))


def session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Intraday bars rolled up to exchange sessions, with the bars that each session lacks."""
    return se.session_bars(cl.clean_intraday_bars(_t(spark, root, tb.LANDED_INTRADAY)), _t(spark, root, tb.TRADING_SESSIONS))


def write_layers(spark: SparkSession, root: str) -> DataFrame:
    """Raw, cleaned and final bars stored by ticker; what each layer holds."""
    return jobs.write_layers(_t(spark, root, tb.LANDED_BARS), _t(spark, root, tb.FX_RATES), _run_dir(spark, "layers"))


def end_of_day_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole end-of-day job, reported stage by stage."""
    out = _run_dir(spark, "end-of-day")
    _t(spark, root, tb.ALERTS).write.parquet(os.path.join(out, tb.ALERTS))
    report = jobs.run_end_of_day(
        _t(spark, root, tb.LANDED_BARS), _t(spark, root, tb.FX_RATES), _t(spark, root, tb.TICKER_CONFIG), _t(spark, root, tb.RETRAINING_JOBS), out, AS_OF
    )
    return report.drop("error")


def smooth_close(spark: SparkSession, root: str) -> DataFrame:
    ticker = _first_daily_ticker(spark, root)
    bars = cl.clean_daily_bars(_landed_of(spark, root, ticker))
    return ind.smooth_close(bars, lambda df: df.where(F.col("ticker") == ticker), 30, "sma", 20)


# ---- serving reads -----------------------------------------------------------

def training_data(spark: SparkSession, root: str) -> DataFrame:
    out = sc.training_data(_feature_plan(spark, root, RANGE_START, AS_OF_DATE), RANGE_START, AS_OF_DATE)
    return out.select("ticker", "date", "close", "daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")


def trailing_training_data(spark: SparkSession, root: str) -> DataFrame:
    t = _first_daily_ticker(spark, root)
    return sc.trailing_training_data(_features_of(spark, root, t), t, AS_OF_DATE, 90).select("ticker", "date", "close", "rsi_14", "daily_return")


def ticker_series(spark: SparkSession, root: str) -> DataFrame:
    t = _first_daily_ticker(spark, root)
    return sc.ticker_series(_features_of(spark, root, t), t).select("ticker", "date", "close", "rsi_14")


def ticker_range(spark: SparkSession, root: str) -> DataFrame:
    t = _first_daily_ticker(spark, root)
    return sc.ticker_range(sv.to_serving_types(_features_of(spark, root, t)), t, RANGE_START, date(2024, 12, 31))


def changed_since(spark: SparkSession, root: str) -> DataFrame:
    serving = _two_load_serving(spark, root)
    return sc.changed_since(serving, FIRST_LOAD_TS + timedelta(days=1)).select("ticker", "date", "close", "updated_at")


def latest_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    return sc.latest_per_ticker(_feature_plan(spark, root))


def recent_bars(spark: SparkSession, root: str) -> DataFrame:
    t = _first_daily_ticker(spark, root)
    return sc.recent_bars(_features_of(spark, root, t), t, 30)


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    day = jobs.feature_table(spark, root).last_date()
    return sc.top_performers(_feature_plan(spark, root, day, day), None, 10)


def rsi_search(spark: SparkSession, root: str) -> DataFrame:
    return sc.rsi_search(_feature_plan(spark, root), 0.0, 30.0)


def paginate(spark: SparkSession, root: str) -> DataFrame:
    return sc.paginate(_feature_plan(spark, root), 0, 100, "date").select("ticker", "date", "close")


def signal_labels(spark: SparkSession, root: str) -> DataFrame:
    return sc.signal_labels(_feature_plan(spark, root))


def ml_feature_view(spark: SparkSession, root: str) -> DataFrame:
    return sc.ml_feature_view(_feature_plan(spark, root, RANGE_START), None, RANGE_START, None)


def lookback_window(spark: SparkSession, root: str) -> DataFrame:
    return sc.lookback_window(_features(spark, root), 60).select("ticker", "date", "close")


# ---- aggregates ----------------------------------------------------------------

def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return sm.daily_market_summary(_feature_plan(spark, root))


def ticker_stats(spark: SparkSession, root: str) -> DataFrame:
    return sm.ticker_stats(_feature_plan(spark, root, RANGE_START, AS_OF_DATE), RANGE_START, AS_OF_DATE)


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return sm.sharpe_ratio(sm.ticker_stats(_feature_plan(spark, root, RANGE_START, AS_OF_DATE), RANGE_START, AS_OF_DATE))


def snapshot_summary(spark: SparkSession, root: str) -> DataFrame:
    return sm.snapshot_summary(_feature_plan(spark, root))


def baseline_profile(spark: SparkSession, root: str) -> DataFrame:
    base, profile = jobs.snapshot_baseline(_feature_plan(spark, root), None, CUTOFF)
    return profile


def feature_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sm.feature_histogram(_features(spark, root))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    return sm.table_census(_feature_plan(spark, root))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    cfg = _t(spark, root, tb.TICKER_CONFIG)
    requested = cfg.where(F.coalesce(F.col("enabled"), F.lit(True)))
    return sm.run_summary(requested, _feature_plan(spark, root))


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sm.run_metrics(_t(spark, root, tb.RUN_LOG))


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    landed = _t(spark, root, tb.LANDED_BARS).select(daily_ticker(F.col("source_file")).alias("ticker"))
    return sm.ticker_coverage(
        _t(spark, root, tb.TICKER_CONFIG), landed, _bars(spark, root), _feature_plan(spark, root), _t(spark, root, tb.TICKS)
    )


def oversold_screen(spark: SparkSession, root: str) -> DataFrame:
    feats = _features(spark, root)
    day = feats.agg(F.max("date").alias("_d"))
    on_day = feats.join(F.broadcast(day), F.col("date") == F.col("_d"))
    labelled = sc.signal_labels(on_day).where(F.col("rsi_signal") == "oversold").select("ticker")
    last = on_day.join(labelled, "ticker", "left_semi").select("ticker", "close", "rsi_14", "_d")
    window_rows = feats.join(F.broadcast(day), F.col("date").between(F.date_sub(F.col("_d"), 90), F.col("_d"))).drop("_d")
    window_rows = window_rows.join(labelled, "ticker", "left_semi")
    sharpe = sm.sharpe_ratio(sm.ticker_stats(window_rows, date(1900, 1, 1), date(9999, 12, 31))).select("ticker", "sharpe")
    score = qa.quality_report(_bars(spark, root).join(labelled, "ticker", "left_semi")).select("ticker", "score")
    return (
        last.join(sharpe, "ticker", "left")
        .join(score, "ticker", "left")
        .select("ticker", "close", "rsi_14", "sharpe", "score")
        .orderBy("rsi_14", "ticker")
    )


# ---- quality -----------------------------------------------------------------------

def ohlc_violations(spark: SparkSession, root: str) -> DataFrame:
    return qa.ohlc_violations(_bars(spark, root))


def outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return qa.outliers_iqr(_bars(spark, root))


def outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    return qa.outliers_zscore(_bars(spark, root))


def range_warnings(spark: SparkSession, root: str) -> DataFrame:
    return qa.range_warnings(_bars(spark, root))


def date_gaps(spark: SparkSession, root: str) -> DataFrame:
    return qa.date_gaps(_bars(spark, root))


def min_rows_check(spark: SparkSession, root: str) -> DataFrame:
    return qa.min_rows_check(_bars(spark, root), cl.clean_intraday_bars(_t(spark, root, tb.LANDED_INTRADAY)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.quality_report(_bars(spark, root))


def recent_quality(spark: SparkSession, root: str) -> DataFrame:
    return qa.recent_quality(sv.to_serving_types(_features(spark, root)), 100)


def intraday_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every intraday series, each interval of a ticker apart."""
    return qa.intraday_quality_report(cl.clean_intraday_bars(_t(spark, root, tb.LANDED_INTRADAY)))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days without a usable dollar rate, and the rates that their dollar bars got instead."""
    return fxop.fx_rate_gaps(_bars(spark, root), _t(spark, root, tb.FX_RATES))


def column_completeness(spark: SparkSession, root: str) -> DataFrame:
    return qa.column_completeness_of_latest(_feature_plan(spark, root), jobs.FEATURE_COLUMNS)


def landing_freshness(spark: SparkSession, root: str) -> DataFrame:
    landed = _t(spark, root, tb.LANDED_BARS).select(daily_ticker(F.col("source_file")).alias("ticker"), "landed_at")
    return qa.landing_freshness(landed, _t(spark, root, tb.TICKER_CONFIG), AS_OF, 24.0)


def row_freshness(spark: SparkSession, root: str) -> DataFrame:
    return qa.row_freshness(_two_load_serving(spark, root), AS_OF)


def health_score(spark: SparkSession, root: str) -> DataFrame:
    return qa.health_score(_two_load_serving(spark, root), _t(spark, root, tb.TICKER_CONFIG), AS_OF, False)


def output_gate(spark: SparkSession, root: str) -> DataFrame:
    return qa.output_gate(_feature_plan(spark, root), AS_OF_DATE)


# ---- serving table -----------------------------------------------------------------

def to_serving_types(spark: SparkSession, root: str) -> DataFrame:
    return _serving_rows(spark, root)


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Failed rules of every serving row; the rejected rows are also written to a table of their own."""
    checked = tb.materialize(sv.constraint_failures(_serving_rows(spark, root)))
    replace_table(checked.where(~F.col("accepted")), os.path.join(_run_dir(spark, "constraints"), "serving_rejects"))
    return checked.select("ticker", "date", "failed", "accepted")


def _synced(spark: SparkSession, root: str) -> SnapshotTable:
    """The stored serving table after two loads; the second one is followed by a drift check."""
    out = _run_dir(spark, "sync")
    feats = _features(spark, root)
    known = feats.where(F.col("date") <= F.lit(CUTOFF))
    jobs.sync_serving(known, out, FIRST_LOAD_TS, check_drift=False)
    jobs.sync_serving(feats, out, SECOND_LOAD_TS, baseline=known)
    return SnapshotTable(spark, os.path.join(out, "serving"))


def sync_serving_table(spark: SparkSession, root: str) -> DataFrame:
    return _synced(spark, root).read()


def feature_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows that landings since KNOWN_AT added, removed or changed."""
    landed, rates = _t(spark, root, tb.LANDED_BARS), _t(spark, root, tb.FX_RATES)
    known = sv.to_serving_types(jobs.daily_feature_plan(landed.where(F.col("landed_at") < F.lit(KNOWN_AT)), rates))
    return sv.restatements(replace_table(known, _run_dir(spark, "known"), sort_cols=("ticker", "date")), _serving_rows(spark, root))


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a dry-run load of all feature rows: total, loaded, rejected and 1000-row batches."""
    return jobs.preview_load(_feature_plan(spark, root), None, SECOND_LOAD_TS).summary


def incremental_load_ranges(spark: SparkSession, root: str) -> DataFrame:
    from marketweave.operators.policy import incremental_ranges

    return incremental_ranges(_t(spark, root, tb.TICKER_CONFIG), _bars(spark, root), RANGE_START, AS_OF_DATE + timedelta(days=1))


def effective_ticker_policy(spark: SparkSession, root: str) -> DataFrame:
    return al.effective_ticker_policy(_t(spark, root, tb.TICKER_CONFIG))


def seed_ticker_policy(spark: SparkSession, root: str) -> DataFrame:
    seeds = _t(spark, root, tb.LANDED_BARS).select(daily_ticker(F.col("source_file")).alias("ticker")).distinct()
    out = al.seed_ticker_policy(_t(spark, root, tb.TICKER_CONFIG), seeds, AS_OF)
    return out.select("ticker", "requires_approval", "enabled", "drift_threshold", "psi_threshold", "min_retrain_interval_hours")


def evolve_serving_schema(spark: SparkSession, root: str) -> DataFrame:
    out = al.evolve_schema(_t(spark, root, tb.ALERTS), al.ALERT_COLUMN_DEFAULTS)
    return out.select("id", "alpha", "acknowledged")


# ---- drift ---------------------------------------------------------------------------

def ks_test(spark: SparkSession, root: str) -> DataFrame:
    return dr.ks_test(_default_long(spark, root))


def psi(spark: SparkSession, root: str) -> DataFrame:
    return dr.psi(_default_long(spark, root))


def drift_score(spark: SparkSession, root: str) -> DataFrame:
    long = _default_long(spark, root)
    return dr.drift_score(dr.ks_test(long), dr.psi(long)).select("ticker", "feature", "score", "severity")


def capped_sample(spark: SparkSession, root: str) -> DataFrame:
    _, summary = dr.capped_sample(_default_long(spark, root))
    return summary


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return _default_drift(spark, root)


def ticker_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    return dr.ticker_drift_summary(_default_drift(spark, root))


def policy_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.policy_feature_drift(_default_drift(spark, root), al.effective_ticker_policy(_t(spark, root, tb.TICKER_CONFIG)))


def common_tickers(spark: SparkSession, root: str) -> DataFrame:
    feats = _features(spark, root)
    return dr.common_tickers(feats.where(F.col("date") <= F.lit(CUTOFF)), feats.where(F.col("date") > F.lit(CUTOFF)))


def moment_drift(spark: SparkSession, root: str) -> DataFrame:
    feats = _features(spark, root)
    return dr.moment_drift(feats.where(F.col("date") <= F.lit(CUTOFF)), feats.where(F.col("date") > F.lit(CUTOFF)))


def split_half_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.split_half_drift(_bars(spark, root))


def zscore_drift(spark: SparkSession, root: str) -> DataFrame:
    return dr.zscore_drift(_serving_rows(spark, root))


def drift_distributions(spark: SparkSession, root: str) -> DataFrame:
    win = dr.zscore_windows(sv.to_serving_types(_features(spark, root))).select("ticker", "side", F.col("daily_return").cast("double").alias("daily_return"))
    bounds = win.where(F.col("daily_return").isNotNull()).groupBy("ticker").agg(
        F.min("daily_return").alias("lo"), F.max("daily_return").alias("hi")
    )
    k = 20
    width = (F.col("hi") - F.col("lo")) / F.lit(k)
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("daily_return") - F.col("lo")) / width), F.lit(k - 1))
    )
    counts = (
        win.where(F.col("daily_return").isNotNull())
        .join(bounds, "ticker")
        .groupBy("ticker", "side", idx.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    grid = bounds.select(
        "ticker",
        "lo",
        width.alias("width"),
        F.explode(F.array(F.lit(dr.BASELINE), F.lit(dr.CURRENT))).alias("side"),
    ).withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    return grid.join(counts, ["ticker", "side", "bin"], "left").select(
        "ticker",
        "side",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_hi"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("count"),
    )


def _drift_run(spark: SparkSession, root: str) -> jobs.DriftRun:
    feats = _features(spark, root)
    base, _ = jobs.snapshot_baseline(feats, None, CUTOFF)
    return jobs.run_drift_monitor(base, feats, AS_OF)


def drift_monitor_run(spark: SparkSession, root: str) -> DataFrame:
    out = _run_dir(spark, "drift")
    feats = _features(spark, root)
    base, _ = jobs.snapshot_baseline(feats, os.path.join(out, "baseline"), CUTOFF)
    run = jobs.run_drift_monitor(base, feats, AS_OF)
    log_path = os.path.join(out, "model_health_alerts")
    tb.read_table(spark, root, tb.ALERTS).write.mode("overwrite").parquet(log_path)
    jobs.record_drift_run(run, spark, AS_OF, log_path, os.path.join(out, "drift_run"))
    return run.alerts


def snapshot_baseline(spark: SparkSession, root: str) -> DataFrame:
    out = _run_dir(spark, "baseline")
    _, profile = jobs.snapshot_baseline(_features(spark, root), os.path.join(out, "baseline"), None)
    return profile


# ---- alerts and retraining ------------------------------------------------------------

def approval_lookup(spark: SparkSession, root: str) -> DataFrame:
    tickers = dr.ticker_drift_summary(_default_drift(spark, root)).select("ticker")
    return al.approval_lookup(tickers, _t(spark, root, tb.TICKER_CONFIG))


def retrain_cooldown(spark: SparkSession, root: str) -> DataFrame:
    return al.retrain_cooldown(_t(spark, root, tb.TICKER_CONFIG).select("ticker"), _t(spark, root, tb.RETRAINING_JOBS), AS_OF)


def _decisions(spark: SparkSession, root: str, summary: DataFrame) -> DataFrame:
    cfg = _t(spark, root, tb.TICKER_CONFIG)
    approvals = al.approval_lookup(summary.select("ticker"), cfg)
    cooldown = al.retrain_cooldown(summary.select("ticker"), _t(spark, root, tb.RETRAINING_JOBS), AS_OF)
    return al.retrain_decisions(summary, approvals, cooldown, False)


def retrain_decisions(spark: SparkSession, root: str) -> DataFrame:
    return _decisions(spark, root, dr.ticker_drift_summary(_default_drift(spark, root)))


def retrain_requests(spark: SparkSession, root: str) -> DataFrame:
    summary = dr.ticker_drift_summary(_default_drift(spark, root))
    decisions = _decisions(spark, root, summary)
    jobs_t = _t(spark, root, tb.RETRAINING_JOBS)
    manual = jobs_t.where((F.col("triggered_by") == "manual") & (F.col("status") == "pending")).select(
        "ticker", F.lit("manual").alias("reason")
    ).distinct()
    return al.retrain_requests(decisions, summary, manual, AS_OF)


def retrain_job_log(spark: SparkSession, root: str) -> DataFrame:
    return al.retrain_job_log(_t(spark, root, tb.RETRAINING_JOBS))


def retrain_trigger(spark: SparkSession, root: str) -> DataFrame:
    out = _run_dir(spark, "retrain")
    run = _drift_run(spark, root)
    _t(spark, root, tb.RETRAINING_JOBS).write.parquet(os.path.join(out, "retraining_jobs"))
    _, _, new_jobs = jobs.retrain_trigger(
        run.summary, _t(spark, root, tb.TICKER_CONFIG), _t(spark, root, tb.RETRAINING_JOBS), AS_OF, False, out
    )
    return new_jobs.select("ticker", "triggered_at", "triggered_by", "drift_severity", "status")


def manual_retrain_run(spark: SparkSession, root: str) -> DataFrame:
    """Decisions on people's retraining requests; accepted ones get a job in the log."""
    out = _run_dir(spark, "manual-retrain")
    past = _t(spark, root, tb.RETRAINING_JOBS)
    past.write.parquet(os.path.join(out, "retraining_jobs"))
    return jobs.run_manual_retrains(_t(spark, root, tb.MANUAL_RETRAINS), past, out)


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    drift = _default_drift(spark, root)
    summary = dr.ticker_drift_summary(drift)
    return al.alert_digest(drift, summary, _decisions(spark, root, summary))


def acknowledge_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _first_ticker_of(spark, root, tb.ALERTS)
    path = os.path.join(_run_dir(spark, "acknowledge"), tb.ALERTS)
    out, _ = jobs.acknowledge_alert_table(_t(spark, root, tb.ALERTS), t, "auto_system", AS_OF, path)
    return out.select("id", "ticker", "acknowledged", "acknowledged_by", "acknowledged_at", "changed")


def model_health(spark: SparkSession, root: str) -> DataFrame:
    return al.model_health(_t(spark, root, tb.ALERTS), AS_OF, 24.0, 100)


def list_alerts(spark: SparkSession, root: str) -> DataFrame:
    return al.list_alerts(_t(spark, root, tb.ALERTS), None, None, 50).select("id", "ticker", "feature", "p_value", "severity", "detected_at")


def retraining_history(spark: SparkSession, root: str) -> DataFrame:
    t = _first_ticker_of(spark, root, tb.RETRAINING_JOBS)
    return al.retraining_history(_t(spark, root, tb.RETRAINING_JOBS), t, 20).select("id", "ticker", "triggered_at", "status", "ml_api_status")


def append_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = _drift_run(spark, root)
    out = al.append_alerts(_t(spark, root, tb.ALERTS), run.alerts, AS_OF)
    return out.select("id", "ticker", "feature", "alpha", "acknowledged", "detected_at")


def open_alert_backlog(spark: SparkSession, root: str) -> DataFrame:
    return al.open_alert_backlog(_t(spark, root, tb.ALERTS), AS_OF)


def retrain_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return al.retrain_outcome_summary(_t(spark, root, tb.RETRAINING_JOBS))


def operations_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Failed rules of every policy and job row; the rejected rows are also written to a table of their own."""
    checked = al.operations_constraints(_t(spark, root, tb.TICKER_CONFIG), _t(spark, root, tb.RETRAINING_JOBS))
    replace_table(checked.where(~F.col("accepted")), os.path.join(_run_dir(spark, "constraints"), "operations_rejects"))
    return checked


def drift_response_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from each drift alert until a retraining job started, and until one completed."""
    return al.drift_response_times(_t(spark, root, tb.ALERTS), _t(spark, root, tb.RETRAINING_JOBS))


# ---- streams -------------------------------------------------------------------------------
# File stream sources list a folder or a glob; each landed table is one file, so the
# source is the glob that matches exactly that file.

def _file_glob(root: str, name: str) -> str:
    return os.path.join(root, f"{name}[.]parquet")


def live_ticks(spark: SparkSession, root: str) -> DataFrame:
    from marketweave.streaming.live_ticks import run_live_ticks

    return run_live_ticks(spark, _file_glob(root, tb.TICKS), _run_dir(spark, "live-ticks"), max_files_per_trigger=None)


def stream_tick_bars(spark: SparkSession, root: str) -> DataFrame:
    """Ticks arrive as a stream and become five-minute bars."""
    from marketweave.streaming.tick_bars import run_tick_bars

    return run_tick_bars(spark, _file_glob(root, tb.TICKS), _run_dir(spark, "tick-bars"), max_files_per_trigger=None)


def stream_intraday_merge(spark: SparkSession, root: str) -> DataFrame:
    from marketweave.streaming.intraday_merge import run_intraday_merge

    out = run_intraday_merge(spark, _file_glob(root, tb.LANDED_INTRADAY), _run_dir(spark, "intraday-stream"), max_files_per_trigger=None)
    return out.select("ticker", "interval", "date", "close", "return", "sma_5", "sma_20", "rsi_14", "volatility")
