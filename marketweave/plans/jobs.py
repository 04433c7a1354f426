"""Whole jobs: read landed tables, run the operators, write the results.

Each job is one lazy plan per output; Spark schedules and retries the tasks.
Outputs go to folders the caller names, replaced as a whole or appended by
new keys only, so a rerun after a lost executor or a failed attempt leaves the
same tables behind.
"""

from __future__ import annotations

import os
import time
import zlib
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketweave.operators.alerts import (
    acknowledge_alerts,
    approval_lookup,
    drift_alert_rows,
    manual_decisions,
    manual_job_rows,
    new_job_rows,
    retrain_cooldown,
    retrain_decisions,
    retrain_requests,
)
from marketweave.functions.parsing import bar_date, daily_ticker
from marketweave.operators.clean import clean_daily_bars, clean_intraday_bars, merge_keep_last
from marketweave.operators.drift import (
    MONITORED_FEATURES,
    common_tickers,
    feature_drift,
    sides_from,
    ticker_drift_summary,
)
from marketweave.operators.fx import fx_convert
from marketweave.operators.indicators import daily_features, intraday_features
from marketweave.operators.screens import lookback_window
from marketweave.operators.serving import constraint_failures, to_serving_types, upsert_serving
from marketweave.operators.summaries import feature_profile
from marketweave.plans.serving_table import load_serving
from marketweave.sources.landed_csv import write_layer
from marketweave.sources.sinks import append_new_keys, replace_table
from marketweave.sources.snapshots import SnapshotTable
from marketweave.sources.tables import ALERTS, DEFAULT_AS_OF, materialize

BASELINE_CUTOFF = date(2024, 6, 30)
# Rows per load request when the serving table is exported in batches.
SYNC_BATCH_ROWS = 1000
FEATURE_COLUMNS = (
    "ticker", "date", "open", "high", "low", "close", "adj_close", "volume", "fx_rate", "converted",
    "daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility",
)


def daily_feature_plan(landed_bars: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Landed daily text and FX rates -> the feature table (lazy)."""
    bars = fx_convert(clean_daily_bars(landed_bars), fx_rates)
    return daily_features(bars).select(*FEATURE_COLUMNS)


def feature_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """The stored feature table in a folder of tables; the daily job keeps it there."""
    return SnapshotTable(spark, os.path.join(folder, "features"))


@dataclass
class DailyRun:
    features: DataFrame
    run_log: DataFrame


def run_daily_job(
    landed_bars: DataFrame,
    fx_rates: DataFrame,
    out_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
) -> DailyRun:
    """Build the feature table, store it as `{out_dir}/features` by month and append one run-log row
    per landed ticker to `{out_dir}/run_log` (ok, rows). A ticker without valid bars is
    logged as failed; it does not stop the run.

    A retry of a run keeps its run_id and adds no log rows; another run needs another one.
    By default the id follows from out_dir and the instant as_of."""
    spark = landed_bars.sparkSession
    started = time.monotonic()
    table = feature_table(spark, out_dir)
    table.replace_all(daily_feature_plan(landed_bars, fx_rates))
    feats = table.read()
    elapsed = time.monotonic() - started
    run_id = run_id or f"run-{as_of:%Y%m%d}-{zlib.crc32(f'{out_dir} {as_of.isoformat()}'.encode()) % 16**6:06x}"
    tickers = landed_bars.select(daily_ticker(F.col("source_file")).alias("ticker")).distinct()
    counts = feats.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    log = tickers.join(counts, "ticker", "left").select(
        F.lit(run_id).alias("run_id"),
        "ticker",
        (F.coalesce(F.col("rows"), F.lit(0)) > 0).alias("ok"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(elapsed).alias("run_seconds"),
        F.lit(as_of).cast("timestamp").alias("finished_at"),
    )
    log_path = os.path.join(out_dir, "run_log")
    append_new_keys(log_path, log, ["run_id", "ticker"])
    return DailyRun(feats, spark.read.parquet(log_path))


def run_intraday_job(landed_intraday: DataFrame, out_dir: str) -> DataFrame:
    """Build intraday features and write them partitioned by ticker and interval."""
    feats = intraday_features(clean_intraday_bars(landed_intraday))
    path = os.path.join(out_dir, "intraday_features")
    feats.sortWithinPartitions("ticker", "interval", "date").write.mode("overwrite").partitionBy("ticker", "interval").parquet(path)
    return feats.sparkSession.read.schema(feats.schema).parquet(path).select(*feats.columns)


@dataclass
class LoadPreview:
    serving: DataFrame
    summary: DataFrame


def preview_load(features: DataFrame, stored: DataFrame | None, run_ts: datetime) -> LoadPreview:
    """What a load would leave in the serving table, and its counts; writes nothing."""
    checked = constraint_failures(to_serving_types(features))
    summary = checked.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("accepted")).alias("loaded"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    summary = summary.withColumn("batches", F.ceil(F.col("total") / F.lit(SYNC_BATCH_ROWS)).cast("long")).withColumn("dry_run", F.lit(True))
    return LoadPreview(upsert_serving(stored, checked.where(F.col("accepted")), run_ts), summary)


def sync_serving(features: DataFrame, out_dir: str, run_ts: datetime, baseline: DataFrame | None = None, check_drift: bool = True) -> dict:
    """Load feature rows into the serving table `{out_dir}/serving`; returns the load's stored summary.

    A load that wrote rows is followed by a drift check of the table against
    `baseline`, unless the caller checks for drift itself.
    """
    table = SnapshotTable(features.sparkSession, os.path.join(out_dir, "serving"))
    report = load_serving(features, table, run_ts)
    if check_drift and report["periods"]:
        drift_after_load(table.read(), baseline, run_ts, os.path.join(out_dir, ALERTS), os.path.join(out_dir, "drift_run"))
    return report


def snapshot_baseline(features: DataFrame, path: str | None, cutoff: date | None = None) -> tuple[DataFrame, DataFrame]:
    """Freeze feature rows up to `cutoff` (all when None) as the drift baseline and
    profile sma_20, rsi_14 and volatility. Returns (baseline, profile)."""
    base = features if cutoff is None else features.where(F.col("date") <= F.lit(cutoff).cast("date"))
    if path is not None:
        base = replace_table(base, path, sort_cols=("ticker", "date"))
    return base, feature_profile(base)


@dataclass
class DriftRun:
    status: str
    alerts: DataFrame
    drift: DataFrame | None
    summary: DataFrame | None
    # One row: tickers_checked, tickers_drifted, alerts.
    totals: DataFrame | None = None


def serving_as_features(serving: DataFrame) -> DataFrame:
    cols = [c for c in serving.columns if c not in ("ticker", "date", "created_at", "updated_at")]
    return serving.select("ticker", "date", *[F.col(c).cast("double").alias(c) for c in cols])


def run_drift_monitor(
    baseline: DataFrame | None,
    current: DataFrame | None,
    run_ts: datetime,
    lookback_days: int = 60,
    alpha: float = 0.05,
    psi_threshold: float = 0.2,
    features: tuple[str, ...] = MONITORED_FEATURES,
    max_tickers: int | None = None,
) -> DriftRun:
    """Compare recent rows with the baseline; one alert row per drifted (ticker, feature).

    Status is 'ok', 'baseline_missing', 'current_missing', 'bad_schema' or 'no_common_tickers'.
    """
    spark = (baseline if baseline is not None else current).sparkSession if (baseline is not None or current is not None) else None
    empty = None
    if spark is not None:
        empty = spark.createDataFrame(
            [],
            "id bigint, ticker string, feature string, p_value double, statistic double, alpha double, "
            "baseline_sample_size int, current_sample_size int, drift_score decimal(5,4), psi decimal(6,4), "
            "severity string, acknowledged boolean, detected_at timestamp",
        )
    if baseline is None:
        return DriftRun("baseline_missing", empty, None, None)
    if current is None:
        return DriftRun("current_missing", empty, None, None)
    if not {"ticker", "date"} <= set(current.columns) or not {"ticker", "date"} <= set(baseline.columns):
        return DriftRun("bad_schema", empty, None, None)
    recent = lookback_window(current, lookback_days)
    tickers = common_tickers(baseline, recent, max_tickers)
    if not tickers.take(1):
        return DriftRun("no_common_tickers", empty, None, None)
    base = baseline.join(tickers, "ticker", "left_semi")
    cur = recent.join(tickers, "ticker", "left_semi")
    drift = materialize(feature_drift(sides_from(base, cur, features), alpha=alpha, psi_threshold=psi_threshold))
    summary = ticker_drift_summary(drift)
    alerts = drift_alert_rows(drift, summary, run_ts, alpha)
    totals = tickers.join(summary.select("ticker", "drifted_count"), "ticker", "left").agg(
        F.count(F.lit(1)).alias("tickers_checked"),
        F.count("drifted_count").alias("tickers_drifted"),
        F.coalesce(F.sum("drifted_count"), F.lit(0)).alias("alerts"),
    )
    return DriftRun("ok", alerts, drift, summary, totals)


def record_drift_run(run: DriftRun, spark: SparkSession, run_ts: datetime, alerts_path: str, run_path: str, error: str | None = None) -> None:
    """Append a drift run's alerts to the log and store its status and totals as one row."""
    checked = drifted = None
    appended = 0
    if run.totals is not None:
        checked, drifted, _ = run.totals.first()
        appended = append_alert_log(alerts_path, run.alerts)
    spark.createDataFrame(
        [(run_ts, run.status, error, checked, drifted, appended)],
        "run_ts timestamp, status string, error string, tickers_checked bigint, tickers_drifted bigint, alerts_appended bigint",
    ).write.mode("overwrite").parquet(run_path)


def drift_after_load(serving: DataFrame, baseline: DataFrame | None, run_ts: datetime, alerts_path: str, run_path: str) -> None:
    """Check a serving table that was just loaded; a failing check is recorded with its error, and the load stands."""
    spark = serving.sparkSession
    try:
        record_drift_run(run_drift_monitor(baseline, serving_as_features(serving), run_ts), spark, run_ts, alerts_path, run_path)
    except Exception as exc:
        record_drift_run(DriftRun("failed", None, None, None), spark, run_ts, alerts_path, run_path, f"{type(exc).__name__}: {exc}")


def append_alert_log(log_path: str, alerts: DataFrame) -> int:
    """Append alerts whose id is not stored yet; a repeated run adds nothing."""
    return append_new_keys(log_path, alerts, ["id"])


def acknowledge_alert_table(alerts: DataFrame, ticker: str, by: str, as_of: datetime, path: str) -> tuple[DataFrame, int]:
    """Acknowledge a ticker's open alerts and store the whole alert table at path.

    Returns the table with its `changed` flags, and how many alerts changed. The new
    rows are computed before the write, so path may be where `alerts` came from.
    """
    flagged = materialize(acknowledge_alerts(alerts, ticker, by, as_of))
    replace_table(flagged.drop("changed"), path)
    return flagged, flagged.where("changed").count()


def retrain_trigger(
    summary: DataFrame,
    config: DataFrame,
    jobs: DataFrame,
    as_of: datetime,
    enable_auto_retrain: bool = False,
    out_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Decisions for every drifted ticker, requests and new pending job rows for triggered ones.

    Returns (decisions, requests, new job rows). With out_dir they are also appended to
    retraining_decisions, retraining_requests and retraining_jobs there; a repeated run adds nothing.
    """
    approvals = approval_lookup(summary.select("ticker"), config)
    cooldown = retrain_cooldown(summary.select("ticker"), jobs, as_of)
    decisions = retrain_decisions(summary, approvals, cooldown, enable_auto_retrain)
    requests = retrain_requests(decisions, summary, None, as_of)
    new_jobs = new_job_rows(decisions, as_of)
    if out_dir is not None:
        decided = decisions.withColumn("decided_at", F.lit(as_of).cast("timestamp"))
        append_new_keys(os.path.join(out_dir, "retraining_decisions"), decided, ["ticker", "decided_at"])
        append_new_keys(os.path.join(out_dir, "retraining_requests"), requests, ["ticker", "requested_at"])
        append_new_keys(os.path.join(out_dir, "retraining_jobs"), new_jobs, ["id"])
    return decisions, requests, new_jobs


def run_manual_retrains(requests: DataFrame, jobs: DataFrame, out_dir: str) -> DataFrame:
    """Decide on people's retraining requests and append a pending job for each accepted one.

    The jobs go to `{out_dir}/retraining_jobs`; a repeated run appends nothing.
    """
    decisions = materialize(manual_decisions(requests, jobs))
    append_new_keys(os.path.join(out_dir, "retraining_jobs"), manual_job_rows(decisions), ["id"])
    return decisions


def write_layers(landed_bars: DataFrame, fx_rates: DataFrame, out_dir: str) -> DataFrame:
    """Store raw, cleaned and final daily bars by ticker; returns what each layer then holds.

    A ticker's share of a layer replaces what was stored for it, and tickers that
    didn't land now keep theirs. Every landed ticker also gets one row without a
    date, so that its old share goes even if none of its bars is left.
    """
    landed = landed_bars.select(daily_ticker(F.col("source_file")).alias("ticker")).distinct()
    bars = materialize(fx_convert(clean_daily_bars(landed_bars), fx_rates))
    layers = {
        "raw": (merge_keep_last(landed_bars), "bar_time", bar_date(F.col("bar_time"))),
        "cleaned": (bars, "date", F.col("date")),
        "final": (daily_features(bars).select(*FEATURE_COLUMNS), "date", F.col("date")),
    }
    report = None
    for layer, (rows, present, day) in layers.items():
        path = os.path.join(out_dir, layer)
        write_layer(rows.unionByName(landed, allowMissingColumns=True).hint("rebalance", F.col("ticker")), path, "parquet")
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(present).isNotNull())
        held = stored.groupBy("ticker").agg(F.count("*").alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"))
        part = landed.join(held, "ticker", "left").select(
            "ticker", F.lit(layer).alias("layer"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "first_date", "last_date"
        )
        report = part if report is None else report.unionByName(part)
    return report


def run_end_of_day(
    landed_bars: DataFrame,
    fx_rates: DataFrame,
    config: DataFrame,
    jobs: DataFrame,
    out_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    baseline_cutoff: date = BASELINE_CUTOFF,
) -> DataFrame:
    """Build features, load the serving table, check drift and decide on retraining.

    Returns one report row per stage, also kept in `{out_dir}/end_of_day`, with the
    error of a stage that broke off. Later stages are then skipped and earlier results
    stay. Drift and retraining are also skipped if no row was loaded. Alerts and
    decisions are appended to the logs in out_dir; a repeated run adds none twice.
    """
    spark = landed_bars.sparkSession
    made: dict[str, DataFrame | None] = {}

    def build() -> tuple:
        made["features"] = run_daily_job(landed_bars, fx_rates, out_dir, as_of).features
        landed = landed_bars.select(daily_ticker(F.col("source_file")).alias("ticker")).distinct()
        counts = made["features"].agg(F.countDistinct("ticker"), F.count("*")).first()
        return *counts, landed.join(made["features"], "ticker", "left_anti").count()

    def load() -> tuple:
        report = sync_serving(made["features"], out_dir, as_of, check_drift=False)
        serving = SnapshotTable(spark, os.path.join(out_dir, "serving")).read()
        return *serving.agg(F.countDistinct("ticker"), F.count("*")).first(), report["rejected"]

    def drift() -> tuple:
        baseline, _ = snapshot_baseline(made["features"], os.path.join(out_dir, "baseline"), baseline_cutoff)
        run = run_drift_monitor(baseline, made["features"], as_of)
        made["drifted"] = run.summary
        if run.totals is None:
            return 0, 0, 0
        append_alert_log(os.path.join(out_dir, ALERTS), run.alerts)
        checked, _, alerts = run.totals.first()
        return checked, alerts, 0

    def retrain() -> tuple:
        if made["drifted"] is None:
            return 0, 0, 0
        decisions, _, _ = retrain_trigger(made["drifted"], config, jobs, as_of, out_dir=out_dir)
        return *decisions.agg(F.countDistinct("ticker"), F.count("*")).first(), 0

    report, going = [], True
    for position, stage in enumerate((build, load, drift, retrain), 1):
        status, counts, error = "skipped", (0, 0, 0), None
        if going:
            try:
                counts, status = stage(), "ok"
            except Exception as exc:
                status, error = "failed", f"{type(exc).__name__}: {exc}"
            going = status == "ok" and (stage is not load or counts[1] > 0)
        report.append((position, stage.__name__, status, *counts, error))
    schema = "position int, stage string, status string, tickers bigint, rows bigint, rejected bigint, error string"
    return replace_table(spark.createDataFrame(report, schema), os.path.join(out_dir, "end_of_day"))
