"""Alert log, retraining policy and retraining decisions as table operations.

Per-ticker lookups against the policy and job tables become joins; decisions
are `when` chains over the joined row; log appends fill defaults and skip ids
that are already stored (anti join), so a replayed append changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.operators.breaker import breaker_open
from marketweave.operators.quality import hours_between

# Policy defaults for NULL values and for seeded rows.
POLICY_DEFAULTS: dict[str, object] = {
    "auto_retrain_enabled": False,
    "requires_approval": False,
    "is_critical": False,
    "enabled": True,
    "drift_threshold": 0.05,
    "psi_threshold": 0.2,
    "min_retrain_interval_hours": 6,
}
POLICY_TYPES = {
    "auto_retrain_enabled": "boolean",
    "requires_approval": "boolean",
    "is_critical": "boolean",
    "enabled": "boolean",
    "drift_threshold": "decimal(4,3)",
    "psi_threshold": "decimal(4,3)",
    "min_retrain_interval_hours": "int",
}
SEVERITY_RANK = {"LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}

# Alert-log columns added over time, with their defaults (NULL where none is given).
ALERT_COLUMN_DEFAULTS: list[tuple[str, str, object]] = [
    ("alpha", "double", 0.05),
    ("acknowledged", "boolean", False),
    ("drift_score", "decimal(5,4)", None),
    ("psi", "decimal(6,4)", None),
    ("severity", "string", None),
    ("baseline_sample_size", "int", None),
    ("current_sample_size", "int", None),
    ("acknowledged_by", "string", None),
    ("acknowledged_at", "timestamp", None),
]
SERVING_COLUMN_DEFAULTS: list[tuple[str, str, object]] = [("adj_close", "decimal(12,2)", None)]


def effective_ticker_policy(config: DataFrame) -> DataFrame:
    """Ticker policy with NULLs replaced by the defaults."""
    return config.select(
        "ticker",
        *[F.coalesce(F.col(c), F.lit(v).cast(POLICY_TYPES[c])).cast(POLICY_TYPES[c]).alias(c) for c, v in POLICY_DEFAULTS.items()],
    )


def seed_ticker_policy(config: DataFrame, seeds: DataFrame, run_ts: datetime) -> DataFrame:
    """ticker_config plus each seed row whose ticker is absent, unspecified columns at defaults.

    Existing rows are kept exactly; repeating the seed changes nothing.
    """
    ts = F.lit(run_ts).cast("timestamp")
    fill = {}
    for c, v in POLICY_DEFAULTS.items():
        src = F.col(c) if c in seeds.columns else F.lit(None)
        fill[c] = F.coalesce(src.cast(POLICY_TYPES[c]), F.lit(v).cast(POLICY_TYPES[c]))
    new = seeds.join(config.select("ticker"), "ticker", "left_anti").select(
        "ticker",
        *[fill[c].alias(c) for c in POLICY_DEFAULTS],
        F.lit(None).cast("timestamp").alias("last_retrain_at"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    ).dropDuplicates(["ticker"])
    return config.unionByName(new, allowMissingColumns=True)


def evolve_schema(stored: DataFrame, targets: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Add each missing target column with its default; existing columns are untouched."""
    add = {name: F.lit(default).cast(typ) for name, typ, default in targets if name not in stored.columns}
    return stored.withColumns(add) if add else stored


def approval_lookup(tickers: DataFrame, config: DataFrame) -> DataFrame:
    """needs_approval from the ticker's policy row; no row or NULL means false."""
    cfg = config.select("ticker", F.col("requires_approval").alias("_ra"))
    return tickers.select("ticker").distinct().join(cfg, "ticker", "left").select(
        "ticker", F.coalesce(F.col("_ra"), F.lit(False)).alias("needs_approval")
    )


def retrain_cooldown(tickers: DataFrame, jobs: DataFrame, as_of: datetime, interval_hours: float = 6.0) -> DataFrame:
    """Whether a retrain is allowed given the latest pending job, and hours remaining."""
    pending = jobs.where((F.col("status") == "pending") & F.col("triggered_at").isNotNull()).groupBy("ticker").agg(
        F.max("triggered_at").alias("last_pending")
    )
    out = tickers.select("ticker").distinct().join(pending, "ticker", "left")
    since = hours_between(F.lit(as_of), F.col("last_pending"))
    allowed = F.col("last_pending").isNull() | (since >= interval_hours)
    return out.select(
        "ticker",
        "last_pending",
        since.alias("hours_since"),
        allowed.alias("allowed"),
        F.when(allowed, F.lit(0.0)).otherwise(F.lit(interval_hours) - since).alias("hours_remaining"),
    )


def retrain_decisions(summary: DataFrame, approvals: DataFrame, cooldown: DataFrame, enable_auto_retrain: bool = False) -> DataFrame:
    """First match wins: 'disabled', 'needs_approval', 'rate_limited', else 'trigger'."""
    j = summary.select("ticker", "severity").join(approvals, "ticker", "left").join(cooldown.select("ticker", "allowed"), "ticker", "left")
    decision = (
        F.when(F.lit(not enable_auto_retrain), F.lit("disabled"))
        .when(F.coalesce(F.col("needs_approval"), F.lit(False)), F.lit("needs_approval"))
        .when(~F.coalesce(F.col("allowed"), F.lit(True)), F.lit("rate_limited"))
        .otherwise(F.lit("trigger"))
    )
    return j.select("ticker", "severity", decision.alias("decision"))


def retrain_requests(decisions: DataFrame, summary: DataFrame, manual: DataFrame | None, as_of: datetime) -> DataFrame:
    """Outbox rows: automatic for triggered tickers, plus manual requests (severity 'MANUAL')."""
    ts = F.lit(as_of).cast("timestamp")
    auto = decisions.where(F.col("decision") == "trigger").select("ticker", "severity").join(
        summary.select("ticker", "features"), "ticker", "left"
    ).select(
        "ticker",
        F.lit("drift").alias("reason"),
        "severity",
        F.coalesce(F.col("features"), F.array().cast("array<string>")).alias("features"),
        F.lit("auto_drift").alias("origin"),
        ts.alias("requested_at"),
    )
    if manual is None:
        return auto
    man = manual.select(
        "ticker",
        F.col("reason").cast("string").alias("reason"),
        F.lit("MANUAL").alias("severity"),
        F.array().cast("array<string>").alias("features"),
        F.lit("manual").alias("origin"),
        ts.alias("requested_at"),
    )
    return auto.unionByName(man)


def retrain_job_log(outcomes: DataFrame) -> DataFrame:
    """Job status and service job id from model-service outcomes."""
    ok = F.col("ml_api_status") == "success"
    resp = F.col("ml_api_response")
    job_id = F.get_json_object(resp, "$.job_id")
    alt_id = F.get_json_object(resp, "$.id")
    return outcomes.select(
        "id",
        "ticker",
        F.when(F.coalesce(ok, F.lit(False)), F.lit("pending")).otherwise(F.lit("failed")).alias("log_status"),
        F.when(F.coalesce(ok, F.lit(False)), F.coalesce(job_id, alt_id, F.lit("unknown"))).alias("log_job_id"),
    )


def _pending_jobs(rows: DataFrame, job_id: Column, at: Column, by: str, severity: Column) -> DataFrame:
    """One pending row of the job log per row."""
    nothing = F.lit(None).cast("string")
    return rows.select(
        job_id.alias("id"),
        "ticker",
        at.alias("triggered_at"),
        F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(by).alias("triggered_by"),
        severity.alias("drift_severity"),
        *[nothing.alias(c) for c in ("ml_job_id", "ml_api_status", "ml_api_response", "error_message")],
        F.lit("pending").alias("status"),
    )


def new_job_rows(decisions: DataFrame, as_of: datetime) -> DataFrame:
    """Pending job rows for triggered tickers, with a stable id per (ticker, as_of)."""
    ts = F.lit(as_of).cast("timestamp")
    job_id = F.xxhash64(F.col("ticker"), ts, F.lit("retraining_job"))
    return _pending_jobs(decisions.where(F.col("decision") == "trigger"), job_id, ts, "auto_drift", F.col("severity"))


def manual_decisions(requests: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each request of a person: 'blocked' while the model service keeps failing, else 'accepted'.

    Cooldown and approval only bind automatic retraining.
    """
    held = F.col("open")
    return requests.join(breaker_open(jobs, requests), "request_id").select(
        "request_id",
        "ticker",
        F.coalesce("reason", F.lit("manual_api_request")).alias("reason"),
        "requested_at",
        F.when(held, "blocked").otherwise("accepted").alias("decision"),
        F.when(~held, "pending").alias("status"),
    )


def manual_job_rows(decisions: DataFrame) -> DataFrame:
    """Pending job rows for accepted requests, with a stable id per request."""
    job_id = F.xxhash64(F.col("request_id"), F.lit("manual_retraining"))
    return _pending_jobs(decisions.where(F.col("decision") == "accepted"), job_id, F.col("requested_at"), "manual", F.lit("MANUAL"))


def alert_digest(drift_rows: DataFrame, summary: DataFrame, decisions: DataFrame, top: int = 5) -> DataFrame:
    """One row per drifted ticker: severity, feature count, first five features with
    p-values ('feature (p=0.0123)'), how many more, and the decision as notice."""
    d = drift_rows.where(F.col("drifted"))
    items = d.groupBy("ticker").agg(
        F.array_sort(F.collect_list(F.struct(F.col("p_value").alias("p"), F.col("feature").alias("f")))).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("feature_count"),
    )
    firsts = F.slice("_items", 1, top)
    text = F.array_join(
        F.transform(firsts, lambda s: F.format_string("%s (p=%.4f)", s["f"], s["p"])),
        ", ",
    )
    return (
        items.join(summary.select("ticker", "severity"), "ticker", "left")
        .join(decisions.select("ticker", F.col("decision").alias("notice")), "ticker", "left")
        .select(
            "ticker",
            "severity",
            "feature_count",
            text.alias("top_features"),
            F.greatest(F.col("feature_count") - top, F.lit(0)).cast("int").alias("more"),
            "notice",
        )
    )


def acknowledge_alerts(alerts: DataFrame, ticker: Column | str, by: str, as_of: datetime) -> DataFrame:
    """Mark a ticker's alerts with acknowledged = false as acknowledged by `by` at as_of."""
    tick = F.lit(ticker) if isinstance(ticker, str) else ticker
    change = (F.col("ticker") == tick) & F.coalesce(F.col("acknowledged") == F.lit(False), F.lit(False))
    return alerts.withColumns(
        {
            "changed": change,
            "acknowledged": F.when(change, F.lit(True)).otherwise(F.col("acknowledged")),
            "acknowledged_by": F.when(change, F.lit(by)).otherwise(F.col("acknowledged_by")),
            "acknowledged_at": F.when(change, F.lit(as_of).cast("timestamp")).otherwise(F.col("acknowledged_at")),
        }
    )


def model_health(alerts: DataFrame, as_of: datetime, window_hours: float = 24.0, cap: int = 100) -> DataFrame:
    """Per ticker: 'drifted' when any alert lies in [as_of - window, as_of], the capped
    count and the newest recent alert (ties by greater id)."""
    ts = F.lit(as_of).cast("timestamp")
    lo = ts - F.make_dt_interval(secs=F.lit(window_hours * 3600.0))
    recent = (F.col("detected_at") >= lo) & (F.col("detected_at") <= ts)
    newest = F.max_by(
        F.struct("detected_at", "feature", "severity"), F.when(recent, F.struct("detected_at", "id"))
    )
    agg = alerts.groupBy("ticker").agg(F.count_if(recent).alias("_n"), newest.alias("_latest"))
    return agg.select(
        "ticker",
        F.when(F.col("_n") > 0, F.lit("drifted")).otherwise(F.lit("stable")).alias("status"),
        F.least(F.col("_n"), F.lit(cap)).cast("int").alias("alert_count"),
        F.col("_latest.detected_at").alias("latest_at"),
        F.col("_latest.feature").alias("latest_feature"),
        F.col("_latest.severity").alias("latest_severity"),
    )


def list_alerts(alerts: DataFrame, ticker: str | None = None, feature: str | None = None, limit: int = 50) -> DataFrame:
    """Newest alerts (detected_at, then id, descending), optionally for a ticker and feature."""
    out = alerts
    if ticker is not None:
        out = out.where(F.col("ticker") == ticker)
    if feature is not None:
        out = out.where(F.col("feature") == feature)
    return out.orderBy(F.col("detected_at").desc(), F.col("id").desc()).limit(limit)


def retraining_history(jobs: DataFrame, ticker: str, limit: int = 20) -> DataFrame:
    """A ticker's newest jobs: triggered_at descending (NULLs last), then id descending."""
    return (
        jobs.where(F.col("ticker") == ticker)
        .orderBy(F.col("triggered_at").desc_nulls_last(), F.col("id").desc())
        .limit(limit)
    )


def append_alerts(log: DataFrame, new_rows: DataFrame, run_ts: datetime) -> DataFrame:
    """The log after appending new rows with defaults filled; ids already present are skipped."""
    filled = new_rows.withColumns(
        {
            "alpha": F.coalesce(F.col("alpha"), F.lit(0.05)) if "alpha" in new_rows.columns else F.lit(0.05),
            "acknowledged": F.coalesce(F.col("acknowledged"), F.lit(False)) if "acknowledged" in new_rows.columns else F.lit(False),
            "detected_at": F.coalesce(F.col("detected_at"), F.lit(run_ts).cast("timestamp")) if "detected_at" in new_rows.columns else F.lit(run_ts).cast("timestamp"),
        }
    )
    fresh = filled.join(log.select("id"), "id", "left_anti").dropDuplicates(["id"])
    return log.unionByName(fresh, allowMissingColumns=True)


def open_alert_backlog(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Per ticker with unacknowledged alerts: count, oldest, its age, worst severity, features."""
    open_rows = alerts.where(~F.coalesce(F.col("acknowledged"), F.lit(False)))
    rank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    agg = open_rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("open_count"),
        F.min("detected_at").alias("oldest_at"),
        F.max_by(F.col("severity"), rank[F.col("severity")]).alias("worst"),
        F.array_sort(F.collect_set("feature")).alias("features"),
    )
    return agg.select(
        "ticker", "open_count", "oldest_at", hours_between(F.lit(as_of), F.col("oldest_at")).alias("age_hours"), "worst", "features"
    )


def retrain_outcome_summary(jobs: DataFrame) -> DataFrame:
    """Per ticker: jobs by status and service outcome, last trigger and mean run minutes."""
    st = F.col("status")
    minutes = (F.unix_micros("completed_at") - F.unix_micros("triggered_at")) / F.lit(60_000_000.0)
    return jobs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("jobs"),
        *[F.count_if(st == s).alias(s) for s in JOB_STATUSES],
        F.count_if(F.col("ml_api_status") == "timeout").alias("api_timeouts"),
        F.count_if(F.col("ml_api_status") == "failed").alias("api_failures"),
        F.max("triggered_at").alias("last_triggered"),
        F.avg(minutes).alias("mean_minutes"),
    )


JOB_STATUSES = ("pending", "running", "completed", "failed", "cancelled")


def operations_constraints(config: DataFrame, jobs: DataFrame) -> DataFrame:
    """The rules each policy and job row breaks, in rule order; a NULL passes every rule."""

    def judged(rows: DataFrame, table: str, key: str, rules: dict[str, Column]) -> DataFrame:
        failed = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
        return rows.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), failed.alias("failed"))

    too_long = F.length("ticker") > 20
    policies = judged(config, "ticker_config", "ticker", {
        "ticker_length": too_long,
        "drift_threshold_range": (F.col("drift_threshold") <= 0) | (F.col("drift_threshold") >= 1),
        "psi_threshold_range": F.col("psi_threshold") < 0,
        "interval_range": F.col("min_retrain_interval_hours") < 0,
    })
    job_rows = judged(jobs, "retraining_jobs", "id", {"ticker_length": too_long, "job_status": ~F.col("status").isin(*JOB_STATUSES)})
    return policies.unionByName(job_rows).withColumn("accepted", F.size("failed") == 0)


def drift_response_times(alerts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per (ticker, detected_at): the first job triggered from then on, and hours until it started
    and until any such job completed.

    Alerts and jobs are put in one timeline per ticker, newest first, so the answer is a
    running minimum and no alert is paired with every job.
    """
    raised = alerts.groupBy("ticker", "detected_at").agg(F.countDistinct("feature").alias("features")).withColumn("_at", F.col("detected_at"))
    started = jobs.where(F.col("triggered_at").isNotNull()).select(
        "ticker",
        F.col("triggered_at").alias("_at"),
        F.struct("triggered_at", "id").alias("_job"),
        F.when(F.col("status") == "completed", F.col("completed_at")).alias("_completed"),
    )
    later = Window.partitionBy("ticker").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = raised.unionByName(started, allowMissingColumns=True).withColumns(
        {"_first": F.min("_job").over(later), "_done": F.min("_completed").over(later)}
    )
    return timeline.where(F.col("features").isNotNull()).select(
        "ticker",
        "detected_at",
        "features",
        F.col("_first.id").alias("first_job_id"),
        hours_between(F.col("_first.triggered_at"), F.col("detected_at")).alias("hours_to_start"),
        hours_between(F.col("_done"), F.col("detected_at")).alias("hours_to_complete"),
    )


def drift_alert_rows(drift_rows: DataFrame, summary: DataFrame, run_ts: datetime, alpha: float = 0.05) -> DataFrame:
    """One alert per drifted (ticker, feature), carrying the ticker's severity and a stable id."""
    ts = F.lit(run_ts).cast("timestamp")
    d = drift_rows.where(F.col("drifted")).join(summary.select("ticker", F.col("severity").alias("_tsev")), "ticker")
    return d.select(
        F.xxhash64(F.col("ticker"), F.col("feature"), ts).alias("id"),
        "ticker",
        "feature",
        "p_value",
        "statistic",
        F.lit(alpha).alias("alpha"),
        "baseline_sample_size",
        "current_sample_size",
        F.col("score").try_cast("decimal(5,4)").alias("drift_score"),
        F.col("psi").try_cast("decimal(6,4)").alias("psi"),
        F.col("_tsev").alias("severity"),
        F.lit(False).alias("acknowledged"),
        ts.alias("detected_at"),
    )
