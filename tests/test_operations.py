"""Stored results of the jobs: constraint reports, acknowledgements, retraining, drift checks after loads."""

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest

from marketweave.operators import alerts as al
from marketweave.operators import fx as fxop
from marketweave.operators import quality as qa
from marketweave.sources.snapshots import SnapshotTable
from marketweave.plans import jobs

AS_OF = datetime(2024, 9, 1, 12)
JOBS = (
    "id long, ticker string, triggered_at timestamp, completed_at timestamp, triggered_by string, drift_severity string, "
    "ml_job_id string, ml_api_status string, ml_api_response string, error_message string, status string"
)


def _job(spark, rows):
    """Job rows from (id, ticker, triggered_at, completed_at, status)."""
    return spark.createDataFrame([(i, t, a, c, "auto_drift", None, None, None, None, None, s) for i, t, a, c, s in rows], JOBS)


def _features(spark, days, level, start=date(2024, 1, 1)):
    """Features of tickers A and B; a higher level shifts every value."""
    rows = [
        (t, start + timedelta(days=d), *[level + (d * 7 % 11) / 10] * 4, None, 100.0, 0.01 * (d % 5), *[level + d % 9] * 2, 40.0 + d % 13, 0.5 * (d % 7), 0.02)
        for t in "AB"
        for d in range(days)
    ]
    return spark.createDataFrame(
        rows,
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double, "
        "daily_return double, sma_20 double, sma_50 double, rsi_14 double, macd double, volatility double",
    )


def test_operations_constraints_name_every_broken_rule(spark):
    config = spark.createDataFrame(
        [("A", 0.05, 0.2, 6), ("B" * 21, 1.0, -0.1, -1), ("C", None, None, None)],
        "ticker string, drift_threshold double, psi_threshold double, min_retrain_interval_hours int",
    )
    out = al.operations_constraints(config, _job(spark, [(1, "A", AS_OF, None, "pending"), (2, "A", AS_OF, None, "Pending")])).collect()
    assert {r.row_key: r.failed for r in out} == {
        "A": [],
        "B" * 21: ["ticker_length", "drift_threshold_range", "psi_threshold_range", "interval_range"],
        "C": [],
        "1": [],
        "2": ["job_status"],
    }


def test_drift_response_times_take_the_first_job_from_the_alert_on(spark):
    hour = timedelta(hours=1)
    alerts = spark.createDataFrame(
        [("A", "macd", AS_OF), ("A", "macd", AS_OF), ("A", "rsi_14", AS_OF), ("A", "macd", AS_OF + 9 * hour), ("B", "macd", AS_OF)],
        "ticker string, feature string, detected_at timestamp",
    )
    rows = [
        (1, "A", AS_OF - hour, AS_OF + hour, "completed"),
        (5, "A", AS_OF, None, "failed"),
        (4, "A", AS_OF, None, "completed"),
        (6, "A", AS_OF + 2 * hour, AS_OF + 5 * hour, "completed"),
    ]
    out = al.drift_response_times(alerts, _job(spark, rows)).orderBy("ticker", "detected_at").collect()
    assert [tuple(r)[2:] for r in out] == [(2, 4, 0.0, 5.0), (1, None, None, None), (1, None, None, None)]


def test_acknowledging_rewrites_the_table_it_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="mw-ack-"), "alerts")
    schema = "id long, ticker string, acknowledged boolean, acknowledged_by string, acknowledged_at timestamp"
    spark.createDataFrame([(1, "A", False, None, None), (2, "A", None, None, None), (3, "B", False, None, None)], schema).write.parquet(path)
    _, changed = jobs.acknowledge_alert_table(spark.read.parquet(path), "A", "ops", AS_OF, path)
    assert changed == 1
    assert {r.id: r.acknowledged_by for r in spark.read.parquet(path).collect()} == {1: "ops", 2: None, 3: None}
    assert jobs.acknowledge_alert_table(spark.read.parquet(path), "A", "ops", AS_OF, path)[1] == 0


def test_retraining_keeps_every_decision_and_repeats_cleanly(spark):
    out = tempfile.mkdtemp(prefix="mw-retrain-")
    summary = spark.createDataFrame(
        [("A", ["macd"], 1, 0.9, "CRITICAL"), ("B", ["macd"], 1, 0.4, "MEDIUM"), ("C", ["macd"], 1, 0.4, "MEDIUM")],
        "ticker string, features array<string>, drifted_count int, avg_score double, severity string",
    )
    config = spark.createDataFrame([("B", True)], "ticker string, requires_approval boolean")
    pending = _job(spark, [(1, "C", AS_OF - timedelta(hours=1), None, "pending")])
    for _ in range(2):
        jobs.retrain_trigger(summary, config, pending, AS_OF, True, out)
        stored = {r.ticker: r.decision for r in spark.read.parquet(os.path.join(out, "retraining_decisions")).collect()}
        assert stored == {"A": "trigger", "B": "needs_approval", "C": "rate_limited"}
        assert [r.ticker for r in spark.read.parquet(os.path.join(out, "retraining_requests")).collect()] == ["A"]
        assert [(r.ticker, r.status) for r in spark.read.parquet(os.path.join(out, "retraining_jobs")).collect()] == [("A", "pending")]


def test_a_load_is_followed_by_a_drift_check(spark):
    out = tempfile.mkdtemp(prefix="mw-load-")
    base, shifted = _features(spark, 60, 100.0), _features(spark, 60, 500.0, date(2024, 6, 1))
    report = jobs.sync_serving(shifted, out, AS_OF, baseline=base)
    assert SnapshotTable(spark, os.path.join(out, "serving")).read().count() == 120
    assert (report["total"], report["inserted"], report["rejected"]) == (120, 120, 0)
    run = spark.read.parquet(os.path.join(out, "drift_run")).first()
    assert (run.status, run.error, run.tickers_checked, run.tickers_drifted) == ("ok", None, 2, 2)
    drifted = {(r.ticker, r.feature) for r in spark.read.parquet(os.path.join(out, "model_health_alerts")).collect()}
    assert {(t, f) for t in "AB" for f in ("sma_20", "sma_50")} == drifted and run.alerts_appended == 4


def test_rate_gaps_tell_earlier_later_and_missing_rates(spark):
    day = [date(2024, 1, d) for d in range(1, 7)]
    rates = spark.createDataFrame([(day[1], None), (day[2], 80.0), (day[3], None)], "rate_date date, close double")
    rows = [("USD", day[0]), ("OLD", day[0]), ("USD", day[1]), ("USD", day[2]), ("USD", day[3]), ("X.NS", day[4])]
    bars = spark.createDataFrame(
        [(t, d, 1.0, 1.0, 1.0, 1.0, None, 5.0) for t, d in rows],
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double",
    )
    out = [tuple(r) for r in fxop.fx_rate_gaps(bars, rates).orderBy("date").collect()]
    assert out == [
        (day[0], "no_row", None, 2, 0, 1, 1),
        (day[1], "null_rate", None, 1, 0, 1, 0),
        (day[3], "null_rate", day[2], 1, 1, 0, 0),
        (day[4], "no_row", day[2], 0, 0, 0, 0),
    ]


def test_intraday_quality_judges_intervals_apart(spark):
    start = datetime(2024, 1, 1, 9)
    rows = [("A", "5m", start + timedelta(minutes=5 * i), 10.0, 11.0, 9.0, 10.0, 0.0) for i in range(4)]
    rows += [("A", "1h", start, 10.0, 11.0, 9.0, 12.0, 5.0), ("A", "1h", start + timedelta(hours=121), 10.0, 11.0, 9.0, 10.0, 5.0)]
    bars = spark.createDataFrame(
        rows, "ticker string, interval string, date timestamp_ntz, open double, high double, low double, close double, volume double"
    )
    out = {r.interval: r for r in qa.intraday_quality_report(bars).collect()}
    assert (out["5m"].rows, out["5m"].ohlc_valid, out["5m"].range_valid, out["5m"].score) == (4, True, True, 100.0)
    assert (out["1h"].ohlc_valid, out["1h"].range_valid, out["1h"].score) == (False, False, 50.0)


def test_gate_and_completeness_accept_missing_columns_and_empty_tables(spark):
    rows = spark.createDataFrame([("A", date(2024, 1, 1), 5.0)], "ticker string, date date, close double")
    gate = qa.output_gate(rows, "2024-06-01", 0).first()
    assert (gate.columns_ok, gate.enough_rows, gate.passed) == (False, True, False)
    empty = {r.column: r.complete_pct for r in qa.column_completeness(rows.limit(0), ["close"]).collect()}
    assert empty == {"close": None, "__mean__": None}


def test_completeness_percentages(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, 5.0), (3.0, 1.0)], "a double, b double")
    out = {r.column: (r.nulls, r.complete_pct) for r in qa.column_completeness(rows, ["a", "b"]).collect()}
    assert out == {"a": (0, 100.0), "b": (1, 66.67), "__mean__": (None, pytest.approx(83.34, abs=0.011))}


def test_approval_defaults_to_false(spark):
    tickers = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "ticker string")
    config = spark.createDataFrame([("A", True), ("B", None)], "ticker string, requires_approval boolean")
    assert sorted(map(tuple, al.approval_lookup(tickers, config).collect())) == [("A", True), ("B", False), ("C", False)]
