"""Stored layers, the end-of-day job, restatements, manual retraining and tick bars on small made-up rows."""

import os
import random
import tempfile
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketweave.operators.breaker import breaker_open
from marketweave.operators.serving import SERVING_VALUE_COLUMNS, restatements
from marketweave.sources.snapshots import SnapshotTable
from marketweave.plans import jobs
from marketweave.streaming.tick_bars import run_tick_bars

UTC = timezone.utc
LANDED = (
    "source_file string, load_id bigint, landed_at timestamp, bar_time string, open string, high string, "
    "low string, close string, adj_close string, volume string"
)
JOBS = (
    "id bigint, ticker string, triggered_at timestamp, completed_at timestamp, triggered_by string, drift_severity string, "
    "ml_job_id string, ml_api_status string, ml_api_response string, error_message string, status string"
)
CONFIG = (
    "ticker string, requires_approval boolean, enabled boolean, auto_retrain_enabled boolean, is_critical boolean, "
    "drift_threshold decimal(4,3), psi_threshold decimal(4,3), min_retrain_interval_hours int"
)


def _landed(spark, ticker, days, load_id=1, close=None):
    """Made-up daily bars whose prices jump in the last 40 days."""
    rows = []
    for i in range(days):
        price = 100 + i % 7 + (60 + i % 5 * 9 if i >= days - 40 else 0)
        text = close or str(price + 1)
        day = (date(2024, 1, 1) + timedelta(days=i)).isoformat()
        rows.append((f"{ticker}_raw.csv", load_id, datetime(2024, 9, 1, tzinfo=UTC), day, str(price), str(price + 2), str(price - 2), text, None, "100"))
    return spark.createDataFrame(rows, LANDED)


def _rates(spark):
    return spark.createDataFrame([(date(2024, 1, 1), 80.0)], "rate_date date, close double")


def test_breaker_equals_following_every_call(spark):
    rng, start = random.Random(7), datetime(2024, 3, 1, tzinfo=UTC)
    calls, at = [], start
    for i in range(600):
        at += timedelta(seconds=rng.choice([0, 20, 60, 299, 300, 400, 20_000]))
        calls.append((i, "T", at, None, None, None, None, rng.choice(["failed"] * 6 + ["timeout", "success", None]), None, None, "pending"))
    asks = [(i, start + timedelta(seconds=rng.randrange(int((at - start).total_seconds()) + 9000))) for i in range(300)]
    asks += [(300 + i, call[2] + timedelta(seconds=rng.choice([0, 1, 299, 300]))) for i, call in enumerate(calls)]

    def is_open(moment):
        count, last = 0, None
        for call in calls:
            if call[2] > moment or call[7] is None:
                continue
            if count >= 5 and (call[2] - last).total_seconds() >= 300:
                count = 0
            if call[7] == "success":
                count = 0
            else:
                count, last = count + 1, call[2]
        return count >= 5 and (moment - last).total_seconds() < 300

    found = breaker_open(spark.createDataFrame(calls, JOBS), spark.createDataFrame(asks, "request_id bigint, requested_at timestamp"))
    want = {key: is_open(moment) for key, moment in asks}
    assert {r.request_id: r.open for r in found.collect()} == want
    assert len(set(want.values())) == 2


def test_manual_requests_log_one_job_each(spark):
    at = datetime(2024, 3, 1, tzinfo=UTC)
    calls = [(i, "A", at + timedelta(seconds=i), None, None, None, None, "failed", None, None, "failed") for i in range(5)]
    asks = spark.createDataFrame(
        [(1, "A", None, at + timedelta(seconds=3)), (2, "B", "old model", at + timedelta(seconds=10)), (3, "B", "old model", at + timedelta(hours=1))],
        "request_id bigint, ticker string, reason string, requested_at timestamp",
    )
    out = tempfile.mkdtemp(prefix="mw-manual-")
    for _ in range(2):
        decisions = jobs.run_manual_retrains(asks, spark.createDataFrame(calls, JOBS), out)
    assert sorted((r.request_id, r.reason, r.decision, r.status) for r in decisions.collect()) == [
        (1, "manual_api_request", "accepted", "pending"),
        (2, "old model", "blocked", None),
        (3, "old model", "accepted", "pending"),
    ]
    logged = spark.read.parquet(os.path.join(out, "retraining_jobs")).collect()
    assert sorted((r.ticker, r.triggered_by, r.drift_severity) for r in logged) == [("A", "manual", "MANUAL"), ("B", "manual", "MANUAL")]


def test_layers_replace_only_landed_tickers(spark):
    out = tempfile.mkdtemp(prefix="mw-layers-")
    both = _landed(spark, "A.NS", 60).unionByName(_landed(spark, "B.NS", 60))
    first = {(r.ticker, r.layer): r.rows for r in jobs.write_layers(both, _rates(spark), out).collect()}
    assert first == {(t, layer): n for t in ("A.NS", "B.NS") for layer, n in (("raw", 60), ("cleaned", 60), ("final", 11))}
    # All closes of A are junk in the next landing: its cleaned and final bars must go, B's must stay.
    again = jobs.write_layers(_landed(spark, "A.NS", 5, 2, close="n/a"), _rates(spark), out)
    assert {r.layer: (r.rows, r.first_date) for r in again.collect()} == {"raw": (5, date(2024, 1, 1)), "cleaned": (0, None), "final": (0, None)}
    kept = spark.read.parquet(os.path.join(out, "final")).where("date IS NOT NULL")
    assert {r.ticker for r in kept.collect()} == {"B.NS"}


def _end_of_day(spark, landed, out, rates=None):
    config, past = spark.createDataFrame([], CONFIG), spark.createDataFrame([], JOBS)
    report = jobs.run_end_of_day(landed, _rates(spark) if rates is None else rates, config, past, out, datetime(2024, 9, 2, tzinfo=UTC))
    return {r.stage: r for r in report.collect()}


def test_end_of_day_reports_each_stage_and_repeats_cleanly(spark):
    out = tempfile.mkdtemp(prefix="mw-day-")
    landed = _landed(spark, "A.NS", 220).unionByName(_landed(spark, "BAD.NS", 5, close="n/a"))
    first = _end_of_day(spark, landed, out)
    assert [first[s].status for s in ("build", "load", "drift", "retrain")] == ["ok"] * 4
    assert (first["build"].tickers, first["build"].rows, first["build"].rejected) == (1, 171, 1)
    assert first["load"].rows == 171 and first["drift"].tickers == 1
    assert first["drift"].rows > 0 and first["retrain"].rows == 1
    logs = {name: spark.read.parquet(os.path.join(out, name)).count() for name in (jobs.ALERTS, "retraining_decisions")}
    assert logs == {jobs.ALERTS: first["drift"].rows, "retraining_decisions": 1}
    _end_of_day(spark, landed, out)
    assert logs == {name: spark.read.parquet(os.path.join(out, name)).count() for name in logs}


def test_end_of_day_stops_after_an_empty_load_or_a_failure(spark, monkeypatch):
    empty = _end_of_day(spark, _landed(spark, "BAD.NS", 5, close="n/a"), tempfile.mkdtemp(prefix="mw-day-"))
    assert [empty[s].status for s in ("build", "load", "drift", "retrain")] == ["ok", "ok", "skipped", "skipped"]

    def broken(*_args, **_kwargs):
        raise RuntimeError("no drift today")

    monkeypatch.setattr(jobs, "run_drift_monitor", broken)
    out = tempfile.mkdtemp(prefix="mw-day-")
    failed = _end_of_day(spark, _landed(spark, "A.NS", 80), out)
    assert [failed[s].status for s in ("build", "load", "drift", "retrain")] == ["ok", "ok", "failed", "skipped"]
    assert "no drift today" in failed["drift"].error and failed["drift"].rows == 0
    assert SnapshotTable(spark, os.path.join(out, "serving")).read().count() == 31


def test_restatements_name_what_changed(spark):
    def state(*rows):
        values = spark.createDataFrame([(t, date(2024, 1, d), close, rsi) for t, d, close, rsi in rows], "ticker string, date date, close double, rsi_14 double")
        return values.withColumns({c: F.lit(1.0) for c in SERVING_VALUE_COLUMNS if c not in ("close", "rsi_14")})

    before = state(("A", 1, 10.0, None), ("A", 2, 11.0, 50.0), ("A", 3, 12.0, 51.0), ("B", 2, 5.0, 40.0))
    after = state(("A", 1, 10.0, None), ("A", 2, 11.5, None), ("B", 2, 5.0, 40.0), ("B", 3, 6.0, 41.0), ("B", 4, 7.0, 42.0))
    found = sorted((r.ticker, r.date.day, r.change, r.changed_columns, r.close_before, r.close_after) for r in restatements(before, after).collect())
    assert found == [
        ("A", 2, "changed", ["close", "rsi_14"], 11.0, 11.5),
        ("A", 3, "removed", [], 12.0, None),
        ("B", 3, "added", [], None, 6.0),
    ]


def test_tick_bars_take_late_and_repeated_ticks(spark):
    at = datetime(2024, 5, 1, 10, tzinfo=UTC)

    def tick(key, seconds, price):
        return (key, "A", at + timedelta(seconds=seconds), price, at)

    source, out = tempfile.mkdtemp(prefix="mw-ticks-"), tempfile.mkdtemp(prefix="mw-bars-")
    schema = "tick_id bigint, ticker string, ts timestamp, price double, received_at timestamp"

    def arrive(*ticks):
        spark.createDataFrame(list(ticks), schema).coalesce(1).write.mode("append").parquet(source)
        bars = run_tick_bars(spark, source, out).orderBy("bar_start").collect()
        return [((r.bar_start.minute), r.open, r.high, r.low, r.close, r.ticks) for r in bars]

    assert arrive(tick(1, 10, 5.0), tick(2, 299, 7.0), tick(3, 300, 1.0), tick(4, 310, None)) == [(0, 5.0, 7.0, 5.0, 7.0, 2), (5, 1.0, 1.0, 1.0, 1.0, 1)]
    # A repeated tick, one that is late by a bar, and an hour that is new: a restart reads only these.
    assert arrive(tick(2, 299, 7.0), tick(5, 0, 0.0), tick(6, 4000, 2.0)) == [
        (0, 0.0, 7.0, 0.0, 7.0, 3),
        (5, 1.0, 1.0, 1.0, 1.0, 1),
        (5, 2.0, 2.0, 2.0, 2.0, 1),
    ]
