from datetime import date, datetime, timedelta, timezone

import pytest

from marketweave.operators import alerts as al
from marketweave.operators import quality as qa
from marketweave.operators import serving as sv


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([("t", v) for v in (1.0, 2.0, 4.0, 10.0)], "g string, v double")
    r = qa.exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()[0]
    assert (r.q1, r.q3) == (1.75, 5.5)


def test_date_gaps_report_six_not_five(spark):
    d = date(2024, 1, 1)
    rows = [("T", d), ("T", d + timedelta(days=5)), ("T", d + timedelta(days=11))]
    df = spark.createDataFrame(rows, "ticker string, date date")
    assert [r.gap_days for r in qa.date_gaps(df).collect()] == [6]


def test_min_rows_boundary(spark):
    d = date(2024, 1, 1)
    daily = spark.createDataFrame([("A", d + timedelta(days=i)) for i in range(49)] + [("B", d + timedelta(days=i)) for i in range(50)], "ticker string, date date")
    intra = spark.createDataFrame([], "ticker string, interval string, date timestamp_ntz")
    got = {r.ticker: r.too_short for r in qa.min_rows_check(daily, intra).collect()}
    assert got == {"A": True, "B": False}


def test_cooldown_exactly_six_hours_is_allowed(spark):
    as_of = datetime(2024, 6, 1, 12, tzinfo=timezone.utc)
    jobs = spark.createDataFrame(
        [(1, "A", as_of - timedelta(hours=6), "pending"), (2, "B", as_of - timedelta(hours=5), "pending"), (3, "C", as_of, "failed")],
        "id long, ticker string, triggered_at timestamp, status string",
    )
    tickers = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    got = {r.ticker: r for r in al.retrain_cooldown(tickers, jobs, as_of).collect()}
    assert got["A"].allowed and got["A"].hours_remaining == 0.0
    assert not got["B"].allowed and got["B"].hours_remaining == pytest.approx(1.0)
    assert got["C"].allowed and got["C"].last_pending is None


def test_decisions_first_match_wins(spark):
    summary = spark.createDataFrame([("A", "HIGH"), ("B", "LOW"), ("C", "LOW")], "ticker string, severity string")
    appr = spark.createDataFrame([("A", True), ("B", False), ("C", False)], "ticker string, needs_approval boolean")
    cool = spark.createDataFrame([("A", False), ("B", False), ("C", True)], "ticker string, allowed boolean")
    on = {r.ticker: r.decision for r in al.retrain_decisions(summary, appr, cool, True).collect()}
    off = {r.ticker: r.decision for r in al.retrain_decisions(summary, appr, cool, False).collect()}
    assert on == {"A": "needs_approval", "B": "rate_limited", "C": "trigger"}
    assert set(off.values()) == {"disabled"}


def test_job_log_parses_response(spark):
    # Made-up service replies, including one that is not JSON.
    rows = [(1, "A", "success", '{"job_id": "j1", "id": "x"}'), (2, "A", "success", '{"id": "i2"}'),
            (3, "A", "success", "not json"), (4, "A", "timeout", '{"job_id": "j4"}')]
    df = spark.createDataFrame(rows, "id long, ticker string, ml_api_status string, ml_api_response string")
    got = {r.id: (r.log_status, r.log_job_id) for r in al.retrain_job_log(df).collect()}
    assert got == {1: ("pending", "j1"), 2: ("pending", "i2"), 3: ("pending", "unknown"), 4: ("failed", None)}


def test_upsert_keeps_created_at(spark):
    t1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 2, 1, tzinfo=timezone.utc)
    feats = spark.createDataFrame(
        [("A", date(2024, 1, 1), 1.0, 2.0, 0.5, 1.5, None, 10.0, 0.01, 1.0, 1.0, 50.0, 0.1, 0.02)],
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double, "
        "daily_return double, sma_20 double, sma_50 double, rsi_14 double, macd double, volatility double",
    )
    rows = sv.constraint_failures(sv.to_serving_types(feats))
    first = sv.upsert_serving(None, rows, t1)
    second = sv.upsert_serving(first, rows, t2).collect()[0]
    assert second.created_at.replace(tzinfo=timezone.utc) == t1 and second.updated_at.replace(tzinfo=timezone.utc) == t2


def test_constraint_names_in_rule_order(spark):
    feats = spark.createDataFrame(
        [("A", date(2024, 1, 1), 5.0, 1.0, 2.0, 3.0, None, -1.0, 0.0, 1.0, 1.0, 120.0, 0.0, 0.0),
         ("A", date(2024, 1, 1), 1.0, 2.0, 0.5, 1.5, None, 1.0, 0.0, 1.0, 1.0, 50.0, 0.0, 0.0)],
        "ticker string, date date, open double, high double, low double, close double, adj_close double, volume double, "
        "daily_return double, sma_20 double, sma_50 double, rsi_14 double, macd double, volatility double",
    )
    got = sorted((r.failed for r in sv.enforce_constraints(sv.to_serving_types(feats)).collect()), key=len)
    assert got[0] == ["duplicate_key"]
    assert got[1] == ["high_low", "high_open", "high_close", "rsi_range", "volume_negative", "duplicate_key"]
