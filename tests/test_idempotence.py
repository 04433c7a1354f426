"""Repeating a seed, an append or a schema evolution changes nothing; empty load ranges give no row."""

from datetime import date, datetime, timezone

from marketweave.operators import alerts as al
from marketweave.operators.policy import incremental_ranges

TS = datetime(2024, 12, 1, tzinfo=timezone.utc)
CONFIG = (
    "ticker string, auto_retrain_enabled boolean, requires_approval boolean, is_critical boolean, enabled boolean, "
    "drift_threshold decimal(4,3), psi_threshold decimal(4,3), min_retrain_interval_hours int, last_retrain_at timestamp, "
    "created_at timestamp, updated_at timestamp"
)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_seed_policy_keeps_existing_rows_and_repeats_cleanly(spark):
    cfg = spark.createDataFrame([("A", None, True, None, None, None, None, None, None, TS, TS)], CONFIG)
    seeds = spark.createDataFrame([("A", False), ("B", True)], "ticker string, requires_approval boolean")
    once = al.seed_ticker_policy(cfg, seeds, TS)
    twice = al.seed_ticker_policy(once, seeds, TS)
    assert _rows(once) == _rows(twice)
    got = {r.ticker: r for r in once.collect()}
    assert got["A"].requires_approval is True and got["A"].enabled is None
    assert got["B"].requires_approval is True and got["B"].enabled is True and float(got["B"].psi_threshold) == 0.2


def test_append_alerts_twice_equals_once(spark):
    log = spark.createDataFrame([(1, "A", "rsi_14", 0.5, False, TS)], "id long, ticker string, feature string, alpha double, acknowledged boolean, detected_at timestamp")
    new = spark.createDataFrame([(1, "A", "rsi_14", None, None, None), (2, "B", "macd", None, None, None)],
                                "id long, ticker string, feature string, alpha double, acknowledged boolean, detected_at timestamp")
    once = al.append_alerts(log, new, TS)
    twice = al.append_alerts(once, new, TS)
    assert _rows(once) == _rows(twice) and once.count() == 2
    b = [r for r in once.collect() if r.id == 2][0]
    assert (b.alpha, b.acknowledged) == (0.05, False)


def test_schema_evolution_is_repeatable(spark):
    stored = spark.createDataFrame([(1, "A", None)], "id long, ticker string, alpha double")
    once = al.evolve_schema(stored, al.ALERT_COLUMN_DEFAULTS)
    twice = al.evolve_schema(once, al.ALERT_COLUMN_DEFAULTS)
    assert once.columns == twice.columns and _rows(once) == _rows(twice)
    r = once.collect()[0]
    assert r.alpha is None and r.acknowledged is False


def test_incremental_ranges(spark):
    tickers = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    bars = spark.createDataFrame([("A", date(2024, 12, 30)), ("B", date(2025, 1, 1))], "ticker string, date date")
    got = {r.ticker: (r.range_start, r.range_end) for r in incremental_ranges(tickers, bars, date(2024, 1, 1), date(2025, 1, 2)).collect()}
    assert got == {"A": (date(2024, 12, 31), date(2025, 1, 2)), "C": (date(2024, 1, 1), date(2025, 1, 2))}
