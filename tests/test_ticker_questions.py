"""Known answers of the smoothed close, recent quality and the oversold screen on small made-up rows."""

import os
import statistics
import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from marketweave.operators.indicators import smooth_close
from marketweave.operators.quality import SERVING_NULL_COLS, recent_quality
from marketweave.plans import queries


def test_smoothed_close_starts_inside_the_slice(spark):
    bars = spark.createDataFrame([("A", date(2024, 1, d), float(d * d)) for d in range(1, 6)] + [("B", date(2024, 1, 1), 9.0)], "ticker string, date date, close double")

    def smoothed(ticker, kind, window):
        return [r.smoothed for r in smooth_close(bars, lambda df: df.where(F.col("ticker") == ticker), 4, kind, window).collect()]

    assert smoothed("A", "sma", 2) == [4.0, 6.5, 12.5, 20.5]
    # Span 3 halves the distance to each new close: 4, 6.5, 11.25, 18.125.
    assert smoothed("A", "ema", 3) == pytest.approx([4.0, 6.5, 11.25, 18.125])
    assert smoothed("B", "sma", 2) == [None]


def test_recent_quality_forgets_old_rows(spark):
    good = {c: 10.0 for c in SERVING_NULL_COLS if c != "ticker"}
    rows = [("A", date(2024, 1, 1), good | {"high": 1.0}), ("A", date(2024, 1, 2), good), ("A", date(2024, 1, 3), good)]
    rows += [("B", date(2024, 1, 2), good | {"macd": None}), ("B", date(2024, 1, 3), good | {"high": 1.0})]
    names = list(good)
    table = spark.createDataFrame(
        [(ticker, day, *[values[c] for c in names]) for ticker, day, values in rows], "ticker string, date date, " + ", ".join(f"{c} double" for c in names)
    )
    found = {r.ticker: r for r in recent_quality(table, 2).collect()}
    assert (found["A"].rows, found["A"].null_pct, found["A"].ohlc_valid, found["A"].score, found["A"].result) == (2, 0.0, True, 100.0, "pass")
    # One empty cell of 26.
    assert (found["B"].null_pct, found["B"].ohlc_valid, found["B"].result) == (3.85, False, "fail")


def test_oversold_screen_finds_falling_tickers(spark):
    root = tempfile.mkdtemp(prefix="mw-screen-")
    first, landed_at = date(2024, 1, 1), datetime(2024, 9, 1, tzinfo=timezone.utc)
    closes = {"DOWN.NS": [500.0 - 2 * i - i % 2 for i in range(120)], "UP.NS": [100.0 + i for i in range(120)]}
    rows = [
        (f"{ticker}_raw.csv", 1, landed_at, (first + timedelta(days=i)).isoformat(), str(c), str(c + 1), str(c - 1), str(c), str(c), "100")
        for ticker, series in closes.items()
        for i, c in enumerate(series)
    ]
    schema = (
        "source_file string, load_id bigint, landed_at timestamp, bar_time string, open string, high string, "
        "low string, close string, adj_close string, volume string"
    )
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "landed_bars.parquet"))
    spark.createDataFrame([(first, 80.0)], "rate_date date, close double").write.parquet(os.path.join(root, "fx_rates.parquet"))

    # Features start with the 50th bar; all 71 of them lie in the last 90 days.
    down = closes["DOWN.NS"]
    returns = [b / a - 1 for a, b in zip(down[48:], down[49:])]
    (found,) = queries.oversold_screen(spark, root).collect()
    assert (found.ticker, found.close, found.rsi_14, found.score) == ("DOWN.NS", down[-1], 0.0, 100.0)
    assert found.sharpe == pytest.approx(statistics.mean(returns) / statistics.stdev(returns))
