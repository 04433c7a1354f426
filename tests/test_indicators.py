import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketweave.operators import indicators as ind


def _bars(spark, closes, ticker="AAA"):
    d0 = date(2020, 1, 1)
    rows = [(ticker, d0 + timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def _col(df, name):
    return [r[name] for r in df.orderBy("ticker", "date").collect()]


def _ema_ref(x, a):
    y = np.empty(len(x))
    y[0] = x[0]
    for i in range(1, len(x)):
        y[i] = (1 - a) * y[i - 1] + a * x[i]
    return y


def test_ema_known_answer(spark):
    out = ind.with_ema(_bars(spark, [10, 11, 12, 11, 13]), span=3)
    assert _col(out, "ema") == pytest.approx([10, 10.5, 11.25, 11.125, 12.0625])


def test_ema_long_series_matches_recursion_across_blocks(spark):
    rng = np.random.default_rng(7)
    closes = 100 + np.cumsum(rng.normal(0, 1, 3000))
    closes = np.abs(closes) + 1
    got = np.array(_col(ind.with_ema(_bars(spark, closes), span=12), "ema"))
    want = _ema_ref(closes, 2 / 13)
    assert np.max(np.abs(got - want) / np.abs(want)) < 1e-12


def test_rsi_rising_falling_constant(spark):
    rising = _col(ind.with_ema_family(_bars(spark, range(1, 31)), rsi_period=14, macd=None), "rsi_14")
    falling = _col(ind.with_ema_family(_bars(spark, range(30, 0, -1)), rsi_period=14, macd=None), "rsi_14")
    const = _col(ind.with_ema_family(_bars(spark, [5.0] * 30), rsi_period=14, macd=None), "rsi_14")
    assert rising[:14] == [None] * 14 and rising[14:] == [100.0] * 16
    assert falling[14:] == [0.0] * 16
    assert const == [None] * 30


def test_rsi_matches_seeded_smoothing(spark):
    rng = np.random.default_rng(3)
    closes = 50 + np.cumsum(rng.normal(0, 1, 400))
    got = _col(ind.with_ema_family(_bars(spark, closes), rsi_period=14, macd=None), "rsi_14")
    d = np.diff(closes)
    gs, ls = _ema_ref(np.maximum(d, 0), 1 / 14), _ema_ref(np.maximum(-d, 0), 1 / 14)
    want = 100 - 100 / (1 + gs / ls)
    for g, w in zip(got[14:], want[13:]):
        assert g == pytest.approx(w, rel=1e-9)


def test_return_after_zero_close_and_sma_warmup(spark):
    df = ind.with_sma(ind.with_return(_bars(spark, [1.0, 0.0, 2.0] + [3.0] * 50)), (20, 50))
    ret = _col(df, "daily_return")
    assert ret[0] is None and ret[1] == -1.0 and ret[2] is None
    sma20 = _col(df, "sma_20")
    assert sma20[18] is None and sma20[19] is not None
    assert _col(df, "sma_50")[48] is None and _col(df, "sma_50")[49] is not None


def test_volatility_needs_twenty_returns(spark):
    closes = [100 + (i % 3) for i in range(25)]
    df = ind.with_volatility(ind.with_return(_bars(spark, closes)), 20)
    vol = _col(df, "volatility")
    assert vol[19] is None and vol[20] is not None
    rets = pd.Series(closes).pct_change()
    assert vol[24] == pytest.approx(rets.rolling(20).std().iloc[24])


def test_tickers_are_independent(spark):
    a = _bars(spark, [10, 11, 12, 11, 13], "A")
    b = _bars(spark, [1, 2, 3], "B")
    both = ind.with_ema(a.unionByName(b), span=3)
    alone = ind.with_ema(a, span=3)
    assert _col(both.where(F.col("ticker") == "A"), "ema") == _col(alone, "ema")


def test_daily_features_drop_warmup_rows(spark):
    closes = [100 + math.sin(i / 3) * 5 for i in range(60)]
    out = ind.daily_features(_bars(spark, closes).withColumns({c: F.col("close") for c in ("open", "high", "low")}))
    assert out.count() == 60 - 50 + 1


def test_rsi_survives_a_long_flat_stretch(spark):
    closes = [100 + (i * 7) % 5 for i in range(60)] + [103.0] * 2000
    got = _col(ind.with_ema_family(_bars(spark, closes), rsi_period=14, macd=None), "rsi_14")
    gain = loss = None
    for i in range(1, len(closes)):
        up, down = max(closes[i] - closes[i - 1], 0), max(closes[i - 1] - closes[i], 0)
        gain, loss = (up, down) if gain is None else (gain * 13 / 14 + up / 14, loss * 13 / 14 + down / 14)
        assert i < 14 or got[i] == pytest.approx(100 * gain / (gain + loss), abs=1e-7)
