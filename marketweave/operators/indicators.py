"""Technical indicators over keyed bar series.

Every indicator is a window over one series key (`ticker`, or `ticker` and
`interval` for intraday bars) ordered by time, with frames that count rows,
never days. All of them share one partitioning, so the whole feature set costs
one shuffle of the bars by series key followed by local sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketweave.functions.ewm import add_ewms, span_alpha

DAILY_FEATURES = ("daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")
INTRADAY_FEATURES = ("return", "sma_5", "sma_20", "rsi_14", "volatility")


def _series(keys: Sequence[str], time_col: str) -> Window:
    return Window.partitionBy(*keys).orderBy(time_col)


def with_return(df: DataFrame, keys: Sequence[str] = ("ticker",), time_col: str = "date", out: str = "daily_return") -> DataFrame:
    """close / previous close - 1; NULL on the first row and after a zero close."""
    prev = F.lag("close").over(_series(keys, time_col))
    return df.withColumn(out, F.try_divide(F.col("close"), prev) - F.lit(1.0))


def with_sma(df: DataFrame, periods: Sequence[int] = (20, 50), keys: Sequence[str] = ("ticker",), time_col: str = "date") -> DataFrame:
    """sma_N: mean of the last N closes including this row, NULL until N rows exist."""
    cols = {}
    for n in periods:
        frame = _series(keys, time_col).rowsBetween(1 - n, 0)
        cols[f"sma_{n}"] = F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))
    return df.withColumns(cols)


def with_volatility(df: DataFrame, n: int = 20, keys: Sequence[str] = ("ticker",), time_col: str = "date", return_col: str = "daily_return") -> DataFrame:
    """Sample deviation of the last n returns, NULL unless all n exist and are non-null."""
    frame = _series(keys, time_col).rowsBetween(1 - n, 0)
    return df.withColumn(
        "volatility",
        F.when(F.count(return_col).over(frame) == n, F.stddev_samp(return_col).over(frame)),
    )


def with_ema_family(
    df: DataFrame,
    keys: Sequence[str] = ("ticker",),
    time_col: str = "date",
    ema_spans: Sequence[int] = (),
    rsi_period: int | None = 14,
    macd: tuple[int, int] | None = (12, 26),
) -> DataFrame:
    """Exponential means in one pass: ema_<span> columns, the MACD line and RSI.

    RSI smooths gains and losses with a = 1/period, seeded with the first
    difference; it is 100 with no losses, NULL with neither gains nor losses and
    NULL on each series' first `period` rows.
    """
    w = _series(keys, time_col)
    df = df.withColumn("_idx", F.row_number().over(w) - 1)
    specs: list[tuple[str, float, str]] = []
    spans = list(dict.fromkeys(list(ema_spans) + (list(macd) if macd else [])))
    for s in spans:
        specs.append(("close", span_alpha(s), f"_ema_{s}"))
    if rsi_period:
        diff = F.col("close") - F.lag("close").over(w)
        df = df.withColumn("_d", diff)
        df = df.withColumn("_gain", F.when(F.col("_d").isNotNull(), F.greatest(F.col("_d"), F.lit(0.0))))
        df = df.withColumn("_loss", F.when(F.col("_d").isNotNull(), F.greatest(-F.col("_d"), F.lit(0.0))))
        # Seed at the first difference: the first row borrows the second row's value,
        # so the recursion started at row 0 equals one started at row 1 from row 1 on.
        df = df.withColumns(
            {
                "_gain": F.coalesce(F.col("_gain"), F.lead("_gain").over(w)),
                "_loss": F.coalesce(F.col("_loss"), F.lead("_loss").over(w)),
            }
        )
        a = 1.0 / rsi_period
        specs += [("_gain", a, "_gain_s"), ("_loss", a, "_loss_s")]
    if not specs:
        return df.drop("_idx")
    df = add_ewms(df, specs, keys, "_idx")
    cols = {}
    for s in ema_spans:
        cols[f"ema_{s}"] = F.col(f"_ema_{s}")
    if macd:
        cols["macd"] = F.col(f"_ema_{macd[0]}") - F.col(f"_ema_{macd[1]}")
    if rsi_period:
        g, lo = F.col("_gain_s"), F.col("_loss_s")
        rsi = (
            F.when(F.col("_idx") < rsi_period, F.lit(None).cast("double"))
            .when((lo == 0) & (g > 0), F.lit(100.0))
            .when((lo == 0) & (g == 0), F.lit(None).cast("double"))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo))
        )
        cols[f"rsi_{rsi_period}"] = rsi
    df = df.withColumns(cols)
    tmp = ["_idx", "_d", "_gain", "_loss", "_gain_s", "_loss_s"] + [f"_ema_{s}" for s in spans]
    return df.drop(*[c for c in tmp if c in df.columns])


def with_ema(df: DataFrame, span: int = 12, keys: Sequence[str] = ("ticker",), time_col: str = "date") -> DataFrame:
    """Recursive exponential mean of close, seeded with the first close, as column `ema`."""
    out = with_ema_family(df, keys, time_col, ema_spans=[span], rsi_period=None, macd=None)
    return out.withColumnRenamed(f"ema_{span}", "ema")


def daily_features(bars: DataFrame) -> DataFrame:
    """Return, SMA 20/50, RSI 14, MACD 12/26 and volatility 20 per ticker; rows with any
    NULL indicator are dropped after the windows have used them."""
    df = with_return(bars)
    df = with_sma(df, (20, 50))
    df = with_volatility(df, 20)
    df = with_ema_family(df, rsi_period=14, macd=(12, 26))
    keep = F.lit(True)
    for c in DAILY_FEATURES:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def intraday_features(bars: DataFrame) -> DataFrame:
    """Per (ticker, interval), across sessions: return, SMA 5/20, RSI 14, volatility 20."""
    keys = ("ticker", "interval")
    df = with_return(bars, keys, out="return")
    df = with_sma(df, (5, 20), keys)
    df = with_volatility(df, 20, keys, return_col="return")
    df = with_ema_family(df, keys, rsi_period=14, macd=None)
    keep = F.lit(True)
    for c in INTRADAY_FEATURES:
        keep = keep & F.col(c).isNotNull()
    return df.where(keep)


def smooth_close(bars: DataFrame, ticker_filter, n: int = 30, kind: str = "sma", window: int = 20) -> DataFrame:
    """Smoothed close over one ticker's last n bars, oldest first.

    sma allows partial frames inside the slice; ema (span = window) is seeded
    with the slice's first close. Fewer than `window` rows gives NULL throughout.
    """
    one = ticker_filter(bars)
    recent = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    sliced = one.withColumn("_rn", F.row_number().over(recent)).where(F.col("_rn") <= n).drop("_rn")
    w = Window.partitionBy("ticker").orderBy("date")
    sliced = sliced.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    if kind == "sma":
        sm = F.avg("close").over(w.rowsBetween(1 - window, 0))
        out = sliced.withColumn("smoothed", sm)
    elif kind == "ema":
        out = with_ema(sliced, window).withColumnRenamed("ema", "smoothed")
    else:
        raise ValueError("kind must be 'sma' or 'ema'")
    out = out.withColumn("smoothed", F.when(F.col("_rows") >= window, F.col("smoothed")))
    return out.select("date", "close", "smoothed").orderBy("date")
