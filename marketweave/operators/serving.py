"""The typed serving table: casts, constraint checks and upserts on (ticker, date).

Plain Parquet has no MERGE, so an upsert is a full outer join of the stored rows
with the accepted new rows on the key; a load joins and rewrites only the periods
that new rows fall in (`plans/serving_table.py`). Both sides are shuffled once on
(ticker, date); nothing is collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Serving column -> decimal type (precision, scale) of the stored table.
DECIMAL_COLUMNS: dict[str, tuple[int, int]] = {
    "open": (12, 2),
    "high": (12, 2),
    "low": (12, 2),
    "close": (12, 2),
    "adj_close": (12, 2),
    "daily_return": (10, 6),
    "sma_20": (12, 2),
    "sma_50": (12, 2),
    "rsi_14": (6, 2),
    "macd": (12, 4),
    "volatility": (10, 6),
}
SERVING_VALUE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume", "daily_return", "sma_20", "sma_50", "rsi_14", "macd", "volatility")
SERVING_COLUMNS = ("ticker", "date", *SERVING_VALUE_COLUMNS, "created_at", "updated_at")
MAX_TICKER_LENGTH = 20


def _to_decimal(c: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """(decimal value rounded half away from zero, overflow flag). NaN becomes NULL."""
    clean = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    # The cast rounds the double's shortest decimal form half away from zero.
    out = clean.try_cast(f"decimal({precision},{scale})")
    overflow = (c.isNotNull() & ~F.isnan(c) & out.isNull())
    return out, overflow


def to_serving_types(features: DataFrame) -> DataFrame:
    """Prices, adj_close, SMAs as decimal(12,2); return and volatility (10,6); RSI (6,2);
    MACD (12,4); volume truncated to a long. Values too large for their type become
    NULL and set `overflow`."""
    cols = {}
    flags = []
    for name, (p, s) in DECIMAL_COLUMNS.items():
        v, o = _to_decimal(F.col(name).cast("double"), p, s)
        cols[name] = v
        flags.append(o)
    vol = F.col("volume").cast("double")
    vol_ok = vol.isNotNull() & ~F.isnan(vol) & (F.abs(vol) < F.lit(9.2e18))
    cols["volume"] = F.when(vol_ok, vol.cast("long"))
    flags.append(vol.isNotNull() & ~F.isnan(vol) & ~vol_ok)
    overflow = F.lit(False)
    for f in flags:
        overflow = overflow | f
    out = features.select("ticker", F.col("date").cast("date").alias("date"), *[cols[c].alias(c) for c in SERVING_VALUE_COLUMNS], overflow.alias("overflow"))
    return out


def constraint_failures(rows: DataFrame) -> DataFrame:
    """Adds `failed` (names of broken rules, in rule order) and `accepted`.

    A NULL value passes every rule but key_null. duplicate_key fails every row
    whose (ticker, date) occurs more than once in the input.
    """
    dup = F.count(F.lit(1)).over(Window.partitionBy("ticker", "date")) > 1
    rules = [
        ("key_null", F.col("ticker").isNull() | F.col("date").isNull()),
        ("ticker_length", F.length("ticker") > MAX_TICKER_LENGTH),
        ("high_low", F.col("high") < F.col("low")),
        ("high_open", F.col("high") < F.col("open")),
        ("high_close", F.col("high") < F.col("close")),
        ("low_open", F.col("low") > F.col("open")),
        ("low_close", F.col("low") > F.col("close")),
        ("rsi_range", (F.col("rsi_14") < 0) | (F.col("rsi_14") > 100)),
        ("volume_negative", F.col("volume") < 0),
        ("overflow", F.col("overflow")),
        ("duplicate_key", F.col("_dup")),
    ]
    with_dup = rows.withColumn("_dup", dup)
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return with_dup.withColumn("failed", failed).withColumn("accepted", F.size("failed") == 0).drop("_dup")


def enforce_constraints(rows: DataFrame) -> DataFrame:
    return constraint_failures(rows).select("ticker", "date", "failed", "accepted")


def merge_serving(stored: DataFrame | None, accepted: DataFrame, run_ts: datetime, keep_equal: bool = False) -> DataFrame:
    """Stored rows after loading `accepted` at run_ts, with `change`: inserted, changed, unchanged or kept.

    New keys get created_at = updated_at = run_ts; replaced keys keep their
    created_at and get updated_at = run_ts, but with keep_equal a stored row with
    the same values stays as it is. Stored keys without a new row are kept.
    """
    ts = F.lit(run_ts).cast("timestamp")
    new = accepted.select("ticker", "date", F.struct(*SERVING_VALUE_COLUMNS).alias("new"))
    if stored is None:
        return new.select("ticker", "date", "new.*", ts.alias("created_at"), ts.alias("updated_at"), F.lit("inserted").alias("change"))
    old = stored.select("ticker", "date", F.struct(*SERVING_VALUE_COLUMNS).alias("old"), "created_at", "updated_at")
    equal = F.lit(True)
    for c in SERVING_VALUE_COLUMNS:
        equal = equal & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted").when(equal, "unchanged").otherwise("changed")
    stays = F.col("change").isin("kept", "unchanged") if keep_equal else F.col("change") == "kept"
    return (
        old.join(new, ["ticker", "date"], "full")
        .withColumn("change", change)
        .select(
            "ticker",
            "date",
            *[F.coalesce("new", "old")[c].alias(c) for c in SERVING_VALUE_COLUMNS],
            F.when(F.col("change") == "inserted", ts).otherwise(F.col("created_at")).alias("created_at"),
            F.when(stays, F.col("updated_at")).otherwise(ts).alias("updated_at"),
            "change",
        )
    )


def upsert_serving(stored: DataFrame | None, accepted: DataFrame, run_ts: datetime) -> DataFrame:
    """The serving table after loading `accepted` rows at run_ts."""
    return merge_serving(stored, accepted, run_ts).select(*SERVING_COLUMNS)


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Serving rows that were added, removed or changed between two states of the table.

    Rows dated after the newest date of `before` are new, not restated, and are left out.
    """
    old = before.select("ticker", "date", F.struct(*SERVING_VALUE_COLUMNS).alias("old"))
    new = after.select("ticker", "date", F.struct(*SERVING_VALUE_COLUMNS).alias("new"))
    newest = before.agg(F.max("date").alias("newest"))
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(SERVING_VALUE_COLUMNS)]
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    changed = F.when(both, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    return (
        old.join(new, ["ticker", "date"], "full")
        .join(F.broadcast(newest), F.col("date") <= F.col("newest"))
        .withColumn("changed_columns", changed)
        .where(~both | (F.size("changed_columns") > 0))
        .select(
            "ticker",
            "date",
            F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
            "changed_columns",
            F.col("old.close").alias("close_before"),
            F.col("new.close").alias("close_after"),
        )
    )
