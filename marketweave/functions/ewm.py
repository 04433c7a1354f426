"""Recursive exponential means as window expressions.

    y[0] = x[0],    y[t] = (1 - a) * y[t-1] + a * x[t]

No window aggregate evaluates this recursion, and the closed form
y[t] = r^t x[0] + a * sum r^(t-i) x[i] (r = 1 - a) overflows when r^-t is
formed over a long series. The series is therefore cut into blocks of B rows:

* inside block b the local sum  L[t] = a * r^p * sum_{i<=t in b} x[i] * r^-p(i)
  only ever forms r^-p with p < B, so it stays finite and well conditioned;
* the value carried into block b is  Y[b-1] = r^(B*b) x[0] + sum_j R^(b-1-j) E[j],
  where E[j] is L at the last row of block j and R = r^B. B is chosen so that
  R^3 < e^-50; terms older than three blocks are below 1e-21 of the newest one,
  which is far under double rounding, so three range-frame lookups give the
  carry to full double precision;
* y[t] = r^(p+1) * Y[b-1] + L[t].

All steps are window functions partitioned by the series key, so Spark
evaluates them in the JVM after the one shuffle that the other indicators
already need, and a long series never has to fit in one array or one Python
worker.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Older blocks contributing to the carry; with R^3 <= e^-750 the rest is
# below the smallest double, so even means that decay towards zero stay exact.
CARRY_BLOCKS = 3
CARRY_LOG_BOUND = 750.0


def block_rows_for(alphas: Sequence[float]) -> int:
    """Block length B such that (1 - a)^(B * CARRY_BLOCKS) <= e^-750 for every a."""
    slowest = min(-math.log(1.0 - a) for a in alphas)
    b = math.ceil(CARRY_LOG_BOUND / (CARRY_BLOCKS * slowest))
    fastest = max(-math.log(1.0 - a) for a in alphas)
    if fastest * b > 600:
        raise ValueError("smoothing factors too far apart to share one block length")
    return max(b, 4)


def add_ewms(
    df: DataFrame,
    specs: Sequence[tuple[str, float, str]],
    partition_cols: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Add one column per (value_col, alpha, out_col) holding the recursive mean.

    `index_col` is the 0-based row position within the partition (contiguous,
    no gaps); rows where it is NULL get NULL. The value at index 0 is the seed.
    """
    alphas = [a for _, a, _ in specs]
    B = block_rows_for(alphas)
    part = list(partition_cols)
    idx = F.col(index_col)
    blk, pos = "_ewm_block", "_ewm_pos"
    df = df.withColumn(blk, F.floor(idx / F.lit(B))).withColumn(pos, idx - F.col(blk) * F.lit(B))

    in_block = (
        Window.partitionBy(*part, blk)
        .orderBy(index_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    series = Window.partitionBy(*part).orderBy(index_col)
    local_cols = {}
    for value_col, alpha, out_col in specs:
        r = 1.0 - alpha
        inv = F.pow(F.lit(r), -F.col(pos))
        local_cols[f"_ewm_L_{out_col}"] = (
            F.lit(alpha) * F.pow(F.lit(r), F.col(pos)) * F.sum(F.col(value_col) * inv).over(in_block)
        )
        local_cols[f"_ewm_x0_{out_col}"] = F.first(F.col(value_col), ignorenulls=True).over(
            series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    df = df.withColumns(local_cols)
    df = df.withColumns(
        {
            f"_ewm_E_{out}": F.when(F.col(pos) == B - 1, F.col(f"_ewm_L_{out}"))
            for _, _, out in specs
        }
    )

    def prev_block(k: int) -> Window:
        return Window.partitionBy(*part).orderBy(blk).rangeBetween(-k, -k)

    outs = {}
    for _, alpha, out in specs:
        r = 1.0 - alpha
        big_r = r**B
        carry: Column = F.pow(F.lit(big_r), F.col(blk)) * F.col(f"_ewm_x0_{out}")
        for k in range(1, CARRY_BLOCKS + 1):
            prev_end = F.max(F.col(f"_ewm_E_{out}")).over(prev_block(k))
            carry = carry + F.lit(big_r ** (k - 1)) * F.coalesce(prev_end, F.lit(0.0))
        outs[out] = F.when(
            idx.isNotNull(),
            F.pow(F.lit(r), F.col(pos) + 1) * carry + F.col(f"_ewm_L_{out}"),
        )
    df = df.withColumns(outs)
    drop = [blk, pos]
    for _, _, out in specs:
        drop += [f"_ewm_L_{out}", f"_ewm_x0_{out}", f"_ewm_E_{out}"]
    return df.drop(*drop)


def span_alpha(span: int) -> float:
    """Smoothing factor of an exponential mean with the given span."""
    return 2.0 / (span + 1.0)
