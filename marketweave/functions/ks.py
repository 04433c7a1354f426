"""Exact two-sided p-value of the two-sample Kolmogorov-Smirnov statistic.

With sample sizes n and m and the integer statistic h = D * n * m, every
assignment of the pooled sample to the two sides is a monotone lattice path
from (0, 0) to (n, m); the statistic of a path is max |i*m - j*n|. The p-value
is the share of paths that reach |i*m - j*n| >= h somewhere (Hodges, 1958).

The share of paths that have touched the bound is propagated as a probability,
A(i, j) = A(i-1, j) * i/(i+j) + A(i, j-1) * j/(i+j), which never overflows
and needs no subtraction, so tiny p-values keep their digits. Beyond the bound it is
1, so only the points between the bounds are worked out, one anti-diagonal at a time
and for many triples at once.

Only distinct (n, m, h) triples reach this function, one row each, so it runs
on executors as an Arrow-batched pandas UDF over a tiny table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Points held per step, over all triples that are worked out together.
_POINTS = 1 << 18


def _touching_share(n: np.ndarray, m: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Share of lattice paths to (n, m) that reach the bound h > 0, for triples of similar band width."""
    total = n + m
    out = np.empty(len(n))
    row = np.arange(len(n))
    width = int((2 * h // total).max()) + 2
    across = np.arange(width)
    # On anti-diagonal k the points between the bounds begin at i = first.
    first = -h // total + 1
    share = np.zeros((len(n), width))
    padded = np.ones((len(n), width + 2))
    for k in range(1, int(total.max()) + 1):
        start = (k * n - h) // total + 1
        padded[:, 1:-1] = share
        moved = (start > first)[:, None]
        same_i = np.where(moved, padded[:, 2:], padded[:, 1:-1])
        one_less = np.where(moved, padded[:, 1:-1], padded[:, :-2])
        i = start[:, None] + across
        share = (same_i * (k - i) + one_less * i) / k
        share[i * total[:, None] - (k * n)[:, None] >= h[:, None]] = 1.0
        first = start
        done = total == k
        if done.any():
            out[row[done]] = share[done, (n - start)[done]]
            if done.all():
                break
            going = ~done
            n, m, h, total, row, first, share = (x[going] for x in (n, m, h, total, row, first, share))
            padded = np.ones((len(n), width + 2))
    return np.minimum(out, 1.0)


def ks_exact_pvalues(n: np.ndarray, m: np.ndarray, h: np.ndarray) -> np.ndarray:
    """P(D >= h / (n*m)) for two independent samples of sizes n and m from one continuous law; NaN for an empty sample."""
    n, m, h = (np.asarray(x, np.int64) for x in (n, m, h))
    out = np.where((n <= 0) | (m <= 0), np.nan, 1.0)
    todo = np.flatnonzero((n > 0) & (m > 0) & (h > 0))
    widths = 2 * h[todo] // (n[todo] + m[todo]) + 2
    todo, widths = todo[np.argsort(widths)], np.sort(widths)
    while len(todo):
        # The widest band of a batch sets its width.
        size = max(1, int(np.searchsorted(widths * np.arange(1, len(todo) + 1), _POINTS)))
        part = todo[:size]
        out[part] = _touching_share(n[part], m[part], h[part])
        todo, widths = todo[size:], widths[size:]
    return out


def ks_exact_pvalue(n: int, m: int, h: int) -> float:
    return float(ks_exact_pvalues([n], [m], [h])[0])


@F.pandas_udf(T.DoubleType())
def ks_pvalue_udf(n: pd.Series, m: pd.Series, h: pd.Series) -> pd.Series:
    return pd.Series(ks_exact_pvalues(n.to_numpy(), m.to_numpy(), h.to_numpy()))
