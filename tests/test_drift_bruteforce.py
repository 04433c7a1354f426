"""KS and PSI on real feature rows against a direct NumPy computation per (ticker, feature)."""

import math
import os

import numpy as np
import pytest

from marketweave.functions.ks import ks_exact_pvalue
from marketweave.operators import drift as dr
from marketweave.plans import queries as q


@pytest.fixture(scope="module")
def long_pdf(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    long = dr.split_sides(q._features(spark, root), q.CUTOFF)
    return long, long.toPandas()


def _psi(base, cur):
    """Deciles of the sorted baseline cut the bins; an empty bin counts as one in ten thousand."""
    place = [k * (len(base) - 1) / 10 for k in range(11)]
    cuts = sorted({base[int(x)] + (x - int(x)) * (base[min(int(x) + 1, len(base) - 1)] - base[int(x)]) for x in place})
    total = 0.0
    for k, low in enumerate(cuts[:-1] if len(cuts) > 2 else []):
        top = "right" if k == len(cuts) - 2 else "left"
        was, now = ((np.searchsorted(x, cuts[k + 1], top) - np.searchsorted(x, low)) / len(x) or 1e-4 for x in (base, cur))
        total += math.log(now / was) * (now - was)
    return total


def test_ks_and_psi_match_numpy(long_pdf):
    long, pdf = long_pdf
    ks = {(r.ticker, r.feature): r for r in dr.ks_test(long).collect()}
    ps = {(r.ticker, r.feature): r.psi for r in dr.psi(long).collect()}
    groups = pdf.groupby(["ticker", "feature"])
    checked = 0
    for (t, f), g in groups:
        base = np.sort(g[g.side == "baseline"].value.to_numpy())
        cur = np.sort(g[g.side == "current"].value.to_numpy())
        if len(base) == 0 or len(cur) == 0:
            continue
        grid = np.concatenate([base, cur])
        d = np.max(np.abs(np.searchsorted(base, grid, "right") / len(base) - np.searchsorted(cur, grid, "right") / len(cur)))
        r = ks[(t, f)]
        assert (r.n, r.m) == (len(base), len(cur))
        assert r.statistic == pytest.approx(d, abs=1e-12)
        h = round(d * len(base) * len(cur))
        assert r.p_value == pytest.approx(ks_exact_pvalue(len(base), len(cur), h), abs=1e-12)
        assert ps[(t, f)] == pytest.approx(_psi(base, cur), rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 0


def _grade(s):
    return "LOW" if s < 0.3 else "MEDIUM" if s < 0.6 else "HIGH" if s < 0.85 else "CRITICAL"


def test_summary_digest_and_policy_match_pandas(spark, data_dir):
    from marketweave.operators import alerts as al

    root = os.path.join(data_dir, "sf0.01")
    drift = q._default_drift(spark, root)
    d = drift.toPandas()
    summary = dr.ticker_drift_summary(drift)
    got = {r.ticker: r for r in summary.collect()}
    hit = d[d.drifted]
    assert set(got) == set(hit.ticker)
    for t, g in hit.groupby("ticker"):
        assert list(got[t].features) == sorted(g.feature)
        assert got[t].avg_score == pytest.approx(g.score.mean())
        assert got[t].severity == _grade(g.score.mean())
    decisions = q._decisions(spark, root, summary)
    digest = {r.ticker: r for r in al.alert_digest(drift, summary, decisions).collect()}
    for t, g in hit.groupby("ticker"):
        top = g.sort_values(["p_value", "feature"]).head(5)
        want = ", ".join(f"{f} (p={p:.4f})" for f, p in zip(top.feature, top.p_value))
        assert digest[t].top_features == want
        assert digest[t].more == max(len(g) - 5, 0)
        assert digest[t].notice == "disabled"
    cfg = spark.read.parquet(os.path.join(root, "ticker_config.parquet")).toPandas().set_index("ticker")
    pol = {(r.ticker, r.feature): r for r in dr.policy_feature_drift(drift, al.effective_ticker_policy(spark.read.parquet(os.path.join(root, "ticker_config.parquet")))).collect()}
    for _, row in d.iterrows():
        c = cfg.loc[row.ticker] if row.ticker in cfg.index else None
        enabled = True if c is None or c.enabled is None or c.enabled != c.enabled else bool(c.enabled)
        if not enabled:
            assert (row.ticker, row.feature) not in pol
            continue
        a = 0.05 if c is None or c.drift_threshold is None else float(c.drift_threshold)
        t = 0.2 if c is None or c.psi_threshold is None else float(c.psi_threshold)
        assert pol[(row.ticker, row.feature)].drifted == bool(row.p_value < a or row.psi >= t)
