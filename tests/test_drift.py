import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketweave.functions.ks import ks_exact_pvalue
from marketweave.operators import drift as dr


@pytest.mark.parametrize("n,m,h,p", [(5, 7, 20, 0.237374), (30, 30, 300, 0.070888), (450, 42, 4050, 0.049874)])
def test_ks_exact_known_answers(n, m, h, p):
    assert ks_exact_pvalue(n, m, h) == pytest.approx(p, abs=1e-6)


def test_ks_tiny_p_values_keep_their_digits():
    # Only two of all C(60, 30) orders separate the samples completely.
    assert ks_exact_pvalue(30, 30, 900) == pytest.approx(2 / math.comb(60, 30), rel=1e-9)


def _long(spark, base, cur, ticker="T", feature="f"):
    d0 = date(2020, 1, 1)
    rows = [(ticker, feature, "baseline", d0 + timedelta(days=i), float(v)) for i, v in enumerate(base)]
    rows += [(ticker, feature, "current", d0 + timedelta(days=10_000 + i), float(v)) for i, v in enumerate(cur)]
    return spark.createDataFrame(rows, "ticker string, feature string, side string, date date, value double")


@pytest.mark.parametrize("shift,want", [(0, 0.0), (50, 3.450424), (1000, 6.900848)])
def test_psi_known_answers(spark, shift, want):
    base = range(1, 101)
    cur = range(1 + shift, 101 + shift)
    got = dr.psi(_long(spark, base, cur)).collect()[0].psi
    assert got == pytest.approx(want, abs=1e-6)


def test_psi_needs_values_on_both_sides(spark):
    assert dr.psi(_long(spark, [float(i) for i in range(50)], [])).count() == 0


def test_psi_constant_baseline_is_zero(spark):
    assert dr.psi(_long(spark, [1.0] * 50, range(50))).collect()[0].psi == 0.0


def test_ks_statistic_symmetric_and_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(0, 1, 40), rng.normal(0.5, 1, 35)
    r1 = dr.ks_test(_long(spark, a, b)).collect()[0]
    r2 = dr.ks_test(_long(spark, b, a)).collect()[0]
    grid = np.sort(np.concatenate([a, b]))
    d = max(abs(np.searchsorted(np.sort(a), x, "right") / 40 - np.searchsorted(np.sort(b), x, "right") / 35) for x in grid)
    assert r1.statistic == pytest.approx(d) and r2.statistic == pytest.approx(d)
    assert r1.p_value == pytest.approx(r2.p_value)


def test_capped_sample_skips_small_and_caps_large(spark):
    long = _long(spark, range(40), range(29), feature="small").unionByName(_long(spark, range(120), range(60), feature="big"))
    kept, summary = dr.capped_sample(long, min_values=30, cap=50)
    s = {(r.feature, r.side): r for r in summary.collect()}
    assert s[("small", "baseline")].skipped and s[("small", "current")].n_kept == 0
    assert s[("big", "baseline")].n_kept == 50 and s[("big", "current")].n_kept == 50
    again = sorted(map(tuple, dr.capped_sample(long.repartition(3), 30, 50)[0].collect()))
    assert sorted(map(tuple, kept.collect())) == again


def test_severity_bands(spark):
    df = spark.createDataFrame([(0.29,), (0.3,), (0.59,), (0.6,), (0.85,)], "s double")
    got = [r[0] for r in df.select(dr.severity(F.col("s"))).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL"]


def test_shifted_distribution_drifts_and_stable_does_not(spark):
    # Seeded stand-ins for a drifting and a stable feature.
    rng = np.random.default_rng(42)
    base = rng.normal(5, 2, 1700)
    drifted = dr.feature_drift(_long(spark, base, rng.normal(7.4, 2.6, 430), feature="moved")).collect()[0]
    stable = dr.feature_drift(_long(spark, base, rng.normal(5, 2, 430), feature="same")).collect()[0]
    assert drifted.drifted and drifted.psi > 0.2 and drifted.score > 0.5
    assert stable.psi < 0.1
