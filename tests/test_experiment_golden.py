"""Closed-form experiment statistics against hand-checked answers.

The input is a two-arm experiment rebuilt from four counts:
control 17,723 conversions of 147,202 rows, treatment 17,514 of 147,276.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabstat.plans import experiments as X

NC, XC, NT, XT = 147_202, 17_723, 147_276, 17_514


@pytest.fixture(scope="module")
def moments(spark):
    rows = spark.range(NC + NT).select(
        F.lit("golden").alias("experiment"),
        (F.col("id") >= NC).alias("is_treatment"),
        F.when(F.col("id") < XC, 1.0).when((F.col("id") >= NC) & (F.col("id") < NC + XT), 1.0).otherwise(0.0).alias("y"),
    )
    specs = spark.createDataFrame([("golden", "binary", None)], "experiment string, target_kind string, min_effect double")
    return X.arm_moments(rows, specs).cache()


def test_arm_stats(moments):
    r = X.arm_stats_from(moments).first()
    assert (r.n_c, r.n_t) == (NC, NT)
    assert r.sum_c == XC and r.sum_t == XT
    assert r.diff == pytest.approx(XT / NT - XC / NC)


def test_z_test(moments):
    r = X.proportion_z_test_from(moments).first()
    assert r.z == pytest.approx(-1.236922, abs=1e-5)
    assert r.p_two == pytest.approx(0.216116, abs=1e-5)
    assert r.significant is False


def test_chi_square(moments):
    r = X.experiment_chi_square_from(moments).first()
    assert r.chi2 == pytest.approx(1.529975, abs=1e-5)
    assert r.chi2_yates == pytest.approx(1.515962, abs=1e-5)
    assert r.p_yates == pytest.approx(0.218232, abs=1e-5)


def test_effects(moments):
    r = X.proportion_effects_from(moments).first()
    assert r.h == pytest.approx(-0.004559, abs=1e-6)
    assert r.phi == pytest.approx(0.002269, abs=1e-6)
    k = X.risk_measures_from(moments).first()
    assert k.odds_ratio == pytest.approx(0.986052, abs=1e-5)
    assert k.or_low == pytest.approx(0.964348, abs=1e-5)
    assert k.or_high == pytest.approx(1.008245, abs=1e-5)
    assert k.risk_ratio == pytest.approx(0.987711, abs=1e-5)
    assert k.nnt == pytest.approx(675.858, abs=0.01)


def test_power(moments):
    r = X.power_from(moments).first()
    assert r.power == pytest.approx(0.235523, abs=1e-4)
    assert r.n_needed == pytest.approx(755_341, abs=3)
    assert r.detectable_effect == pytest.approx(0.010325, abs=1e-5)


def test_bayes_binary(moments):
    r = X.bayes_binary_from(moments).first()
    assert r.p_t_better == pytest.approx(0.1081, abs=2e-3)
    assert r.expected_loss == pytest.approx(0.001542, abs=5e-5)
