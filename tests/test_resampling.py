"""Resampling tests against exact enumeration and known variances."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.plans import experiments as X

CONTROL, TREATMENT = [0.0, 0.0, 1.0, 2.0, 0.0, 3.5], [0.0, 2.0, 4.0, 1.0, 5.0]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [("a", i, arm, y) for arm, ys in ((False, CONTROL), (True, TREATMENT)) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "experiment string, exposure_id long, is_treatment boolean, y double")


@pytest.mark.parametrize("block_values", [1, 2, 100])
def test_shuffles_match_all_permutations_for_any_block_size(clean, block_values):
    t, every = F.col("is_treatment"), np.array(CONTROL + TREATMENT)
    m = clean.groupBy("experiment").agg(
        *[f(F.when(arm, F.col("y"))).alias(f"{name}_{a}") for a, arm in (("t", t), ("c", ~t)) for name, f in (("n", F.count), ("sum", F.sum), ("mean", F.avg))])
    r = X.permutation_test_from(clean, m, reps=4000, block_values=block_values).first()
    observed = np.mean(TREATMENT) - np.mean(CONTROL)
    sums = np.array([every[list(c)].sum() for c in combinations(range(len(every)), len(TREATMENT))])
    diffs = sums / len(TREATMENT) - (every.sum() - sums) / len(CONTROL)
    assert r.observed == pytest.approx(observed)
    assert r.p_upper == pytest.approx((diffs >= observed - 1e-12).mean(), abs=0.03)
    assert r.p_two == pytest.approx((abs(diffs) >= observed - 1e-12).mean(), abs=0.03)


def test_samples_of_more_than_a_billion_rows_keep_their_size_and_mean():
    sizes, wanted = np.array([3, 2 * 10**9, 10**9]), np.full(500, 10**9)
    taken = np.array(list(X._dealt(np.random.default_rng(1), sizes, wanted)))
    assert (taken.sum(axis=0) == wanted).all() and (taken >= 0).all() and (taken <= sizes[:, None]).all()
    assert taken[1].mean() == pytest.approx(2 / 3 * 10**9, rel=1e-4)


def test_bootstrap_weights_have_the_law_of_single_rows(clean):
    p = X.bootstrap_partials(clean, 4000, 7).where("is_treatment").toPandas()
    assert len(p) == 4000
    assert p.sw.mean() == pytest.approx(5, abs=0.15) and p.sw.var() == pytest.approx(5, rel=0.1)
    assert p.swy.mean() == pytest.approx(sum(TREATMENT), abs=0.4)
    assert p.swy.var() == pytest.approx(sum(y * y for y in TREATMENT), rel=0.1)
