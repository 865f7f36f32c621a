"""Split check, run plan and arm choice on small experiments with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from tabstat.plans import experiment_planning as P

SPECS = [("ab", ["A", "B"], "binary"), ("three", ["x", "y", "z"], "continuous"), ("empty", ["A", "B"], "binary"), ("single", ["A"], "binary")]


@pytest.fixture(scope="module")
def specs(spark):
    return spark.createDataFrame(SPECS, "experiment string, arm_labels array<string>, target_kind string")


def test_split_check_counts_users_once_and_finds_switchers(spark, specs):
    rows = [("ab", u, u, "A" if u < 30 else " b") for u in range(40)]
    rows += [("ab", 0, 100, "B"), ("ab", 1, 1, "A"), ("ab", 2, 101, None), ("ab", 3, 102, "other"), ("ab", 4, 103, "a"), ("single", 1, 200, "A")]
    exposures = spark.createDataFrame(rows, "experiment string, user_id long, exposure_id long, group string")
    r = {x.experiment: x for x in P.split_check(exposures, specs).collect()}
    assert len(r) == len(SPECS)
    ab = r["ab"]
    assert (ab.users, ab.switched, ab.arm_users, ab.df) == (40, 1, [29, 10], 1)
    assert ab.chi2 == pytest.approx((29 - 19.5) ** 2 / 19.5 * 2)
    assert ab.p == pytest.approx(math.erfc(math.sqrt(ab.chi2 / 2)), abs=1e-9)
    assert ab.top_user_share == pytest.approx(2 / 42)
    assert (r["empty"].users, r["empty"].arm_users, r["empty"].chi2, r["empty"].p, r["empty"].top_user_share) == (0, [0, 0], None, None, None)
    assert (r["single"].arm_users, r["single"].df, r["single"].chi2) == ([1], 0, None)
    planned = spark.createDataFrame([("ab", [0.75, 0.25])], "experiment string, shares array<double>")
    r = P.split_check(exposures, specs, planned).where("experiment = 'ab'").first()
    assert r.chi2 == pytest.approx(0.25**2 / 29.25 + 0.25**2 / 9.75)


def test_run_plan(spark):
    schema = "experiment string, target_kind string, min_effect double, n_c long, n_t long, mean_c double, var_c double, var_t double"
    m = spark.createDataFrame([
        ("extend", "continuous", 0.5, 10, 12, 0.0, 4.0, 4.0), ("enough", "continuous", 4.0, 10, 12, 0.0, 4.0, 4.0),
        ("rate", "binary", None, 100, 90, 0.1, 0.09, 0.09), ("too high", "binary", 0.2, 100, 90, 0.9, 0.09, 0.09),
        ("constant", "continuous", 0.5, 10, 12, 0.0, 0.0, 0.0), ("one row", "continuous", 0.5, 1, 12, 0.0, None, 4.0), ("undated", "binary", 0.1, 9, 9, 0.5, 0.2, 0.2)], schema)
    days = spark.createDataFrame([(e, 3) for e in ("extend", "enough", "rate", "too high", "constant", "one row")], "experiment string, days int")
    r = {x.experiment: x for x in P.run_plan_from(m, days).collect()}
    needed = math.ceil(2 * (P.LEVEL_AND_POWER / 0.25) ** 2)
    assert tuple(r["extend"])[1:] == (10, 3, needed, needed - 10, math.ceil((needed - 10) * 3 / 10), "extend")
    assert (r["enough"].missing, r["enough"].days_left, r["enough"].status) == (0, 0, "enough")
    h = 2 * math.asin(math.sqrt(0.15)) - 2 * math.asin(math.sqrt(0.1))
    assert r["rate"].n_needed == math.ceil(2 * (P.LEVEL_AND_POWER / h) ** 2)
    for name in ("too high", "constant", "one row", "undated"):
        assert (r[name].n_needed, r[name].missing, r[name].days_left, r[name].status) == (None, None, None, "undefined")
