"""The kernel density against its formula over every value."""

import numpy as np
import pytest

from tabstat.plans.customers import kde


@pytest.mark.parametrize("extra", [[], [1e7], [1e8], [1e8, 1e12]])
def test_density_is_right_beside_huge_values(spark, extra):
    values = np.concatenate([np.random.default_rng(3).normal(52_000, 21_000, 3000).round(), extra])
    got = kde(spark.createDataFrame([(float(v),) for v in [*values]] + [(None,)], "value double")).orderBy("point").toPandas()
    q1, q3 = np.quantile(values, [0.25, 0.75])
    h = 0.9 * min(values.std(ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    x = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 512)
    exact = np.array([np.exp(-0.5 * ((p - values) / h) ** 2).mean() for p in x]) / (h * np.sqrt(2 * np.pi))
    assert list(got["point"]) == list(range(512)) and np.allclose(got["x"], x, rtol=1e-9)
    seen = exact > 1e-3 * exact.max()
    assert np.abs(got["density"][seen] / exact[seen] - 1).max() < 0.01


def test_constant_column_has_no_density(spark):
    assert kde(spark.createDataFrame([(5.0,)] * 20, "value double")).count() == 0
