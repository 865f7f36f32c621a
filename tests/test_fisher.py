"""The exact test of larger tables against a listing of all tables with the same margins."""
from math import erfc, exp, factorial, pi, prod, sqrt

import numpy as np
import pytest
from tabstat.plans.customers import fisher_exact


def _columns(total, left):
    """All ways to deal a column total to rows with these counts left."""
    if len(left) == 1:
        return [(total,)] if total <= left[0] else []
    return [(x, *rest) for x in range(min(total, left[0]) + 1) for rest in _columns(total - x, left[1:])]


def _listed(table):
    """Exact two-sided p from every table, in whole numbers."""
    rows, columns = table.sum(1).tolist(), table.sum(0).tolist()
    top = factorial(int(table.sum())) ** 2
    observed = top // prod(factorial(x) for x in table.ravel().tolist())
    found = [((), tuple(rows))]
    for c in columns:
        found = [(cells + x, tuple(r - k for r, k in zip(left, x))) for cells, left in found for x in _columns(c, left)]
    weights = [top // prod(map(factorial, cells)) for cells, _ in found]
    return sum(w for w in weights if w <= observed * (1 + 1e-7)) / sum(weights)


def test_customer_columns_with_more_than_two_values(spark, tmp_path):
    rows = [(i, "abcd"[i % 4], "xyz"[(i * i + i // 7) % 3], "klmnop"[i % 6]) for i in range(30)]
    spark.createDataFrame(rows, "id long, four string, three string, six string").write.parquet(str(tmp_path / "marketing_customers.parquet"))
    table = np.array([[sum(r[1] == a and r[2] == b for r in rows) for b in "xyz"] for a in "abcd"])
    row = fisher_exact(spark, str(tmp_path), "four", "three").first()
    assert row["p"] == pytest.approx(_listed(table), rel=1e-6) and row["odds_ratio"] is None
    assert fisher_exact(spark, str(tmp_path), "four", "six").first()["p"] is None
