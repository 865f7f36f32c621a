"""Customer and card summaries and group tests against pandas and NumPy on the given tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabstat.plans import customers
from distributions import chi2_upper, f_upper, normal_upper, t_both


@pytest.fixture(scope="module")
def table(spark, small) -> pd.DataFrame:
    return spark.read.parquet(f"{small}/marketing_customers.parquet").toPandas()


@pytest.fixture(scope="module")
def transactions(spark, small) -> pd.DataFrame:
    rows = spark.read.parquet(f"{small}/card_transactions.parquet").toPandas().drop_duplicates()
    return rows.assign(label=rows["class"].astype(str).str.strip(" '\"").astype(int))


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def ranks(x: np.ndarray) -> np.ndarray:
    values, at, count = np.unique(x, return_inverse=True, return_counts=True)
    return (np.cumsum(count) - (count - 1) / 2)[at]


def f_test(parts: list[np.ndarray]) -> tuple[float, int, int]:
    x = np.concatenate(parts)
    between = sum(len(p) * (p.mean() - x.mean()) ** 2 for p in parts)
    within = sum(((p - p.mean()) ** 2).sum() for p in parts)
    df1, df2 = len(parts) - 1, len(x) - len(parts)
    return between / df1 / (within / df2), df1, df2


def test_tests_of_several_groups(spark, small, table):
    got = by(customers.group_tests(spark, small), "test")
    parts = [g.dropna().to_numpy(float) for _, g in table.groupby("education").income]
    parts = [p for p in parts if len(p)]
    for test, values in (("anova", parts), ("levene", [np.abs(p - np.median(p)) for p in parts])):
        f, df1, df2 = f_test(values)
        r = got[test]
        assert (r.groups, r.df1, r.df2) == (len(parts), df1, df2)
        assert (r.statistic, r.p) == pytest.approx((f, f_upper(f, df1, df2)), rel=1e-5)
    x = np.concatenate(parts)
    n, rank, ties = len(x), ranks(x), np.unique(x, return_counts=True)[1].astype(float)
    ends = np.cumsum([0] + [len(p) for p in parts])
    h = 12 / (n * (n + 1)) * sum(rank[a:b].sum() ** 2 / (b - a) for a, b in zip(ends, ends[1:])) - 3 * (n + 1)
    h /= 1 - (ties**3 - ties).sum() / (n**3 - n)
    assert (got["kruskal"].statistic, got["kruskal"].p) == pytest.approx((h, chi2_upper(h, len(parts) - 1)), rel=1e-5)


def test_tests_of_two_groups(spark, small, table):
    got = by(customers.group_tests(spark, small), "test")
    a, b = (g.dropna().to_numpy(float) for _, g in table.groupby("response").income)
    va, vb, n = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b), len(a) + len(b)
    welch, df = abs(a.mean() - b.mean()) / math.sqrt(va + vb), (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    pooled = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
    student = abs(a.mean() - b.mean()) / math.sqrt(pooled / (n - 2) * (1 / len(a) + 1 / len(b)))
    assert (abs(got["welch"].statistic), got["welch"].df1, got["welch"].p) == pytest.approx((welch, df, t_both(welch, df)), rel=1e-5)
    assert (abs(got["student"].statistic), got["student"].df1, got["student"].p) == pytest.approx((student, n - 2, t_both(student, n - 2)), rel=1e-5)
    assert ("z" in got) == (n > 60)
    if n > 60:
        assert got["z"].p == pytest.approx(2 * normal_upper(welch), rel=1e-5)
    u, ties = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2, np.unique(np.append(a, b), return_counts=True)[1].astype(float)
    sd = math.sqrt(len(a) * len(b) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
    p = 2 * normal_upper(max(abs(u - len(a) * len(b) / 2) - 0.5, 0) / sd)
    assert (got["mann_whitney"].statistic, got["mann_whitney"].p) == pytest.approx((u, p), rel=1e-5)


def test_group_summary_and_box_stats(spark, small, table):
    got = by(customers.group_summary(spark, small), "group")
    for group, x in table.dropna(subset="income").groupby("marital_status", dropna=False).income:
        r = got.pop(None if pd.isna(group) else group)
        assert (r.n, r.mean) == (len(x), pytest.approx(x.mean())) and (r.sd is None if len(x) < 2 else r.sd == pytest.approx(x.std()))
        assert (r.min, r.q1, r.median, r.q3, r.max) == pytest.approx(tuple(np.percentile(x, [0, 25, 50, 75, 100])))
    assert not got
    spend = table.filter(like="mnt_").sum(axis=1)
    q1, q3 = np.percentile(spend, [25, 75])
    inside = spend[(spend >= q1 - 1.5 * (q3 - q1)) & (spend <= q3 + 1.5 * (q3 - q1))]
    r = by(customers.spend_box_stats(spark, small), "group")[None]
    assert (r.q1, r.q3, r.whisker_low, r.whisker_high) == pytest.approx((q1, q3, inside.min(), inside.max()))
    assert r.outliers == len(spend) - len(inside)


def test_scaling_and_outliers(spark, small, table):
    x = table.set_index("id").income.dropna()
    q1, median, q3 = np.percentile(x, [25, 50, 75])
    for query, wanted in ((customers.standard_scale, (x - x.mean()) / x.std(ddof=0)), (customers.robust_scale, (x - median) / ((q3 - q1) / 1.3489795))):
        got = {r.id: r.z for r in query(spark, small, ["income"]).collect()}
        assert len(got) == len(table) and all(got[i] is None for i in table.id[table.income.isna()])
        assert [got[i] for i in x.index] == pytest.approx(wanted.tolist(), rel=1e-9, abs=1e-12)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    out = x[(x < low) | (x > high)]
    got = customers.customer_outliers(spark, small, ["income"]).collect()
    assert {r.id: r.value for r in got} == out.to_dict()
    rate = by(customers.outlier_rates(spark, small), "column_name")["income"]
    assert (rate.n, rate.outliers, rate.pct) == (len(x), len(out), pytest.approx(100 * len(out) / len(x)))


def test_counts_of_values_bins_and_flags(spark, small, table):
    values = Counter(None if pd.isna(v) else v for v in table.education)
    order = sorted(values, key=lambda v: (-values[v], v is None, v or ""))
    got = sorted((r for r in customers.category_frequencies(spark, small).collect() if r.column_name == "education"), key=lambda r: r["rank"])
    assert [(r.value, r["count"]) for r in got] == [(v, values[v]) for v in order]
    mode = by(customers.mode_profile(spark, small), "column_name")["education"]
    known = [v for v in order if v is not None]
    assert (mode["mode"], mode.freq, mode.tied) == (known[0], values[known[0]], sum(values[v] == values[known[0]] for v in known))
    x = table.income.dropna()
    count, edges = np.histogram(x, min(int(math.sqrt(len(x))), 50))
    bins = sorted(customers.income_histogram(spark, small).collect(), key=lambda r: r.bin)
    assert [r["count"] for r in bins] == count.tolist() and [r.lo for r in bins] == pytest.approx(edges[:-1].tolist())
    for flag, r in by(customers.campaign_flag_rates(spark, small), "flag").items():
        assert (r.no, r.yes) == ((table[flag] == 0).sum(), (table[flag] == 1).sum()) and r.rate == pytest.approx(r.yes / (r.no + r.yes))


def test_crosstab_and_line(spark, small, table):
    counts = pd.crosstab(table.education, table.marital_status)
    rows = customers.crosstab_association(spark, small).collect()
    assert {(r.a_value, r.b_value): r["count"] for r in rows if r.kind == "cell"} == counts.stack().to_dict()
    o, e = counts.to_numpy(float), np.outer(counts.sum(1), counts.sum(0)) / counts.to_numpy().sum()
    chi2, df = ((o - e) ** 2 / e).sum(), (o.shape[0] - 1) * (o.shape[1] - 1)
    test = next(r for r in rows if r.kind == "test")
    assert (test.chi2, test.df, test.p) == (pytest.approx(chi2), df, pytest.approx(chi2_upper(chi2, df), rel=1e-4))
    assert (test.cramers_v, test.tschuprow_t) == pytest.approx((math.sqrt(chi2 / (o.sum() * (min(o.shape) - 1))), math.sqrt(chi2 / (o.sum() * math.sqrt(df)))))
    assert test.valid == bool((e >= 1).all() and (e < 5).mean() <= 0.2)
    pairs = pd.DataFrame({"x": table.income, "y": table.filter(like="mnt_").sum(axis=1)}).dropna()
    slope, intercept = np.polyfit(pairs.x, pairs.y, 1)
    r = customers.linear_fit(spark, small).first()
    assert (r.n, r.slope, r.intercept, r.r2) == (len(pairs), pytest.approx(slope), pytest.approx(intercept), pytest.approx(pairs.corr().iloc[0, 1] ** 2))


def test_correlations_of_income_and_spending(spark, small, table):
    pairs = table[["income", "mnt_wines"]].dropna().to_numpy(float)
    (x, y), n = pairs.T, len(pairs)
    got = by(customers.correlation_tests(spark, small, [("income", "mnt_wines")]), "method")
    for method, r in (("pearson", np.corrcoef(x, y)[0, 1]), ("spearman", np.corrcoef(ranks(x), ranks(y))[0, 1])):
        assert (got[method].n, got[method].r) == (n, pytest.approx(r))
        assert got[method].p == pytest.approx(t_both(r * math.sqrt((n - 2) / (1 - r * r)), n - 2), rel=1e-4, abs=1e-12)
    s = np.triu(np.sign(x[:, None] - x) * np.sign(y[:, None] - y)).sum()
    tied = [sum(c * (c - 1) / 2 for c in Counter(v.tolist()).values()) for v in (x, y)]
    assert got["kendall"].r == pytest.approx(s / math.sqrt(math.prod(n * (n - 1) / 2 - t for t in tied)))


def test_screening_ranks_different_values_and_not_rows(spark, monkeypatch):
    """400 made-up customers with five incomes: each outcome's test gets five counts and gives the p of all rows."""
    rng = np.random.default_rng(4)
    income, taken = rng.integers(1, 6, 400) * 1000.0, rng.integers(0, 2, (400, len(customers.OUTCOMES)))
    rows = pd.DataFrame(taken, columns=customers.OUTCOMES).assign(id=range(400), income=income, education="PhD", marital_status="Single")
    monkeypatch.setattr(customers, "customers", lambda *_: spark.createDataFrame(rows))
    passed, test = [], customers.groups.mann_whitney_counted
    monkeypatch.setattr(customers.groups, "mann_whitney_counted", lambda counts, *a: passed.append(counts.count()) or test(counts, *a))
    got = by(customers.screen_targets(spark, ""), "outcome", "feature")
    assert passed == [5 * len(customers.OUTCOMES)]
    for i, outcome in enumerate(customers.OUTCOMES):
        first = taken[:, i] == 0
        n1, n2, ties = first.sum(), (~first).sum(), np.unique(income, return_counts=True)[1]
        u = ranks(income)[first].sum() - n1 * (n1 + 1) / 2
        sd = math.sqrt(n1 * n2 / 12 * (401 - (ties ** 3 - ties).sum() / (400 * 399)))
        p = min(1.0, 2 * normal_upper(max(abs(u - n1 * n2 / 2) - 0.5, 0) / sd))
        assert got[outcome, "income"].p == pytest.approx(p, abs=1e-6)
