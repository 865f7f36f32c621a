"""Experiment statistics of a small log against plain NumPy.

The log is made up for these tests: a sign-up experiment with a yes or no
outcome and a spending experiment with amounts, over five weeks.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tabstat.plans import experiments as X
from distributions import chi2_upper, normal_upper, t_both

START = dt.datetime(2024, 3, 1)
Z = 1.959964


def made_up_log() -> pd.DataFrame:
    rng, parts = np.random.default_rng(12), []
    for name, n in (("signup", 1400), ("spend", 300)):
        treated = rng.random(n) < 0.5
        hours = rng.integers(0, 12 * 24, n)
        mobile = rng.random(n) < 0.6
        rows = pd.DataFrame({"experiment": name, "exposure_id": np.arange(n), "user_id": np.arange(n), "treated": treated,
                             "when": [START + dt.timedelta(hours=int(h)) for h in hours], "device": np.where(mobile, "mobile", "desktop"),
                             "country": rng.choice(["DE", "FR", "US"], n)})
        rows["converted"] = (rng.random(n) < 0.2 + 0.12 * treated * mobile + 0.006 * (hours % 24)).astype(int)
        rows["revenue"] = np.round(rng.gamma(2.0, 10 + 3 * treated), 0)  # whole amounts, so that there are ties
        parts.append(rows)
    return pd.concat(parts, ignore_index=True)


@pytest.fixture(scope="module")
def log() -> pd.DataFrame:
    return made_up_log()


@pytest.fixture(scope="module")
def folder(spark, log, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("experiments")
    rows = [(r.experiment, r.exposure_id, r.user_id, r.when.strftime("%Y-%m-%d %H:%M:%S.000000"), r.when.to_pydatetime(), "B" if r.treated else "A",
             "new_page" if r.treated else "old_page", r.converted, r.revenue, r.device, r.country) for r in log.itertuples()]
    spark.createDataFrame(rows, """experiment string, exposure_id long, user_id long, ts string, received_at timestamp, `group` string,
        landing_page string, converted int, revenue double, device string, country string""").write.parquet(f"{path}/exposures.parquet")
    specs = [("signup", "A", ["A", "B"], "converted", "binary", START.date(), None, None), ("spend", "A", ["A", "B"], "revenue", "continuous", START.date(), None, None),
             ("no clicks", "A", ["A", "B"], "converted", "binary", START.date(), None, None), ("nobody", "A", ["A", "B"], "revenue", "continuous", START.date(), None, None)]
    spark.createDataFrame(specs, """experiment string, control_label string, arm_labels array<string>, target string, target_kind string,
        started_on date, ended_on date, min_effect double""").write.parquet(f"{path}/experiment_specs.parquet")
    return str(path)


def arms(log: pd.DataFrame, name: str) -> tuple[np.ndarray, np.ndarray]:
    rows = log[log.experiment == name]
    y = rows["converted" if name == "signup" else "revenue"].to_numpy(float)
    return y[~rows.treated], y[rows.treated]


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def welch(c, t):
    vc, vt = c.var(ddof=1) / len(c), t.var(ddof=1) / len(t)
    stat = (t.mean() - c.mean()) / math.sqrt(vc + vt)
    return stat, (vc + vt) ** 2 / (vc**2 / (len(c) - 1) + vt**2 / (len(t) - 1))


def pooled_z(c, t):
    p = np.append(c, t).mean()
    return (t.mean() - c.mean()) / math.sqrt(p * (1 - p) * (1 / len(c) + 1 / len(t)))


@pytest.mark.parametrize("name", ["signup", "spend"])
def test_t_tests_and_standardised_difference(spark, folder, log, name):
    c, t = arms(log, name)
    r = by(X.experiment_welch_t(spark, folder), "experiment")[name]
    stat, df = welch(c, t)
    assert (r.welch_t, r.welch_df, r.welch_p) == pytest.approx((stat, df, t_both(stat, df)), rel=1e-6)
    pooled = math.sqrt((c.var(ddof=1) * (len(c) - 1) + t.var(ddof=1) * (len(t) - 1)) / (len(c) + len(t) - 2))
    d = (t.mean() - c.mean()) / pooled
    student = d / math.sqrt(1 / len(c) + 1 / len(t))
    assert (r.student_t, r.student_p) == pytest.approx((student, t_both(student, len(c) + len(t) - 2)), rel=1e-6)
    size = by(X.cohens_d(spark, folder), "experiment")[name]
    assert size.d == pytest.approx(d) and size.band == ("negligible" if abs(d) < 0.2 else "small" if abs(d) < 0.5 else "medium")


@pytest.mark.parametrize("name", ["signup", "spend"])
def test_mann_whitney_counts_pairs(spark, folder, log, name):
    c, t = arms(log, name)
    u = (t[:, None] > c).sum() + (t[:, None] == c).sum() / 2
    ties, n = np.unique(np.append(c, t), return_counts=True)[1].astype(float), len(c) + len(t)
    sd = math.sqrt(len(c) * len(t) / 12 * (n + 1 - (ties**3 - ties).sum() / (n * (n - 1))))
    off = abs(u - len(c) * len(t) / 2)
    r = by(X.experiment_mann_whitney(spark, folder), "experiment")[name]
    assert (r.u_t, r.u_min) == (u, min(u, len(c) * len(t) - u))
    assert (r.p, r.p_cc) == pytest.approx((2 * normal_upper(off / sd), 2 * normal_upper((off - 0.5) / sd)), rel=1e-6)


def test_wilson_bounds_are_rates_that_the_score_test_just_allows(spark, folder, log):
    c, t = arms(log, "signup")
    r = by(X.rate_intervals(spark, folder), "experiment")["signup"]
    for y, low, high in ((c, r.c_low, r.c_high), (t, r.t_low, r.t_high)):
        for bound, sign in ((low, 1), (high, -1)):
            assert sign * (y.mean() - bound) / math.sqrt(bound * (1 - bound) / len(y)) == pytest.approx(Z, rel=1e-6)
    half = Z * math.sqrt(c.var() / len(c) + t.var() / len(t))
    assert (r.diff, r.diff_low, r.diff_high) == pytest.approx((t.mean() - c.mean(), t.mean() - c.mean() - half, t.mean() - c.mean() + half))


@pytest.mark.parametrize("name", ["signup", "spend"])
def test_segments_are_tested_alone_and_adjusted_together(spark, folder, log, name):
    rows = log[log.experiment == name].assign(y=lambda d: d["converted" if name == "signup" else "revenue"].astype(float))
    rows["day_type"] = np.where(rows.when.dt.dayofweek >= 5, "weekend", "weekday")
    wanted = {}
    for dimension in ("device", "country", "day_type"):
        for value, part in rows.groupby(dimension):
            c, t = part.y[~part.treated].to_numpy(), part.y[part.treated].to_numpy()
            stat, df = (pooled_z(c, t), None) if name == "signup" else welch(c, t)
            wanted[dimension, value] = stat, t_both(stat, df) if df else 2 * normal_upper(abs(stat))
    got = {k[1:]: r for k, r in by(X.segment_effects(spark, folder), "experiment", "dimension", "value").items() if k[0] == name}
    assert got.keys() == wanted.keys()
    p = sorted(v[1] for v in wanted.values())
    for key, (stat, own) in wanted.items():
        adjusted = min([1.0] + [q * len(p) / (i + 1) for i, q in enumerate(p) if q >= own])
        assert (got[key].stat, got[key].p, got[key].p_adjusted) == pytest.approx((stat, own, adjusted), rel=1e-6)
        assert got[key].significant == (adjusted < 0.05)


def test_trend_and_sequential_test_follow_the_days(spark, folder, log):
    rows = log[log.experiment == "signup"].assign(day=lambda d: d.when.dt.date)
    trend = by(X.rate_trend(spark, folder), "experiment", "label")
    for label, part in (("A", rows[~rows.treated]), ("B", rows[rows.treated])):
        days = part.groupby("day").converted.agg(["mean", "count"])
        i, w = np.arange(len(days)), np.sqrt(days["count"].to_numpy(float))
        di, dm = i - np.average(i, weights=w), days["mean"].to_numpy() - np.average(days["mean"], weights=w)
        r = (w * di * dm).sum() / math.sqrt((w * di * di).sum() * (w * dm * dm).sum())
        t = r * math.sqrt((len(days) - 2) / (1 - r * r))
        got = trend["signup", label]
        assert got.days == len(days)
        assert (got.r, got.t, got.p) == pytest.approx((r, t, t_both(t, len(days) - 2)), rel=1e-6)
    crossed = False
    for (_, day), got in sorted(by(X.sprt_daily(spark, folder), "experiment", "date").items()):
        so_far = rows[rows.day <= day]
        p, e, llr = so_far.converted.mean(), 0.05, 0.0
        for y, treated in zip(so_far.converted, so_far.treated):
            q = p + e / 2 if treated else p - e / 2
            llr += math.log(q / p) if y else math.log((1 - q) / (1 - p))
        decision = "accept_treatment" if llr >= math.log(16) else "accept_control" if llr <= math.log(0.2 / 0.95) else "continue"
        assert got.llr == pytest.approx(llr) and got.decision == decision
        assert got.first_crossing == (decision != "continue" and not crossed)
        crossed |= decision != "continue"


def newton(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information))), float((y * np.log(p) + (1 - y) * np.log(1 - p)).sum())


def test_logistic_models_and_their_comparison(spark, folder, log):
    rows = log[log.experiment == "signup"]
    y, n = rows.converted.to_numpy(float), len(rows)
    simple = np.column_stack([np.ones(n), rows.treated])
    adjusted = np.column_stack([simple, rows.when.dt.hour, rows.when.dt.dayofweek >= 5]).astype(float)
    got, likelihood, none = by(X.logit_effect(spark, folder), "experiment", "model"), {}, newton(np.ones((n, 1)), y)[2]
    for model, x in (("simple", simple.astype(float)), ("adjusted", adjusted)):
        beta, se, ll = newton(x, y)
        likelihood[model], r, k = ll, got["signup", model], x.shape[1]
        assert (r.n, r.k, r.status) == (n, k, "ok")
        assert (r.coef, r.se, r.odds_ratio, r.log_lik) == pytest.approx((beta[1], se[1], math.exp(beta[1]), ll), rel=1e-5)
        assert (r.or_low, r.or_high) == pytest.approx(tuple(np.exp(beta[1] + np.array([-Z, Z]) * se[1])), rel=1e-5)
        assert r.p == pytest.approx(2 * normal_upper(abs(beta[1] / se[1])), rel=1e-4)
        assert (r.aic, r.bic, r.cox_snell_r2) == pytest.approx((2 * k - 2 * ll, k * math.log(n) - 2 * ll, 1 - math.exp(2 * (none - ll) / n)), rel=1e-5)
    lr = 2 * (likelihood["adjusted"] - likelihood["simple"])
    r = by(X.likelihood_ratio_test(spark, folder), "experiment")["signup"]
    assert r.df == 2 and (r.lr, r.p) == pytest.approx((lr, chi2_upper(lr, 2)), rel=1e-4)


def test_logistic_models_of_an_experiment_without_rows(spark, folder):
    got = by(X.logit_effect(spark, folder), "experiment", "model")
    assert {(got["no clicks", m].status, got["no clicks", m].coef) for m in ("simple", "adjusted")} == {("failed", None)}
    assert tuple(by(X.likelihood_ratio_test(spark, folder), "experiment")["no clicks"])[1:] == (None, None, None, "failed")


def test_bayesian_means(spark, folder, log):
    c, t = arms(log, "spend")
    everyone = np.append(c, t)
    posterior = []
    for y in (c, t):  # weights are precisions
        prior, data = 1 / (9 * everyone.var(ddof=1)), len(y) / y.var(ddof=1)
        posterior.append(((prior * everyone.mean() + data * y.mean()) / (prior + data), 1 / (prior + data)))
    mu, sigma = posterior[1][0] - posterior[0][0], math.sqrt(posterior[0][1] + posterior[1][1])
    at = np.linspace(mu - 10 * sigma, mu + 10 * sigma, 200_001)
    density = np.exp(-((at - mu) ** 2) / (2 * sigma**2)) / (sigma * math.sqrt(2 * math.pi))
    r = by(X.bayes_continuous(spark, folder), "experiment")["spend"]
    assert (r.diff_mean, r.diff_sd, r.p_t_better) == pytest.approx((mu, sigma, normal_upper(-mu / sigma)), rel=1e-6)
    assert r.expected_loss == pytest.approx(np.trapezoid(np.maximum(-at, 0) * density, at), rel=1e-4, abs=1e-9)
    assert (r.ci95_low, r.ci95_high) == pytest.approx((mu - Z * sigma, mu + Z * sigma), rel=1e-5)


def test_an_experiment_without_rows_keeps_its_row(spark, folder):
    for query in (X.bootstrap_diff, X.permutation_test, X.experiment_mann_whitney, X.experiment_welch_t, X.cohens_d):
        row = by(query(spark, folder), "experiment")["nobody"]
        assert all(value is None for column, value in row.asDict().items() if column not in ("experiment", "status")), query.__name__
