"""Decisions around a running experiment: is its traffic split as planned, how long must it run, which arm to ship."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions import dist, special
from tabstat.functions.parse import norm_label
from tabstat.plans import experiments as X

# Standard normal quantiles of a two-sided 5% level and of 80% power, added.
LEVEL_AND_POWER = 2.801585218
DEFAULT_EFFECT = 0.05


def split_check(exposures: DataFrame, specs: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """Per registered experiment: users per arm against the planned split, users in several arms, the busiest account.

    ``shares`` may hold (experiment, shares) with one planned share per arm, in
    the order of arm_labels; other experiments are planned with equal shares.
    Replayed rows count once, and rows with an unknown label not at all. The
    chi-square test covers users seen under exactly one arm; it is null without
    such users and for experiments with a single arm.
    """
    arms = specs.select("experiment", F.transform("arm_labels", norm_label).alias("arms"))
    rows = exposures.select("experiment", "user_id", "exposure_id", norm_label(F.col("group")).alias("label"))
    rows = rows.join(arms, "experiment").withColumn("arm", F.array_position("arms", F.col("label"))).where("arm > 0")
    rows = rows.select("experiment", "user_id", "exposure_id", "arm").distinct()
    users = rows.groupBy("experiment", "user_id").agg(F.count(F.lit(1)).alias("n"), F.min("arm").alias("arm"), F.max("arm").alias("last"))
    per_arm = users.groupBy("experiment", F.when(F.col("arm") == F.col("last"), F.col("arm")).alias("arm")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("rows"), F.max("n").alias("top"))
    counted = F.map_from_entries(F.collect_list(F.when(F.col("arm").isNotNull(), F.struct("arm", "users"))))
    seen = per_arm.groupBy("experiment").agg(
        F.sum("users").alias("users"), F.sum(F.when(F.col("arm").isNull(), F.col("users"))).alias("switched"),
        counted.alias("counted"), (F.max("top") / F.sum("rows")).alias("top_user_share"))

    zero = F.lit(0).cast("long")
    out = arms.join(seen, "experiment", "left")
    if shares is not None:
        out = out.join(shares.select("experiment", "shares"), "experiment", "left")
    else:
        out = out.withColumn("shares", F.lit(None).cast("array<double>"))
    equal = F.transform("arms", lambda _: 1 / F.size("arms"))
    arm_users = F.transform("arms", lambda _, i: F.coalesce(F.try_element_at("counted", (i + 1).cast("long")), zero))
    out = out.withColumn("arm_users", arm_users).withColumn("shares", F.coalesce("shares", equal))
    out = out.withColumn("total", F.aggregate("arm_users", zero, lambda a, n: a + n))
    parts = F.zip_with("arm_users", "shares", lambda n, share: F.try_divide(F.pow(n - F.col("total") * share, 2), F.col("total") * share))
    out = out.withColumn("df", F.size("arms") - 1)
    out = out.withColumn("chi2", F.when((F.col("total") > 0) & (F.col("df") > 0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)))
    return out.select(
        "experiment", F.coalesce("users", zero).alias("users"), F.coalesce("switched", zero).alias("switched"), "arm_users",
        "chi2", "df", F.when(F.col("chi2").isNotNull(), dist.chi2_sf(F.col("chi2"), F.col("df"))).alias("p"), "top_user_share")


def experiment_split_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-ratio check of every registered experiment against equal shares."""
    return split_check(*X.load(spark, folder))


def run_plan_from(m: DataFrame, days: DataFrame) -> DataFrame:
    """Rows and days still missing per experiment, from its arm moments and (experiment, days) of its clean rows.

    An arm needs 2 (2.80 / e)² rows to detect the effect e with 80% power. The
    status is undefined, with nulls, where an arm has fewer than two rows, no row
    has a valid time, the target does not vary or the effect is out of reach.
    """
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    delta, pc = F.coalesce("min_effect", F.lit(DEFAULT_EFFECT)), F.col("mean_c")
    reachable = (pc + delta).between(0, 1)
    angle = F.when(reachable, 2 * F.asin(F.sqrt(pc + delta)) - 2 * F.asin(F.sqrt(pc)))
    sd = F.sqrt(F.try_divide((nt - 1) * F.col("var_t") + (nc - 1) * F.col("var_c"), nt + nc - 2))
    effect = F.when(F.col("target_kind") == "binary", angle).otherwise(F.try_divide(delta, sd))
    t = m.join(days, "experiment", "left").withColumn("n_smaller", F.least("n_c", "n_t"))
    usable = (F.col("n_smaller") >= 2) & F.col("days").isNotNull()
    t = t.withColumn("n_needed", F.when(usable, F.ceil(2 * F.pow(F.try_divide(F.lit(LEVEL_AND_POWER), effect), 2))))
    t = t.withColumn("missing", F.when(F.col("n_needed").isNotNull(), F.greatest(F.lit(0), F.col("n_needed") - F.col("n_smaller"))))
    status = F.when(F.col("missing").isNull(), "undefined").when(F.col("missing") == 0, "enough").otherwise("extend")
    left = F.ceil(F.try_divide((F.col("missing") * F.col("days")).cast("double"), F.col("n_smaller").cast("double")))
    return t.select("experiment", F.col("n_smaller").cast("long"), F.col("days").cast("int"), F.col("n_needed").cast("long"),
                    F.col("missing").cast("long"), left.cast("long").alias("days_left"), status.alias("status"))


def experiment_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For every running experiment, how many rows and days it still needs to detect the effect its team asked for."""
    exposures, specs = X.load(spark, folder)
    specs = specs.where(F.col("ended_on").isNull())
    clean = X.clean_rows(exposures, specs)
    days = clean.groupBy("experiment").agg((F.datediff(F.max("date"), F.min("date")) + 1).alias("days"))
    return run_plan_from(X.arm_moments(clean, specs), days)


def best_arm(densities: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Per arm the chance of having the highest value, and the expected loss against the highest.

    Arms are independent; each comes as a grid and its density there.
    """
    x = np.unique(np.concatenate([grid for grid, _ in densities]))
    cdf = []
    for grid, density in densities:
        total = np.append(0.0, np.cumsum((density[1:] + density[:-1]) / 2 * np.diff(grid)))
        cdf.append(np.interp(x, grid, total / total[-1], left=0.0, right=1.0))
    best, loss = [], []
    for i, own in enumerate(cdf):
        others = np.prod([c for j, c in enumerate(cdf) if j != i], axis=0) * np.ones(len(x))
        best.append(float(((others[1:] + others[:-1]) / 2 * np.diff(own)).sum()))
        loss.append(float(np.trapezoid(own * (1 - others), x)))
    return np.array(best) / sum(best), np.array(loss)


def _choose(arms: pd.DataFrame) -> pd.DataFrame:
    arms = arms.sort_values("position")
    n, mean, var = (arms[c].to_numpy(float) for c in ("n", "mean", "var"))
    densities = None
    if arms["target_kind"].iloc[0] == "binary":
        x = np.where(n > 0, n * np.nan_to_num(mean), 0.0)
        densities = [special._beta_grid(1 + a, 1 + b, 3001) for a, b in zip(x, n - x)]
    elif (n >= 2).all() and (var > 0).all():
        prior, centre = 9 * arms["var_all"].iloc[0], arms["mean_all"].iloc[0]
        precision = 1 / prior + n / var
        z = np.linspace(-9, 9, 3001)
        densities = [(m + s * z, np.exp(-z * z / 2)) for m, s in zip((centre / prior + n * mean / var) / precision, 1 / np.sqrt(precision))]
    out = arms[["experiment", "label", "n", "mean"]].assign(p_best=math.nan, expected_loss=math.nan, ship=False)
    if densities:
        out["p_best"], out["expected_loss"] = best_arm(densities)
        out["ship"] = np.arange(len(out)) == int(np.argmin(out["expected_loss"]))
    return out


def arm_choice_from(clean: DataFrame, specs: DataFrame) -> DataFrame:
    """Per experiment and arm: size, mean, chance of being best, expected loss, and the arm to ship.

    Rates have Beta posteriors and means normal ones, as in the two-arm
    comparisons. A continuous experiment in which an arm has fewer than two rows
    or a constant target has no choice.
    """
    moments = clean.groupBy("experiment", "label").agg(F.count("y").alias("n"), F.avg("y").alias("mean"), F.var_samp("y").alias("var"))
    pooled = clean.groupBy("experiment").agg(F.avg("y").alias("mean_all"), F.var_samp("y").alias("var_all"))
    arms = specs.select("experiment", "target_kind", F.posexplode("arm_labels").alias("position", "label"))
    arms = arms.join(moments, ["experiment", "label"], "left").join(pooled, "experiment", "left").fillna(0, ["n"])
    chosen = arms.groupBy("experiment").applyInPandas(
        _choose, "experiment string, label string, n long, mean double, p_best double, expected_loss double, ship boolean")
    return chosen.select("experiment", "label", "n", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("mean", "p_best", "expected_loss")], "ship")


def experiment_arm_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Which arm of every experiment to ship, the control included."""
    exposures, specs = X.load(spark, folder)
    return arm_choice_from(X.clean_rows(exposures, specs), specs)
