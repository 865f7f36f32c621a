"""Experiment analysis over an exposure log and an experiment registry.

Every statistic is computed for all experiments in one job, keyed by
``experiment``. The pipeline is: tag each exposure against its registry row
(label, page, target), keep the first valid exposure per user, then one
aggregate per experiment feeds the closed-form tests. Only rank tests,
resampling, segments and daily series read the clean rows again.
"""

from __future__ import annotations

import math
import zlib
from statistics import NormalDist
from urllib.request import url2pathname

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions import dist, special
from tabstat.functions.parse import event_time_columns, norm_label, weekend_flag
from tabstat.operators.ranks import distinct_ranks, exact_quantiles
from tabstat.session import output_dir, read_table, settled

ALPHA = 0.05
ROPE = 0.005
Z95 = 1.959964
# Largest registry that is joined by broadcast; larger registries use a shuffle join.
MAX_BROADCAST_SPECS = 100_000


def load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "exposures"), read_table(spark, folder, "experiment_specs")


def _join_specs(rows: DataFrame, specs: DataFrame, how: str = "inner") -> DataFrame:
    n_specs = specs.count()
    side = F.broadcast(specs) if n_specs <= MAX_BROADCAST_SPECS else specs
    return rows.join(side, "experiment", how)


def spec_frame(specs: DataFrame) -> DataFrame:
    return specs.select(
        "experiment",
        "control_label",
        "arm_labels",
        "target",
        "target_kind",
        "started_on",
        "ended_on",
        "min_effect",
        norm_label(F.col("control_label")).alias("_ctl"),
        F.transform("arm_labels", lambda x: norm_label(x)).alias("_arms"),
    )


def tag_exposures(exposures: DataFrame, specs: DataFrame) -> DataFrame:
    """Each exposure with its arm, validity, page mismatch, target value and event time."""
    s = spec_frame(specs)
    t = _join_specs(exposures, s)
    lbl = norm_label(F.col("group"))
    is_ctl = lbl.isNotNull() & (lbl == F.col("_ctl"))
    is_arm = lbl.isNotNull() & F.exists("_arms", lambda a: a == lbl)
    valid = is_ctl | is_arm
    page = F.lower(F.col("landing_page"))
    page_old = page.contains("old") | page.contains("control")
    is_t = valid & ~is_ctl
    mism = valid & page.isNotNull() & ((is_ctl & ~page_old) | (is_t & page_old))
    y = F.when(F.col("target") == "converted", F.col("converted").cast("double")).otherwise(
        F.col("revenue").cast("double")
    )
    arm_label = F.element_at(
        F.filter(F.arrays_zip(F.col("arm_labels").alias("a"), F.col("_arms").alias("n")), lambda z: z["n"] == lbl),
        1,
    )["a"]
    et = event_time_columns(F.col("ts"))
    return t.select(
        "experiment",
        "exposure_id",
        "user_id",
        "received_at",
        "group",
        "landing_page",
        "device",
        "country",
        "target",
        "target_kind",
        valid.alias("valid"),
        is_t.alias("is_treatment"),
        mism.alias("mismatched"),
        F.when(valid, arm_label).alias("label"),
        y.alias("y"),
        et["event_time"].alias("event_time"),
        et["event_ts_ntz"].alias("event_ts_ntz"),
        et["date"].alias("date"),
        et["hour"].alias("hour"),
    )


_FIRST_FIELDS = [
    "received_at",
    "exposure_id",
    "is_treatment",
    "label",
    "y",
    "event_time",
    "date",
    "hour",
    "device",
    "country",
    "target_kind",
]


def first_per_user(tagged: DataFrame) -> DataFrame:
    """Per (experiment, user): row counts by outcome and the first kept row.

    A plain aggregate with map-side combining, so one very active user is
    reduced per partition before the shuffle instead of landing whole in one
    task. "First" is the earliest arrival, then the smallest exposure_id.
    """
    kept = F.col("valid") & ~F.col("mismatched")
    first = F.min(F.when(kept, F.struct(*[F.col(c) for c in _FIRST_FIELDS])))
    return tagged.groupBy("experiment", "user_id").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(~F.col("valid")).alias("invalid_label"),
        F.count_if(F.col("valid") & F.col("mismatched")).alias("mismatched"),
        F.count_if(kept).alias("kept"),
        first.alias("first"),
    )


def clean_rows_from_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("first").isNotNull() & F.col("first.y").isNotNull()).select(
        "experiment", "user_id", *[F.col(f"first.{c}").alias(c) for c in _FIRST_FIELDS if c != "received_at"]
    )


def clean_rows(exposures: DataFrame, specs: DataFrame) -> DataFrame:
    """Analysis rows: one per experiment and user, valid label, matching page, target present.

    Columns: experiment, user_id, exposure_id, is_treatment, label, y,
    event_time, date, hour, device, country, target_kind.
    """
    return clean_rows_from_users(first_per_user(tag_exposures(exposures, specs)))


def clean_report_from_users(users: DataFrame, specs: DataFrame) -> DataFrame:
    per_exp = users.groupBy("experiment").agg(
        F.sum("raw").alias("raw"),
        F.sum("invalid_label").alias("invalid_label"),
        F.sum("mismatched").alias("mismatched"),
        F.sum("kept").alias("kept"),
        F.count_if(F.col("kept") > 0).alias("users"),
        F.count_if(F.col("first").isNotNull() & F.col("first.y").isNull()).alias("missing_target"),
    )
    out = specs.select("experiment").join(per_exp, "experiment", "left")
    z = F.lit(0).cast("long")
    raw = F.coalesce(F.col("raw"), z)
    clean = F.coalesce(F.col("users"), z) - F.coalesce(F.col("missing_target"), z)
    return out.select(
        "experiment",
        raw.cast("long").alias("raw"),
        F.coalesce(F.col("invalid_label"), z).cast("long").alias("invalid_label"),
        F.coalesce(F.col("mismatched"), z).cast("long").alias("mismatched"),
        (F.coalesce(F.col("kept"), z) - F.coalesce(F.col("users"), z)).cast("long").alias("duplicates"),
        F.coalesce(F.col("missing_target"), z).cast("long").alias("missing_target"),
        clean.cast("long").alias("clean"),
        F.try_divide(100.0 * (raw - clean), raw.cast("double")).alias("pct_removed"),
    )


def _replace_rows(rows: DataFrame, path: str, without: DataFrame) -> None:
    """Writes rows partitioned by experiment in place of those that their experiments had.

    Overwriting leaves partitions alone that get no rows, so those of the experiments ``without`` any are
    overwritten with an empty table each.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("experiment").parquet(path)
    written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    parts = written.select("experiment", F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("part"))
    empty = rows.sparkSession.createDataFrame([], rows.drop("experiment").schema)
    for r in parts.join(without, "experiment", "left_semi").select("part").distinct().collect():
        empty.write.mode("overwrite").parquet(url2pathname(r["part"]))


def experiment_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Cleans every experiment, writes clean and quarantined rows, returns the counts.

    A rerun replaces the rows of every experiment in the registry, also where
    none are left, and keeps those of other experiments.
    """
    exposures, specs = load(spark, folder)
    tagged = tag_exposures(exposures, specs)
    users = settled(first_per_user(tagged))
    base = out or output_dir(spark, "experiment_clean")
    report = clean_report_from_users(users, specs)
    clean = clean_rows_from_users(users).select(
        "experiment", "user_id", "exposure_id", "event_time", "label", "is_treatment", F.col("y").alias("target_value"))
    _replace_rows(clean, base + "/clean", report.where("clean = 0"))
    # Quarantine: every removed row with its reason. Duplicates are rows other
    # than the user's first; exact copies of the first row beyond one count too.
    # They are found by row and not by user alone, so a very active user is spread.
    row = ["experiment", "user_id", "exposure_id", "received_at"]
    firsts = users.where(F.col("first").isNotNull()).select(
        "experiment", "user_id", "first.exposure_id", "first.received_at", F.lit(True).alias("_first"))
    kept = F.col("valid") & ~F.col("mismatched")
    q = tagged.join(firsts, row, "left")
    q = q.withColumn("_copy", F.row_number().over(Window.partitionBy(*row).orderBy((~kept).cast("int"), "y")))
    is_first = F.col("_first").isNotNull() & (F.col("_copy") == 1)
    reason = (
        F.when(~F.col("valid"), "invalid_label")
        .when(F.col("mismatched"), "mismatched")
        .when(kept & ~is_first, "duplicate")
        .when(kept & is_first & F.col("y").isNull(), "missing_target")
    )
    removed = q.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "experiment", "exposure_id", "user_id", "received_at", "group", "landing_page", "label", "y", "reason")
    _replace_rows(removed, base + "/quarantine", report.where("clean = raw"))
    return report


# ---------------------------------------------------------------- arm moments

def arm_moments(clean: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per registry experiment with per-arm counts, sums, means and variances."""
    t = F.col("is_treatment")
    agg = clean.groupBy("experiment").agg(
        F.count_if(~t).alias("n_c"),
        F.count_if(t).alias("n_t"),
        F.sum(F.when(~t, F.col("y"))).alias("sum_c"),
        F.sum(F.when(t, F.col("y"))).alias("sum_t"),
        F.var_samp(F.when(~t, F.col("y"))).alias("var_c"),
        F.var_samp(F.when(t, F.col("y"))).alias("var_t"),
        F.var_samp("y").alias("var_all"),
        F.avg("y").alias("mean_all"),
    )
    s = specs.select("experiment", "target_kind", "min_effect")
    out = s.join(agg, "experiment", "left")
    z = F.lit(0).cast("long")
    out = out.withColumn("n_c", F.coalesce("n_c", z)).withColumn("n_t", F.coalesce("n_t", z))
    out = out.withColumn("mean_c", F.try_divide(F.col("sum_c"), F.col("n_c").cast("double")))
    out = out.withColumn("mean_t", F.try_divide(F.col("sum_t"), F.col("n_t").cast("double")))
    return out


def moments_for(spark: SparkSession, folder: str, binary_only: bool = False) -> DataFrame:
    exposures, specs = load(spark, folder)
    m = arm_moments(clean_rows(exposures, specs), specs)
    if binary_only:
        m = m.where(F.col("target_kind") == "binary")
    return m


def arm_stats_from(m: DataFrame) -> DataFrame:
    diff = F.col("mean_t") - F.col("mean_c")
    mc = F.col("mean_c")
    return m.select(
        "experiment",
        F.col("n_c").cast("long").alias("n_c"),
        F.col("n_t").cast("long").alias("n_t"),
        F.col("sum_c").cast("double").alias("sum_c"),
        F.col("sum_t").cast("double").alias("sum_t"),
        "mean_c",
        "mean_t",
        diff.alias("diff"),
        F.when(mc != 0, diff / mc).alias("lift"),
        F.when(mc != 0, F.col("mean_t") / mc).alias("ratio"),
    )


def arm_stats(spark: SparkSession, folder: str) -> DataFrame:
    return arm_stats_from(moments_for(spark, folder))


def _wilson(p: Column, n: Column, sign: float) -> Column:
    z = Z95
    nd = n.cast("double")
    centre = p + z * z / (2 * nd)
    half = z * F.sqrt(p * (1 - p) / nd + z * z / (4 * nd * nd))
    return F.when(n > 0, (centre + sign * half) / (1 + z * z / nd))


def rate_intervals_from(m: DataFrame) -> DataFrame:
    pc, pt = F.col("mean_c"), F.col("mean_t")
    both = (F.col("n_c") > 0) & (F.col("n_t") > 0)
    d = pt - pc
    se = F.sqrt(pt * (1 - pt) / F.col("n_t") + pc * (1 - pc) / F.col("n_c"))
    return m.select(
        "experiment",
        F.when(both, _wilson(pc, F.col("n_c"), -1)).alias("c_low"),
        F.when(both, _wilson(pc, F.col("n_c"), 1)).alias("c_high"),
        F.when(both, _wilson(pt, F.col("n_t"), -1)).alias("t_low"),
        F.when(both, _wilson(pt, F.col("n_t"), 1)).alias("t_high"),
        F.when(both, d).alias("diff"),
        F.when(both, d - Z95 * se).alias("diff_low"),
        F.when(both, d + Z95 * se).alias("diff_high"),
    )


def rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return rate_intervals_from(moments_for(spark, folder, binary_only=True))


def _z_test_cols(m: DataFrame) -> DataFrame:
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    pbar = F.try_divide(F.coalesce(F.col("sum_c"), F.lit(0.0)) + F.coalesce(F.col("sum_t"), F.lit(0.0)), nc + nt)
    ok = (F.col("n_c") > 0) & (F.col("n_t") > 0) & (pbar > 0) & (pbar < 1)
    z = (F.col("mean_t") - F.col("mean_c")) / F.sqrt(pbar * (1 - pbar) * (1 / nt + 1 / nc))
    return m.withColumn("_ok", ok).withColumn("z", F.when(ok, z))


def proportion_z_test_from(m: DataFrame) -> DataFrame:
    t = _z_test_cols(m)
    t = t.withColumn("p_two", dist.norm_two_sided(F.col("z"))).withColumn("p_upper", dist.norm_sf(F.col("z")))
    return t.select(
        "experiment",
        "z",
        "p_two",
        "p_upper",
        F.when(F.col("_ok"), F.col("p_two") < ALPHA).alias("significant"),
        F.when(F.col("_ok"), "ok").otherwise("undefined").alias("status"),
    )


def proportion_z_test(spark: SparkSession, folder: str) -> DataFrame:
    return proportion_z_test_from(moments_for(spark, folder, binary_only=True))


def _cells(m: DataFrame) -> DataFrame:
    """2x2 cells: a, b converted / not in treatment; c, d in control."""
    return m.select(
        "*",
        F.coalesce(F.col("sum_t"), F.lit(0.0)).alias("a"),
        (F.col("n_t") - F.coalesce(F.col("sum_t"), F.lit(0.0))).alias("b"),
        F.coalesce(F.col("sum_c"), F.lit(0.0)).alias("c"),
        (F.col("n_c") - F.coalesce(F.col("sum_c"), F.lit(0.0))).alias("d"),
    )


def _chi2_cols(m: DataFrame) -> DataFrame:
    c = _cells(m)
    a, b, cc, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    n = a + b + cc + d
    r1, r2, k1, k2 = a + b, cc + d, a + cc, b + d
    ok = (r1 > 0) & (r2 > 0) & (k1 > 0) & (k2 > 0)
    plain = F.lit(0.0)
    yates = F.lit(0.0)
    for o, rr, kk in [(a, r1, k1), (b, r1, k2), (cc, r2, k1), (d, r2, k2)]:
        e = rr * kk / n
        dev = F.abs(o - e)
        plain = plain + dev * dev / e
        adj = dev - F.least(F.lit(0.5), dev)
        yates = yates + adj * adj / e
    return c.withColumn("_ok", ok).withColumn("chi2", F.when(ok, plain)).withColumn("chi2_yates", F.when(ok, yates)).withColumn(
        "n_all", n
    )


def experiment_chi_square_from(m: DataFrame) -> DataFrame:
    c = _chi2_cols(m)
    return c.select(
        "experiment",
        "chi2",
        dist.chi2_sf(F.col("chi2"), F.lit(1.0)).alias("p"),
        "chi2_yates",
        dist.chi2_sf(F.col("chi2_yates"), F.lit(1.0)).alias("p_yates"),
        F.when(F.col("_ok"), "ok").otherwise("undefined").alias("status"),
    )


def experiment_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_chi_square_from(moments_for(spark, folder, binary_only=True))


def _t_cols(m: DataFrame) -> DataFrame:
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    vc, vt = F.col("var_c"), F.col("var_t")
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & ~((vc == 0) & (vt == 0))
    diff = F.col("mean_t") - F.col("mean_c")
    se2 = vt / nt + vc / nc
    wdf = se2 * se2 / ((vt / nt) * (vt / nt) / (nt - 1) + (vc / nc) * (vc / nc) / (nc - 1))
    sp2 = ((nt - 1) * vt + (nc - 1) * vc) / (nt + nc - 2)
    st = diff / F.sqrt(sp2 * (1 / nt + 1 / nc))
    return (
        m.withColumn("_ok", ok)
        .withColumn("welch_t", F.when(ok, diff / F.sqrt(se2)))
        .withColumn("welch_df", F.when(ok, wdf))
        .withColumn("student_t", F.when(ok, st))
        .withColumn("student_df", F.when(ok, nt + nc - 2))
    )


def experiment_welch_t_from(m: DataFrame) -> DataFrame:
    t = _t_cols(m)
    return t.select(
        "experiment",
        "welch_t",
        "welch_df",
        dist.t_two_sided(F.col("welch_t"), F.col("welch_df")).alias("welch_p"),
        "student_t",
        dist.t_two_sided(F.col("student_t"), F.col("student_df")).alias("student_p"),
        F.when(F.col("_ok"), "ok").otherwise("undefined").alias("status"),
    )


def experiment_welch_t(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_welch_t_from(moments_for(spark, folder))


def _band(x: Column, cuts: tuple[float, float, float], lowest: str) -> Column:
    a = F.abs(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(a < cuts[0], lowest)
        .when(a < cuts[1], "small")
        .when(a < cuts[2], "medium")
        .otherwise("large")
    )


def _cohen_d_col(m: DataFrame) -> DataFrame:
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    s = F.sqrt(((nt - 1) * F.col("var_t") + (nc - 1) * F.col("var_c")) / (nt + nc - 2))
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (s > 0)
    return m.withColumn("d", F.when(ok, (F.col("mean_t") - F.col("mean_c")) / s))


def cohens_d_from(m: DataFrame) -> DataFrame:
    t = _cohen_d_col(m)
    return t.select("experiment", "d", _band(F.col("d"), (0.2, 0.5, 0.8), "negligible").alias("band"))


def cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return cohens_d_from(moments_for(spark, folder))


def _h_col(m: DataFrame) -> DataFrame:
    ok = (F.col("n_c") > 0) & (F.col("n_t") > 0)
    h = 2 * F.asin(F.sqrt(F.col("mean_t"))) - 2 * F.asin(F.sqrt(F.col("mean_c")))
    return m.withColumn("h", F.when(ok, h))


def proportion_effects_from(m: DataFrame) -> DataFrame:
    t = _chi2_cols(_h_col(m))
    return t.select(
        "experiment",
        "h",
        _band(F.col("h"), (0.2, 0.5, 0.8), "trivial").alias("band"),
        F.when(F.col("_ok"), F.sqrt(F.col("chi2_yates") / F.col("n_all"))).alias("phi"),
    )


def proportion_effects(spark: SparkSession, folder: str) -> DataFrame:
    return proportion_effects_from(moments_for(spark, folder, binary_only=True))


def risk_measures_from(m: DataFrame) -> DataFrame:
    c = _cells(m)
    a, b, cc, d = F.col("a"), F.col("b"), F.col("c"), F.col("d")
    ok = (a > 0) & (b > 0) & (cc > 0) & (d > 0)
    lor = F.log((a / b) / (cc / d))
    se = F.sqrt(1 / a + 1 / b + 1 / cc + 1 / d)
    pt, pc = F.col("mean_t"), F.col("mean_c")
    diff = pt - pc
    has = pt.isNotNull() & pc.isNotNull() & (diff != 0)
    nnt = F.when(has, 1.0 / F.abs(diff))
    return c.select(
        "experiment",
        F.when(ok, F.exp(lor)).alias("odds_ratio"),
        F.when(ok, F.exp(lor - 1.96 * se)).alias("or_low"),
        F.when(ok, F.exp(lor + 1.96 * se)).alias("or_high"),
        F.when(pc.isNotNull() & (pc != 0), pt / pc).alias("risk_ratio"),
        nnt.alias("nnt"),
        F.ceil(nnt - 1e-9).cast("long").alias("nnt_ceil"),
        F.when(has & (diff > 0), "treat").when(has & (diff < 0), "harm").alias("kind"),
    )


def risk_measures(spark: SparkSession, folder: str) -> DataFrame:
    return risk_measures_from(moments_for(spark, folder, binary_only=True))


def power_from(m: DataFrame) -> DataFrame:
    t = _cohen_d_col(_h_col(m))
    e = F.when(F.col("target_kind") == "binary", F.abs(F.col("h"))).otherwise(F.abs(F.col("d")))
    t = t.withColumn("effect", e)
    ok = (F.col("effect") >= 1e-9) & (F.col("n_c") >= 2) & (F.col("n_t") >= 2)
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    mm = F.try_divide(nc * nt, F.when(ok, nc + nt))
    z, z80 = dist.Z975, dist.Z80
    t = t.withColumn("_ok", ok).withColumn("_m", mm)
    t = t.withColumn("_a", F.col("effect") * F.sqrt("_m") - z).withColumn("_b", -F.col("effect") * F.sqrt("_m") - z)
    t = t.withColumn("power", F.when(F.col("_ok"), dist.norm_cdf(F.col("_a")) + dist.norm_cdf(F.col("_b"))))
    det = (z + z80) / F.sqrt(F.col("_m"))
    t = t.withColumn("detectable_effect", F.when(F.col("_ok"), det))
    pc = F.col("mean_c")
    ddiff = F.pow(F.sin(F.asin(F.sqrt(pc)) + F.col("detectable_effect") / 2), 2) - pc
    return t.select(
        "experiment",
        F.when(F.col("_ok"), F.col("effect")).alias("effect"),
        "power",
        F.when(F.col("_ok"), F.ceil(2 * F.pow((z + z80) / F.col("effect"), 2))).cast("long").alias("n_needed"),
        "detectable_effect",
        F.when(F.col("_ok") & (F.col("target_kind") == "binary"), ddiff).alias("detectable_diff"),
        F.when(F.col("_ok"), "ok").otherwise("skipped").alias("status"),
        F.col("n_c").alias("_n_c"),
    )


def power_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return power_from(moments_for(spark, folder)).drop("_n_c")


def power_curve(spark: SparkSession, folder: str, points: int = 50) -> DataFrame:
    p = power_from(moments_for(spark, folder)).where(F.col("status") == "ok")
    top = F.greatest(1.5 * F.col("n_needed"), 2.0 * F.col("_n_c"))
    t = p.select("experiment", "effect", top.alias("top"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    t = t.withColumn("n_per_arm", 1000.0 + F.col("point") * (F.col("top") - 1000.0) / (points - 1))
    z = dist.Z975
    t = t.withColumn("_a", F.col("effect") * F.sqrt(F.col("n_per_arm") / 2) - z)
    t = t.withColumn("_b", -F.col("effect") * F.sqrt(F.col("n_per_arm") / 2) - z)
    return t.select(
        "experiment",
        F.col("point").cast("int").alias("point"),
        "n_per_arm",
        (dist.norm_cdf(F.col("_a")) + dist.norm_cdf(F.col("_b"))).alias("power"),
    )


# ---------------------------------------------------------------- rank test

def mann_whitney_from(clean: DataFrame, m: DataFrame) -> DataFrame:
    r = distinct_ranks(clean, ["experiment"], "y", extra={"cnt_t": F.col("is_treatment")})
    s = r.groupBy("experiment").agg(
        F.sum(F.col("avg_rank") * F.col("cnt_t")).alias("r_t"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"),
    )
    t = m.select("experiment", "n_c", "n_t").join(s, "experiment", "left")
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    n = nc + nt
    ok = (F.col("n_c") > 0) & (F.col("n_t") > 0)
    u = F.col("r_t") - nt * (nt + 1) / 2
    mu = nt * nc / 2
    var = nt * nc / 12 * ((n + 1) - F.try_divide(F.coalesce(F.col("ties"), F.lit(0.0)), n * (n - 1)))
    t = t.withColumn("_ok", ok & (var > 0)).withColumn("u_t", F.when(ok, u))
    t = t.withColumn("_sd", F.sqrt(var))
    t = t.withColumn("z", F.when(F.col("_ok"), (F.col("u_t") - mu) / F.col("_sd")))
    t = t.withColumn("_zcc", F.when(F.col("_ok"), F.greatest(F.abs(F.col("u_t") - mu) - 0.5, F.lit(0.0)) / F.col("_sd")))
    return t.select(
        "experiment",
        "u_t",
        F.when(ok, F.least(F.col("u_t"), nt * nc - F.col("u_t"))).alias("u_min"),
        "z",
        F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), dist.norm_two_sided(F.col("z")))).alias("p"),
        F.when(F.col("_zcc").isNotNull(), F.least(F.lit(1.0), dist.norm_two_sided(F.col("_zcc")))).alias("p_cc"),
    )


def experiment_mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    clean = clean_rows(exposures, specs)
    return mann_whitney_from(clean, arm_moments(clean, specs))


# ---------------------------------------------------------------- Bayesian

_BAYES_SCHEMA = (
    "experiment string, p_t_better double, above_rope double, in_rope double, below_rope double, "
    "expected_loss double, diff_mean double, diff_median double, diff_sd double, ci90_low double, "
    "ci90_high double, ci95_low double, ci95_high double, decision string"
)


def _decision(above: float, inside: float, below: float) -> str:
    if above > 0.95:
        return "adopt_treatment"
    if below > 0.95:
        return "keep_control"
    if inside > 0.95:
        return "practical_equivalence"
    return "insufficient_evidence"


def _bayes_binary_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        xc = 0.0 if pd.isna(row.sum_c) else float(row.sum_c)
        xt = 0.0 if pd.isna(row.sum_t) else float(row.sum_t)
        r = special.beta_difference(1 + xc, 1 + row.n_c - xc, 1 + xt, 1 + row.n_t - xt, ROPE)
        out.append({"experiment": row.experiment, **r, "decision": _decision(r["above_rope"], r["in_rope"], r["below_rope"])})
    return pd.DataFrame(out, columns=[c.split()[0] for c in _BAYES_SCHEMA.split(", ")])


def bayes_binary_from(m: DataFrame) -> DataFrame:
    src = m.select("experiment", F.col("n_c").cast("double").alias("n_c"), F.col("n_t").cast("double").alias("n_t"), "sum_c", "sum_t")
    return src.groupBy("experiment").applyInPandas(_bayes_binary_batch, _BAYES_SCHEMA)


def bayes_binary(spark: SparkSession, folder: str) -> DataFrame:
    return bayes_binary_from(moments_for(spark, folder, binary_only=True))


def _normal_summary(mu: float, sigma: float) -> dict:
    nd = NormalDist(mu, sigma)
    above = float(special.norm_sf([(ROPE - mu) / sigma])[0])
    below = float(special.norm_sf([(ROPE + mu) / sigma])[0])
    z = mu / sigma
    phi = math.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    loss = sigma * phi - mu * float(special.norm_sf([z])[0])
    return {
        "p_t_better": float(special.norm_sf([-z])[0]),
        "above_rope": above,
        "in_rope": max(0.0, 1.0 - above - below),
        "below_rope": below,
        "expected_loss": loss,
        "diff_mean": mu,
        "diff_median": mu,
        "diff_sd": sigma,
        "ci90_low": nd.inv_cdf(0.05),
        "ci90_high": nd.inv_cdf(0.95),
        "ci95_low": nd.inv_cdf(0.025),
        "ci95_high": nd.inv_cdf(0.975),
    }


def _bayes_continuous_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    cols = [c.split()[0] for c in _BAYES_SCHEMA.split(", ")]
    out = []
    for row in pdf.itertuples(index=False):
        rec = {c: None for c in cols}
        rec["experiment"] = row.experiment
        ok = (
            row.n_c >= 2 and row.n_t >= 2 and not pd.isna(row.var_all) and row.var_all > 0
            and not pd.isna(row.var_c) and not pd.isna(row.var_t) and row.var_c > 0 and row.var_t > 0
        )
        if ok:
            tau2 = (3.0 * math.sqrt(row.var_all)) ** 2
            mu0 = row.mean_all
            post = []
            for n, mean, var in [(row.n_c, row.mean_c, row.var_c), (row.n_t, row.mean_t, row.var_t)]:
                prec = 1.0 / tau2 + n / var
                post.append(((mu0 / tau2 + n * mean / var) / prec, 1.0 / prec))
            mu = post[1][0] - post[0][0]
            sigma = math.sqrt(post[0][1] + post[1][1])
            rec.update(_normal_summary(mu, sigma))
            rec["decision"] = _decision(rec["above_rope"], rec["in_rope"], rec["below_rope"])
        out.append(rec)
    return pd.DataFrame(out, columns=cols)


def bayes_continuous_from(m: DataFrame) -> DataFrame:
    src = m.select(
        "experiment",
        F.col("n_c").cast("double").alias("n_c"),
        F.col("n_t").cast("double").alias("n_t"),
        "mean_c", "mean_t", "var_c", "var_t", "var_all", "mean_all",
    )
    return src.groupBy("experiment").applyInPandas(_bayes_continuous_batch, _BAYES_SCHEMA)


def bayes_continuous(spark: SparkSession, folder: str) -> DataFrame:
    return bayes_continuous_from(moments_for(spark, folder).where(F.col("target_kind") == "continuous"))


def posterior_density(spark: SparkSession, folder: str, points: int = 400) -> DataFrame:
    m = moments_for(spark, folder, binary_only=True)
    arms = m.select(
        "experiment",
        F.explode(
            F.array(
                F.struct(F.lit("control").alias("arm"), F.col("n_c").cast("double").alias("n"), F.coalesce("sum_c", F.lit(0.0)).alias("x")),
                F.struct(F.lit("treatment").alias("arm"), F.col("n_t").cast("double").alias("n"), F.coalesce("sum_t", F.lit(0.0)).alias("x")),
            )
        ).alias("a"),
        F.greatest(2 * F.greatest(F.coalesce("mean_c", F.lit(0.0)), F.coalesce("mean_t", F.lit(0.0))), F.lit(0.02)).alias("top"),
    ).select("experiment", "a.arm", "top", (1 + F.col("a.x")).alias("alpha"), (1 + F.col("a.n") - F.col("a.x")).alias("beta"))
    arms = arms.withColumn("lb", dist.log_beta(F.col("alpha"), F.col("beta")))
    g = arms.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("point") * F.col("top") / (points - 1)
    g = g.withColumn("x", x)
    logd = (F.col("alpha") - 1) * F.log(F.col("x")) + (F.col("beta") - 1) * F.log1p(-F.col("x")) - F.col("lb")
    dens = (
        F.when((F.col("x") > 0) & (F.col("x") < 1), F.exp(logd))
        .when((F.col("x") == 0) & (F.col("alpha") == 1), F.exp(-F.col("lb")))
        .when((F.col("x") == 0) & (F.col("alpha") < 1), F.lit(float("inf")))
        .when(F.col("x") >= 1, F.lit(0.0))
        .otherwise(F.lit(0.0))
    )
    return g.select("experiment", "arm", F.col("point").cast("int").alias("point"), "x", dens.alias("density"))


# ---------------------------------------------------------------- resampling

def bootstrap_partials(clean: DataFrame, reps: int, seed: int) -> DataFrame:
    """Poisson-bootstrap sums per experiment, arm and replicate.

    Rows of an arm with the same value share one draw per replicate: the sum of
    their Poisson(1) weights is Poisson with their number as its mean. Draws
    follow from the seed and the value, so results do not depend on partitioning
    or on retried tasks. Each partition emits one row per experiment, arm and
    replicate.
    """

    def run(batches):
        sums: dict = {}
        for pdf in batches:
            for exp, arm, y, n, key in pdf.itertuples(index=False):
                weights = np.random.default_rng([seed, key]).poisson(n, reps)
                sums.setdefault((exp, arm), np.zeros((2, reps)))[:] += weights, weights * y
        for (exp, arm), (sw, swy) in sums.items():
            yield pd.DataFrame({"experiment": exp, "is_treatment": arm, "rep": np.arange(reps), "sw": sw, "swy": swy})

    group = ["experiment", "is_treatment", "y"]
    values = clean.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).withColumn("key", F.shiftrightunsigned(F.xxhash64(*group), 1))
    schema = "experiment string, is_treatment boolean, rep long, sw double, swy double"
    return values.mapInPandas(run, schema).groupBy("experiment", "is_treatment", "rep").agg(F.sum("sw").alias("sw"), F.sum("swy").alias("swy"))


def bootstrap_diff_from(clean: DataFrame, reps: int = 1000, seed: int = 42) -> DataFrame:
    p = bootstrap_partials(clean, reps, seed)
    per_rep = p.groupBy("experiment", "rep").agg(
        F.sum(F.when(F.col("is_treatment"), F.col("swy"))).alias("st"),
        F.sum(F.when(F.col("is_treatment"), F.col("sw"))).alias("wt"),
        F.sum(F.when(~F.col("is_treatment"), F.col("swy"))).alias("sc"),
        F.sum(F.when(~F.col("is_treatment"), F.col("sw"))).alias("wc"),
    )
    # Replicates that drew no row of an arm are dropped.
    per_rep = per_rep.where((F.col("wt") > 0) & (F.col("wc") > 0)).withColumn(
        "stat", F.col("st") / F.col("wt") - F.col("sc") / F.col("wc")
    )
    q = F.percentile(F.col("stat"), [0.05, 0.95, 0.025, 0.975])
    return per_rep.groupBy("experiment").agg(
        q.alias("q"),
        F.avg((F.col("stat") > 0).cast("double")).alias("share_pos"),
        F.avg((F.col("stat") < 0).cast("double")).alias("share_neg"),
        F.avg("stat").alias("mean"),
        F.stddev_pop("stat").alias("sd"),
    ).select(
        "experiment",
        F.col("q")[0].alias("ci90_low"),
        F.col("q")[1].alias("ci90_high"),
        F.col("q")[2].alias("ci95_low"),
        F.col("q")[3].alias("ci95_high"),
        "share_pos",
        "share_neg",
        "mean",
        "sd",
    )


def bootstrap_diff(spark: SparkSession, folder: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    exposures, specs = load(spark, folder)
    return specs.select("experiment").join(bootstrap_diff_from(clean_rows(exposures, specs), reps, seed), "experiment", "left")


def _dealt(rng: np.random.Generator, sizes: np.ndarray, wanted: np.ndarray):
    """For each group of equal rows, how many of it every replicate puts into a random sample of ``wanted`` rows.

    The counts are hypergeometric, given those of the groups before. NumPy draws
    them from up to a billion rows; beyond, the normal law with the same mean and
    variance differs by less than the rounding of a count.
    """
    left, wanted = int(sizes.sum()), wanted.copy()
    for size in sizes.tolist():
        rest = left - size
        if left < 10**9:
            taken = rng.hypergeometric(size, rest, wanted)
        else:
            mean = wanted * (size / left)
            sd = np.sqrt(mean * (rest / left) * (left - wanted) / (left - 1))
            taken = np.clip(np.rint(rng.normal(mean, sd)), np.maximum(0, wanted - rest), np.minimum(size, wanted)).astype(np.int64)
        yield taken
        left, wanted = rest, wanted - taken


def permutation_test_from(clean: DataFrame, m: DataFrame, reps: int = 1000, seed: int = 42, block_values: int = 20_000) -> DataFrame:
    """Label-shuffle test keeping arm sizes.

    A shuffle matters only through how many rows of each distinct value get the
    treatment label. Values are dealt into blocks; each replicate first draws the
    treated rows of every block, then, in one task per block, those of every value
    in it. Together that is a shuffle of all rows, whatever the number of blocks.
    """
    values = settled(clean.groupBy("experiment", "y").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_treatment").alias("treated")))
    blocks = values.groupBy("experiment").agg(F.ceil(F.count(F.lit(1)) / block_values).alias("blocks"))
    values = values.join(blocks, "experiment").withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "y"), "blocks"))
    totals = values.groupBy("experiment", "block").agg(F.sum("n").alias("n"), F.sum("treated").alias("treated"))

    def deal_blocks(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("block")
        rng = np.random.default_rng([seed, zlib.crc32(pdf["experiment"].iloc[0].encode())])
        drawn = _dealt(rng, pdf["n"].to_numpy(), np.full(reps, pdf["treated"].sum()))
        return pd.DataFrame({"experiment": pdf["experiment"], "block": pdf["block"], "drawn": list(drawn)})

    def deal_values(drawn: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("y")
        exp, block = pdf["experiment"].iloc[0], pdf["block"].iloc[0]
        rng = np.random.default_rng([seed, block + 1, zlib.crc32(exp.encode())])
        sums = np.zeros(reps)
        for y, taken in zip(pdf["y"].tolist(), _dealt(rng, pdf["n"].to_numpy(), np.asarray(drawn["drawn"].iloc[0]))):
            sums += y * taken
        return pd.DataFrame({"experiment": exp, "rep": np.arange(reps), "sum_t": sums})

    drawn = totals.groupBy("experiment").applyInPandas(deal_blocks, "experiment string, block long, drawn array<long>")
    per_block = drawn.groupBy("experiment", "block").cogroup(values.groupBy("experiment", "block")).applyInPandas(
        deal_values, "experiment string, rep long, sum_t double")
    per_rep = per_block.groupBy("experiment", "rep").agg(F.sum("sum_t").alias("sum_t"))
    tot = m.select(
        "experiment",
        F.col("n_c").cast("double").alias("nc"),
        F.col("n_t").cast("double").alias("nt"),
        (F.coalesce("sum_c", F.lit(0.0)) + F.coalesce("sum_t", F.lit(0.0))).alias("tot"),
        (F.col("mean_t") - F.col("mean_c")).alias("observed"),
    ).where((F.col("nc") > 0) & (F.col("nt") > 0))
    j = per_rep.join(tot, "experiment")
    diff = F.col("sum_t") / F.col("nt") - (F.col("tot") - F.col("sum_t")) / F.col("nc")
    eps = 1e-12
    j = j.withColumn("d", diff)
    res = j.groupBy("experiment", "observed").agg(
        F.avg((F.col("d") >= F.col("observed") - eps * F.greatest(F.lit(1.0), F.abs("observed"))).cast("double")).alias("p_upper"),
        F.avg((F.abs("d") >= F.abs("observed") - eps * F.greatest(F.lit(1.0), F.abs("observed"))).cast("double")).alias("p_two"),
    )
    return res.select("experiment", "observed", "p_upper", "p_two")


def permutation_test(spark: SparkSession, folder: str, reps: int = 1000, seed: int = 42) -> DataFrame:
    exposures, specs = load(spark, folder)
    clean = clean_rows(exposures, specs)
    return specs.select("experiment").join(permutation_test_from(clean, arm_moments(clean, specs), reps, seed), "experiment", "left")


# ---------------------------------------------------------------- segments and days

def bh_adjust(df: DataFrame, family: list[str], p: str = "p", out: str = "p_adjusted") -> DataFrame:
    """Benjamini-Hochberg: min over j >= i of p(j)·m/j, capped at 1, within each family."""
    w_rank = Window.partitionBy(*family).orderBy(F.col(p).asc_nulls_last())
    w_all = Window.partitionBy(*family)
    t = df.withColumn("_i", F.row_number().over(w_rank)).withColumn("_m", F.count(F.col(p)).over(w_all))
    t = t.withColumn("_v", F.when(F.col(p).isNotNull(), F.col(p) * F.col("_m") / F.col("_i")))
    w_tail = Window.partitionBy(*family).orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn(out, F.least(F.lit(1.0), F.min("_v").over(w_tail)))
    return t.drop("_i", "_m", "_v")


def segment_effects_from(clean: DataFrame) -> DataFrame:
    rows = clean.withColumn(
        "day_type", F.when(F.col("date").isNotNull(), F.when(F.dayofweek("date").isin(1, 7), "weekend").otherwise("weekday"))
    )
    valid_times = rows.groupBy("experiment").agg(F.count("date").alias("_nt"))
    long = rows.select(
        "experiment",
        "is_treatment",
        "y",
        "target_kind",
        F.explode(
            F.array(
                F.struct(F.lit("device").alias("dimension"), F.col("device").alias("value")),
                F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
                F.struct(F.lit("day_type").alias("dimension"), F.col("day_type").alias("value")),
            )
        ).alias("d"),
    ).select("experiment", "is_treatment", "y", "target_kind", "d.dimension", "d.value").where(F.col("value").isNotNull())
    t = F.col("is_treatment")
    seg = long.groupBy("experiment", "target_kind", "dimension", "value").agg(
        F.count_if(~t).alias("n_c"),
        F.count_if(t).alias("n_t"),
        F.avg(F.when(~t, F.col("y"))).alias("mean_c"),
        F.avg(F.when(t, F.col("y"))).alias("mean_t"),
        F.var_samp(F.when(~t, F.col("y"))).alias("var_c"),
        F.var_samp(F.when(t, F.col("y"))).alias("var_t"),
        F.sum("y").alias("sum_y"),
        F.count(F.lit(1)).alias("n"),
    )
    w_dim = Window.partitionBy("experiment", "dimension")
    seg = seg.withColumn("_nv", F.count(F.lit(1)).over(w_dim))
    seg = seg.join(valid_times, "experiment", "left")
    seg = seg.where((F.col("_nv") >= 2) & (F.col("_nv") <= 10))
    seg = seg.where((F.col("dimension") != "day_type") | (F.col("_nt") >= 10))
    binary = F.col("target_kind") == "binary"
    seg = seg.where((F.col("n_c") > 0) & (F.col("n_t") > 0) & (~binary | (F.col("sum_y") > 0)))
    nc, nt = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    pbar = F.col("sum_y") / F.col("n")
    zstat = F.try_divide(F.col("mean_t") - F.col("mean_c"), F.sqrt(pbar * (1 - pbar) * (1 / nt + 1 / nc)))
    se2 = F.col("var_t") / nt + F.col("var_c") / nc
    wdf = F.try_divide(se2 * se2, F.try_divide(F.pow(F.col("var_t") / nt, 2), nt - 1) + F.try_divide(F.pow(F.col("var_c") / nc, 2), nc - 1))
    wt = F.try_divide(F.col("mean_t") - F.col("mean_c"), F.sqrt(se2))
    all_convert = binary & (pbar >= 1)
    seg = seg.withColumn(
        "stat",
        F.when(binary & (pbar > 0) & (pbar < 1), zstat).when(~binary & (se2 > 0) & (F.col("n_c") >= 2) & (F.col("n_t") >= 2), wt),
    )
    seg = seg.withColumn("_df", F.when(~binary, wdf))
    seg = seg.withColumn(
        "p",
        F.when(all_convert, F.lit(1.0))
        .when(binary, dist.norm_two_sided(F.col("stat")))
        .otherwise(dist.t_two_sided(F.col("stat"), F.col("_df"))),
    )
    seg = bh_adjust(seg, ["experiment"])
    return seg.select(
        "experiment",
        "dimension",
        "value",
        F.col("n_c").cast("long").alias("n_c"),
        F.col("n_t").cast("long").alias("n_t"),
        "mean_c",
        "mean_t",
        "stat",
        "p",
        "p_adjusted",
        (F.col("p_adjusted") < ALPHA).alias("significant"),
    )


def segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    return segment_effects_from(clean_rows(exposures, specs))


def daily_rates_from(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("date").isNotNull())
        .groupBy("experiment", "date", "label")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"))
        .select("experiment", "date", "label", F.col("n").cast("long").alias("n"), "mean")
    )


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    return daily_rates_from(clean_rows(exposures, specs))


def rate_trend_from(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("experiment", "label").orderBy("date")
    t = daily.withColumn("x", (F.row_number().over(w) - 1).cast("double")).withColumn("w", F.sqrt(F.col("n").cast("double")))
    g = t.groupBy("experiment", "label").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_distinct("mean").alias("_nd"),
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("mean")).alias("swy"),
    )
    t = t.join(g, ["experiment", "label"])
    xm, ym = F.col("swx") / F.col("sw"), F.col("swy") / F.col("sw")
    c = t.groupBy("experiment", "label", "days", "_nd").agg(
        F.sum(F.col("w") * (F.col("x") - xm) * (F.col("mean") - ym)).alias("sxy"),
        F.sum(F.col("w") * F.pow(F.col("x") - xm, 2)).alias("sxx"),
        F.sum(F.col("w") * F.pow(F.col("mean") - ym, 2)).alias("syy"),
    )
    ok = (F.col("days") >= 4) & (F.col("_nd") >= 2)
    r = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    c = c.withColumn("r", F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))))
    dfree = (F.col("days") - 2).cast("double")
    perfect = F.abs(F.col("r")) >= 1.0
    c = c.withColumn(
        "t",
        F.when(ok & perfect, F.signum("r") * F.lit(float("inf"))).when(ok, F.col("r") * F.sqrt(dfree / (1 - F.col("r") * F.col("r")))),
    )
    c = c.withColumn("p", F.when(ok & perfect, F.lit(0.0)).when(ok, dist.t_two_sided(F.col("t"), dfree)))
    return c.select(
        "experiment",
        "label",
        F.col("days").cast("int").alias("days"),
        "r",
        "t",
        "p",
        F.when(ok, "ok").otherwise("too_few").alias("status"),
    )


def rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    return rate_trend_from(daily_rates(spark, folder))


def sprt_columns(df: DataFrame, effect: float = 0.05, alpha: float = ALPHA, beta: float = 0.2) -> DataFrame:
    """Adds llr and decision from cumulative n_c, x_c, n_t, x_t columns."""
    nc, xc, nt, xt = [F.col(c).cast("double") for c in ("n_c", "x_c", "n_t", "x_t")]
    p = (xc + xt) / (nc + nt)
    e2 = effect / 2
    invalid = (F.lit(effect) >= 2 * F.least(p, 1 - p)) | p.isNull()
    llr = (
        xt * F.log((p + e2) / p)
        + (nt - xt) * F.log((1 - p - e2) / (1 - p))
        + xc * F.log((p - e2) / p)
        + (nc - xc) * F.log((1 - p + e2) / (1 - p))
    )
    upper = math.log((1 - beta) / alpha)
    lower = math.log(beta / (1 - alpha))
    df = df.withColumn("llr", F.when(~invalid, llr))
    return df.withColumn(
        "decision",
        F.when(invalid, "invalid")
        .when(F.col("llr") >= upper, "accept_treatment")
        .when(F.col("llr") <= lower, "accept_control")
        .otherwise("continue"),
    )


def sprt_daily_from(clean: DataFrame) -> DataFrame:
    t = F.col("is_treatment")
    d = (
        clean.where((F.col("target_kind") == "binary") & F.col("date").isNotNull())
        .groupBy("experiment", "date")
        .agg(
            F.count_if(~t).alias("dn_c"),
            F.sum(F.when(~t, F.col("y"))).alias("dx_c"),
            F.count_if(t).alias("dn_t"),
            F.sum(F.when(t, F.col("y"))).alias("dx_t"),
        )
    )
    w = Window.partitionBy("experiment").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    for c in ("n_c", "x_c", "n_t", "x_t"):
        d = d.withColumn(c, F.sum(F.coalesce(F.col("d" + c), F.lit(0))).over(w).cast("long"))
    d = sprt_columns(d)
    crossed = F.col("decision").isin("accept_treatment", "accept_control")
    w_first = Window.partitionBy("experiment")
    d = d.withColumn("_first", F.min(F.when(crossed, F.col("date"))).over(w_first))
    return d.select(
        "experiment", "date", "n_c", "x_c", "n_t", "x_t", "llr", "decision",
        F.coalesce(F.col("date") == F.col("_first"), F.lit(False)).alias("first_crossing"),
    )


def sprt_daily(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    return sprt_daily_from(clean_rows(exposures, specs))


# ---------------------------------------------------------------- logistic models

def _logit_fit_batch(pdf: pd.DataFrame) -> pd.DataFrame:
    """Newton-Raphson on the collapsed design cells of one experiment and model.

    The input holds one row per distinct covariate cell with its weight and
    number of conversions (at most 2 x 24 x 2 cells), so the fit never sees raw rows.
    """
    exp = pdf["experiment"].iloc[0]
    model = pdf["model"].iloc[0]
    cols = ["treat"] + (["hour", "weekend"] if model == "adjusted" else [])
    x = pdf[cols].to_numpy(dtype=float)
    w = pdf["w"].to_numpy(dtype=float)
    s = pdf["s"].to_numpy(dtype=float)
    n = float(w.sum())
    # Drop constant covariates (never the treatment term).
    keep = [0] + [j for j in range(1, len(cols)) if np.ptp(x[:, j]) > 0]
    x = x[:, keep]
    design = np.column_stack([np.ones(len(w)), x])
    k = design.shape[1]
    rec = {"experiment": exp, "model": model, "n": int(n), "k": k, "coef": None, "se": None, "odds_ratio": None,
           "or_low": None, "or_high": None, "p": None, "log_lik": None, "aic": None, "bic": None,
           "cox_snell_r2": None, "status": "failed"}
    if n == 0 or np.ptp(design[:, 1]) == 0 or s.sum() <= 0 or s.sum() >= n:
        return pd.DataFrame([rec])
    beta = np.zeros(k)
    ok = False
    for _ in range(50):
        eta = design @ beta
        mu = 1.0 / (1.0 + np.exp(-eta))
        grad = design.T @ (s - w * mu)
        hess = (design * (w * mu * (1 - mu))[:, None]).T @ design
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            break
        beta = beta + step
        if np.max(np.abs(step)) < 1e-8:
            ok = True
            break
    if not ok or not np.all(np.isfinite(beta)) or np.max(np.abs(beta)) > 30:
        return pd.DataFrame([rec])
    eta = design @ beta
    mu = 1.0 / (1.0 + np.exp(-eta))
    hess = (design * (w * mu * (1 - mu))[:, None]).T @ design
    cov = np.linalg.inv(hess)
    ll = float(np.sum(s * np.log(mu) + (w - s) * np.log1p(-mu)))
    p0 = s.sum() / n
    ll0 = float(s.sum() * math.log(p0) + (n - s.sum()) * math.log1p(-p0))
    coef = float(beta[1])
    se = float(math.sqrt(cov[1, 1]))
    z = coef / se
    rec.update({
        "coef": coef, "se": se, "odds_ratio": math.exp(coef), "or_low": math.exp(coef - Z95 * se),
        "or_high": math.exp(coef + Z95 * se), "p": float(math.erfc(abs(z) / math.sqrt(2))), "log_lik": ll,
        "aic": 2 * k - 2 * ll, "bic": k * math.log(n) - 2 * ll, "cox_snell_r2": 1 - math.exp(2 * (ll0 - ll) / n),
        "status": "ok",
    })
    return pd.DataFrame([rec])


_LOGIT_SCHEMA = (
    "experiment string, model string, n long, k int, coef double, se double, odds_ratio double, or_low double, "
    "or_high double, p double, log_lik double, aic double, bic double, cox_snell_r2 double, status string"
)


def logit_fits(clean: DataFrame, same_rows: bool = False) -> DataFrame:
    """Simple and adjusted logistic fits for every binary experiment.

    Rows collapse to covariate cells (treatment x hour x weekend) with counts
    in one aggregate; Newton steps then run per experiment on those cells.
    With ``same_rows`` both models use only rows with a valid event time.
    """
    b = clean.where(F.col("target_kind") == "binary")
    timed = b.where(F.col("hour").isNotNull())
    base = timed if same_rows else b
    simple = base.groupBy("experiment", F.col("is_treatment").cast("double").alias("treat")).agg(
        F.count(F.lit(1)).cast("double").alias("w"), F.sum("y").alias("s")
    ).select("experiment", F.lit("simple").alias("model"), "treat", F.lit(0.0).alias("hour"), F.lit(0.0).alias("weekend"), "w", "s")
    adjusted = timed.groupBy(
        "experiment",
        F.col("is_treatment").cast("double").alias("treat"),
        F.col("hour").cast("double").alias("hour"),
        weekend_flag(F.col("date")).cast("double").alias("weekend"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"), F.sum("y").alias("s")).select(
        "experiment", F.lit("adjusted").alias("model"), "treat", "hour", "weekend", "w", "s"
    )
    return simple.unionByName(adjusted).groupBy("experiment", "model").applyInPandas(_logit_fit_batch, _LOGIT_SCHEMA)


def logit_effect(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    models = F.explode(F.array(F.lit("simple"), F.lit("adjusted"))).alias("model")
    binary = specs.where("target_kind = 'binary'").select("experiment", models)
    fits = binary.join(logit_fits(clean_rows(exposures, specs)), ["experiment", "model"], "left")
    return fits.withColumn("status", F.coalesce("status", F.lit("failed")))


def likelihood_ratio_test(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    fits = logit_fits(clean_rows(exposures, specs), same_rows=True)
    s = fits.where(F.col("model") == "simple").select("experiment", F.col("log_lik").alias("ll0"), F.col("k").alias("k0"), F.col("status").alias("s0"))
    a = fits.where(F.col("model") == "adjusted").select("experiment", F.col("log_lik").alias("ll1"), F.col("k").alias("k1"), F.col("status").alias("s1"))
    j = specs.where("target_kind = 'binary'").select("experiment").join(s, "experiment", "left").join(a, "experiment", "left")
    ok = (F.col("s0") == "ok") & (F.col("s1") == "ok")
    lr = F.greatest(F.lit(0.0), 2 * (F.col("ll1") - F.col("ll0")))
    j = j.withColumn("lr", F.when(ok, lr)).withColumn("df", F.when(ok, (F.col("k1") - F.col("k0")).cast("int")))
    return j.select(
        "experiment",
        "lr",
        "df",
        F.when(ok & (F.col("df") > 0), dist.chi2_sf(F.col("lr"), F.col("df"))).alias("p"),
        F.when(ok, "ok").otherwise("failed").alias("status"),
    )


# ---------------------------------------------------------------- summaries and checks

def variant_summary(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    users = first_per_user(tag_exposures(exposures, specs))
    clean = clean_rows_from_users(users)
    missing = users.where(F.col("first").isNotNull() & F.col("first.y").isNull()).groupBy(
        "experiment", F.col("first.label").alias("label")
    ).agg(F.count(F.lit(1)).alias("missing"))
    stats = clean.groupBy("experiment", "label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.stddev_samp("y").alias("sd")
    )
    labels = specs.select("experiment", "target_kind", F.posexplode("arm_labels").alias("_pos", "label"))
    lab = labels.join(stats, ["experiment", "label"], "left").join(missing, ["experiment", "label"], "left")
    z = F.lit(0).cast("long")
    lab = lab.select(
        "experiment",
        F.lit("label").alias("kind"),
        "label",
        F.coalesce(F.col("n"), z).cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        F.when(F.col("target_kind") == "binary", F.col("mean")).alias("rate"),
        F.coalesce(F.col("missing"), z).cast("long").alias("missing"),
    )
    for c in ["min", "max", "p1", "p5", "p25", "p50", "p75", "p95", "p99"]:
        lab = lab.withColumn(c, F.lit(None).cast("double"))
    probs = {"min": 0.0, "max": 1.0, "p1": 0.01, "p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
    q = exact_quantiles(clean, ["experiment"], "y", probs)
    allrow = specs.select("experiment").join(q, "experiment", "left").select(
        "experiment",
        F.lit("all").alias("kind"),
        F.lit(None).cast("string").alias("label"),
        F.coalesce(F.col("n"), z).cast("long").alias("n"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("sd"),
        F.lit(None).cast("double").alias("rate"),
        F.lit(None).cast("long").alias("missing"),
        *[F.col(c).cast("double").alias(c) for c in probs],
    )
    return lab.unionByName(allrow)


def experiment_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    cols = [c for c in exposures.columns if c != "experiment"]
    long = exposures.select(
        "experiment",
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("e"),
    ).select("experiment", "e.name", "e.v")
    # Two-level aggregation gives exact distinct counts without one huge set per group.
    per_value = long.groupBy("experiment", "name", "v").agg(F.count(F.lit(1)).alias("c"))
    part1 = per_value.groupBy("experiment", "name").agg(
        F.sum(F.when(F.col("v").isNull(), F.col("c")).otherwise(0)).cast("long").alias("missing"),
        F.count("v").cast("long").alias("distinct"),
    ).select(
        "experiment", F.lit("column").alias("kind"), "name", "missing", "distinct",
        F.lit(None).cast("long").alias("rows"), F.lit(None).cast("double").alias("target_mean"), F.lit(None).cast("double").alias("target_sum"),
    )
    s = spec_frame(specs).select("experiment", "target")
    e = _join_specs(exposures, s, "left")
    y = F.when(F.col("target") == "converted", F.col("converted").cast("double")).when(F.col("target") == "revenue", F.col("revenue"))
    part2 = e.groupBy("experiment", F.col("group").alias("name")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.avg(y).alias("target_mean"), F.sum(y).alias("target_sum")
    ).select(
        "experiment", F.lit("label").alias("kind"), "name", F.lit(None).cast("long").alias("missing"),
        F.lit(None).cast("long").alias("distinct"), "rows", "target_mean", "target_sum",
    )
    return part1.unionByName(part2)


def exposure_time_features(spark: SparkSession, folder: str) -> DataFrame:
    exposures = read_table(spark, folder, "exposures")
    one = exposures.select("exposure_id", "ts").dropDuplicates(["exposure_id"])
    et = event_time_columns(F.col("ts"))
    return one.select(
        "exposure_id",
        et["event_time"].alias("event_time"),
        et["date"].alias("date"),
        et["hour"].cast("int").alias("hour"),
        weekend_flag(et["date"]).alias("weekend"),
    )


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    exposures, specs = load(spark, folder)
    s = spec_frame(specs)
    e = _join_specs(exposures.select("experiment", "group", "ts"), s.select("experiment", "_arms", "started_on", "ended_on"))
    lbl = norm_label(F.col("group"))
    known = lbl.isNotNull() & F.exists("_arms", lambda a: a == lbl)
    d = event_time_columns(F.col("ts"))["date"]
    outside = d.isNotNull() & ((d < F.col("started_on")) | (F.col("ended_on").isNotNull() & (d > F.col("ended_on"))))
    agg = e.groupBy("experiment").agg(F.count_if(~known).alias("unknown_labels"), F.count_if(outside).alias("outside_window"))
    z = F.lit(0).cast("long")
    return s.join(agg, "experiment", "left").select(
        "experiment",
        (F.col("control_label") == F.element_at("arm_labels", 1)).alias("control_ok"),
        (((F.col("target") == "converted") & (F.col("target_kind") == "binary")) | ((F.col("target") == "revenue") & (F.col("target_kind") == "continuous"))).alias("target_ok"),
        (F.col("ended_on").isNull() | (F.col("ended_on") >= F.col("started_on"))).alias("dates_ok"),
        F.coalesce(F.col("unknown_labels"), z).cast("long").alias("unknown_labels"),
        F.coalesce(F.col("outside_window"), z).cast("long").alias("outside_window"),
    )
