"""Per-experiment verdicts, confidence and the combined analysis and report.

The cleaned analysis rows are written once (checkpointed into the shared
checkpoint folder) and every statistic reads them from there, so the
cleaning shuffle runs once however many statistics are combined. The per-
experiment summaries are joined on ``experiment``; each is one row per
experiment, so the joins are small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.plans import experiments as X
from tabstat.session import checkpoint_dir, output_dir

DEFAULT_MDE = 0.05


@dataclass
class Suite:
    """The shared inputs of the per-experiment statistics."""

    specs: DataFrame
    clean: DataFrame
    moments: DataFrame


def suite(spark: SparkSession, folder: str) -> Suite:
    exposures, specs = X.load(spark, folder)
    checkpoint_dir(spark)
    clean = X.clean_rows(exposures, specs).checkpoint(eager=True)
    m = X.arm_moments(clean, specs).checkpoint(eager=True)
    return Suite(specs, clean, m)


def primary_test(s: Suite) -> DataFrame:
    """The primary p per experiment: pooled z for binary targets, Welch t for continuous ones, with the difference."""
    z = X.proportion_z_test_from(s.moments.where(F.col("target_kind") == "binary")).select("experiment", F.col("p_two").alias("pz"))
    w = X.experiment_welch_t_from(s.moments).select("experiment", F.col("welch_p").alias("pw"))
    a = X.arm_stats_from(s.moments).select("experiment", "diff")
    base = s.moments.select("experiment", "target_kind").join(a, "experiment", "left")
    j = base.join(z, "experiment", "left").join(w, "experiment", "left")
    p = F.when(F.col("target_kind") == "binary", F.col("pz")).otherwise(F.col("pw"))
    return j.select("experiment", "target_kind", "diff", p.alias("p"))


def posterior(s: Suite) -> DataFrame:
    """P(treatment better) and the Bayesian decision, from the binary or continuous model as fits the target."""
    b = X.bayes_binary_from(s.moments.where(F.col("target_kind") == "binary"))
    c = X.bayes_continuous_from(s.moments.where(F.col("target_kind") == "continuous"))
    cols = ["experiment", "p_t_better", "expected_loss", "decision"]
    return b.select(*cols).unionByName(c.select(*cols))


def verdict_from(primary: DataFrame, post: DataFrame) -> DataFrame:
    """First match: significant and positive → deploy; significant and negative → reject;
    P(t > c) > 0.95 → deploy; P > 0.80 or p < 0.10 → inconclusive; else no_evidence."""
    j = primary.join(post.select("experiment", "p_t_better"), "experiment", "left")
    p = F.coalesce(F.col("p"), F.lit(1.0))
    pb = F.coalesce(F.col("p_t_better"), F.lit(0.0))
    verdict = (
        F.when((p < 0.05) & (F.col("diff") > 0), "deploy")
        .when((p < 0.05) & (F.col("diff") < 0), "reject")
        .when(pb > 0.95, "deploy")
        .when((pb > 0.80) | (p < 0.10), "inconclusive")
        .otherwise("no_evidence")
    )
    evidence = F.when(p < 0.01, "strong").when(p < 0.05, "moderate").when(p < 0.10, "weak").otherwise("none")
    return j.select("experiment", verdict.alias("verdict"), evidence.alias("evidence"), p.alias("p"))


def experiment_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy, reject, inconclusive or no-evidence verdict per experiment with an evidence grade."""
    s = suite(spark, folder)
    return verdict_from(primary_test(s), posterior(s))


def confidence_from(power: DataFrame, post: DataFrame, boot: DataFrame, specs: DataFrame) -> DataFrame:
    """robust if power ≥ 0.8, P(t > c) ≥ 0.95 and bootstrap 95% width ≤ 2·mde; moderate if power ≥ 0.6
    and P ≥ 0.8; else fragile, also when an input is missing."""
    j = (
        specs.select("experiment", F.coalesce(F.col("min_effect"), F.lit(DEFAULT_MDE)).alias("mde"))
        .join(power.select("experiment", "power"), "experiment", "left")
        .join(post.select("experiment", "p_t_better"), "experiment", "left")
        .join(boot.select("experiment", (F.col("ci95_high") - F.col("ci95_low")).alias("width")), "experiment", "left")
    )
    pw, pb, wd = F.col("power"), F.col("p_t_better"), F.col("width")
    score = (
        F.when(pw.isNull() | pb.isNull() | wd.isNull(), "fragile")
        .when((pw >= 0.8) & (pb >= 0.95) & (wd <= 2 * F.col("mde")), "robust")
        .when((pw >= 0.6) & (pb >= 0.8), "moderate")
        .otherwise("fragile")
    )
    return j.select("experiment", score.alias("score"))


def confidence_score(spark: SparkSession, folder: str) -> DataFrame:
    """Robust, moderate or fragile confidence per experiment from power, posterior and bootstrap width."""
    s = suite(spark, folder)
    return confidence_from(X.power_from(s.moments), posterior(s), X.bootstrap_diff_from(s.clean), s.specs)


def analysis_frame(s: Suite) -> DataFrame:
    """One wide row per experiment: counts, tests, effects, Bayesian, power, bootstrap, segments, trend, verdict."""
    m = s.moments
    arms = X.arm_stats_from(m)
    prim = primary_test(s)
    post = posterior(s)
    power = X.power_from(m)
    boot = X.bootstrap_diff_from(s.clean)
    d = X.cohens_d_from(m).select("experiment", F.col("d").alias("cohens_d"), F.col("band").alias("d_band"))
    h = X.proportion_effects_from(m.where(F.col("target_kind") == "binary")).select(
        "experiment", F.col("h").alias("cohens_h"), F.col("band").alias("h_band"))
    mw = X.mann_whitney_from(s.clean, m).select("experiment", F.col("p").alias("mann_whitney_p"))
    seg = X.segment_effects_from(s.clean).groupBy("experiment").agg(
        F.count(F.lit(1)).cast("int").alias("segments_tested"),
        F.count_if(F.col("p_adjusted") < 0.05).cast("int").alias("segments_significant"),
    )
    trend = X.rate_trend_from(X.daily_rates_from(s.clean)).groupBy("experiment").agg(
        F.min("p").alias("trend_min_p"))
    ver = verdict_from(prim, post)
    conf = confidence_from(power, post, boot, s.specs)
    out = (
        arms.join(prim.select("experiment", "target_kind", F.col("p").alias("p_primary")), "experiment", "left")
        .join(mw, "experiment", "left")
        .join(d, "experiment", "left")
        .join(h, "experiment", "left")
        .join(post, "experiment", "left")
        .join(power.select("experiment", "power", "n_needed", "detectable_effect"), "experiment", "left")
        .join(boot.select("experiment", "ci95_low", "ci95_high"), "experiment", "left")
        .join(seg, "experiment", "left")
        .join(trend, "experiment", "left")
        .join(ver.select("experiment", "verdict", "evidence"), "experiment", "left")
        .join(conf.select("experiment", F.col("score").alias("confidence")), "experiment", "left")
    )
    return out


def analyze_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans every experiment once and returns one wide row per experiment with the whole suite."""
    return analysis_frame(suite(spark, folder))


SCHEMA_VERSION = "1.0"

# Metric rows of the CSV report, in order.
CSV_METRICS = (
    "verdict", "evidence", "confidence", "p_primary", "diff", "lift", "n_c", "n_t", "mean_c", "mean_t",
    "ci95_low", "ci95_high", "p_t_better", "power", "cohens_d",
)


def experiment_report_export(spark: SparkSession, folder: str, out: str | None = None, fmt: str = "json") -> DataFrame:
    """Writes one report per experiment as JSON, a 15-row metric/value CSV or text, and returns what was written.

    JSON: one record per experiment with schema version, verdict, metrics,
    confidence, effects, the Bayesian block and parameters. CSV: metric and
    value rows, partitioned by experiment. Text: readable lines per experiment.
    The reports are read back from the written files.
    """
    base = (out or output_dir(spark, "experiment_reports")).rstrip("/") + "/" + fmt
    wide = analysis_frame(suite(spark, folder))
    if fmt == "json":
        rec = wide.select(
            "experiment", F.lit(SCHEMA_VERSION).alias("schema_version"), "verdict", "evidence", "confidence",
            F.struct("n_c", "n_t", "mean_c", "mean_t", "diff", "lift", "ratio", "p_primary", "mann_whitney_p").alias("metrics"),
            F.struct("cohens_d", "d_band", "cohens_h", "h_band").alias("effects"),
            F.struct("p_t_better", "expected_loss", "decision").alias("bayesian"),
            F.struct("power", "n_needed", "detectable_effect", "ci95_low", "ci95_high").alias("robustness"),
            F.struct(F.lit(X.ALPHA).alias("alpha"), F.lit(X.ROPE).alias("rope")).alias("parameters"),
        )
        rec.write.mode("overwrite").json(base)
        return spark.read.schema(rec.schema).json(base)
    if fmt == "csv":
        items = [F.struct(F.lit(i).alias("row"), F.lit(name).alias("metric"), F.col(name).cast("string").alias("value"))
                 for i, name in enumerate(CSV_METRICS)]
        long = wide.select("experiment", F.explode(F.array(*items)).alias("t")).select("experiment", "t.row", "t.metric", "t.value")
        long.write.mode("overwrite").partitionBy("experiment").option("header", True).csv(base)
        return spark.read.option("header", True).schema("row int, metric string, value string, experiment string").csv(base)
    if fmt == "text":
        line = F.format_string(
            "%s | verdict %s (%s evidence) | confidence %s | diff %s, p %s | P(t>c) %s | power %s",
            F.col("experiment"), F.col("verdict"), F.col("evidence"), F.col("confidence"),
            F.format_number(F.col("diff"), 6), F.format_number(F.col("p_primary"), 6),
            F.format_number(F.col("p_t_better"), 4), F.format_number(F.col("power"), 4),
        )
        wide.select(line.alias("value")).write.mode("overwrite").text(base)
        return spark.read.text(base)
    raise ValueError("fmt must be json, csv or text")
