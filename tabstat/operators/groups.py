"""Group comparison tests keyed by any columns.

Inputs are long rows ``(keys..., g, value)``. Every test is one aggregate of
per-group moments or rank sums; no group's rows are gathered in one place.
Two-group signs follow sorted label order: the first group is the smaller label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.functions import dist
from tabstat.operators.ranks import distinct_ranks, exact_quantiles, null_safe_join, value_counts

TEST_SCHEMA_COLS = ["test", "groups", "n", "statistic", "df1", "df2", "p"]


def group_moments(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    return df.where(F.col(value).isNotNull() & F.col(g).isNotNull()).groupBy(*keys, g).agg(
        F.count(F.lit(1)).alias("n_g"), F.avg(value).alias("mean_g"), F.var_samp(value).alias("var_g")
    )


def anova(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    """One-way ANOVA per key: F = (SSB/(k-1)) / (SSW/(n-k))."""
    keys = list(keys)
    m = group_moments(df, keys, g, value)
    tot = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n_g").alias("n"),
        (F.sum(F.col("n_g") * F.col("mean_g")) / F.sum("n_g")).alias("grand"),
    )
    j = null_safe_join(m, tot, keys, nulls=False)
    s = j.groupBy(*keys, "k", "n").agg(
        F.sum(F.col("n_g") * F.pow(F.col("mean_g") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.coalesce((F.col("n_g") - 1) * F.col("var_g"), F.lit(0.0))).alias("ssw"),
    )
    df1 = (F.col("k") - 1).cast("double")
    df2 = (F.col("n") - F.col("k")).cast("double")
    ok = (F.col("k") >= 2) & (df2 > 0)
    fstat = F.when(ok, F.try_divide(F.col("ssb") / df1, F.col("ssw") / df2))
    s = s.withColumn("statistic", fstat).withColumn("df1", df1).withColumn("df2", df2)
    return s.withColumn("p", F.when(F.col("statistic").isNotNull(), dist.f_sf(F.col("statistic"), df1, df2))).select(
        *keys, F.col("k").cast("int").alias("groups"), F.col("n").cast("long").alias("n"), "statistic", "df1", "df2", "p", "ssb", "ssw"
    )


def levene(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    """Levene (Brown-Forsythe) test: ANOVA on |x - group median|."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull() & F.col(g).isNotNull())
    med = exact_quantiles(v, keys + [g], value, {"med": 0.5}).drop("n")
    j = null_safe_join(v, med, keys + [g], broadcast=False, nulls=False)
    j = j.withColumn("__dev", F.abs(F.col(value) - F.col("med")))
    return anova(j, keys, g, "__dev")


def kruskal(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    """Kruskal-Wallis H with tie correction, chi-square p with k - 1 df."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull() & F.col(g).isNotNull())
    per_g = v.groupBy(*keys, g, value).agg(F.count(F.lit(1)).alias("cnt_g"))
    per_v = per_g.groupBy(*keys, value).agg(F.sum("cnt_g").alias("cnt"))
    r = distinct_ranks(per_v, keys, value, counted=True)
    j = null_safe_join(per_g, r.select(*keys, value, "avg_rank"), keys + [value], nulls=False)
    rs = j.groupBy(*keys, g).agg(F.sum(F.col("cnt_g") * F.col("avg_rank")).alias("r_g"), F.sum("cnt_g").alias("n_g"))
    h = rs.groupBy(*keys).agg(F.sum(F.col("r_g") * F.col("r_g") / F.col("n_g")).alias("s"), F.count(F.lit(1)).alias("k"), F.sum("n_g").alias("n"))
    ties = r.groupBy(*keys).agg(F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("t"))
    h = null_safe_join(h, ties, keys, nulls=False)
    n = F.col("n").cast("double")
    raw = 12.0 / (n * (n + 1)) * F.col("s") - 3 * (n + 1)
    corr = 1 - F.col("t") / (n * n * n - n)
    ok = (F.col("k") >= 2) & (corr > 0)
    h = h.withColumn("statistic", F.when(ok, raw / corr)).withColumn("df1", (F.col("k") - 1).cast("double"))
    return h.select(
        *keys, F.col("k").cast("int").alias("groups"), F.col("n").cast("long").alias("n"), "statistic", "df1",
        F.lit(None).cast("double").alias("df2"), dist.chi2_sf(F.col("statistic"), F.col("df1")).alias("p"),
    )


def two_group_moments(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    """Per key, moments of the first (smaller label) and second group; keys with exactly two groups."""
    keys = list(keys)
    m = group_moments(df, keys, g, value)
    two = m.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.min(F.struct(F.col(g).cast("string").alias("lab"), "n_g", "mean_g", "var_g")).alias("a"),
        F.max(F.struct(F.col(g).cast("string").alias("lab"), "n_g", "mean_g", "var_g")).alias("b"),
    ).where(F.col("k") == 2)
    return two.select(
        *keys,
        F.col("a.lab").alias("g1"), F.col("b.lab").alias("g2"),
        F.col("a.n_g").cast("double").alias("n1"), F.col("b.n_g").cast("double").alias("n2"),
        F.col("a.mean_g").alias("m1"), F.col("b.mean_g").alias("m2"),
        F.col("a.var_g").alias("v1"), F.col("b.var_g").alias("v2"),
    )


def t_tests(two: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Student (pooled), Welch and the normal-p z variant, first group minus second."""
    n1, n2, m1, m2, v1, v2 = [F.col(c) for c in ("n1", "n2", "m1", "m2", "v1", "v2")]
    sp2 = ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2)
    st = F.try_divide(m1 - m2, F.sqrt(sp2 * (1 / n1 + 1 / n2)))
    se2 = v1 / n1 + v2 / n2
    wt = F.try_divide(m1 - m2, F.sqrt(se2))
    wdf = F.try_divide(se2 * se2, F.try_divide(F.pow(v1 / n1, 2), n1 - 1) + F.try_divide(F.pow(v2 / n2, 2), n2 - 1))
    ok = (n1 >= 2) & (n2 >= 2)
    t = two.select(
        *keys, "n1", "n2",
        F.when(ok, st).alias("student_t"), F.when(ok, n1 + n2 - 2).alias("student_df"),
        F.when(ok, wt).alias("welch_t"), F.when(ok, wdf).alias("welch_df"),
    )
    return (
        t.withColumn("student_p", dist.t_two_sided(F.col("student_t"), F.col("student_df")))
        .withColumn("welch_p", dist.t_two_sided(F.col("welch_t"), F.col("welch_df")))
        .withColumn("z_p", dist.norm_two_sided(F.col("welch_t")))
    )


def mann_whitney(df: DataFrame, keys: Sequence[str], g: str = "g", value: str = "value") -> DataFrame:
    """U of the first group (smaller label), tie-corrected normal p with and without continuity correction."""
    keys = list(keys)
    v = df.where(F.col(value).isNotNull() & F.col(g).isNotNull())
    labs = v.groupBy(*keys).agg(F.min(F.col(g).cast("string")).alias("__g1"), F.count_distinct(F.col(g)).alias("__ng")).where(F.col("__ng") == 2).drop("__ng")
    v = null_safe_join(v, labs, keys, broadcast=True, nulls=False)
    return mann_whitney_counted(value_counts(v, keys, value, {"cnt_1": F.col(g).cast("string") == F.col("__g1")}), keys, value)


def mann_whitney_counted(counts: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """``mann_whitney`` from one row per key and different value: ``cnt`` rows, ``cnt_1`` of them in the first group."""
    keys = list(keys)
    r = distinct_ranks(counts, keys, value, counted=True)
    s = r.groupBy(*keys).agg(
        F.sum(F.col("avg_rank") * F.col("cnt_1")).alias("r1"),
        F.sum("cnt_1").cast("double").alias("n1"),
        F.max("n").cast("double").alias("n"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"),
    )
    n1, n = F.col("n1"), F.col("n")
    n2 = n - n1
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    var = n1 * n2 / 12 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    s = s.withColumn("u1", u1).withColumn("n2", n2).withColumn("_sd", F.sqrt(var))
    s = s.withColumn("z", F.when(F.col("_sd") > 0, (F.col("u1") - mu) / F.col("_sd")))
    s = s.withColumn("z_cc", F.when(F.col("_sd") > 0, F.greatest(F.abs(F.col("u1") - mu) - 0.5, F.lit(0.0)) / F.col("_sd")))
    return s.select(
        *keys, "n1", "n2", "n", "u1", F.least(F.col("u1"), F.col("n1") * F.col("n2") - F.col("u1")).alias("u_min"), "z",
        F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), dist.norm_two_sided(F.col("z")))).alias("p"),
        F.when(F.col("z_cc").isNotNull(), F.least(F.lit(1.0), dist.norm_two_sided(F.col("z_cc")))).alias("p_cc"),
    )


def wilcoxon(df: DataFrame, keys: Sequence[str], diff: str = "d") -> DataFrame:
    """Signed-rank test on paired differences: zeros dropped, average ranks of |d|, normal p with tie correction."""
    keys = list(keys)
    v = df.where(F.col(diff).isNotNull() & (F.col(diff) != 0)).withColumn("__a", F.abs(F.col(diff)))
    r = distinct_ranks(v, keys, "__a", extra={"pos": F.col(diff) > 0})
    s = r.groupBy(*keys).agg(
        F.sum(F.col("avg_rank") * F.col("pos")).alias("w_pos"),
        F.sum(F.col("avg_rank") * (F.col("cnt") - F.col("pos"))).alias("w_neg"),
        F.max("n").cast("double").alias("n"),
        F.sum(F.pow(F.col("cnt").cast("double"), 3) - F.col("cnt")).alias("ties"),
    )
    n = F.col("n")
    t = F.least(F.col("w_pos"), F.col("w_neg"))
    mu = n * (n + 1) / 4
    var = n * (n + 1) * (2 * n + 1) / 24 - F.col("ties") / 48
    s = s.withColumn("statistic", t).withColumn("z", F.when(var > 0, (t - mu) / F.sqrt(var)))
    return s.select(*keys, F.col("n").cast("long").alias("n"), "statistic", "z", dist.norm_two_sided(F.col("z")).alias("p"))
