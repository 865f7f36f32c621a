"""Jobs over the marketing customer table: profiling, derived totals, segments and tests.

Every query takes (spark, folder) and returns a DataFrame; column choices are
keyword parameters with the defaults documented on each function.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.functions import dist
from tabstat.operators import association, describe, groups, normality, sampling
from tabstat.operators.ranks import exact_quantiles, null_safe_join
from tabstat.session import output_dir, read_table, settled

SPEND = ["mnt_wines", "mnt_fruits", "mnt_meat", "mnt_fish", "mnt_sweets", "mnt_gold"]
PURCHASES = ["num_deals_purchases", "num_web_purchases", "num_catalog_purchases", "num_store_purchases"]
CAMPAIGNS = ["accepted_cmp1", "accepted_cmp2", "accepted_cmp3", "accepted_cmp4", "accepted_cmp5"]
OUTCOMES = CAMPAIGNS + ["response"]
SCALE_COLS = ["income"] + SPEND + PURCHASES


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "marketing_customers")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("id",)) -> list[str]:
    kinds = ("integer", "long", "short", "byte", "double", "float")
    return [f.name for f in df.schema.fields if f.dataType.typeName() in kinds and f.name not in exclude]


# ---------------------------------------------------------------- derived columns

def enrich(df: DataFrame) -> DataFrame:
    """Adds total_accepted, children, total_purchases, total_spend and median-imputed income."""
    med = exact_quantiles(df.select(describe.clean_double(F.col("income")).alias("v")), [], "v", {"med": 0.5}).select("med")
    out = df.crossJoin(F.broadcast(med))
    return out.withColumns({
        "total_accepted": sum((F.col(c) for c in CAMPAIGNS), F.col("response")).cast("int"),
        "children": (F.col("kidhome") + F.col("teenhome")).cast("int"),
        "total_purchases": (F.col("num_web_purchases") + F.col("num_catalog_purchases") + F.col("num_store_purchases")).cast("int"),
        "total_spend": sum((F.col(c).cast("long") for c in SPEND[1:]), F.col(SPEND[0]).cast("long")),
        "income_filled": F.coalesce(describe.clean_double(F.col("income")), F.col("med")),
        "income_imputed": describe.clean_double(F.col("income")).isNull(),
    }).drop("med")


def customer_enrichment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per customer: derived totals and median-imputed income; writes the enriched table."""
    e = enrich(customers(spark, folder))
    e.write.mode("overwrite").parquet(out or output_dir(spark, "customer_enrichment"))
    return e.select("id", "total_accepted", "children", "total_purchases", "total_spend", "income_filled", "income_imputed")


DEFAULT_BANDS = {
    "income": ([30000.0, 60000.0, 90000.0], ["low", "lower_middle", "upper_middle", "high"]),
    "recency": ([30.0, 60.0], ["recent", "lapsing", "lapsed"]),
    "num_web_visits_month": ([3.0, 6.0], ["low", "medium", "high"]),
    "age": ([35.0, 50.0, 65.0], ["under_35", "35_to_49", "50_to_64", "65_plus"]),
    "tenure": ([3650.0, 4380.0], ["newer", "established", "long_standing"]),
}


def band(col, edges: Sequence[float], labels: Sequence[str]):
    """Label of the first interval the value falls in; intervals closed on the left."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for e, lab in zip(edges, labels):
        expr = expr.when(col < e, F.lit(lab))
    return expr.otherwise(F.lit(labels[-1]))


def with_bands(df: DataFrame, bands: dict | None = None) -> DataFrame:
    b = {**DEFAULT_BANDS, **(bands or {})}
    age = (F.lit(2024) - F.col("year_birth")).cast("double")
    tenure = F.datediff(F.lit("2024-12-31").cast("date"), F.col("dt_customer")).cast("double")
    return df.withColumns({
        "income_band": band(describe.clean_double(F.col("income")), *b["income"]),
        "recency_band": band(F.col("recency").cast("double"), *b["recency"]),
        "visits_band": band(F.col("num_web_visits_month").cast("double"), *b["num_web_visits_month"]),
        "age_band": band(age, *b["age"]),
        "tenure_band": band(tenure, *b["tenure"]),
    })


def customer_bands(spark: SparkSession, folder: str, bands: dict | None = None) -> DataFrame:
    return with_bands(customers(spark, folder), bands).select("id", "income_band", "recency_band", "visits_band", "age_band", "tenure_band")


def campaign_flag_rates(spark: SparkSession, folder: str) -> DataFrame:
    df = customers(spark, folder)
    flags = OUTCOMES + ["complain"]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("v")) for f in flags])).alias("p")).select("p.flag", "p.v")
    agg = long.groupBy("flag").agg(F.count_if(F.col("v") == 0).alias("no"), F.count_if(F.col("v") == 1).alias("yes"))
    return agg.select(
        "flag", F.col("no").cast("long").alias("no"), F.col("yes").cast("long").alias("yes"),
        F.try_divide(F.col("yes").cast("double"), (F.col("no") + F.col("yes")).cast("double")).alias("rate"),
    )


SEGMENT_DIMS = ["education", "marital_status", "children", "income_band", "recency_band", "visits_band"]


def segment_ranking(spark: SparkSession, folder: str, dims: Sequence[str] = SEGMENT_DIMS, bands: dict | None = None) -> DataFrame:
    """Average total spend for every single dimension value and every pair of values of two dimensions.

    Each customer contributes one row per segment it belongs to (the grouping
    sets expanded explicitly), then one aggregate; the segment table is bounded
    by the dimension cardinalities, so ranking it in one window is cheap.
    """
    df = with_bands(enrich(customers(spark, folder)), bands)
    dims = list(dims)
    items = []
    for i, a in enumerate(dims):
        items.append(F.struct(F.lit(a).alias("dim1"), F.col(a).cast("string").alias("value1"), F.lit(None).cast("string").alias("dim2"), F.lit(None).cast("string").alias("value2")))
        for b in dims[i + 1:]:
            items.append(F.struct(F.lit(a).alias("dim1"), F.col(a).cast("string").alias("value1"), F.lit(b).alias("dim2"), F.col(b).cast("string").alias("value2")))
    long = df.select("total_spend", F.explode(F.array(*items)).alias("s")).select("total_spend", "s.*")
    long = long.where(F.col("value1").isNotNull() & (F.col("dim2").isNull() | F.col("value2").isNotNull()))
    seg = long.groupBy("dim1", "value1", "dim2", "value2").agg(F.count(F.lit(1)).alias("customers"), F.avg("total_spend").alias("avg_spend"))
    order = {d: i for i, d in enumerate(dims)}
    d1 = F.create_map(*[x for d in dims for x in (F.lit(d), F.lit(order[d]))])
    w = Window.orderBy(F.col("avg_spend").desc(), d1[F.col("dim1")], F.coalesce(d1[F.col("dim2")], F.lit(-1)), "value1", F.col("value2").asc_nulls_first())
    return seg.withColumn("rank", F.row_number().over(w).cast("long")).select("dim1", "value1", "dim2", "value2", F.col("customers").cast("long").alias("customers"), "avg_spend", "rank")


# ---------------------------------------------------------------- profiling

def standard_scale(spark: SparkSession, folder: str, cols: Sequence[str] = SCALE_COLS) -> DataFrame:
    long = describe.to_long(customers(spark, folder), cols, ["id"])
    return describe.standard_scale_long(long, ["column_name"]).select("id", "column_name", "z")


def robust_scale(spark: SparkSession, folder: str, cols: Sequence[str] = SCALE_COLS) -> DataFrame:
    long = describe.to_long(customers(spark, folder), cols, ["id"])
    return describe.robust_scale_long(long, ["column_name"]).select("id", "column_name", "z")


def group_summary(spark: SparkSession, folder: str, col: str = "income", group: str = "marital_status") -> DataFrame:
    return describe.group_summary(customers(spark, folder), col, group)


def customer_outliers(spark: SparkSession, folder: str, cols: Sequence[str] = ("income", "year_birth", *SPEND), k: float = 1.5) -> DataFrame:
    long = describe.to_long(customers(spark, folder), list(cols), ["id"])
    o = describe.outlier_rows(long, ["column_name"], k=k)
    return o.select("id", "column_name", "value", "low_fence", "high_fence")


def outlier_rates(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    df = customers(spark, folder)
    long = describe.to_long(df, numeric_columns(df))
    return describe.outlier_rate(long, ["column_name"], k=k)


def income_histogram(spark: SparkSession, folder: str, col: str = "income") -> DataFrame:
    long = describe.to_long(customers(spark, folder), [col])
    return describe.histogram(long, ["column_name"]).select("bin", "lo", "hi", "count")


KDE_NODES = 50  # to a bandwidth


def kde(long: DataFrame, value: str = "value", grid: int = 512) -> DataFrame:
    """Gaussian KDE on ``grid`` points from min - 3h to max + 3h.

    Values are linearly binned onto nodes a fiftieth of the bandwidth apart in
    one aggregate (two weights per value), so huge values do not coarsen them.
    Only occupied nodes are kept. Each partition of them adds up its share of
    the density at all output points, and Spark sums these shares.
    """
    v = long.where(F.col(value).isNotNull())
    q = exact_quantiles(v, [], value, {"q1": 0.25, "q3": 0.75})
    st = v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("sd"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    st = st.crossJoin(q.select("q1", "q3"))
    iqr = (F.col("q3") - F.col("q1")) / 1.34
    spread = F.when(iqr > 0, F.least(F.col("sd"), iqr)).otherwise(F.col("sd"))
    st = st.withColumn("h", 0.9 * spread * F.pow(F.col("n").cast("double"), -0.2)).where((F.col("h") > 0) & (F.col("hi") > F.col("lo")))
    st = st.withColumn("a", F.col("lo") - 3 * F.col("h")).withColumn("b", F.col("hi") + 3 * F.col("h"))
    st = st.withColumn("delta", F.col("h") / KDE_NODES)
    j = v.crossJoin(F.broadcast(st.select("a", "delta")))
    pos = (F.col(value) - F.col("a")) / F.col("delta")
    j = j.withColumn("__j", F.floor(pos).cast("long")).withColumn("__f", pos - F.floor(pos))
    pieces = j.select(F.explode(F.array(
        F.struct(F.col("__j").alias("node"), (1 - F.col("__f")).alias("w")),
        F.struct((F.col("__j") + 1).alias("node"), F.col("__f").alias("w")),
    )).alias("p")).select("p.node", "p.w")
    binned = pieces.groupBy("node").agg(F.sum("w").alias("w")).where("w > 0")
    binned = binned.crossJoin(F.broadcast(st.select("n", "h", "a", "b", "delta")))

    def density(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dens = np.zeros(grid)
        for pdf in batches:
            if pdf.empty:
                continue
            n, h, a, b, d = (float(pdf[c].iloc[0]) for c in ("n", "h", "a", "b", "delta"))
            xs = np.linspace(a, b, grid)
            nodes, w = a + pdf["node"].to_numpy(float) * d, pdf["w"].to_numpy(float) / (n * h * np.sqrt(2 * np.pi))
            for s in range(0, len(nodes), 1024):
                z = (xs[:, None] - nodes[None, s:s + 1024]) / h
                dens += np.exp(-0.5 * z * z) @ w[s:s + 1024]
        if dens.any():
            yield pd.DataFrame({"point": np.arange(grid, dtype=np.int32), "x": xs, "density": dens})

    shares = binned.mapInPandas(density, "point int, x double, density double")
    return shares.groupBy("point", "x").agg(F.sum("density").alias("density"))


def income_kde(spark: SparkSession, folder: str, col: str = "income") -> DataFrame:
    return kde(describe.to_long(customers(spark, folder), [col]))


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, mean, sd, whiskers at the last values inside the 1.5·IQR fences, and outlier counts."""
    g = df.select(F.col(group).cast("string").alias("group"), describe.clean_double(F.col(value)).alias("value")).where(F.col("value").isNotNull())
    both = g.unionByName(g.select(F.lit(None).cast("string").alias("group"), "value").withColumn("__all", F.lit(True)), allowMissingColumns=True)
    both = both.withColumn("__all", F.coalesce("__all", F.lit(False)))
    keys = ["__all", "group"]
    q = exact_quantiles(both, keys, "value", describe.QUARTILES, null_keys=True).drop("n")
    j = null_safe_join(both, q, keys, broadcast=True)
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    agg = j.groupBy(*keys, "q1", "median", "q3").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"), F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    return agg.select("group", "q1", "median", "q3", "mean", "sd", "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers"))


def spend_box_stats(spark: SparkSession, folder: str, group: str = "education") -> DataFrame:
    return box_stats(enrich(customers(spark, folder)), "total_spend", group)


def category_frequencies(spark: SparkSession, folder: str, cols: Sequence[str] = ("education", "marital_status"), k: int = 50) -> DataFrame:
    return describe.frequency_table(customers(spark, folder), list(cols), k)


def mode_profile(spark: SparkSession, folder: str) -> DataFrame:
    df = customers(spark, folder)
    return describe.mode_profile(df, [c for c in df.columns if c != "id"])


# ---------------------------------------------------------------- tests

def _group_long(df: DataFrame, col: str, group: str) -> DataFrame:
    return df.select(F.col(group).cast("string").alias("g"), describe.clean_double(F.col(col)).alias("value")).where(
        F.col("g").isNotNull() & F.col("value").isNotNull()
    )


def _test_rows(df: DataFrame, test: str) -> DataFrame:
    return df.select(
        F.lit(test).alias("test"), F.col("groups").cast("int"), F.col("n").cast("long"), F.col("statistic").cast("double"),
        F.col("df1").cast("double"), F.col("df2").cast("double"), F.col("p").cast("double"),
    )


def group_tests_frame(df: DataFrame, col: str = "income", group: str = "education", two_group: str = "response") -> DataFrame:
    multi = _group_long(df, col, group).withColumn("__k", F.lit(1))
    lev = _test_rows(groups.levene(multi, ["__k"]), "levene")
    an = _test_rows(groups.anova(multi, ["__k"]), "anova")
    kw = _test_rows(groups.kruskal(multi, ["__k"]), "kruskal")
    two = _group_long(df, col, two_group).withColumn("__k", F.lit(1))
    tm = groups.t_tests(groups.two_group_moments(two, ["__k"]), ["__k"])
    n_all = F.col("n1") + F.col("n2")
    student = tm.select(F.lit(2).alias("groups"), n_all.alias("n"), F.col("student_t").alias("statistic"), F.col("student_df").alias("df1"),
                        F.lit(None).cast("double").alias("df2"), F.col("student_p").alias("p"))
    welch = tm.select(F.lit(2).alias("groups"), n_all.alias("n"), F.col("welch_t").alias("statistic"), F.col("welch_df").alias("df1"),
                      F.lit(None).cast("double").alias("df2"), F.col("welch_p").alias("p"))
    z = tm.where(n_all > 60).select(F.lit(2).alias("groups"), n_all.alias("n"), F.col("welch_t").alias("statistic"), F.lit(None).cast("double").alias("df1"),
                                    F.lit(None).cast("double").alias("df2"), F.col("z_p").alias("p"))
    mw = groups.mann_whitney(two, ["__k"]).select(F.lit(2).alias("groups"), F.col("n"), F.col("u1").alias("statistic"),
                                                  F.lit(None).cast("double").alias("df1"), F.lit(None).cast("double").alias("df2"), F.col("p_cc").alias("p"))
    out = lev.unionByName(an).unionByName(kw)
    for name, part in (("student", student), ("welch", welch), ("z", z), ("mann_whitney", mw)):
        out = out.unionByName(_test_rows(part, name))
    return out


def group_tests(spark: SparkSession, folder: str, col: str = "income", group: str = "education", two_group: str = "response") -> DataFrame:
    return group_tests_frame(customers(spark, folder), col, group, two_group)


def wilcoxon_signed_rank(spark: SparkSession, folder: str, x: str = "num_web_purchases", y: str = "num_store_purchases") -> DataFrame:
    df = customers(spark, folder)
    d = df.select((describe.clean_double(F.col(y)) - describe.clean_double(F.col(x))).alias("d")).withColumn("__k", F.lit(1))
    w = groups.wilcoxon(d, ["__k"])
    return w.select(F.lit(x).alias("x"), F.lit(y).alias("y"), "n", "statistic", "z", "p")


def group_normality_frame(df: DataFrame, col: str = "income", group: str = "education", id_col: str = "id") -> DataFrame:
    """Shapiro-Wilk per group (n >= 3, sd > 0); above 5,000 rows the median of five strata samples."""
    long = df.select(F.col(group).cast("string").alias("group"), F.col(id_col).alias("__id"), describe.clean_double(F.col(col)).alias("value")).where(
        F.col("group").isNotNull() & F.col("value").isNotNull()
    )
    mom = long.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"), F.skewness("value").alias("skewness"), F.kurtosis("value").alias("kurtosis"))
    mom = mom.where((F.col("n") >= 3) & (F.col("sd") > 0))
    small = long.join(F.broadcast(mom.where(F.col("n") <= normality.SHAPIRO_MAX_N).select("group")), "group")
    sw_small = normality.shapiro_wilk(small, ["group"], "value").select("group", F.col("statistic").alias("w"), "p")
    big = long.join(F.broadcast(mom.where(F.col("n") > normality.SHAPIRO_MAX_N).select("group")), "group")
    samples = sampling.quantile_strata_sample(big, ["group"], "value")
    sw_big = normality.shapiro_wilk(samples, ["group", "rep"], "value").groupBy("group").agg(F.median("statistic").alias("w"), F.median("p").alias("p"))
    sw = sw_small.unionByName(sw_big)
    out = mom.join(sw, "group", "left")
    return out.select("group", F.col("n").cast("long").alias("n"), "w", "p", (F.col("p") >= 0.05).alias("normal"), "skewness", "kurtosis")


def group_normality(spark: SparkSession, folder: str, col: str = "income", group: str = "education") -> DataFrame:
    return group_normality_frame(customers(spark, folder), col, group)


def compare_groups(spark: SparkSession, folder: str, col: str = "income", group: str = "education") -> DataFrame:
    df = customers(spark, folder)
    gn = group_normality_frame(df, col, group).agg(F.bool_and(F.coalesce(F.col("normal"), F.lit(False))).alias("all_normal"))
    multi = _group_long(df, col, group).withColumn("__k", F.lit(1))
    lev = groups.levene(multi, ["__k"]).select(F.col("p").alias("lev_p"))
    an = groups.anova(multi, ["__k"]).select(F.col("p").alias("anova_p"))
    kw = groups.kruskal(multi, ["__k"]).select(F.col("p").alias("kruskal_p"))
    j = gn.crossJoin(lev).crossJoin(an).crossJoin(kw)
    eq = F.coalesce(F.col("lev_p") >= 0.05, F.lit(False))
    rec = F.when(F.col("all_normal") & eq, "anova").when(F.col("all_normal"), "kruskal_or_welch_anova").otherwise("kruskal")
    return j.select(F.lit(col).alias("col"), F.lit(group).alias("group"), "all_normal", eq.alias("equal_var"), rec.alias("recommendation"), "anova_p", "kruskal_p")


def screen_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney for numeric features and chi-square for categorical ones, against each campaign outcome."""
    df = customers(spark, folder)
    numeric = [c for c in numeric_columns(df) if c not in OUTCOMES and c not in ("z_cost_contact", "z_revenue")]
    cats = ["education", "marital_status"]
    # Each feature's values are counted once for all outcomes, so later steps see different values and not rows.
    values = F.array(*[F.struct(F.lit(f).alias("feature"), describe.clean_double(F.col(f)).alias("value")) for f in numeric])
    long = df.select(*OUTCOMES, F.explode(values).alias("p")).select(*OUTCOMES, "p.*").where(F.col("value").isNotNull())
    each = [F.struct(F.lit(o).alias("outcome"), F.count_if(F.col(o).isin(0, 1)).alias("cnt"), F.count_if(F.col(o) == 0).alias("cnt_1")).alias(o) for o in OUTCOMES]
    counted = long.groupBy("feature", "value").agg(*each).select("feature", "value", F.explode(F.array(*OUTCOMES)).alias("p"))
    counted = settled(counted.select("feature", "value", "p.*").where("cnt > 0"))
    sizes = counted.groupBy("outcome", "feature").agg(F.sum("cnt").alias("rows"), F.sum("cnt_1").alias("first"))
    both = sizes.where("first > 0 and first < rows").select("outcome", "feature")
    mw = groups.mann_whitney_counted(counted.join(F.broadcast(both), ["outcome", "feature"], "left_semi"), ["outcome", "feature"])
    mw = sizes.join(mw, ["outcome", "feature"], "left").select("outcome", "feature", F.lit("mann_whitney").alias("test"), F.col("p_cc").alias("p"))
    cat_items = [F.struct(F.lit(o).alias("outcome"), F.lit(f).alias("feature"), F.col(o).cast("string").alias("b"), F.col(f).cast("string").alias("a"))
                 for o in OUTCOMES for f in cats]
    cl = df.select(F.explode(F.array(*cat_items)).alias("p")).select("p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = cl.groupBy("outcome", "feature", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    chi = association.chi_square_long(counts, ["outcome", "feature"]).select("outcome", "feature", F.lit("chi_square").alias("test"), "p")
    out = mw.unionByName(chi)
    return out.withColumn("significant", F.coalesce(F.col("p") < 0.05, F.lit(False)))


def sample_n(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return sampling.sample_n(customers(spark, folder), n, "id", seed)


def sample_per_group(spark: SparkSession, folder: str, group: str = "education", n: int = 5, seed: int = 42) -> DataFrame:
    s = sampling.sample_per_group(customers(spark, folder), group, n, "id", seed)
    return s.select("id", F.col(group).cast("string").alias("group_value"), *[c for c in s.columns if c not in ("id",)])


def quantile_strata_sample(spark: SparkSession, folder: str, col: str = "income", n: int = 2000, reps: int = 5, seed: int = 42) -> DataFrame:
    long = describe.to_long(customers(spark, folder), [col])
    return sampling.quantile_strata_sample(long, ["column_name"], "value", n, reps, seed).select("rep", "stratum", "value")


DEFAULT_PAIRS = [("income", c) for c in SPEND] + [("recency", "total_purchases")]


def correlation_tests(spark: SparkSession, folder: str, pairs: Sequence[tuple[str, str]] = DEFAULT_PAIRS) -> DataFrame:
    df = enrich(customers(spark, folder))
    p = association.stack_pairs(df, pairs)
    pear = association.pearson_long(p).select("x", "y", F.lit("pearson").alias("method"), "n", "r", "p", "covariance")
    ranked = association.with_pair_ranks(p)
    spear = association.pearson_long(ranked, xv="rx", yv="ry").select("x", "y", F.lit("spearman").alias("method"), "n", "r", "p", F.lit(None).cast("double").alias("covariance"))
    kend = association.kendall_long(p).select("x", "y", F.lit("kendall").alias("method"), "n", "r", "p", F.lit(None).cast("double").alias("covariance"))
    out = pear.unionByName(spear).unionByName(kend)
    return out.withColumn("strength", association.strength(F.col("r")))


def customer_correlation_matrix(spark: SparkSession, folder: str, missing: str = "listwise") -> DataFrame:
    df = customers(spark, folder)
    c = association.correlation_long(df, numeric_columns(df), listwise=(missing == "listwise"))
    return c.select("x", "y", "r", "n", "top_rank")


def linear_fit(spark: SparkSession, folder: str, x: str = "income", y: str = "total_spend") -> DataFrame:
    df = enrich(customers(spark, folder))
    p = association.stack_pairs(df, [(x, y)])
    s = p.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("yv", "xv").alias("slope"), F.regr_intercept("yv", "xv").alias("intercept"),
        F.regr_r2("yv", "xv").alias("r2"), F.stddev_pop("xv").alias("_sx"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0)
    base = F.broadcast(df.sparkSession.range(1).select(F.lit(x).alias("x"), F.lit(y).alias("y")))
    s = base.join(s, ["x", "y"], "left")
    return s.select("x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), F.when(ok, F.col("slope")).alias("slope"),
                    F.when(ok, F.col("intercept")).alias("intercept"), F.when(ok, F.col("r2")).alias("r2"))


def crosstab_association(spark: SparkSession, folder: str, a: str = "education", b: str = "marital_status") -> DataFrame:
    df = customers(spark, folder)
    c = df.select(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = c.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).withColumn("__k", F.lit(1))
    av = counts.select("__k", "a").distinct()
    bv = counts.select("__k", "b").distinct()
    grid = av.join(bv, "__k").join(counts, ["__k", "a", "b"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy("a")
    cells = grid.select(
        F.lit("cell").alias("kind"), F.col("a").alias("a_value"), F.col("b").alias("b_value"), F.col("n").cast("long").alias("count"),
        F.try_divide(100.0 * F.col("n"), F.sum("n").over(w).cast("double")).alias("row_pct"),
    )
    for c_name, t in [("chi2", "double"), ("df", "int"), ("p", "double"), ("valid", "boolean"), ("cramers_v", "double"), ("tschuprow_t", "double"), ("band", "string")]:
        cells = cells.withColumn(c_name, F.lit(None).cast(t))
    chi = association.chi_square_long(counts, ["__k"])
    test = chi.select(
        F.lit("test").alias("kind"), F.lit(None).cast("string").alias("a_value"), F.lit(None).cast("string").alias("b_value"),
        F.lit(None).cast("long").alias("count"), F.lit(None).cast("double").alias("row_pct"), "chi2", "df", "p", "valid", "cramers_v", "tschuprow_t", "band",
    )
    return cells.unionByName(test)


def fisher_exact(spark: SparkSession, folder: str, a: str = "complain", b: str = "response") -> DataFrame:
    """Two-sided Fisher exact test of a table of at most 12 cells, whose counts are aggregated in Spark; larger ones have no p."""
    df = customers(spark, folder)
    c = df.select(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    counts = c.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).withColumn("__k", F.lit(1))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tab = pdf.pivot_table(index="a", columns="b", values="n", aggfunc="sum", fill_value=0)
        p, orr = None, None
        if tab.shape == (2, 2):
            (x11, x12), (x21, x22) = tab.to_numpy(dtype=float)
            p = association.fisher_2x2_p(x11, x12, x21, x22)
            orr = (x11 * x22) / (x12 * x21) if x12 * x21 > 0 else None
        elif tab.size <= association.FISHER_CELLS:
            p = association.fisher_p(tab.to_numpy())
        return pd.DataFrame({"a": [a], "b": [b], "p": [p], "odds_ratio": [orr]})

    return counts.groupBy("__k").applyInPandas(run, "a string, b string, p double, odds_ratio double")
