"""Principal components of the marketing customers' measures.

Every query fits the same model: complete rows of the chosen columns,
standardised, decomposed (see ``tabstat.operators.pca``). Per-axis and
per-variable tables are bounded by the column count; per-customer tables are
Spark projections over the customer rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.operators import pca
from tabstat.session import read_table

log = logging.getLogger(__name__)

# Default measures, in this order: income, recency, the six spend columns,
# the four purchase counts, web visits, children and teenagers at home.
PCA_COLS = (
    "income", "recency",
    "mnt_wines", "mnt_fruits", "mnt_meat", "mnt_fish", "mnt_sweets", "mnt_gold",
    "num_deals_purchases", "num_web_purchases", "num_catalog_purchases", "num_store_purchases",
    "num_web_visits_month", "kidhome", "teenhome",
)


def fit_customers(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> pca.PcaModel:
    model = pca.fit(read_table(spark, folder, "marketing_customers"), cols, id_col="id")
    log.info("PCA on %d complete customers; %d incomplete rows dropped", model.n, model.dropped)
    return model


def customer_pca(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Eigenvalue, explained and cumulative share per axis (incomplete rows are dropped and logged)."""
    return pca.axes_frame(fit_customers(spark, folder, cols))


def choose_k_frame(model: pca.PcaModel) -> DataFrame:
    v = model.choose_k() if model.ok else {"kaiser": None, "elbow": None, "share70": None, "k": None}
    return model.rows.sparkSession.createDataFrame(
        [(v["kaiser"], v["elbow"], v["share70"], v["k"])], "kaiser int, elbow int, share70 int, k int"
    ).where(F.col("k").isNotNull())


def pca_choose_k(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """How many axes to keep: the median of the Kaiser, elbow and 70%-share votes, at least 2."""
    return choose_k_frame(fit_customers(spark, folder, cols))


def pca_scores(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Score, contribution and squared cosine of every complete customer on the kept axes."""
    model = fit_customers(spark, folder, cols)
    k = model.choose_k()["k"] if model.ok else 0
    return pca.scores(model, k)


def pca_variables(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Loading, contribution, correlation, cos2, rank, sign and high flag per variable and axis."""
    v = pca.variables(fit_customers(spark, folder, cols))
    return v.drop("var_order")


def plane_variables(model: pca.PcaModel, x: int = 0, y: int = 1) -> DataFrame:
    """Variable quality on the (x, y) plane and the correlated or opposed pairs among good variables."""
    v = pca.variables(model)
    warning = bool(model.ok and model.explained[[x, y]].sum() < 0.5) if model.eigenvalues.size > max(x, y) else True
    on = v.where(F.col("axis").isin(x, y))
    wide = on.groupBy("variable", "var_order").agg(
        F.sum("cos2").alias("plane_cos2"),
        F.max(F.when(F.col("axis") == x, F.col("correlation"))).alias("cx"),
        F.max(F.when(F.col("axis") == y, F.col("correlation"))).alias("cy"),
        F.max(F.when(F.col("axis") == x, F.col("rank"))).alias("rx"),
        F.max(F.when(F.col("axis") == y, F.col("rank"))).alias("ry"),
    )

    def pole(c):
        return F.when(c > 0.4, "+").when(c < -0.4, pca.MINUS)

    quality = F.when(F.col("plane_cos2") >= 0.6, "good").when(F.col("plane_cos2") < 0.3, "poor").otherwise("fair")
    wide = wide.withColumn("quality", quality)
    var_rows = wide.select(
        F.lit("variable").alias("kind"), "variable", F.lit(None).cast("string").alias("other"),
        "plane_cos2", "quality", pole(F.col("cx")).alias("pole_x"), pole(F.col("cy")).alias("pole_y"),
        ((F.col("rx") <= 3) | (F.col("ry") <= 3)).alias("top"),
        F.lit(None).cast("double").alias("dot"), F.lit(None).cast("string").alias("relation"),
    )
    good = wide.where(F.col("quality") == "good").select("variable", "var_order", "cx", "cy")
    a, b = good.alias("a"), good.alias("b")
    pairs = a.join(b, F.col("a.var_order") < F.col("b.var_order")).select(
        F.col("a.variable").alias("variable"), F.col("b.variable").alias("other"),
        (F.col("a.cx") * F.col("b.cx") + F.col("a.cy") * F.col("b.cy")).alias("dot"),
    )
    rel = F.when(F.col("dot") > 0.6, "correlated").when(F.col("dot") < -0.5, "opposed")
    pair_rows = pairs.withColumn("relation", rel).where(F.col("relation").isNotNull()).select(
        F.lit("pair").alias("kind"), "variable", "other", F.lit(None).cast("double").alias("plane_cos2"),
        F.lit(None).cast("string").alias("quality"), F.lit(None).cast("string").alias("pole_x"),
        F.lit(None).cast("string").alias("pole_y"), F.lit(None).cast("boolean").alias("top"), "dot", "relation",
    )
    return var_rows.unionByName(pair_rows).withColumn("warning", F.lit(warning))


def pca_plane_variables(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Per variable on the first factor plane: quality, poles, top contributors; plus related pairs."""
    return plane_variables(fit_customers(spark, folder, cols))


def _plane_scores(model: pca.PcaModel, x: int, y: int) -> DataFrame:
    s = pca.scores(model)
    return s.where(F.col("axis").isin(x, y)).groupBy(model.id_col).agg(
        F.max(F.when(F.col("axis") == x, F.col("score"))).alias("sx"),
        F.max(F.when(F.col("axis") == y, F.col("score"))).alias("sy"),
        F.sum("cos2").alias("plane_cos2"),
        F.sum("contribution").alias("plane_contribution"),
    )


def plane_summary(model: pca.PcaModel, x: int = 0, y: int = 1) -> DataFrame:
    """Spread of the scores per axis, rows per quadrant and shares well and poorly represented."""
    ps = _plane_scores(model, x, y)
    sx, sy = F.col("sx"), F.col("sy")
    st = ps.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(sx).alias("mx"), F.stddev_pop(sx).alias("dx"), F.min(sx).alias("lox"), F.max(sx).alias("hix"),
        F.avg(sy).alias("my"), F.stddev_pop(sy).alias("dy"), F.min(sy).alias("loy"), F.max(sy).alias("hiy"),
        F.count_if((sx > 0) & (sy > 0)).alias("q1"), F.count_if((sx <= 0) & (sy > 0)).alias("q2"),
        F.count_if((sx <= 0) & (sy <= 0)).alias("q3"), F.count_if((sx > 0) & (sy <= 0)).alias("q4"),
        F.avg((F.col("plane_cos2") >= 0.6).cast("double")).alias("share_good"),
        F.avg((F.col("plane_cos2") < 0.3).cast("double")).alias("share_poor"),
    )
    beyond = ps.crossJoin(F.broadcast(st.select("dx", "dy"))).agg(
        F.count_if(F.abs(sx) > 2.5 * F.col("dx")).alias("bx"), F.count_if(F.abs(sy) > 2.5 * F.col("dy")).alias("by"),
    )
    both = st.crossJoin(beyond).where(F.col("n") > 0)
    common = ["q1", "q2", "q3", "q4", "share_good", "share_poor"]
    row_x = both.select(F.lit(x).alias("axis"), F.col("mx").alias("mean"), F.col("dx").alias("sd"), F.col("lox").alias("min"),
                        F.col("hix").alias("max"), F.col("bx").alias("beyond"), *common)
    row_y = both.select(F.lit(y).alias("axis"), F.col("my").alias("mean"), F.col("dy").alias("sd"), F.col("loy").alias("min"),
                        F.col("hiy").alias("max"), F.col("by").alias("beyond"), *common)
    return row_x.unionByName(row_y).select(F.col("axis").cast("int"), "mean", "sd", "min", "max",
                                           *[F.col(c).cast("long").alias(c) for c in ("beyond", "q1", "q2", "q3", "q4")],
                                           "share_good", "share_poor")


def pca_plane_summary(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Summary of all customers' scores on the first factor plane."""
    return plane_summary(fit_customers(spark, folder, cols))


def top_rows(model: pca.PcaModel, x: int = 0, y: int = 1, k: int = 5) -> DataFrame:
    """The k rows contributing most to the (x, y) plane, ties by id; a top-k report."""
    ps = _plane_scores(model, x, y)
    w = Window.orderBy(F.col("plane_contribution").desc(), F.col(model.id_col).asc())
    top = ps.orderBy(F.col("plane_contribution").desc(), F.col(model.id_col).asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col(model.id_col).alias("id"), "plane_contribution")


def pca_top_rows(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS, k: int = 5) -> DataFrame:
    """The five customers contributing most to the first factor plane."""
    return top_rows(fit_customers(spark, folder, cols), k=k)


def axis_profile(model: pca.PcaModel) -> DataFrame:
    """Per axis: loading concentration and shape, drivers by sign, redundant pairs, well-represented counts."""
    v = pca.variables(model)
    p = len(model.cols)
    st = v.groupBy("axis").agg(
        F.sum(F.pow("loading", 4)).alias("v4"),
        F.sort_array(F.collect_list(F.when(F.col("high") & (F.col("sign") == "+"), F.struct("rank", "variable")))).alias("dp"),
        F.sort_array(F.collect_list(F.when(F.col("high") & (F.col("sign") == pca.MINUS), F.struct("rank", "variable")))).alias("dn"),
        F.count_if(F.col("cos2") >= 0.5).cast("int").alias("n_cos2_50"),
        F.count_if(F.col("cos2") >= 0.3).cast("int").alias("n_cos2_30"),
    )
    good = v.where(F.col("cos2") >= 0.6).select("axis", "variable", "var_order")
    a, b = good.alias("a"), good.alias("b")
    red = a.join(b, (F.col("a.axis") == F.col("b.axis")) & (F.col("a.var_order") < F.col("b.var_order"))).select(
        F.col("a.axis").alias("axis"), F.struct(F.col("a.var_order"), F.col("b.var_order"),
                                                 F.concat_ws("|", F.col("a.variable"), F.col("b.variable")).alias("pair")).alias("pr"),
    ).groupBy("axis").agg(F.sort_array(F.collect_list("pr")).alias("prs"))
    conc = (F.col("v4") - 1.0 / p) / (1.0 - 1.0 / p)
    out = st.join(red, "axis", "left").withColumn("concentration", conc)
    shape = F.when(F.col("concentration") < 0.2, "diffuse").when(F.col("concentration") < 0.5, "moderate").otherwise("concentrated")
    return out.select(
        F.col("axis").cast("int"), "concentration", shape.alias("shape"),
        F.transform("dp", lambda s: s["variable"]).alias("drivers_pos"),
        F.transform("dn", lambda s: s["variable"]).alias("drivers_neg"),
        F.coalesce(F.transform("prs", lambda s: s["pair"]), F.array().cast("array<string>")).alias("redundant"),
        "n_cos2_50", "n_cos2_30",
    )


def pca_axis_profile(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Per axis: concentration, drivers, redundant pairs and counts of well-represented variables."""
    return axis_profile(fit_customers(spark, folder, cols))


def variable_quality(model: pca.PcaModel) -> DataFrame:
    """Per variable: cos2 summed over the kept axes, best axis, escaped and misleading flags."""
    v = pca.variables(model)
    k = model.choose_k()["k"] if model.ok else 0
    kept = F.col("axis") < k
    st = v.groupBy("variable", "var_order").agg(
        F.sum(F.when(kept, F.col("cos2"))).alias("quality_sum"),
        F.max_by("axis", F.struct(F.col("cos2"), -F.col("axis"))).alias("best_axis"),
        F.max(F.when(kept, F.col("cos2"))).alias("kept_max"),
        F.max((F.col("axis") <= 2) & (F.abs("correlation") >= 0.45) & (F.col("cos2") < 0.25)).alias("misleading"),
    )
    q = F.when(F.col("quality_sum") >= 0.7, "good").when(F.col("quality_sum") < 0.5, "poor").otherwise("fair")
    return st.withColumn("quality", q).select(
        "variable", "quality_sum", "quality", F.col("best_axis").cast("int"),
        ((F.col("quality") == "poor") & ~(F.coalesce(F.col("kept_max"), F.lit(0.0)) >= 0.4)).alias("escaped"),
        F.coalesce(F.col("misleading"), F.lit(False)).alias("misleading"),
    )


def pca_variable_quality(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Representation quality of each variable over the kept axes."""
    return variable_quality(fit_customers(spark, folder, cols))


def biplot(model: pca.PcaModel, x: int = 0, y: int = 1) -> DataFrame:
    """Every row on the (x, y) plane, scaled so the largest absolute score is 0.88."""
    ps = _plane_scores(model, x, y)
    top = ps.agg(F.max(F.greatest(F.abs("sx"), F.abs("sy"))).alias("mx"))
    f = F.try_divide(F.lit(0.88), F.col("mx"))
    return ps.crossJoin(F.broadcast(top)).select(F.col(model.id_col).alias("id"), (f * F.col("sx")).alias("bx"),
                                                 (f * F.col("sy")).alias("by"))


def pca_biplot(spark: SparkSession, folder: str, cols: Sequence[str] = PCA_COLS) -> DataFrame:
    """Two-dimensional display map of every complete customer on the first factor plane."""
    return biplot(fit_customers(spark, folder, cols))
