"""Profiling operators on long-format data.

Many columns go through one job: ``to_long`` stacks the chosen columns into
``(keys..., column_name, value)`` rows and every statistic is keyed by
``column_name`` (and any other keys), instead of a loop of jobs per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.operators.ranks import exact_quantiles, null_safe_join


def clean_double(c: Column) -> Column:
    """Double value with NaN treated as missing."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def to_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """Stack numeric columns into (id_cols..., name, value) with NaN as NULL."""
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), clean_double(F.col(f"`{c}`")).alias("v")) for c in cols])
    return df.select(*id_cols, F.explode(pairs).alias("__p")).select(
        *id_cols, F.col("__p.n").alias(name), F.col("__p.v").alias(value)
    )


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe_long(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """n, missing, mean, sample sd, min, quartiles, max, IQR, biased skewness, excess kurtosis."""
    keys = list(keys)
    v = F.col(value)
    m = long.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.count_if(v.isNull()).alias("missing"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("_m2"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("kurtosis"),
    )
    q = exact_quantiles(long, keys, value, QUARTILES).drop("n")
    out = null_safe_join(m, q, keys, "left", nulls=False)
    defined = (F.col("n") >= 2) & (F.col("_m2") > 0)
    return out.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.col("missing").cast("long").alias("missing"),
        "mean",
        "sd",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        F.when(defined, F.col("skewness")).alias("skewness"),
        F.when(defined, F.col("kurtosis")).alias("kurtosis"),
    )


def fences(long: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Per key: Q1, Q3 and the fences Q1 - k·IQR, Q3 + k·IQR (one small row per key)."""
    q = exact_quantiles(long, keys, value, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(*keys, "q1", "q3", (F.col("q1") - k * iqr).alias("low_fence"), (F.col("q3") + k * iqr).alias("high_fence"))


def outlier_rows(long: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Rows strictly outside the fences of their key."""
    f = fences(long, keys, value, k)
    # One row per key: bounded by the number of columns and groups.
    j = null_safe_join(long.where(F.col(value).isNotNull()), f, keys, broadcast=True, nulls=False)
    return j.where((F.col(value) < F.col("low_fence")) | (F.col(value) > F.col("high_fence")))


def outlier_rate(long: DataFrame, keys: Sequence[str], value: str = "value", k: float = 1.5) -> DataFrame:
    """Per key the percent of non-null values outside the fences; a key with only nulls has 0."""
    f = fences(long, keys, value, k)
    j = null_safe_join(long, f, keys, "left", broadcast=True, nulls=False)
    out = (F.col(value) < F.col("low_fence")) | (F.col(value) > F.col("high_fence"))
    agg = j.groupBy(*keys).agg(F.count(value).alias("n"), F.count_if(out).alias("outliers"))
    return agg.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        F.col("outliers").cast("long").alias("outliers"),
        F.when(F.col("n") > 0, 100.0 * F.col("outliers") / F.col("n")).otherwise(0.0).alias("pct"),
    )


def standard_scale_long(long: DataFrame, keys: Sequence[str], value: str = "value", out: str = "z") -> DataFrame:
    """(x - mean) / population sd per key; a constant key gives 0; NULL stays NULL."""
    st = long.groupBy(*keys).agg(F.avg(value).alias("__mu"), F.stddev_pop(value).alias("__sd"))
    j = null_safe_join(long, st, keys, "left", broadcast=True, nulls=False)
    z = F.when(F.col(value).isNull(), F.lit(None).cast("double")).when(F.col("__sd") > 0, (F.col(value) - F.col("__mu")) / F.col("__sd")).otherwise(0.0)
    return j.withColumn(out, z).drop("__mu", "__sd")


IQR_TO_SD = 1.3489795


def robust_scale_long(long: DataFrame, keys: Sequence[str], value: str = "value", out: str = "z") -> DataFrame:
    """(x - median) / (IQR / 1.3489795); an IQR of 0 counts as 1; NULL stays NULL."""
    q = exact_quantiles(long, keys, value, {"q1": 0.25, "med": 0.5, "q3": 0.75}).drop("n")
    j = null_safe_join(long, q, keys, "left", broadcast=True, nulls=False)
    iqr = F.col("q3") - F.col("q1")
    scale = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr) / IQR_TO_SD
    return j.withColumn(out, (F.col(value) - F.col("med")) / scale).drop("q1", "med", "q3")


def frequency_table(df: DataFrame, cols: Sequence[str], k: int = 50) -> DataFrame:
    """Count and percent per value of each column (NULL a value), top k and one remainder row."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("string").alias("v")) for c in cols])).alias("p")).select(
        F.col("p.c").alias("column_name"), F.col("p.v").alias("value")
    )
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    w_all = Window.partitionBy("column_name")
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    c = counts.withColumn("rows", F.sum("count").over(w_all)).withColumn("rank", F.row_number().over(w))
    top = c.where(F.col("rank") <= k)
    rest = c.where(F.col("rank") > k).groupBy("column_name", "rows").agg(F.sum("count").alias("count")).select(
        "column_name", F.lit("__other__").alias("value"), "count", "rows", F.lit(k + 1).alias("rank")
    )
    allr = top.unionByName(rest)
    return allr.select(
        "column_name",
        "value",
        F.col("count").cast("long").alias("count"),
        (100.0 * F.col("count") / F.col("rows")).alias("pct"),
        F.col("rank").cast("int").alias("rank"),
    )


def mode_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column (smallest on ties), its count and the number of tied modes."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "short", "byte", "double", "float", "decimal")}
    items = []
    for c in cols:
        num = F.col(f"`{c}`").cast("double") if c in numeric else F.lit(None).cast("double")
        items.append(F.struct(F.lit(c).alias("c"), num.alias("num"), F.col(f"`{c}`").cast("string").alias("s")))
    long = df.select(F.explode(F.array(*items)).alias("p")).select("p.c", "p.num", "p.s").where(F.col("s").isNotNull())
    counts = long.groupBy("c", "num", "s").agg(F.count(F.lit(1)).alias("freq"))
    # One row per column: the top frequency, joined back by broadcast.
    top = counts.groupBy("c").agg(F.max("freq").alias("_max"))
    counts = counts.join(F.broadcast(top), "c").where(F.col("freq") == F.col("_max"))
    # String order is binary: compare the UTF-8 bytes.
    agg = counts.groupBy("c").agg(
        F.min(F.struct(F.col("num"), F.encode(F.col("s"), "UTF-8").alias("b"), F.col("s"))).alias("m"),
        F.max("freq").alias("freq"),
        F.count(F.lit(1)).alias("tied"),
    )
    return agg.select(
        F.col("c").alias("column_name"),
        F.col("m.s").alias("mode"),
        F.col("freq").cast("long").alias("freq"),
        F.col("tied").cast("int").alias("tied"),
    )


def histogram(long: DataFrame, keys: Sequence[str], value: str = "value", bins: int | None = None, max_bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max: min(floor(sqrt(n)), 50) unless given; the last bin holds the max."""
    keys = list(keys)
    v = long.where(F.col(value).isNotNull())
    st = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    nb = F.lit(bins) if bins else F.least(F.floor(F.sqrt(F.col("n").cast("double"))), F.lit(max_bins))
    st = st.withColumn("bins", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.greatest(nb, F.lit(1))).cast("int"))
    st = st.withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    j = null_safe_join(v, st, keys, broadcast=True, nulls=False)
    b = F.when(F.col("width") > 0, F.least(F.floor((F.col(value) - F.col("lo")) / F.col("width")), F.col("bins") - 1)).otherwise(0)
    counts = j.groupBy(*keys, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.select(*keys, "lo", "hi", "width", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = null_safe_join(grid, counts, keys + ["bin"], "left", nulls=False)
    lo = F.col("lo") + F.col("bin") * F.col("width")
    hi = F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("width"))
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), lo.alias("lo"), hi.alias("hi"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def group_summary(df: DataFrame, col: str, group: str) -> DataFrame:
    """Per group (NULL a group): n, mean, sample sd, min, quartiles, max of a numeric column."""
    v = df.select(F.col(f"`{group}`").cast("string").alias("group"), clean_double(F.col(f"`{col}`")).alias("value")).where(F.col("value").isNotNull())
    m = v.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(v, ["group"], "value", QUARTILES, null_keys=True).drop("n")
    out = null_safe_join(m, q, ["group"], "left")
    return out.select(
        "group", F.col("n").cast("long").alias("n"), "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"),
        "min", "q1", "median", "q3", "max",
    )
