"""Distributed ranks and exact quantiles.

Rank statistics are computed on distinct values with their multiplicities,
never by sorting all rows in one partition:

1. count each distinct value per key (map-side combined, so a hot value is
   one row no matter how many times it occurs);
2. cut each key's distinct values into range buckets with approximate cut
   points (a small per-key table);
3. a running sum inside each (key, bucket) window gives rows before a value
   within its bucket, and broadcast bucket offsets complete it.

The result gives average ranks, tie terms, the empirical CDF and exact
order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", broadcast: bool = False,
                   nulls: bool = True) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is a group of its own).

    Key columns are renamed on both sides before the join, so joining a
    DataFrame with one derived from it is never ambiguous. With
    ``nulls=False`` (keys known never to be NULL) it is a plain equi-join.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right) if broadcast else right)
    if not nulls:
        return left.join(F.broadcast(right) if broadcast else right, keys, how)
    lren = left.select(*[F.col(f"`{c}`").alias(f"__l_{c}") if c in keys else F.col(f"`{c}`") for c in left.columns])
    rren = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    if broadcast:
        rren = F.broadcast(rren)
    cond = None
    for k in keys:
        c = F.col(f"__l_{k}").eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = lren.join(rren, cond, how)
    key_cols = [
        (F.coalesce(F.col(f"__l_{k}"), F.col(f"__r_{k}")) if how in ("right", "full", "outer", "full_outer", "right_outer") else F.col(f"__l_{k}")).alias(k)
        for k in keys
    ]
    rest_l = [F.col(f"`{c}`") for c in left.columns if c not in keys]
    rest_r = [F.col(f"`{c}`") for c in right.columns if c not in keys]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined.select(*key_cols, *rest_l)
    return joined.select(*key_cols, *rest_l, *rest_r)


def value_counts(df: DataFrame, keys: Sequence[str], value: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Counts per (keys, value) with optional conditional counts (for example per arm)."""
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for name, cond in (extra or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*aggs)


def distinct_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    extra: dict[str, Column] | None = None,
    buckets: int = DEFAULT_BUCKETS,
    counted: bool = False,
    null_keys: bool = False,
) -> DataFrame:
    """One row per (keys, distinct value): cnt, before (rows with a smaller value), n, avg_rank.

    ``extra`` adds conditional counts per value. With ``counted=True`` the
    input already holds one row per (keys, value) with a ``cnt`` column.
    """
    keys = list(keys)
    counts = df if counted else value_counts(df, keys, value, extra)
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), fractions, 10000).alias("__cuts")
    )
    # One small row per key (bucket cut points): a size bound of keys x buckets.
    bucketed = null_safe_join(counts, cuts, keys, "left", broadcast=True, nulls=null_keys)
    bucketed = bucketed.withColumn(
        "__bucket",
        F.coalesce(F.size(F.filter(F.col("__cuts"), lambda c: c < F.col(value).cast("double"))), F.lit(0)),
    ).drop("__cuts")
    w_in = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("__before_in", F.coalesce(F.sum("cnt").over(w_in), F.lit(0)))
    totals = bucketed.groupBy(*keys, "__bucket").agg(F.sum("cnt").alias("__btot"))
    w_b = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    totals = totals.withColumn("__offset", F.coalesce(F.sum("__btot").over(w_b), F.lit(0))).withColumn(
        "n", F.sum("__btot").over(w_all)
    )
    out = null_safe_join(bucketed, totals.drop("__btot"), keys + ["__bucket"], broadcast=True, nulls=null_keys)
    out = out.withColumn("before", (F.col("__offset") + F.col("__before_in")).cast("long"))
    out = out.withColumn("avg_rank", F.col("before").cast("double") + (F.col("cnt").cast("double") + 1.0) / 2.0)
    return out.drop("__bucket", "__before_in", "__offset")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    ranks: DataFrame | None = None,
    null_keys: bool = False,
) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics (NumPy's default).

    Returns one row per key with one column per entry of ``probs`` plus ``n``.
    """
    keys = list(keys)
    r = ranks if ranks is not None else distinct_ranks(df, keys, value, null_keys=null_keys)
    sizes = r.groupBy(*keys).agg(F.max("n").alias("n"))
    pos_rows = []
    for name, p in probs.items():
        h = (F.col("n") - 1).cast("double") * float(p)
        pos_rows.append(F.struct(F.lit(name).alias("q"), F.floor(h).cast("long").alias("lo"), h.alias("h")))
    targets = sizes.select(*keys, "n", F.explode(F.array(*pos_rows)).alias("t")).select(
        *keys, "n", "t.q", "t.lo", "t.h"
    )
    targets = targets.select(
        *keys, "n", "q", "h", F.explode(F.array(F.col("lo"), F.col("lo") + 1)).alias("pos")
    ).where(F.col("pos") < F.col("n"))
    targets = targets.select(*[F.col(k).alias(f"__t_{k}") for k in keys], "q", "h", "pos")
    cond = [F.col(f"__t_{k}").eqNullSafe(F.col(k)) for k in keys]
    cond.append((F.col("before") <= F.col("pos")) & (F.col("pos") < F.col("before") + F.col("cnt")))
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    # Per key the target table has at most 2 x len(probs) rows: a proven size bound.
    hit = r.select(*keys, value, "before", "cnt").join(F.broadcast(targets), cond_all).select(
        *keys, "q", "h", "pos", F.col(value).cast("double").alias("v")
    )
    per_q = hit.groupBy(*keys, "q", "h").agg(
        F.min_by("v", "pos").alias("v_lo"), F.max_by("v", "pos").alias("v_hi"), F.min("pos").alias("lo")
    )
    per_q = per_q.withColumn(
        "val", F.col("v_lo") + (F.col("h") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    )
    wide = per_q.groupBy(*keys).pivot("q", list(probs.keys())).agg(F.first("val"))
    return null_safe_join(sizes, wide, keys, "left", nulls=null_keys)
