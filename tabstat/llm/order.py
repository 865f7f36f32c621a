"""Row numbers and running totals over a whole ordered table, and samples by hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.session import settled


def by_chance(share: Column | float, *columns: str) -> Column:
    """True for about this share of the values of ``columns``, always the same ones, however small the share is."""
    return (F.xxhash64(*columns) / 2.0**64 + 0.5) <= share


def numbered(rows: DataFrame, keys: list, totals: tuple[str, ...] = ()) -> DataFrame:
    """The rows with ``row``, their number from 0 in the order of ``keys``, and ``<t>_before`` for each column in ``totals``.

    Rows are dealt into key ranges, numbered within each, and shifted by the
    sums of the ranges before. The table of ranges has one row per partition
    and is all that is broadcast. Ties are numbered in any order, but the same
    one at every read.
    """
    parts = settled(rows.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()))
    sums = parts.groupBy("part").agg(F.count("*").alias("_row"), *[F.sum(t).alias(f"_{t}") for t in totals])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    names = ["_row", *(f"_{t}" for t in totals)]
    shifts = sums.select("part", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(n) for n in names])
    within = Window.partitionBy("part").orderBy(*keys)
    own = parts.withColumn("row", F.row_number().over(within) - 1)
    for t in totals:
        own = own.withColumn(f"{t}_before", F.sum(t).over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col(t))
    joined = own.join(F.broadcast(shifts), "part")
    moved = {"row": F.col("row") + F.col("_row")} | {f"{t}_before": F.col(f"{t}_before") + F.col(f"_{t}") for t in totals}
    return joined.withColumns(moved).drop("part", *names)
