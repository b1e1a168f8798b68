"""Running totals over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlcube.llm.text import stored


def with_offsets(df: DataFrame, order: list[str], size: str, name: str = "start") -> DataFrame:
    """``df`` with a column ``name``: the sum of ``size`` over all rows that come before in ``order``.

    Rows are range-sorted and stored; the totals of the ranges (one row each)
    are summed up, and the rest is a window inside each range. ``order`` must
    tell rows apart. Ranges are cut by order, not by a key's rows.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy("_range").agg(F.sum(size).alias("_total"))
    before = F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    base = totals.select("_range", F.coalesce(before, F.lit(0)).alias("_base"))
    inside = F.sum(size).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    start: Column = F.col("_base") + F.coalesce(inside, F.lit(0))
    return ranges.join(base, "_range").withColumn(name, start).drop("_range", "_base")
