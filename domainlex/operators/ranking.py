"""Positions in a total order over all rows, without sorting them in one task.

Rows are sorted in ranges spread over the tasks.  A row's position is its place
inside its range plus the sizes of the ranges before it, of which there are as
many as shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.session import stage

#: ``monotonically_increasing_id`` counts a partition's rows in its lower bits.
ROW_BITS = 33


def numbered(frame: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``frame`` with its rows' positions in ``order``, from 1; rows that are equal there get theirs in any order.

    The frame is read twice, once to find the ranges, so it should be stored or cheap.
    """
    placed = stage(frame.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted") \
        .withColumn("_range", F.shiftrightunsigned("_place", ROW_BITS))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("_rows"))
    # One row per shuffle partition.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(starts, "_range").withColumn(name, F.col("_start") + inside + 1).drop("_range", "_place", "_start")
