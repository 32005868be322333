"""Top-k rows per group without sorting a whole group in one task.

A window ordered over a whole group sorts it in a single task, and one
category may hold a third of all rows.  ``top_k_per_group`` first keeps the
top ``k`` of each (group, hash bucket) slice, which spreads a large group over
``spread`` tasks and shrinks it to at most ``k * spread`` rows, then ranks
those survivors per group.  The order must be total (include a unique
tie-breaker) for the result to be deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPREAD = 64


def top_k_per_group(frame: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    bucket_on: list[str] | None = None, spread: int = DEFAULT_SPREAD) -> DataFrame:
    """Rows ranked 1..k per group by ``order``; ``rank_col`` holds the rank (int)."""
    bucket_cols = bucket_on or [c for c in frame.columns if c not in group]
    bucketed = frame.withColumn("_slice", F.pmod(F.xxhash64(*bucket_cols), F.lit(spread)))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = bucketed.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k).drop("_slice", "_local"))
