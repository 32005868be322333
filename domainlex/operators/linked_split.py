"""Train/test split that keeps linked reviews on one side.

A review identifier can stand on several rows, and one text under many
identifiers.  If such rows fall on both sides of a split, a lexicon is tested on
text it was trained on.  Here rows of one category that share an identifier or a
text, also through a chain of other rows, form a group, and whole groups are dealt.

Dealing
-------
Groups have a number of positive and of negative rows, and the test set should get
its share of both.

1. Groups of one category with the same two numbers are interchangeable.  In an
   order given by a seeded hash, one in five of them is tested (for a share of 1/5).
   That takes exactly the share of both labels; fewer than five groups of each kind
   are left over.
2. The groups left over, at most four per kind and so few, are laid on a circle in
   hash order.  Some arc of the circle holds exactly the share of both labels.  (All
   arcs that hold the share of the rows hold, on average, the share of the positive
   ones, and that number changes steadily as the arc moves round.)  The arc cuts at
   most the two groups at its ends; each goes to the side that has more of it.

So a stratum misses its share by no more than its two largest groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.operators.components import connected_components
from domainlex.operators.ranking import numbered
from domainlex.operators.split import DEFAULT_SEED, DEFAULT_TEST_FRACTION, as_fraction
from domainlex.schemas import SPLIT_COLUMNS
from domainlex.session import stage


def linked_groups(rows: DataFrame) -> DataFrame:
    """``key, group`` for a table of ``key, text_key``: keys that share a text, also through others, share a group.

    A group is named by its smallest key.  Null text keys link nothing.
    """
    pairs = stage(rows.where("text_key IS NOT NULL").distinct(), "shared-texts")
    shared = pairs.groupBy("text_key").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    links = pairs.join(shared, "text_key").where("key > first").select("key", "first")
    return connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("group"))


def leak_free_split(prepared: DataFrame, seed: int = DEFAULT_SEED, test_fraction=DEFAULT_TEST_FRACTION) -> DataFrame:
    """Every prepared row once per occurrence, with ``split`` the same for all rows of a group.

    Null texts and texts without a letter link nothing.  The result depends neither on the order nor
    on the partitioning of the rows.
    """
    fraction = as_fraction(test_fraction)
    # Equal hashes of different identifiers or texts would only join two groups, which leaks nothing.
    text_key = F.when(F.col("cleanedReview").rlike("[a-z]"), F.xxhash64("category", "cleanedReview"))
    keyed = prepared.withColumn("key", F.xxhash64("category", "reviewID"))
    counts = stage(keyed.groupBy("category", "key", text_key.alias("text_key")).agg(
        F.count_if("target").alias("positive"), F.count_if(~F.col("target")).alias("negative")), "review-keys")
    groups = stage(counts.join(linked_groups(counts.select("key", "text_key")), "key", "left")
                   .select("category", "key", F.coalesce("group", "key").alias("group"), "positive", "negative"), "groups")
    sizes = groups.groupBy("category", "group").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    tested = deal_groups(stage(sizes, "group-sizes"), seed, fraction)
    keys = groups.join(tested, ["category", "group"]).select("key").distinct().withColumn("split", F.lit("test"))
    return keyed.join(keys, "key", "left").withColumn("split", F.coalesce("split", F.lit("train"))).select(*SPLIT_COLUMNS)


def deal_groups(sizes: DataFrame, seed: int, fraction) -> DataFrame:
    """``category, group`` of the tested groups, given each group's ``positive`` and ``negative`` rows."""
    every, taken = fraction.denominator, fraction.numerator
    kind = ["category", "positive", "negative"]
    placed = numbered(sizes.withColumn("hash", F.xxhash64(F.lit(seed), "group")), [F.col(c).asc() for c in (*kind, "hash", "group")])
    # Stored, so that Spark knows its size and need not shuffle the groups, most of which are of one kind.
    kinds = stage(placed.groupBy(*kind).agg(F.min("rank").alias("first"), F.count("*").alias("groups")), "group-kinds")
    dealt = placed.join(kinds, kind).withColumn("place", F.col("rank") - F.col("first"))
    whole = F.col("place") < F.col("groups") - F.col("groups") % every
    left_over = dealt.where(~whole).select("category", "group", "hash", "positive", "negative")
    chosen = left_over.groupBy("category").applyInArrow(lambda table: on_arc(table, taken / every), "category string, group bigint")
    return dealt.where(whole & (F.col("place") % every < taken)).select("category", "group").unionByName(chosen)


def on_arc(table: pa.Table, share: float) -> pa.Table:
    """The groups of one category on an arc that holds ``share`` of the positive and of the negative rows."""
    table = table.sort_by([("hash", "ascending"), ("group", "ascending")])
    positive, negative = (table.column(name).to_numpy().astype(float) for name in ("positive", "negative"))
    covered = arc_cover(positive + negative, positive, share)
    return table.select(["category", "group"]).filter(pa.array(covered >= 0.5))


def arc_cover(rows: np.ndarray, positive: np.ndarray, share: float) -> np.ndarray:
    """How much of each group lies on an arc with ``share`` of all rows and of the positive ones."""
    edges, total = np.concatenate([[0.0], np.cumsum(rows)]), rows.sum()
    sums = np.concatenate([[0.0], np.cumsum(positive)])
    length = share * total

    def before(at: np.ndarray) -> np.ndarray:
        """Positive rows before a place that may lie one turn ahead."""
        return np.interp(at % total, edges, sums) + np.floor(at / total) * sums[-1]

    # The surplus of positive rows is linear between these starting points.
    starts = np.unique(np.concatenate([edges[:-1], (edges[:-1] - length) % total, [total]]))
    surplus = before(starts + length) - before(starts) - share * sums[-1]
    at = int(np.argmax((surplus[:-1] <= 0) & (surplus[1:] >= 0) | (surplus[:-1] >= 0) & (surplus[1:] <= 0)))
    low, high = surplus[at], surplus[at + 1]
    start = starts[at] + (starts[at + 1] - starts[at]) * (low / (low - high) if low != high else 0.0)

    def overlap(first: float, last: float) -> np.ndarray:
        return np.clip(np.minimum(edges[1:], last) - np.maximum(edges[:-1], first), 0, None)
    return (overlap(start, start + length) + overlap(start - total, start + length - total)) / rows
