"""How well lexicons rank reviews, and how sure the cells of the cross-domain matrix are.

Both start from one row per review with its score under every lexicon, as
``scoring.wide_scores`` gives it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.functions.metrics import with_metrics
from domainlex.operators.evaluation import CELL, COUNTS
from domainlex.operators.ranking import ROW_BITS
from domainlex.session import stage

#: Scores are compared after rounding, so that the order in which they were summed does not matter.
SCORE_DECIMALS = 9
#: Scores that one task sorts, at about 100 bytes each.
SCORES_A_TASK = 1_000_000
REPLICATES = 500
SEED = 42
INTERVAL = (0.025, 0.975)
#: Outcome patterns whose weights one task draws.
PATTERNS_A_TASK = 200_000
#: Outcome patterns that are weighed together.
PATTERNS_A_STEP = 1_000


# ---------------------------------------------------------------- ranking quality

def cell_scores(reviews: DataFrame, names: list[str]) -> DataFrame:
    """One row per scored review and lexicon: the cell, ``target`` and the rounded ``score``."""
    cells = F.array(*[F.struct(F.lit(name).alias("lexicon_category"), F.col(f"s{i}").alias("score")) for i, name in enumerate(names)])
    # Adding 0.0 turns -0.0 into 0.0.
    return (reviews.select("review_category", "review_set", "target", F.inline(cells)).where("score IS NOT NULL")
            .withColumn("score", F.round("score", SCORE_DECIMALS) + F.lit(0.0)))


def ranking_quality(scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Per cell of ``grid``: ``positives, negatives`` and ``auc``, the area under the ROC curve.

    ``scores`` has the columns of ``cell_scores``.  The area is the share of pairs of a positive and a
    negative review in which the positive one scores higher; equal scores count one half.  It is null
    where a cell lacks one of the labels.

    Scores are sorted in ranges of bounded size, so no cell is sorted in one task.  In a range, a review's
    place among the sorted scores tells how many it beats; for pairs across ranges, the numbers of reviews
    in each range are enough.  Scores are not grouped first: a sum of many words' scores seldom comes twice,
    and a table of all of them would fill a task's memory.
    """
    # One row per cell: bounded by the number of categories.  Its number stands for the three names while scores are sorted.
    cells = grid.withColumn("cell", F.row_number().over(Window.orderBy(*CELL)))
    parts = max(int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions")), scores.count() // SCORES_A_TASK + 1)
    ranged = scores.where("target IS NOT NULL").join(F.broadcast(cells), CELL).select("cell", "score", "target") \
        .repartitionByRange(parts, "cell", "score").withColumn("range", F.spark_partition_id())
    # Among equal scores the negatives stand first, then the positives: the mean of both places counts ties as one half.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    placed = ranged.sortWithinPartitions("cell", "score", "target").withColumn("last", place) \
        .sortWithinPartitions("cell", "score", F.desc("target")).withColumn("first", place)
    ranges = placed.groupBy("cell", "range").agg(
        F.sum(F.when(F.col("target"), F.col("first") + F.col("last"))).alias("places"), F.min("first").alias("start"),
        F.count_if("target").alias("positive"), F.count_if(~F.col("target")).alias("negative"))
    # Places count from the start of the cell, and positives that stand before others are not beaten negatives.
    positive = F.col("positive")
    won = F.coalesce(F.col("places") / 2, F.lit(0)) - positive * F.col("start") - positive * (positive - 1) / 2
    earlier = Window.partitionBy("cell").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    across = positive * F.coalesce(F.sum("negative").over(earlier), F.lit(0)).cast("double")
    totals = ranges.withColumn("won", won + across).groupBy("cell").agg(
        F.sum("won").alias("won"), F.sum("positive").alias("positives"), F.sum("negative").alias("negatives"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return cells.join(totals, "cell", "left").select(
        *CELL, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("positives", "negatives")],
        F.try_divide("won", pairs).alias("auc"))


# ---------------------------------------------------------------- error bars

def with_error_bars(matrix: DataFrame, reviews: DataFrame, names: list[str], replicates: int = REPLICATES, seed: int = SEED) -> DataFrame:
    """``matrix`` with its ``reviews`` per cell and 95 % intervals of accuracy and F1.

    In every replicate each review counts as often as a Poisson variable with mean 1 says, which is how
    often it would be drawn from many with replacement; it counts the same under every lexicon.
    Replicates in which a metric is undefined are left out, and both ends are null where the cell's
    own metric is.
    """
    totals = replicate_counts(outcome_patterns(reviews, len(names)), names, replicates, seed)
    redrawn = with_metrics(totals)
    ends = redrawn.groupBy(*CELL).agg(*[F.percentile(metric, F.array(*map(F.lit, INTERVAL))).alias(f"_{metric}") for metric in ("accuracy", "f1")])

    def end(metric: str, place: int, name: str) -> Column:
        return F.when(F.col(metric).isNotNull(), F.get(f"_{metric}", F.lit(place))).alias(f"{metric}_{name}")
    bars = [column for metric in ("accuracy", "f1") for column in (metric, end(metric, 0, "low"), end(metric, 1, "high"))]
    return matrix.join(ends, CELL, "left").select(*CELL, sum((F.col(c) for c in COUNTS), F.lit(0)).cast("bigint").alias("reviews"), *bars)


def outcome_patterns(reviews: DataFrame, lexicons: int) -> DataFrame:
    """How many reviews of a category, set and label share the same predictions under all lexicons.

    ``outcomes`` has one character per lexicon: ``+``, ``-`` or, without a score, a space.  Reviews with equal
    patterns need one random number together: a sum of Poisson variables is one too.
    """
    outcome = [F.when(F.col(f"s{i}") >= 0, "+").when(F.col(f"s{i}") < 0, "-").otherwise(" ") for i in range(lexicons)]
    return stage(reviews.groupBy("review_category", "review_set", "target", F.concat(F.lit(""), *outcome).alias("outcomes"))
                 .agg(F.count("*").alias("reviews")), "outcome-patterns")


def replicate_counts(patterns: DataFrame, names: list[str], replicates: int, seed: int) -> DataFrame:
    """``tp, tn, fp, fn`` of every cell in every replicate."""
    salts = patterns.count() // PATTERNS_A_TASK + 1
    key = F.xxhash64(F.lit(seed), "review_category", "review_set", "target", "outcomes")
    dealt = patterns.withColumn("key", key).withColumn("salt", F.pmod("key", F.lit(salts)))
    group = ["review_category", "review_set", "salt"]
    sums = (dealt.repartition(*group).sortWithinPartitions(*group).select("review_category", "review_set", "salt", "target", "outcomes", "reviews", "key")
            .mapInArrow(lambda batches: weighted_outcomes(batches, names, replicates),
                        "review_category string, review_set string, lexicon_category string, replicate int, " + ", ".join(f"{c} bigint" for c in COUNTS)))
    return sums.groupBy(*CELL, "replicate").agg(*[F.sum(c).alias(c) for c in COUNTS])


def weighted_outcomes(batches: Iterator[pa.RecordBatch], names: list[str], replicates: int) -> Iterator[pa.RecordBatch]:
    """Sums of the reviews' weights by outcome, for each group of rows that stand together."""
    current, sums = None, None
    for batch in batches:
        groups = list(zip(*(batch.column(name).to_pylist() for name in ("review_category", "review_set", "salt"))))
        target, counts, keys = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("target", "reviews", "key"))
        outcomes = np.array([list(row.encode()) for row in batch.column("outcomes").to_pylist()], dtype=np.uint8).reshape(len(groups), -1)
        edges = [0, *(at for at in range(1, len(groups)) if groups[at] != groups[at - 1]), len(groups)]
        for first, last in zip(edges[:-1], edges[1:]):
            if first == last:
                continue
            if groups[first] != current:
                if current:
                    yield outcome_rows(current, names, sums)
                current, sums = groups[first], np.zeros((len(COUNTS), len(names), replicates))
            for at in range(first, last, PATTERNS_A_STEP):
                rows = slice(at, min(last, at + PATTERNS_A_STEP))
                weights = np.stack([np.random.default_rng(int(key) % 2**64).poisson(count, replicates)
                                    for key, count in zip(keys[rows], counts[rows])]).astype(float)
                label = target[rows, None].astype(bool)
                positive, negative = outcomes[rows] == ord("+"), outcomes[rows] == ord("-")
                for total, kind in zip(sums, (label & positive, ~label & negative, ~label & positive, label & negative)):
                    total += kind.T.astype(float) @ weights
    if current:
        yield outcome_rows(current, names, sums)


def outcome_rows(group: tuple, names: list[str], sums: np.ndarray) -> pa.RecordBatch:
    replicates = sums.shape[2]
    size = len(names) * replicates
    return pa.RecordBatch.from_arrays(
        [pa.array([group[0]] * size, pa.string()), pa.array([group[1]] * size, pa.string()),
         pa.array(np.repeat(np.array(names, dtype=object), replicates), pa.string()),
         pa.array(np.tile(np.arange(replicates, dtype=np.int32), len(names))), *(pa.array(total.ravel().astype(np.int64)) for total in sums)],
        ["review_category", "review_set", "lexicon_category", "replicate", *COUNTS])
