"""Evaluation: confusion counts and metrics per matrix cell.

A cell is ``(review_category, lexicon_category, review_set)``.  The grid holds
every ordered pair of categories, self-pairs included, for both review sets;
cells without any scored review keep zero counts and null metrics, so no
category can fail the run.

The grid is built from one row holding the two category lists (a category
list is as long as the number of categories, not the data) by exploding them,
so no join is needed to form the pairs.  Reviews are counted per label and
lexicon as soon as they are scored; the grid and the counts are both
``2 K^2`` rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.functions.metrics import confusion_aggregates, with_metrics
from domainlex.operators.scoring import own_review_scores, prediction_counts, with_prediction
from domainlex.operators.scoring import predictions as predict
from domainlex.schemas import RESULT_COLUMNS

REVIEW_SETS = ("train", "test")
CELL = ["review_category", "lexicon_category", "review_set"]
COUNTS = ["tp", "tn", "fp", "fn"]


def distinct_categories(frame: DataFrame, column: str = "category") -> DataFrame:
    return frame.select(F.col(column).alias("category")).where(F.col("category").isNotNull()).distinct()


def category_pair_grid(review_categories: DataFrame, lexicon_categories: DataFrame | None = None,
                       review_sets=REVIEW_SETS) -> DataFrame:
    """All ``(review_category, lexicon_category, review_set)`` cells.

    Both inputs have a ``category`` column; by default the lexicon categories
    are the review categories.
    """
    lexicon_categories = review_categories if lexicon_categories is None else lexicon_categories
    tagged = (review_categories.select(F.lit("r").alias("_side"), "category")
              .unionByName(lexicon_categories.select(F.lit("l").alias("_side"), "category")))
    lists = tagged.agg(
        F.collect_set(F.when(F.col("_side") == "r", F.col("category"))).alias("_r"),
        F.collect_set(F.when(F.col("_side") == "l", F.col("category"))).alias("_l"))
    sets = F.array(*[F.lit(s) for s in review_sets])
    return (lists
            .select(F.explode("_r").alias("review_category"), "_l")
            .select("review_category", F.explode("_l").alias("lexicon_category"))
            .select("review_category", "lexicon_category", F.explode(sets).alias("review_set")))


def confusion_from_counts(counts: DataFrame) -> DataFrame:
    """Confusion counts per cell from its scored and positively predicted reviews of each label."""
    def total(label: bool, reviews):
        return F.sum(F.when(F.col("target") == F.lit(label), reviews))
    positive, negative = F.col("positive"), F.col("scored") - F.col("positive")
    return counts.groupBy(*CELL).agg(total(True, positive).alias("tp"), total(False, negative).alias("tn"),
                                     total(False, positive).alias("fp"), total(True, negative).alias("fn"))


def fill_grid(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Left-join counts onto the grid; empty cells get zero counts and null metrics."""
    joined = grid.join(counts, CELL, "left")
    filled = joined.select(*CELL, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])
    return with_metrics(filled).select(*RESULT_COLUMNS)


def cross_domain_matrix(split_rows: DataFrame, lexicons: DataFrame,
                        review_categories: DataFrame | None = None,
                        lexicon_categories: DataFrame | None = None) -> DataFrame:
    """How well each category's lexicon classifies each category's train and test reviews.

    Categories default to those of the split rows, for both axes.
    """
    review_categories = distinct_categories(split_rows) if review_categories is None else review_categories
    lexicon_categories = review_categories if lexicon_categories is None else lexicon_categories
    names = sorted(row.category for row in lexicon_categories.distinct().collect())
    counts = prediction_counts(split_rows, lexicons, names)
    return fill_grid(category_pair_grid(review_categories, lexicon_categories), confusion_from_counts(counts))


def own_lexicon_counts(split_rows: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Confusion counts of each category's own lexicon on its train and test reviews."""
    preds = with_prediction(own_review_scores(split_rows, lexicons))
    cats = distinct_categories(split_rows)
    grid = cats.select(F.col("category"), F.explode(F.array(*[F.lit(s) for s in REVIEW_SETS])).alias("review_set"))
    counts = preds.groupBy(F.col("review_category").alias("category"), "review_set").agg(*confusion_aggregates())
    joined = grid.join(counts, ["category", "review_set"], "left")
    return joined.select("category", "review_set",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def own_lexicon_metrics(split_rows: DataFrame, lexicons: DataFrame) -> DataFrame:
    return with_metrics(own_lexicon_counts(split_rows, lexicons))


def evaluate_pair(split_rows: DataFrame, lexicons: DataFrame, review_category: str, lexicon_category: str,
                  review_set: str) -> DataFrame:
    """Counts and metrics of one chosen cell; exactly one row, also for unknown names."""
    rows = split_rows.where((F.col("category") == F.lit(review_category)) & (F.col("split") == F.lit(review_set)))
    lex = lexicons.where(F.col("category") == F.lit(lexicon_category))
    counts = predict(rows, lex).agg(*confusion_aggregates())
    return with_metrics(counts.select(
        F.lit(review_category).alias("review_category"), F.lit(lexicon_category).alias("lexicon_category"),
        F.lit(review_set).alias("review_set"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])).select(*RESULT_COLUMNS)
