"""Lexicons whose word probabilities lean on the word use of all categories.

Adding one to every count hardly matters in a large category, but drowns the few
reviews of a small one.  Here every category's counts are topped up by ``a``
occurrences spread like the words of all categories together::

    p = (count + a * q) / (total + a)

The strength ``a`` is the one under which the counts of all categories are most
likely, if each category draws its word probabilities from a Dirichlet distribution
around ``q``.  There is one strength each for all, positive and negative occurrences.

The likelihood's slope depends only on how many words have the same count and the
same overall count, so every step of the search reads that small table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.functions.metrics import accuracy
from domainlex.operators import evaluation, lexicon
from domainlex.session import stage

KINDS = {"c": "tokens", "c_pos": "tokens_pos", "c_neg": "tokens_neg"}
#: Strengths tried in a pass over the counts, and passes; each narrows the range by that factor.
TRIED, PASSES = 33, 8
LEAST = 1e-6
#: A best strength beyond so many times the largest total counts as infinite.
MOST = 1e6
#: Arguments are raised by so many ones before the series of the digamma function is used.
RAISED = 8


def digamma_rise(x: np.ndarray, by: np.ndarray) -> np.ndarray:
    """digamma(x + by) - digamma(x) for positive x, exact also where the difference is tiny."""
    steps = np.zeros(np.broadcast(x, by).shape)
    for i in range(RAISED):
        steps += by / ((x + i) * (x + by + i))
    low, high = x + RAISED, x + by + RAISED

    def series(v: np.ndarray) -> np.ndarray:
        return -1 / (2 * v) - 1 / (12 * v**2) + 1 / (120 * v**4) - 1 / (252 * v**6) + 1 / (240 * v**8)
    return steps + np.log1p(by / low) + series(high) - series(low)


def best_strengths(counts: DataFrame, pooled: DataFrame, totals: DataFrame) -> dict[str, float]:
    """The likeliest strength for each kind of count; infinite if the likelihood only rises."""
    sums = pooled.agg(*[F.sum(f"all_{kind}").alias(kind) for kind in KINDS]).first()
    per_category = [row.asDict() for row in totals.select(*KINDS.values()).collect()]
    cells = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("count"), F.col(f"all_{kind}").alias("overall")) for kind in KINDS])
    equal = stage(counts.join(pooled, "word").select(F.inline(cells)).where("count > 0").groupBy("kind", "count", "overall").agg(F.count("*").alias("words")),
                  "equal-counts")
    sizes = {kind: np.array([row[total] for row in per_category], dtype=float) for kind, total in KINDS.items()}
    ranges = {kind: (math.log(LEAST), math.log(MOST * max(sizes[kind].max(), 1))) for kind in KINDS if sums[kind]}
    found = {kind: math.inf for kind in KINDS}
    for _ in range(PASSES):
        tried = {kind: np.exp(np.linspace(low, high, TRIED)) for kind, (low, high) in ranges.items()}
        slopes = word_slopes(equal, tried, {kind: float(sums[kind]) for kind in tried})
        for kind, strengths in tried.items():
            slope = slopes[kind] - digamma_rise(strengths[:, None], sizes[kind]).sum(axis=1)
            falls = np.flatnonzero(slope <= 0)
            if not len(falls):
                del ranges[kind]  # it rises to the end
                continue
            at = max(int(falls[0]), 1)
            ranges[kind] = math.log(strengths[at - 1]), math.log(strengths[at])
            found[kind] = math.sqrt(strengths[at - 1] * strengths[at])
    return found


def word_slopes(equal: DataFrame, tried: dict[str, np.ndarray], sums: dict[str, float]) -> dict[str, np.ndarray]:
    """The words' part of the likelihood's slope at each tried strength."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {kind: np.zeros(TRIED) for kind in tried}
        for batch in batches:
            kinds, counts, overall, words = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            for kind, strengths in tried.items():
                mine = kinds == kind
                share = overall[mine] / sums[kind]
                total[kind] += (words[mine] * share * digamma_rise(strengths[:, None] * share, counts[mine].astype(float))).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(list(total), dtype=object), TRIED), pa.string()),
                                          pa.array(np.tile(np.arange(TRIED, dtype=np.int32), len(total))),
                                          pa.array(np.concatenate([*total.values(), np.zeros(0)]))], ["kind", "place", "slope"])
    found = {kind: np.zeros(TRIED) for kind in tried}
    if tried:
        parts = equal.select("kind", "count", "overall", "words").mapInArrow(add, "kind string, place int, slope double")
        for kind, place, slope in parts.groupBy("kind", "place").agg(F.sum("slope")).collect():
            found[kind][place] = slope
    return found


def shared_prior_lexicon(train_rows: DataFrame, prior: float | None = None) -> DataFrame:
    """``category, word, c, score`` for every category with rows and every word of any category."""
    counts = stage(lexicon.class_word_counts(train_rows), "word-counts")
    stats = stage(lexicon.with_priors(lexicon.corpus_stats_from(counts, train_rows), prior), "corpus-stats")
    pooled = stage(counts.groupBy("word").agg(*[F.sum(kind).alias(f"all_{kind}") for kind in KINDS]), "pooled-counts")
    strengths = best_strengths(counts, pooled, stats)
    sums = pooled.agg(*[F.sum(f"all_{kind}").alias(kind) for kind in KINDS]).first()

    def probability(kind: str) -> Column:
        share = F.col(f"all_{kind}") / F.lit(float(sums[kind] or 1))
        if math.isinf(strengths[kind]):
            return share
        return (F.coalesce(kind, F.lit(0)) + strengths[kind] * share) / (F.col(KINDS[kind]) + strengths[kind])
    # One row per category.
    per_category = F.broadcast(stats)
    categories = [row.category for row in stats.select("category").collect()]
    every = pooled.select("*", F.explode(F.array(*map(F.lit, categories)).cast("array<string>")).alias("category"))
    joined = every.join(counts, ["category", "word"], "left").join(per_category, "category")
    probabilities = joined.select("category", "word", F.coalesce("c", F.lit(0)).alias("c"), "p_pos", "p_neg",
                                  *[probability(kind).alias(f"p_{kind}") for kind in KINDS])
    score = F.try_divide(F.col("p_pos") * F.col("p_c_pos"), F.col("p_c")) - F.try_divide(F.col("p_neg") * F.col("p_c_neg"), F.col("p_c"))
    return probabilities.select("category", "word", "c", score.alias("score"))


def accuracy_beside(split_rows: DataFrame, shared: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Per category: training rows, and test accuracy and tested reviews with the shared prior and with add-one counts."""
    test = split_rows.where("split = 'test'")
    sizes = lexicon.training_rows(split_rows).groupBy("category").agg(F.count("*").alias("training_rows"))

    def tested(which: DataFrame, name: str) -> DataFrame:
        counts = evaluation.own_lexicon_counts(test, which).where("review_set = 'test'")
        return counts.select("category", sum((F.col(c) for c in evaluation.COUNTS), F.lit(0)).cast("bigint").alias(f"{name}_reviews"), accuracy().alias(f"{name}_accuracy"))
    return (sizes.join(tested(shared, "shared_prior"), "category", "left").join(tested(lexicons, "add_one"), "category", "left")
            .select("category", "training_rows", *[F.coalesce(f"{name}_reviews", F.lit(0)).cast("bigint").alias(f"{name}_reviews") for name in ("shared_prior", "add_one")],
                    "shared_prior_accuracy", "add_one_accuracy"))
