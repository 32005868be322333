"""Cheap approximate statistics for very large corpora.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation: a fixed-size sketch per group, merged map-side.
* Length quantiles use ``percentile_approx`` with accuracy 10,000, whose rank
  error is at most 0.01% of the group size.
* Frequent words come from one sketch of frequent items per category, merged
  map-side.  It holds a fixed number of words, however large the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.operators.prepare import words

RELATIVE_SD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
#: Words at or above this share of a category's non-empty tokens are reported.
FREQUENT_SHARE = 0.0075
#: Words a sketch keeps.  Its table has 32,768 places, so a count errs by at most
#: 3.5 / 32,768 of all tokens: 1.5% of the count of a word at ``FREQUENT_SHARE``.
SKETCH_WORDS = 24_000


def approx_vocabulary_size(train_rows: DataFrame) -> DataFrame:
    """Estimated number of distinct training words (the empty word included) per category."""
    toks = words(train_rows, keep=("category",))
    vocab = toks.groupBy("category").agg(F.approx_count_distinct("word", RELATIVE_SD).alias("_v"))
    cats = train_rows.select("category").distinct()
    out = cats.join(vocab, "category", "left")
    return out.select("category", F.coalesce(F.col("_v"), F.lit(0)).cast("double").alias("vocabulary_size"))


def approx_review_key_count(prepared: DataFrame) -> DataFrame:
    """Estimated number of distinct ``reviewID`` values per category."""
    return prepared.groupBy("category").agg(
        F.approx_count_distinct("reviewID", RELATIVE_SD).cast("double").alias("distinct_reviews"))


def approx_review_length_quantiles(prepared: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-empty token counts per category and class."""
    lengths = prepared.where(F.col("cleanedReview").isNotNull()).select(
        "category", "target", text.non_empty_token_count("cleanedReview").alias("length"))
    q = lengths.groupBy("category", "target").agg(
        F.percentile_approx("length", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"))
    return q.select("category", "target", *[F.col("_q")[i].cast("long").alias(name)
                                            for i, name in enumerate(("p50", "p90", "p99"))])


def approx_frequent_words(train_rows: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Words whose estimated count is at least ``share`` of their category's non-empty training tokens."""
    toks = words(train_rows, keep=("category",), non_empty=True)
    most = int(1 / share) + 1  # no more words can reach the share
    sketches = toks.groupBy("category").agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(SKETCH_WORDS)).alias("_top"),
        F.count(F.lit(1)).alias("_m"))
    return (sketches.select("category", "_m", F.inline("_top").alias("word", "_c"))
            .where(F.col("_c") >= F.col("_m") * F.lit(share))
            .select("category", "word", F.col("_c").cast("double").alias("approx_count")))
