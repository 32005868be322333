"""Analyses of lexicons and evaluation results.

These reports read the lexicons, predictions or the cross-domain matrix and
reduce them with grouped aggregations.  "Best" and "extreme" picks use
``min_by`` over a struct of sort keys, which is an ordinary partial
aggregation instead of a sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.functions.metrics import ratio
from domainlex.operators.evaluation import CELL
from domainlex.operators.scoring import review_tokens, usable_lexicon
from domainlex.operators.topk import top_k_per_group
from domainlex.session import stage


def named_words(lexicons: DataFrame) -> DataFrame:
    """Lexicon rows with a non-empty word."""
    return lexicons.where(F.col("word").isNotNull() & (F.col("word") != F.lit("")))


# ---------------------------------------------------------------- lexicon reports

def top_polar_words(lexicons: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most positive and ``k`` most negative words of each category."""
    words = named_words(lexicons).select("category", "word", "score")
    positive = top_k_per_group(words, ["category"], [F.col("score").desc(), F.col("word").asc()], k,
                               bucket_on=["word"]).withColumn("polarity", F.lit("positive"))
    negative = top_k_per_group(words, ["category"], [F.col("score").asc(), F.col("word").asc()], k,
                               bucket_on=["word"]).withColumn("polarity", F.lit("negative"))
    return positive.unionByName(negative).select("category", "polarity", "rank", "word", "score")


def polarity_flips(lexicons: DataFrame) -> DataFrame:
    """Words scored above zero in one category and below zero in another."""
    words = named_words(lexicons)
    agg = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"),
        F.max("score").alias("max_score"),
        F.min_by("category", F.struct((-F.col("score")).alias("k"), F.col("category"))).alias("max_category"),
        F.min("score").alias("min_score"),
        F.min_by("category", F.struct(F.col("score"), F.col("category"))).alias("min_category"))
    return agg.where((F.col("positive") > 0) & (F.col("negative") > 0)).select(
        "word", "categories", "positive", "negative", "max_score", "max_category", "min_score", "min_category")


def lexicon_similarity(lexicons: DataFrame) -> DataFrame:
    """For every pair of categories (a < b): shared words, sign agreement and score correlation.

    A word's scores, one per category at most, are gathered in one row; the
    pairs they form are aggregated where they arise, so the shuffle after it
    carries one row per task and category pair.  Pairs that share no word have
    no agreement and no correlation.
    """
    words = named_words(lexicons)
    entries = words.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("category", "score"))).alias("b"))
    pairs = entries.select(F.explode("b").alias("a"), "b").select("a", F.explode("b").alias("b")) \
        .where(F.col("a.category") < F.col("b.category"))
    x, y, pair = F.col("a.score"), F.col("b.score"), ["category_a", "category_b"]
    shared = pairs.groupBy(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b")).agg(
        F.count(F.lit(1)).alias("shared_words"), F.count_if((x >= 0) == (y >= 0)).alias("_agree"),
        F.covar_pop(x, y).alias("_covariance"), (F.stddev_pop(x) * F.stddev_pop(y)).alias("_spread"),
        # Equal bounds mean zero variance exactly, whatever rounding left in the moments.
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_varies"))
    names = words.agg(F.collect_set("category").alias("b"))
    grid = names.select(F.explode("b").alias("category_a"), "b").select("category_a", F.explode("b").alias("category_b")) \
        .where("category_a < category_b")
    count = F.coalesce("shared_words", F.lit(0)).cast("long")
    return grid.join(shared, pair, "left").select(
        *pair, count.alias("shared_words"), ratio(F.col("_agree"), F.col("shared_words")).alias("sign_agreement"),
        F.when(F.col("_varies") & (F.col("_spread") > 0), F.col("_covariance") / F.col("_spread")).alias("correlation"))


def lexicon_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored against freshly trained scores per ``(category, word)``, for categories in both."""
    old = stored.where(F.col("word").isNotNull()).groupBy("category", "word").agg(
        F.avg("score").alias("stored_score"))
    new = named_words(fresh).select("category", "word", F.col("score").alias("fresh_score"))
    both = old.select("category").distinct().join(new.select("category").distinct(), "category")
    old = old.join(both, "category", "left_semi")
    new = new.join(both, "category", "left_semi")
    joined = old.join(new, ["category", "word"], "full")
    s, f = F.col("stored_score"), F.col("fresh_score")
    return joined.select(
        "category", "word", "stored_score", "fresh_score", (f - s).alias("diff"),
        F.coalesce(s.isNotNull() & f.isNotNull() & ((s < 0) != (f < 0)), F.lit(False)).alias("sign_changed"))


# ---------------------------------------------------------------- matrix reports

def domain_transfer_summary(matrix: DataFrame) -> DataFrame:
    """Per lexicon: accuracy on its own test reviews against its mean accuracy elsewhere."""
    test = matrix.where(F.col("review_set") == "test")
    own = test.where(F.col("review_category") == F.col("lexicon_category")).select(
        "lexicon_category", F.col("accuracy").alias("own_accuracy"))
    others = test.where((F.col("review_category") != F.col("lexicon_category")) & F.col("accuracy").isNotNull())
    other = others.groupBy("lexicon_category").agg(
        F.count(F.lit(1)).alias("other_cells"),
        F.avg("accuracy").alias("mean_other_accuracy"),
        F.min_by("review_category", F.struct((-F.col("accuracy")).alias("k"), F.col("review_category")))
        .alias("best_other_category"))
    lexicons = test.select("lexicon_category").distinct()
    out = lexicons.join(own, "lexicon_category", "left").join(other, "lexicon_category", "left")
    return out.select(
        "lexicon_category", "own_accuracy",
        F.coalesce(F.col("other_cells"), F.lit(0)).cast("long").alias("other_cells"),
        "mean_other_accuracy", "best_other_category",
        (F.col("own_accuracy") - F.col("mean_other_accuracy")).alias("gap"))


def best_lexicon_per_category(matrix: DataFrame) -> DataFrame:
    """Per category's test reviews: the most accurate lexicon beside its own lexicon's accuracy."""
    test = matrix.where((F.col("review_set") == "test") & F.col("accuracy").isNotNull())
    key = F.struct((-F.col("accuracy")).alias("a"),
                   F.coalesce(-F.col("f1"), F.lit(float("inf"))).alias("f"),
                   F.col("lexicon_category").alias("l"))
    best = test.groupBy("review_category").agg(
        F.min_by("lexicon_category", key).alias("best_lexicon"),
        F.max("accuracy").alias("best_accuracy"),
        F.max(F.when(F.col("lexicon_category") == F.col("review_category"), F.col("accuracy")))
        .alias("own_accuracy"))
    return best.select("review_category", "best_lexicon", "best_accuracy", "own_accuracy",
                       (F.col("best_lexicon") == F.col("review_category")).alias("own_is_best"))


def prior_sensitivity(observed: DataFrame, balanced: DataFrame) -> DataFrame:
    """Accuracy and positive-prediction share per cell under observed and balanced priors."""
    def shares(m, suffix):
        total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
        return m.select(*CELL, F.col("accuracy").alias(f"accuracy_{suffix}"),
                        ratio(F.col("tp") + F.col("fp"), total).alias(f"positive_share_{suffix}"))
    joined = shares(observed, "observed").join(shares(balanced, "balanced"), CELL, "full")
    return joined.select(*CELL, "accuracy_observed", "accuracy_balanced", "positive_share_observed",
                         "positive_share_balanced",
                         (F.col("accuracy_balanced") - F.col("accuracy_observed")).alias("delta"))


def score_distribution(preds: DataFrame) -> DataFrame:
    """Spread of review scores and predicted/actual positive shares per cell with predictions."""
    return preds.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("scored"),
        F.min("review_score").alias("min_score"),
        F.max("review_score").alias("max_score"),
        F.avg("review_score").alias("mean_score"),
        F.avg(F.col("pred").cast("double")).alias("positive_share"),
        F.avg(F.col("target").cast("double")).alias("actual_positive_share"))


def token_coverage(split_rows: DataFrame, lexicons: DataFrame, grid: DataFrame) -> DataFrame:
    """Share of non-empty review token occurrences each lexicon knows, per cell."""
    # Words are counted first, so that each meets the lexicons once per review category and set.
    counts = stage(review_tokens(split_rows).groupBy("review_category", "review_set", "word").agg(F.count("*").alias("times")), "word-counts")
    totals = counts.groupBy("review_category", "review_set").agg(F.sum("times").alias("tokens"))
    known = usable_lexicon(lexicons).select("lexicon_category", "word").distinct()
    matched = counts.join(known, "word").groupBy(*CELL).agg(F.sum("times").alias("matched"))
    out = grid.join(totals, ["review_category", "review_set"], "left").join(matched, CELL, "left")
    tokens = F.coalesce(F.col("tokens"), F.lit(0)).cast("long")
    matched_c = F.coalesce(F.col("matched"), F.lit(0)).cast("long")
    return out.select(*CELL, tokens.alias("tokens"), matched_c.alias("matched"),
                      ratio(matched_c, tokens).alias("coverage"))


def unscored_review_counts(split_rows: DataFrame, scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Per cell: reviews, how many got a score, and how many dropped out."""
    reviews = (split_rows.select(F.col("category").alias("review_category"), F.col("split").alias("review_set"),
                                 "reviewID", "overall").distinct()
               .groupBy("review_category", "review_set").agg(F.count(F.lit(1)).alias("reviews")))
    scored = scores.groupBy(*CELL).agg(F.count(F.lit(1)).alias("scored"))
    out = grid.join(reviews, ["review_category", "review_set"], "left").join(scored, CELL, "left")
    r = F.coalesce(F.col("reviews"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("scored"), F.lit(0)).cast("long")
    return out.select(*CELL, r.alias("reviews"), s.alias("scored"), (r - s).alias("unscored"))


# ---------------------------------------------------------------- split and text reports

def split_summary(split_rows: DataFrame) -> DataFrame:
    """Train and test sizes per category and label."""
    return split_rows.groupBy("category", "target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))


def split_leakage(split_rows: DataFrame) -> DataFrame:
    """Review identifiers with rows in both the train and the test set of one category."""
    agg = split_rows.groupBy("category", "reviewID").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        (F.max(F.col("target").cast("int")) != F.min(F.col("target").cast("int"))).alias("mixed_labels"))
    return agg.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def review_length_stats(prepared: DataFrame) -> DataFrame:
    """Review counts and cleaned-text length statistics per category and class."""
    toks = text.tokens("cleanedReview")
    words = text.non_empty_token_count("cleanedReview")
    rows = prepared.select("category", "target", "cleanedReview",
                           F.size(toks).alias("_all"), words.alias("_words"))
    has_text = F.col("cleanedReview").isNotNull()
    agg = rows.groupBy("category", "target").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(~has_text).alias("null_text"),
        F.avg(F.when(has_text, F.col("_words"))).alias("mean_words"),
        F.max(F.when(has_text, F.col("_words"))).cast("long").alias("max_words"),
        F.sum(F.when(has_text, F.col("_all") - F.col("_words"))).alias("_empty"),
        F.sum(F.when(has_text, F.col("_all"))).alias("_tokens"))
    return agg.select("category", "target", "reviews", "null_text", "mean_words", "max_words",
                      ratio(F.col("_empty"), F.col("_tokens")).alias("empty_token_share"))

