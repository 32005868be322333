"""Lexicon training: smoothed word posteriors per category.

For each category, over its training rows (``c``: occurrences of a word,
``N``: all occurrences, ``V``: distinct words, ``n``: reviews)::

    p_pos   = n_pos / (n_pos + n_neg)          (or a fixed prior)
    p_w     = (c + 1) / (N + V)
    p_w_pos = (c_pos + 1) / (N_pos + V)
    p_w_neg = (c_neg + 1) / (N_neg + V)
    p_pos_w = p_pos * p_w_pos / p_w
    p_neg_w = p_neg * p_w_neg / p_w
    score   = p_pos_w - p_neg_w

This is not naive Bayes: scores are posterior differences, later added up per
review.  Empty tokens (from runs of spaces) are words like any other here.

Plan shape: one exploded token stream feeds one grouped aggregation with
conditional counts per ``(category, word)``; Spark's partial (map-side)
aggregation absorbs very frequent words before the shuffle.  Corpus totals are
a second, tiny aggregation over those counts (the same exchange is reused) and
join back as a one-row-per-category table, which adaptive execution
broadcasts.  Vocabularies themselves are never broadcast: they grow with the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.functions.metrics import ratio
from domainlex.operators.prepare import words

#: Categories of the older rating-based lexicon: 4 and 5 stars are positive,
#: 1 and 2 negative; 3 and off-scale ratings count in neither prior.
POSITIVE_RATINGS = (4.0, 5.0)
NEGATIVE_RATINGS = (1.0, 2.0)
NEUTRAL_RATING = 3.0


def training_rows(split_rows: DataFrame, split: str = "train") -> DataFrame:
    return split_rows.where(F.col("split") == F.lit(split))


def class_word_counts(train_rows: DataFrame, positive: Column | None = None,
                      negative: Column | None = None) -> DataFrame:
    """``(category, word, c, c_pos, c_neg)`` over the token occurrences of the rows.

    By default a token is positive when its row's ``target`` is true and negative
    otherwise, so ``c = c_pos + c_neg``.  Custom class predicates may overlap.
    """
    pos = F.col("target") if positive is None else positive
    neg = ~F.col("target") if negative is None else negative
    toks = words(train_rows.select("category", pos.alias("_pos"), neg.alias("_neg"), "cleanedReview"),
                 keep=("category", "_pos", "_neg"))
    return (toks.groupBy("category", "word")
            .agg(F.count(F.lit(1)).alias("c"),
                 F.count_if(F.col("_pos")).alias("c_pos"),
                 F.count_if(F.col("_neg")).alias("c_neg"))
            .select("category", "word", "c", "c_pos", "c_neg"))


def word_counts(train_rows: DataFrame) -> DataFrame:
    """``(category, word, c)``: occurrences, not reviews; repeats count again."""
    toks = words(train_rows, keep=("category",))
    return toks.groupBy("category", "word").agg(F.count(F.lit(1)).alias("c"))


#: Internal names of the corpus totals.  Spark resolves names without regard
#: to case, so ``N_pos`` (tokens) and ``n_pos`` (reviews) can only coexist as
#: output labels; ``corpus_stats`` applies them last.
TOTALS = {"tokens": "N", "tokens_pos": "N_pos", "tokens_neg": "N_neg", "vocabulary": "V"}


def token_totals(counts: DataFrame) -> DataFrame:
    """``N, N_pos, N_neg, V`` per category from class word counts (internal names)."""
    return counts.groupBy("category").agg(
        F.sum("c").cast("long").alias("tokens"),
        F.sum("c_pos").cast("long").alias("tokens_pos"),
        F.sum("c_neg").cast("long").alias("tokens_neg"),
        F.count(F.lit(1)).alias("vocabulary"))


def review_class_counts(train_rows: DataFrame) -> DataFrame:
    """``n_pos, n_neg`` per category: rows by label, null text and repeats included."""
    return train_rows.groupBy("category").agg(
        F.count_if(F.col("target")).alias("n_pos"),
        F.count_if(~F.col("target")).alias("n_neg"))


def with_priors(counts: DataFrame, prior: float | None = None) -> DataFrame:
    """Add ``p_pos, p_neg`` from ``n_pos, n_neg``, or fix both at ``prior`` and ``1 - prior``."""
    if prior is None:
        p_pos = ratio(F.col("n_pos"), F.col("n_pos") + F.col("n_neg"))
    else:
        p_pos = F.lit(float(prior))
    return counts.withColumn("p_pos", p_pos).withColumn("p_neg", F.lit(1.0) - F.col("p_pos"))


def class_priors(train_rows: DataFrame, prior: float | None = None) -> DataFrame:
    """Per category share of positive and negative training rows."""
    return with_priors(review_class_counts(train_rows), prior).select(
        "category", "n_pos", "n_neg", "p_pos", "p_neg")


def corpus_stats_from(counts: DataFrame, train_rows: DataFrame) -> DataFrame:
    """Corpus totals per category with training rows; all-null text gives N = V = 0."""
    return stats_from_counts(counts, review_class_counts(train_rows))


def stats_from_counts(counts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Corpus totals from word counts and per-category review counts (``n_pos, n_neg``)."""
    totals = token_totals(counts)
    joined = reviews.join(F.broadcast(totals), "category", "left")
    return joined.select(
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in TOTALS],
        "n_pos", "n_neg")


def corpus_stats(train_rows: DataFrame) -> DataFrame:
    """``category, N, N_pos, N_neg, V, n_pos, n_neg`` for every category with training rows."""
    stats = corpus_stats_from(class_word_counts(train_rows), train_rows)
    return stats.select("category", *[F.col(k).alias(v) for k, v in TOTALS.items()], "n_pos", "n_neg")


def word_probabilities_from(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Smoothed likelihoods and posteriors per ``(category, word)``.

    ``stats`` holds the corpus totals (internal names) and ``p_pos, p_neg`` per category.
    """
    # One row per category: bounded by the number of categories, never by the data.
    s = F.broadcast(stats.select("category", *TOTALS, "p_pos", "p_neg"))
    j = counts.join(s, "category")
    v = F.col("vocabulary")
    return j.select(
        "category", "word", "c", "c_pos", "c_neg",
        ratio(F.col("c") + 1, F.col("tokens") + v).alias("p_w"),
        ratio(F.col("c_pos") + 1, F.col("tokens_pos") + v).alias("p_w_pos"),
        ratio(F.col("c_neg") + 1, F.col("tokens_neg") + v).alias("p_w_neg"),
        "p_pos", "p_neg",
    ).select(
        "category", "word", "c", "c_pos", "c_neg", "p_w", "p_w_pos", "p_w_neg",
        F.try_divide(F.col("p_pos") * F.col("p_w_pos"), F.col("p_w")).alias("p_pos_w"),
        F.try_divide(F.col("p_neg") * F.col("p_w_neg"), F.col("p_w")).alias("p_neg_w"),
    )


def word_probabilities(train_rows: DataFrame, prior: float | None = None) -> DataFrame:
    counts = class_word_counts(train_rows)
    stats = with_priors(corpus_stats_from(counts, train_rows), prior)
    return word_probabilities_from(counts, stats)


def scores_from(probabilities: DataFrame) -> DataFrame:
    return probabilities.select("category", "word", (F.col("p_pos_w") - F.col("p_neg_w")).alias("score"))


def train_lexicon(train_rows: DataFrame, prior: float | None = None) -> DataFrame:
    """One lexicon per category: ``(category, word, score)``, the empty word included.

    ``prior`` fixes ``p_pos`` (0.5 gives a balanced lexicon); by default the
    observed class shares of the training rows are used.
    """
    return scores_from(word_probabilities(train_rows, prior))


def pooled_lexicon(train_rows: DataFrame, prior: float | None = None) -> DataFrame:
    """One general lexicon over the training rows of every category together: ``word, c, score``.

    The pooled corpus has a single set of totals, so they enter the formulas as
    scalar subqueries (each computed once) rather than through a join.
    """
    counts = (words(train_rows.select(F.col("target").alias("_pos"), (~F.col("target")).alias("_neg"),
                                      "cleanedReview"), keep=("_pos", "_neg"))
              .groupBy("word")
              .agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("_pos")).alias("c_pos"),
                   F.count_if(F.col("_neg")).alias("c_neg")))
    totals = counts.agg(F.struct(
        F.sum("c").cast("long").alias("tokens"), F.sum("c_pos").cast("long").alias("tokens_pos"),
        F.sum("c_neg").cast("long").alias("tokens_neg"), F.count(F.lit(1)).alias("vocabulary"))).scalar()
    reviews = train_rows.agg(F.struct(F.count_if(F.col("target")).alias("n_pos"),
                                      F.count_if(~F.col("target")).alias("n_neg"))).scalar()
    if prior is None:
        p_pos = ratio(reviews.getField("n_pos"), reviews.getField("n_pos") + reviews.getField("n_neg"))
    else:
        p_pos = F.lit(float(prior))
    v = totals.getField("vocabulary")
    p_w = ratio(F.col("c") + 1, totals.getField("tokens") + v)
    p_w_pos = ratio(F.col("c_pos") + 1, totals.getField("tokens_pos") + v)
    p_w_neg = ratio(F.col("c_neg") + 1, totals.getField("tokens_neg") + v)
    score = F.try_divide(p_pos * p_w_pos, p_w) - F.try_divide((F.lit(1.0) - p_pos) * p_w_neg, p_w)
    return counts.select("word", "c", score.alias("score"))


def rating_priors(rated: DataFrame) -> DataFrame:
    """Positive share from star ratings: 4-5 against 1-2; 3 and off-scale count in neither."""
    overall = F.col("overall")
    counts = rated.where(overall.isNotNull()).groupBy("category").agg(
        F.count_if(overall.isin(*POSITIVE_RATINGS)).alias("n_pos"),
        F.count_if(overall.isin(*NEGATIVE_RATINGS)).alias("n_neg"))
    return with_priors(counts).select("category", "n_pos", "n_neg", "p_pos", "p_neg")


def rating_lexicon(rated: DataFrame) -> DataFrame:
    """The older lexicon trained from star ratings over all rated rows.

    ``rated`` has ``category, overall, cleanedReview``.  Tokens of rows rated 3
    or more count as positive and tokens of rows rated 3 or less as negative,
    so 3-star text counts in both classes, while ``c`` counts each occurrence
    once.  Priors come from ``rating_priors`` (null priors give null scores).
    """
    rated = rated.where(F.col("overall").isNotNull())
    counts = class_word_counts(rated, positive=F.col("overall") >= NEUTRAL_RATING,
                               negative=F.col("overall") <= NEUTRAL_RATING)
    stats = token_totals(counts).join(rating_priors(rated), "category")
    probs = word_probabilities_from(counts, stats)
    return probs.select("category", "word", "c", "c_pos", "c_neg",
                        (F.col("p_pos_w") - F.col("p_neg_w")).alias("score"))


def incremental_update(counts: DataFrame, review_counts: DataFrame, previous: DataFrame, new_rows: DataFrame,
                       prior: float | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold newly labelled rows into kept counts and rescore only the categories they touch.

    ``counts`` (``category, word, c, c_pos, c_neg``) and ``review_counts``
    (``category, n_pos, n_neg``) are the kept training statistics and
    ``previous`` the lexicon computed from them.  Counts are additive, so the
    result equals a full retrain on old plus new rows; categories without new
    rows keep their previous scores untouched.  Returns the updated counts,
    review counts and lexicon.
    """
    # One row per category with new rows: bounded by the number of categories.
    touched = F.broadcast(new_rows.select("category").distinct())
    words = (counts.join(touched, "category", "left_semi").unionByName(class_word_counts(new_rows))
             .groupBy("category", "word")
             .agg(*[F.sum(c).cast("long").alias(c) for c in ("c", "c_pos", "c_neg")]))
    reviews = (review_counts.join(touched, "category", "left_semi").unionByName(review_class_counts(new_rows))
               .groupBy("category").agg(*[F.sum(c).cast("long").alias(c) for c in ("n_pos", "n_neg")]))
    stats = with_priors(stats_from_counts(words, reviews), prior)
    rescored = scores_from(word_probabilities_from(words, stats))
    kept = previous.select("category", "word", "score").join(touched, "category", "left_anti")
    return (words.unionByName(counts.join(touched, "category", "left_anti")),
            reviews.unionByName(review_counts.join(touched, "category", "left_anti")), kept.unionByName(rescored))
