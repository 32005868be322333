"""Studies of how far a domain's lexicon can be trusted.

They ask whether a domain needs its own lexicon, whether that beats a foreign
one on the same reviews, which of its words depend on the split or mislead,
how fast it ages, and how much of its reach elsewhere is mere training size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.functions.metrics import accuracy, confusion_aggregates, ratio
from domainlex.operators import evaluation, lexicon, scoring
from domainlex.operators.split import stratified_split
from domainlex.session import stage

BALANCED_PRIOR = 0.5
SEEDS = (42, 43, 44, 45, 46)
#: Splits for several seeds are cut with fewer hash buckets each, so that the counts of all take no more room than those of one.
SEEDED_BUCKET_CHARS = 3
TRAINING_SETS = ("own", "all", "others")
PRIORS = {"observed": None, "balanced": BALANCED_PRIOR}
#: Differences below this are rounding.
TINY = 1e-9


def near_zero_as_zero(value: Column) -> Column:
    return F.when(F.abs(value) < TINY, F.lit(0.0)).otherwise(value)


def zero_if_null(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


# ---------------------------------------------------------------- words

def lexicon_stability(prepared: DataFrame, seeds: tuple[int, ...] = SEEDS) -> DataFrame:
    """Spread of each word's score over lexicons trained on splits with different seeds.

    A lexicon without the word counts in none of the figures.  All splits are drawn together, with a
    category of its own for each seed, so the rows are not read again for every seed's cuts.
    """
    seeded = prepared.withColumn("seed", F.explode(F.array(*map(F.lit, dict.fromkeys(seeds))))).withColumn("category", F.struct("category", "seed"))
    train = lexicon.training_rows(stratified_split(seeded, F.col("seed"), bucket_chars=SEEDED_BUCKET_CHARS))
    trained = [stage(lexicon.train_lexicon(train.where(F.col("category.seed") == seed).withColumn("category", F.col("category.category"))), "seed-lexicon")
               for seed in seeds]
    score = F.col("score")
    spread = reduce(DataFrame.unionByName, trained).where("word != ''").groupBy("category", "word").agg(
        F.count("score").alias("lexicons"), F.avg(score).alias("mean_score"), F.min(score).alias("min_score"),
        F.max(score).alias("max_score"), F.stddev_pop(score).alias("stddev_score"))
    return spread.withColumn("stddev_score", near_zero_as_zero(F.col("stddev_score"))).withColumn(
        "same_sign", (near_zero_as_zero(F.col("min_score")) >= 0) | (near_zero_as_zero(F.col("max_score")) < 0))


def misleading_words(split_rows: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Lexicon words in the test reviews that their own category's lexicon gets wrong, with what they add to the error."""
    test = split_rows.where("split = 'test'")
    scored = scoring.with_prediction(scoring.own_review_scores(test, lexicons)).where("pred != target")
    wrong = scored.select(F.col("review_category").alias("category"), "reviewID", "overall", "pred")
    words = (test.join(wrong, ["category", "reviewID", "overall"])
             .select("category", "reviewID", "overall", "pred", F.explode(text.tokens("cleanedReview")).alias("word")).where("word != ''"))
    per_review = words.groupBy("category", "word", "reviewID", "overall", "pred").agg(F.count("*").alias("_times"))
    per_word = per_review.groupBy("category", "word").agg(
        F.count_if("pred").alias("fp_reviews"), F.sum(F.when(F.col("pred"), F.col("_times"))).alias("_fp"),
        F.count_if(~F.col("pred")).alias("fn_reviews"), F.sum(F.when(~F.col("pred"), F.col("_times"))).alias("_fn"))

    def added(times: str) -> Column:
        return F.coalesce(F.col("score") * F.col(times), F.lit(0.0))
    return per_word.join(lexicons.where("score IS NOT NULL"), ["category", "word"]).select(
        "category", "word", "score", "fp_reviews", added("_fp").alias("fp_score"), "fn_reviews", added("_fn").alias("fn_score"))


# ---------------------------------------------------------------- domains

def paired_lexicon_comparison(split_rows: DataFrame, lexicons: DataFrame) -> DataFrame:
    """Own against foreign lexicon on the test reviews that both score, with McNemar's statistic."""
    categories = evaluation.distinct_categories(split_rows)
    names = sorted(row.category for row in categories.collect())
    reviews = scoring.wide_scores(split_rows.where("split = 'test'"), lexicons, names or [None])

    def right(score: Column) -> Column:
        return (score >= 0) == F.col("target")
    # Unscored reviews are null here and count nowhere.
    own = right(F.coalesce(*[F.when(F.col("review_category") == name, F.col(f"s{i}")) for i, name in enumerate(names)], F.lit(None).cast("double")))
    outcomes = {"both_right": lambda other: own & other, "own_only": lambda other: own & ~other & other.isNotNull(),
                "other_only": lambda other: ~own & other, "both_wrong": lambda other: ~own & ~other}
    counts = reviews.groupBy("review_category").agg(F.array(*[
        F.struct(F.lit(name).alias("other_category"), *[F.count_if(holds(right(F.col(f"s{i}")))).alias(outcome)
                                                        for outcome, holds in outcomes.items()])
        for i, name in enumerate(names or [""])]).alias("others")).select("review_category", F.inline("others"))
    pairs = (evaluation.category_pair_grid(categories, review_sets=("test",)).where("review_category != lexicon_category")
             .select("review_category", F.col("lexicon_category").alias("other_category")))
    own_only, other_only = F.col("own_only"), F.col("other_only")
    return (pairs.join(counts, ["review_category", "other_category"], "left")
            .select("review_category", "other_category", *map(zero_if_null, outcomes))
            .withColumn("statistic", ratio((own_only - other_only) * (own_only - other_only), own_only + other_only)))


def general_vs_domain_lexicon(split_rows: DataFrame) -> DataFrame:
    """Each category's test reviews under its own, a general, and an all-other-domains lexicon, for both priors.

    Word counts add up, so the other domains' counts are the general ones less
    the category's own.  They are formed only for words of its test reviews.
    """
    categories = evaluation.distinct_categories(split_rows)
    train = lexicon.training_rows(split_rows)
    counts = stage(lexicon.class_word_counts(train), "word-counts")
    figures = ("c", "c_pos", "c_neg")
    pooled = stage(counts.groupBy("word").agg(*[F.sum(c).alias(f"all_{c}") for c in figures], F.count("*").alias("_holders"),
                                              F.min("category").alias("_holder")), "pooled-counts")
    stats = training_set_stats(categories, counts, pooled, lexicon.review_class_counts(train))

    tokens = scoring.review_tokens(split_rows.where("split = 'test'"))
    wanted = tokens.select(F.col("review_category").alias("category"), "word").distinct()
    own = wanted.join(pooled, "word").join(counts, ["category", "word"], "left").fillna(0, list(figures))
    sets = {"own": F.col, "all": lambda c: F.col(f"all_{c}"), "others": lambda c: F.col(f"all_{c}") - F.col(c)}
    per_set = own.select("category", "word", F.inline(F.array(*[
        F.struct(F.lit(name).alias("training_set"), *[count(c).alias(f"_{c}") for c in figures]) for name, count in sets.items()])))
    keyed = per_set.where("_c > 0").select(F.struct("category", "training_set").alias("category"), "word",
                                           *[F.col(f"_{c}").alias(c) for c in figures])
    names = [f"{prior} {training_set}" for prior in PRIORS for training_set in TRAINING_SETS]
    scores = reduce(DataFrame.unionByName, [
        lexicon.scores_from(lexicon.word_probabilities_from(keyed, lexicon.with_priors(stats, fixed)))
        .select(F.col("category.category").alias("review_category"), "word", F.concat(F.lit(f"{prior} "), "category.training_set").alias("name"), "score")
        for prior, fixed in PRIORS.items()])
    table = stage(scores.groupBy("review_category", "word").agg(*[
        F.sum(F.when(F.col("name") == name, F.col("score"))).alias(f"s{i}") for i, name in enumerate(names)]), "score-table")
    joined = scoring.join_lexicon(tokens, table, table, on=("review_category", "word"))
    cells = scoring.count_predictions(scoring.summed_scores(joined, len(names)), names)
    grid = categories.select(F.col("category").alias("review_category"), F.explode(F.array(*map(F.lit, names))).alias("lexicon_category"),
                             F.lit("test").alias("review_set"))
    prior, training_set = (F.split("lexicon_category", " ")[i] for i in range(2))
    return evaluation.fill_grid(grid, evaluation.confusion_from_counts(cells)).select(
        F.col("review_category").alias("category"), prior.alias("prior"), training_set.alias("training_set"),
        *evaluation.COUNTS, "recall", "precision", "accuracy", "f1")


def training_set_stats(categories: DataFrame, counts: DataFrame, pooled: DataFrame, reviews: DataFrame) -> DataFrame:
    """Corpus totals of the own, pooled and other domains' training rows, keyed by ``(category, training_set)``.

    Every table here has one row per category, or one row.
    """
    sums = ("tokens", "tokens_pos", "tokens_neg", "n_pos", "n_neg")
    only_here = pooled.where("_holders = 1").groupBy(F.col("_holder").alias("category")).agg(F.count("*").alias("_only"))
    own = (categories.join(lexicon.token_totals(counts), "category", "left").join(reviews, "category", "left")
           .join(only_here, "category", "left").fillna(0))
    general = own.agg(F.struct(*[F.sum(c).alias(c) for c in sums])).scalar()
    vocabulary = pooled.agg(F.count("*")).scalar()

    def totals(name: str, value, words: Column) -> Column:
        return F.struct(F.lit(name).alias("training_set"), words.alias("vocabulary"), *[value(c).alias(c) for c in sums])
    return own.select("category", F.array(
        totals("own", F.col, F.col("vocabulary")), totals("all", general.getField, vocabulary),
        totals("others", lambda c: general.getField(c) - F.col(c), vocabulary - F.col("_only"))).alias("sets")) \
        .select("category", F.inline("sets")).withColumn("category", F.struct("category", "training_set"))


def transfer_vs_training_size(matrices: dict[str, DataFrame], priors: DataFrame) -> DataFrame:
    """Each lexicon's mean accuracy on other domains beside what its training size alone predicts.

    ``matrices`` holds a cross-domain matrix per prior, ``priors`` the training reviews by class.  The
    prediction is a least-squares line on the logarithm of the size, fitted per prior.
    """
    cells = reduce(DataFrame.unionByName, [matrix.withColumn("prior", F.lit(name)) for name, matrix in matrices.items()])
    other = F.when(F.col("review_category") != F.col("lexicon_category"), F.col("accuracy"))
    means = cells.where("review_set = 'test'").groupBy("lexicon_category", "prior").agg(F.avg(other).alias("mean_other_accuracy"))
    sizes = priors.select(F.col("category").alias("lexicon_category"), (F.col("n_pos") + F.col("n_neg")).alias("training_reviews"))
    sized = means.join(sizes, "lexicon_category", "left").select(
        "lexicon_category", "prior", zero_if_null("training_reviews"), "mean_other_accuracy", F.ln("training_reviews").alias("_x"))
    x, y = F.col("_x"), F.col("mean_other_accuracy")
    lines = sized.where(x.isNotNull() & y.isNotNull()).groupBy("prior").agg(
        F.avg(x).alias("_mean_x"), F.avg(y).alias("_mean_y"), F.regr_slope(y, x).alias("_slope"), (F.min(x) < F.max(x)).alias("_fits"))
    expected = F.when(F.col("_fits"), F.col("_mean_y") + F.col("_slope") * (x - F.col("_mean_x")))
    return sized.join(lines, "prior", "left").withColumn("expected_accuracy", expected).select(
        "lexicon_category", "prior", "training_reviews", "mean_other_accuracy", "expected_accuracy",
        near_zero_as_zero(y - F.col("expected_accuracy")).alias("residual"))


# ---------------------------------------------------------------- time

def lexicon_aging(dated: DataFrame, cutoff: int) -> DataFrame:
    """Accuracy and coverage, year by year, of lexicons trained on the reviews before ``cutoff``.

    ``dated`` holds prepared reviews with ``unixReviewTime``; ``cutoff`` is in the same seconds.
    """
    dated = dated.where("unixReviewTime IS NOT NULL")
    time = F.col("unixReviewTime")
    lexicons = stage(lexicon.train_lexicon(dated.where(time < cutoff), BALANCED_PRIOR), "lexicon")
    year = F.year(F.date_from_unix_date(F.floor(time / 86_400).cast("int")))
    later = dated.where(time >= cutoff).withColumn("split", year)
    scored = scoring.with_prediction(scoring.own_review_scores(later, lexicons))
    counts = scored.groupBy(F.col("review_category").alias("category"), F.col("review_set").alias("year")).agg(
        *confusion_aggregates(), F.sum("matched_tokens").alias("_known"))
    years = later.groupBy("category", F.col("split").alias("year")).agg(F.sum(text.non_empty_token_count("cleanedReview")).alias("tokens"))
    return (years.join(counts, ["category", "year"], "left")
            .select("category", "year", *map(zero_if_null, (*evaluation.COUNTS, "tokens", "_known")))
            .select("category", "year", *evaluation.COUNTS, accuracy().alias("accuracy"), "tokens",
                    ratio(F.col("_known"), F.col("tokens")).alias("coverage")))
