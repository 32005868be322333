"""The study's queries as ``(spark, tables_dir) -> DataFrame`` functions.

Each function reads the stored tables under ``tables_dir`` (``reviews``,
``review_lines``, ``manifests``, ``lexicon_files``) and returns a lazy
DataFrame; nothing is collected.  They compose the operators the same way a
scheduled job would, so each doubles as a usage example.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domainlex import schemas
from domainlex.operators import analysis, approx, evaluation, lexicon, lexicon_studies, linked_split, merge, prepare, quality, scoring
from domainlex.operators import shared_prior, split, uncertainty, unseen_words, word_usage
from domainlex.plans import jobs
from domainlex.session import fresh_dir, input_fingerprint, spread, stage, staged_once
from domainlex.sources import landed, lexicon_store, manifests, tables
from domainlex.streaming import landed as streams

BALANCED_PRIOR = lexicon_studies.BALANCED_PRIOR


# ---------------------------------------------------------------- building blocks

def review_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review table, spread over the cores when stored as few large files."""
    return spread(tables.read_reviews(spark, tables_dir))


def prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_reviews(review_table(spark, tables_dir))


def _reviews_key(spark: SparkSession, tables_dir: str) -> tuple:
    return (tables_dir, input_fingerprint(spark, tables.table_path(tables_dir, "reviews")))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rows, staged once per session and input: training, scoring and reports all read them."""
    return staged_once(spark, ("split",) + _reviews_key(spark, tables_dir),
                       lambda: stage(split.stratified_split(prepared_rows(spark, tables_dir)), "split"))


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon.training_rows(split_rows(spark, tables_dir))


def trained_lexicons(spark: SparkSession, tables_dir: str, prior: float | None = None) -> DataFrame:
    """One lexicon per category from the training rows (staged once per session, input and prior)."""
    return study_lexicons(spark, tables_dir, prior)


def scoring_lexicons(rows: DataFrame, prior: float | None = None) -> DataFrame:
    """Lexicons trained on the rows' training set and staged for scoring.

    Staging computes them once and lets the token join check their size from
    file metadata before deciding whether to broadcast them.
    """
    return stage(lexicon.train_lexicon(lexicon.training_rows(rows), prior), "lexicon")


def study_lexicons(spark: SparkSession, tables_dir: str, prior: float | None = None) -> DataFrame:
    """The lexicons of the split rows, staged once per session, input and prior."""
    return staged_once(spark, ("lexicon", prior) + _reviews_key(spark, tables_dir),
                       lambda: scoring_lexicons(split_rows(spark, tables_dir), prior))


def wide_scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """One row per review with its score under every lexicon, staged once, and the lexicons' names."""
    rows = split_rows(spark, tables_dir)
    names = sorted(row.category for row in evaluation.distinct_categories(rows).collect())
    scores = staged_once(spark, ("wide-scores",) + _reviews_key(spark, tables_dir),
                         lambda: stage(scoring.wide_scores(rows, study_lexicons(spark, tables_dir), names), "wide-scores"))
    return scores, names


# ---------------------------------------------------------------- preparing

def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review's text as lexicon training and scoring read it."""
    return prepare.cleaned_text(review_table(spark, tables_dir))


def review_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review row with its ``asin-reviewerID`` identifier."""
    return prepare.review_keys(review_table(spark, tables_dir))


def prepare_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated, non-neutral reviews, cleaned and labelled."""
    return prepared_rows(spark, tables_dir)


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every prepared review, with its position."""
    return prepare.tokenize(prepared_rows(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews split into train and test per category and label."""
    return split_rows(spark, tables_dir)


def approx_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews split by a hash threshold, without sorting."""
    return split.approx_split(prepared_rows(spark, tables_dir))


def leak_free_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews split so that an identifier and all copies of a text stay on one side."""
    return linked_split.leak_free_split(prepared_rows(spark, tables_dir))


# ---------------------------------------------------------------- training

def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per category over the training reviews."""
    return lexicon.word_counts(train_rows(spark, tables_dir))


def class_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per category and class over the training reviews."""
    return lexicon.class_word_counts(train_rows(spark, tables_dir))


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and review totals per category that the lexicon formulas use.

    ``N_pos`` counts tokens and ``n_pos`` reviews.  Only a session that tells upper from lower case
    can store such columns or read them back, so this one is set to do so from here on.
    """
    spark.conf.set("spark.sql.caseSensitive", "true")
    return lexicon.corpus_stats(train_rows(spark, tables_dir))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of positive and negative training reviews per category."""
    return lexicon.class_priors(train_rows(spark, tables_dir))


def word_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed likelihoods and posteriors behind every lexicon score."""
    return lexicon.word_probabilities(train_rows(spark, tables_dir))


def lexicon_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One domain lexicon per category, trained on its training reviews."""
    return trained_lexicons(spark, tables_dir)


def lexicon_balanced_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicons trained with the class prior fixed at one half."""
    return trained_lexicons(spark, tables_dir, prior=BALANCED_PRIOR)


def pooled_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lexicon over the training reviews of all categories together."""
    return lexicon.pooled_lexicon(train_rows(spark, tables_dir))


def shared_prior_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicons whose word probabilities lean on the word use of all categories."""
    return staged_once(spark, ("shared-prior-lexicon",) + _reviews_key(spark, tables_dir),
                       lambda: stage(shared_prior.shared_prior_lexicon(train_rows(spark, tables_dir)), "lexicon"))


def shared_prior_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's test accuracy with the shared prior, beside that of its usual lexicon."""
    return shared_prior.accuracy_beside(split_rows(spark, tables_dir), shared_prior_lexicon(spark, tables_dir), study_lexicons(spark, tables_dir))


def unseen_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores for words outside each lexicon, from the words they occur with."""
    names = sorted(row.category for row in evaluation.distinct_categories(train_rows(spark, tables_dir)).collect())
    return unseen_words.unseen_word_scores(prepared_rows(spark, tables_dir), study_lexicons(spark, tables_dir), names)


def telling_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pairs whose sentiment differs from that of both their words."""
    return word_usage.telling_phrases(train_rows(spark, tables_dir))


def word_sentiment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month in which each word's sentiment changed, and how clearly."""
    return word_usage.word_sentiment_changes(prepare.prepare_reviews(review_table(spark, tables_dir), keep=("unixReviewTime",)))


def rated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = review_table(spark, tables_dir).where(F.col("overall").isNotNull())
    return reviews.select("category", "overall", prepare.text.clean_text("reviewText").alias("cleanedReview"))


def rating_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive share per category from star ratings (4-5 against 1-2)."""
    return lexicon.rating_priors(review_table(spark, tables_dir))


def rating_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older rating-based lexicon over all rated reviews, 3 stars in both classes."""
    return lexicon.rating_lexicon(rated_rows(spark, tables_dir))


# ---------------------------------------------------------------- scoring and evaluation

def review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every train and test review scored with every category's lexicon."""
    rows = split_rows(spark, tables_dir)
    return scoring.review_scores(rows, study_lexicons(spark, tables_dir))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment predicted for every review with every lexicon."""
    rows = split_rows(spark, tables_dir)
    return scoring.predictions(rows, study_lexicons(spark, tables_dir))


def category_pair_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ordered category pairs for both review sets."""
    return evaluation.category_pair_grid(evaluation.distinct_categories(prepared_rows(spark, tables_dir)))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of each category's own lexicon on its train and test reviews."""
    rows = split_rows(spark, tables_dir)
    return evaluation.own_lexicon_counts(rows, study_lexicons(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each category's own lexicon."""
    rows = split_rows(spark, tables_dir)
    return evaluation.own_lexicon_metrics(rows, study_lexicons(spark, tables_dir))


def matrix(spark: SparkSession, tables_dir: str, prior: float | None = None) -> DataFrame:
    rows = split_rows(spark, tables_dir)
    lex = study_lexicons(spark, tables_dir, prior)
    return evaluation.cross_domain_matrix(rows, lex)


def cross_domain_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline result: every lexicon on every category's train and test reviews."""
    return matrix(spark, tables_dir)


def cross_domain_matrix_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-domain matrix with lexicons trained at a class prior of one half."""
    return matrix(spark, tables_dir, prior=BALANCED_PRIOR)


def rating_lexicon_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-domain matrix scored with the older rating-based lexicons."""
    rows = split_rows(spark, tables_dir)
    lex = stage(lexicon.rating_lexicon(rated_rows(spark, tables_dir)).select("category", "word", "score"),
                "rating-lexicon")
    return evaluation.cross_domain_matrix(rows, lex, lexicon_categories=evaluation.distinct_categories(rows))


def lexicon_ranking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matrix cell, how well scores rank positive reviews above negative ones, whatever the class prior."""
    scores, names = wide_scores(spark, tables_dir)
    grid = evaluation.category_pair_grid(evaluation.distinct_categories(split_rows(spark, tables_dir)))
    return uncertainty.ranking_quality(uncertainty.cell_scores(scores, names), grid)


def matrix_error_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-domain matrix with 95 % intervals of accuracy and F1."""
    scores, names = wide_scores(spark, tables_dir)
    return uncertainty.with_error_bars(cross_domain_matrix(spark, tables_dir), scores, names)


def evaluate_pair(spark: SparkSession, tables_dir: str, review_category: str = "Garden_Tools",
                  lexicon_category: str = "Audio_Gear", review_set: str = "test") -> DataFrame:
    """One chosen lexicon on one chosen category's reviews of one set."""
    rows = split_rows(spark, tables_dir)
    lex = stage(lexicon.train_lexicon(lexicon.training_rows(rows).where(F.col("category") == F.lit(lexicon_category))),
                "lexicon")
    return evaluation.evaluate_pair(rows, lex, review_category, lexicon_category, review_set)


def scored_cells(spark: SparkSession, tables_dir: str):
    """Split rows, lexicons and the grid of cells that the coverage reports read."""
    rows = split_rows(spark, tables_dir)
    return rows, study_lexicons(spark, tables_dir), evaluation.category_pair_grid(evaluation.distinct_categories(rows))


# ---------------------------------------------------------------- split and text reports

def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sizes per category and label."""
    return analysis.split_summary(split_rows(spark, tables_dir))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review identifiers that fall in both train and test of one category."""
    return analysis.split_leakage(split_rows(spark, tables_dir))


def review_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review counts and cleaned-text lengths per category and class."""
    return analysis.review_length_stats(prepared_rows(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per category and star rating, unrated and off-scale included."""
    return quality.rating_histogram(review_table(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category counts of the defects the review jobs tolerate or filter."""
    return quality.data_quality_report(review_table(spark, tables_dir))


def conflicting_review_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review identifiers landed on several lines, with how they disagree."""
    return quality.conflicting_review_keys(review_table(spark, tables_dir))


def top_products_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most reviewed products of each category."""
    return quality.top_products_by_reviews(review_table(spark, tables_dir))


def category_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names derived from landed file paths."""
    return quality.category_from_path(tables.read_review_lines(spark, tables_dir))


def landing_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late landings per landing folder and category."""
    return quality.landing_lateness_report(tables.read_review_lines(spark, tables_dir))


def landed_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, missing and retyped JSON fields per landing day."""
    return quality.landed_schema_changes(tables.read_review_lines(spark, tables_dir))


# ---------------------------------------------------------------- manifests

def category_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name manifest as a catalog of categories and their dataset locations."""
    return manifests.category_catalog(tables.read_manifests(spark, tables_dir), review_table(spark, tables_dir))


def url_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The download-URL manifest with each file's name, stem and category."""
    return manifests.url_manifest(tables.read_manifests(spark, tables_dir))


def select_manifest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of the categories the name manifest lists."""
    reviews = review_table(spark, tables_dir)
    listed = manifests.manifest_names(tables.read_manifests(spark, tables_dir))
    return manifests.select_categories(reviews, listed).select(*schemas.REVIEW_COLUMNS)


# ---------------------------------------------------------------- landed lines

def scan_json_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed JSON lines as typed reviews, repeats kept."""
    return landed.scan_json_reviews(tables.read_review_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot be read, with the reason."""
    return landed.quarantine(tables.read_review_lines(spark, tables_dir))


def ingest_landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the JSON lines as a typed review table by category, each line once."""
    root = fresh_dir(spark, "ingest")
    return jobs.ingest_landed_job(spark, tables.read_review_lines(spark, tables_dir), root)


def landed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed.ingest(tables.read_review_lines(spark, tables_dir))


def merge_redelivered_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw review table after upserting landed reviews: latest version per review identifier."""
    root = fresh_dir(spark, "merge")
    store = f"{root}/reviews"
    raw = review_table(spark, tables_dir)
    merge.latest_versions(raw, raw.limit(0)).select(*schemas.REVIEW_COLUMNS) \
        .write.partitionBy("category").parquet(store)
    merged = jobs.merge_landed_job(spark, store, landed_reviews(spark, tables_dir), f"{root}/staging")
    return merged.select(prepare.text.review_key().alias("reviewID"), *schemas.REVIEW_COLUMNS)


def refresh_category_reviews(spark: SparkSession, tables_dir: str,
                             categories: tuple[str, ...] = ("Audio_Gear", "Snow_Sports")) -> DataFrame:
    """The processed table after rebuilding chosen categories from all landed data."""
    root = fresh_dir(spark, "refresh")
    processed = f"{root}/processed"
    prepared_rows(spark, tables_dir).write.partitionBy("category").parquet(processed)
    return jobs.refresh_categories_job(spark, processed, review_table(spark, tables_dir),
                                       landed_reviews(spark, tables_dir), list(categories))


def predict_landed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed reviews scored with their own category's lexicon; stored as a table."""
    rows = landed_reviews(spark, tables_dir).select(
        "source_file", "line_no", "category", prepare.text.review_key().alias("reviewID"), "overall",
        prepare.text.clean_text("reviewText").alias("cleanedReview"))
    scored = scoring.score_rows(rows, trained_lexicons(spark, tables_dir),
                                ["source_file", "line_no", "reviewID", "overall"])
    out = fresh_dir(spark, "landed-predictions")
    scored.select("source_file", "line_no", "category", "reviewID", "overall", "review_score", "pred") \
        .write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- stored lexicons

def read_stored_lexicons(spark: SparkSession, tables_dir: str, category: str = "Toddler_Care") -> DataFrame:
    """One stored lexicon folder's CSV parts as typed rows."""
    return lexicon_store.read_stored_lexicon(tables.read_lexicon_files(spark, tables_dir), category)


def consolidate_lexicons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored lexicon folder gathered into one store keyed by category."""
    out = fresh_dir(spark, "lexicon-store")
    lexicon_store.write_store(lexicon_store.stored_lexicons(tables.read_lexicon_files(spark, tables_dir)), out)
    return lexicon_store.read_store(spark, out)


def lexicon_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lexicons of an earlier run against freshly trained ones, word by word."""
    stored = lexicon_store.stored_lexicons(tables.read_lexicon_files(spark, tables_dir))
    return analysis.lexicon_drift(stored, trained_lexicons(spark, tables_dir))


def stored_lexicon_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lexicons evaluated on today's train and test reviews."""
    rows = split_rows(spark, tables_dir)
    stored = stage(lexicon_store.stored_lexicons(tables.read_lexicon_files(spark, tables_dir)), "stored-lexicon")
    return evaluation.cross_domain_matrix(rows, stored, lexicon_categories=evaluation.distinct_categories(stored))


# ---------------------------------------------------------------- file round trips

def parquet_split_roundtrip(spark: SparkSession, tables_dir: str, category: str = "Garden_Tools") -> DataFrame:
    """Split rows stored by category and split; one category's training set read back."""
    out = fresh_dir(spark, "split")
    split_rows(spark, tables_dir).write.partitionBy("category", "split").parquet(out)
    back = jobs.read_split(spark, out, "train")
    return back.where(F.col("category") == F.lit(category))


def lexicon_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicons written as headerless CSV per category and read back typed."""
    out = fresh_dir(spark, "lexicon-csv")
    lexicon_store.write_lexicon_csv(trained_lexicons(spark, tables_dir), out)
    return lexicon_store.read_lexicon_csv(spark, out)


def results_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-domain results written as CSV with a header and read back typed."""
    out = fresh_dir(spark, "results")
    cross_domain_matrix(spark, tables_dir).write.csv(out, header=True)
    return jobs.read_results(spark, out)


# ---------------------------------------------------------------- lexicon and matrix reports

def top_polar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most positive and most negative words of each lexicon."""
    return analysis.top_polar_words(trained_lexicons(spark, tables_dir))


def polarity_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words positive in one category's lexicon and negative in another's."""
    return analysis.polarity_flips(trained_lexicons(spark, tables_dir))


def lexicon_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared vocabulary, sign agreement and score correlation of every lexicon pair."""
    return analysis.lexicon_similarity(trained_lexicons(spark, tables_dir))


def domain_transfer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lexicon's own-domain test accuracy against its mean accuracy elsewhere."""
    return analysis.domain_transfer_summary(cross_domain_matrix(spark, tables_dir))


def best_lexicon_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most accurate lexicon for each category's test reviews."""
    return analysis.best_lexicon_per_category(cross_domain_matrix(spark, tables_dir))


def prior_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and positive share per cell with observed and balanced priors."""
    return analysis.prior_sensitivity(cross_domain_matrix(spark, tables_dir),
                                      cross_domain_matrix_balanced(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of review scores and positive shares per cell."""
    return analysis.score_distribution(predictions(spark, tables_dir))


def token_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of review word occurrences each lexicon knows, per cell."""
    rows, lex, grid = scored_cells(spark, tables_dir)
    return analysis.token_coverage(rows, lex, grid)


def unscored_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per cell that no lexicon word matched."""
    rows, lex, grid = scored_cells(spark, tables_dir)
    return analysis.unscored_review_counts(rows, scoring.review_scores(rows, lex), grid)


# ---------------------------------------------------------------- studies of lexicons

def lexicon_stability(spark: SparkSession, tables_dir: str, seeds: tuple[int, ...] = lexicon_studies.SEEDS) -> DataFrame:
    """How much each word's score depends on the random split it was trained on."""
    return lexicon_studies.lexicon_stability(stage(prepared_rows(spark, tables_dir), "prepared"), seeds)


def misleading_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words behind each category's wrong predictions."""
    return lexicon_studies.misleading_words(split_rows(spark, tables_dir), study_lexicons(spark, tables_dir, BALANCED_PRIOR))


def paired_lexicon_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's own lexicon against every foreign one on the same test reviews."""
    return lexicon_studies.paired_lexicon_comparison(split_rows(spark, tables_dir), study_lexicons(spark, tables_dir, BALANCED_PRIOR))


def general_vs_domain_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category tested with its own, a general, and an all-other-domains lexicon."""
    return lexicon_studies.general_vs_domain_lexicon(split_rows(spark, tables_dir))


def transfer_vs_training_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each lexicon does elsewhere, beside what its training size predicts."""
    matrices = {"observed": cross_domain_matrix(spark, tables_dir), "balanced": cross_domain_matrix_balanced(spark, tables_dir)}
    return lexicon_studies.transfer_vs_training_size(matrices, class_priors(spark, tables_dir))


def lexicon_aging(spark: SparkSession, tables_dir: str,
                  cutoff: datetime = datetime(2012, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """How well lexicons trained on reviews before the cutoff do in each later year."""
    dated = prepare.prepare_reviews(review_table(spark, tables_dir), keep=("unixReviewTime",))
    return lexicon_studies.lexicon_aging(dated, int(cutoff.timestamp()))


# ---------------------------------------------------------------- approximate statistics

def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated training vocabulary size per category."""
    return approx.approx_vocabulary_size(train_rows(spark, tables_dir))


def approx_review_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct review identifiers per category."""
    return approx.approx_review_key_count(prepared_rows(spark, tables_dir))


def approx_review_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate review-length quantiles per category and class."""
    return approx.approx_review_length_quantiles(prepared_rows(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's frequent training words with their counts."""
    return approx.approx_frequent_words(train_rows(spark, tables_dir))


# ---------------------------------------------------------------- batch jobs

def prepare_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared reviews of the manifest's categories, stored by category."""
    return jobs.prepare_reviews_job(spark, review_table(spark, tables_dir),
                                    tables.read_manifests(spark, tables_dir), fresh_dir(spark, "study"))


def split_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored prepared reviews split into stored train and test sets."""
    root = fresh_dir(spark, "study")
    jobs.prepare_reviews_job(spark, review_table(spark, tables_dir), tables.read_manifests(spark, tables_dir),
                             root)
    return jobs.split_reviews_job(spark, root)


def train_lexicons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicons of the manifest's categories trained from the stored training set and stored as CSV."""
    root = fresh_dir(spark, "study")
    jobs.prepare_reviews_job(spark, review_table(spark, tables_dir), tables.read_manifests(spark, tables_dir),
                             root)
    jobs.split_reviews_job(spark, root)
    return jobs.train_lexicons_job(spark, root)


def train_rating_lexicons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating-based lexicons of the URL manifest's categories, stored as reviews_<category>_5 folders."""
    return jobs.train_rating_lexicons_job(spark, review_table(spark, tables_dir),
                                          tables.read_manifests(spark, tables_dir), fresh_dir(spark, "rating"))


def evaluate_lexicons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored lexicons evaluated on the stored train and test sets; results stored as CSV."""
    return sentiment_study_end_to_end(spark, tables_dir)


def sentiment_study_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage in order, from manifest and raw reviews to the stored results."""
    return jobs.sentiment_study(spark, review_table(spark, tables_dir),
                                tables.read_manifests(spark, tables_dir), fresh_dir(spark, "study"))


# ---------------------------------------------------------------- streaming

def streaming_review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines streamed into the prepared table, each line once."""
    root = fresh_dir(spark, "stream-ingest")
    lines = streams.landed_line_stream(spark, tables_dir)
    for q in streams.start_review_ingest(lines, f"{root}/prepared", f"{root}/quarantine", f"{root}/checkpoint"):
        streams.run_to_end(q)
    return streams.read_prepared(spark, f"{root}/prepared")


def streaming_class_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-class word counts of streamed landed reviews."""
    root = fresh_dir(spark, "stream-counts")
    lines = streams.landed_line_stream(spark, tables_dir)
    streams.run_to_end(streams.start_class_word_counts(lines, f"{root}/counts", f"{root}/checkpoint"))
    return streams.read_latest_counts(spark, f"{root}/counts")


def streaming_predict_landed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed landed reviews scored with lexicons trained beforehand."""
    root = fresh_dir(spark, "stream-predict")
    lex_path = f"{root}/lexicons"
    lexicon_store.write_store(trained_lexicons(spark, tables_dir), lex_path)
    lines = streams.landed_line_stream(spark, tables_dir)
    streams.run_to_end(streams.start_landed_predictions(
        lines, lexicon_store.read_store(spark, lex_path), f"{root}/predictions", f"{root}/checkpoint"))
    return streams.read_predictions(spark, f"{root}/predictions")


def streaming_review_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per category and landing day, each day closed after a lateness allowance."""
    root = fresh_dir(spark, "stream-volume")
    lines = streams.landed_line_stream(spark, tables_dir)
    streams.run_to_end(streams.start_review_volume(lines, f"{root}/volume", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/volume")


def incremental_lexicon_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicons updated with streamed landed reviews without retraining from scratch."""
    root = fresh_dir(spark, "incremental")
    train = train_rows(spark, tables_dir)
    counts_path, reviews_path, lex_path = f"{root}/word_counts", f"{root}/review_counts", f"{root}/lexicons"
    lexicon.class_word_counts(train).write.partitionBy("category").parquet(counts_path)
    lexicon.review_class_counts(train).write.parquet(reviews_path)
    lexicon_store.write_lexicon_csv(lexicon.train_lexicon(train), lex_path)
    new_rows = streaming_review_ingest(spark, tables_dir)
    previous = lexicon_store.read_lexicon_csv(spark, lex_path).fillna("", ["word"])
    counts, reviews, updated = lexicon.incremental_update(
        spark.read.parquet(counts_path), spark.read.parquet(reviews_path), previous, new_rows)
    # Stored first, as the next lines replace files that the update reads; the next update starts from these counts.
    updated = stage(updated, "updated-lexicons")
    counts.write.partitionBy("category").parquet(f"{root}/next/word_counts")
    reviews.write.parquet(f"{root}/next/review_counts")
    jobs.overwrite_partitions(updated.join(new_rows.select("category").distinct(), "category", "left_semi")
                              .select("word", "score", "category"), lex_path, fmt="csv")
    return updated
