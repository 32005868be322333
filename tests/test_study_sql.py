"""Each study query against its reference SQL, on the stored tables."""

from __future__ import annotations

import pytest

from domainlex.plans import study, study_sql
from tests.conftest import assert_matches_sql

CASES = [
    ("clean_text", study.clean_text, study_sql.CLEAN_TEXT_SQL),
    ("review_key", study.review_key, study_sql.REVIEW_KEY_SQL),
    ("prepare_reviews", study.prepare_reviews, study_sql.PREPARE_REVIEWS_SQL),
    ("tokenize_reviews", study.tokenize_reviews, study_sql.TOKENIZE_REVIEWS_SQL),
    ("stratified_split", study.stratified_split, study_sql.STRATIFIED_SPLIT_SQL),
    ("word_counts", study.word_counts, study_sql.WORD_COUNTS_SQL),
    ("class_word_counts", study.class_word_counts, study_sql.CLASS_WORD_COUNTS_SQL),
    ("corpus_stats", study.corpus_stats, study_sql.CORPUS_STATS_SQL),
    ("class_priors", study.class_priors, study_sql.CLASS_PRIORS_SQL),
    ("word_probabilities", study.word_probabilities, study_sql.WORD_PROBABILITIES_SQL),
    ("lexicon", study.lexicon_scores, study_sql.LEXICON_SQL),
    ("lexicon_balanced_prior", study.lexicon_balanced_prior, study_sql.LEXICON_BALANCED_PRIOR_SQL),
    ("pooled_lexicon", study.pooled_lexicon, study_sql.POOLED_LEXICON_SQL),
    ("rating_priors", study.rating_priors, study_sql.RATING_PRIORS_SQL),
    ("rating_lexicon", study.rating_lexicon, study_sql.RATING_LEXICON_SQL),
    ("review_scores", study.review_scores, study_sql.REVIEW_SCORES_SQL),
    ("predictions", study.predictions, study_sql.PREDICTIONS_SQL),
    ("category_pair_grid", study.category_pair_grid, study_sql.CATEGORY_PAIR_GRID_SQL),
    ("confusion_counts", study.confusion_counts, study_sql.CONFUSION_COUNTS_SQL),
    ("classification_metrics", study.classification_metrics, study_sql.CLASSIFICATION_METRICS_SQL),
    ("cross_domain_matrix", study.cross_domain_matrix, study_sql.CROSS_DOMAIN_MATRIX_SQL),
    ("cross_domain_matrix_balanced", study.cross_domain_matrix_balanced,
     study_sql.CROSS_DOMAIN_MATRIX_BALANCED_SQL),
    ("rating_lexicon_matrix", study.rating_lexicon_matrix, study_sql.RATING_LEXICON_MATRIX_SQL),
    ("lexicon_ranking_quality", study.lexicon_ranking_quality, study_sql.LEXICON_RANKING_QUALITY_SQL),
    ("evaluate_pair", study.evaluate_pair, study_sql.EVALUATE_PAIR_SQL),
    ("split_summary", study.split_summary, study_sql.SPLIT_SUMMARY_SQL),
    ("split_leakage", study.split_leakage, study_sql.SPLIT_LEAKAGE_SQL),
    ("review_length_stats", study.review_length_stats, study_sql.REVIEW_LENGTH_STATS_SQL),
    ("rating_histogram", study.rating_histogram, study_sql.RATING_HISTOGRAM_SQL),
    ("data_quality_report", study.data_quality_report, study_sql.DATA_QUALITY_REPORT_SQL),
    ("conflicting_review_keys", study.conflicting_review_keys, study_sql.CONFLICTING_REVIEW_KEYS_SQL),
    ("top_products_by_reviews", study.top_products_by_reviews, study_sql.TOP_PRODUCTS_BY_REVIEWS_SQL),
    ("category_from_path", study.category_from_path, study_sql.CATEGORY_FROM_PATH_SQL),
    ("url_manifest", study.url_manifest, study_sql.URL_MANIFEST_SQL),
    ("category_catalog", study.category_catalog, study_sql.CATEGORY_CATALOG_SQL),
    ("select_manifest_categories", study.select_manifest_categories, study_sql.SELECT_MANIFEST_CATEGORIES_SQL),
    ("read_stored_lexicons", study.read_stored_lexicons, study_sql.READ_STORED_LEXICONS_SQL),
    ("consolidate_lexicons", study.consolidate_lexicons, study_sql.CONSOLIDATE_LEXICONS_SQL),
    ("lexicon_drift", study.lexicon_drift, study_sql.LEXICON_DRIFT_SQL),
    ("stored_lexicon_matrix", study.stored_lexicon_matrix, study_sql.STORED_LEXICON_MATRIX_SQL),
    ("lexicon_csv_roundtrip", study.lexicon_csv_roundtrip, study_sql.LEXICON_CSV_ROUNDTRIP_SQL),
    ("results_csv_roundtrip", study.results_csv_roundtrip, study_sql.RESULTS_CSV_ROUNDTRIP_SQL),
    ("parquet_split_roundtrip", study.parquet_split_roundtrip, study_sql.PARQUET_SPLIT_ROUNDTRIP_SQL),
    ("prepare_reviews_job", study.prepare_reviews_job, study_sql.PREPARE_REVIEWS_JOB_SQL),
    ("split_reviews_job", study.split_reviews_job, study_sql.SPLIT_REVIEWS_JOB_SQL),
    ("train_lexicons_job", study.train_lexicons_job, study_sql.TRAIN_LEXICONS_JOB_SQL),
    ("train_rating_lexicons_job", study.train_rating_lexicons_job, study_sql.TRAIN_RATING_LEXICONS_JOB_SQL),
    ("evaluate_lexicons_job", study.evaluate_lexicons_job, study_sql.EVALUATE_LEXICONS_JOB_SQL),
    ("sentiment_study_end_to_end", study.sentiment_study_end_to_end, study_sql.SENTIMENT_STUDY_END_TO_END_SQL),
    ("token_coverage", study.token_coverage, study_sql.TOKEN_COVERAGE_SQL),
    ("unscored_review_counts", study.unscored_review_counts, study_sql.UNSCORED_REVIEW_COUNTS_SQL),
    ("score_distribution", study.score_distribution, study_sql.SCORE_DISTRIBUTION_SQL),
    ("domain_transfer_summary", study.domain_transfer_summary, study_sql.DOMAIN_TRANSFER_SUMMARY_SQL),
    ("best_lexicon_per_category", study.best_lexicon_per_category, study_sql.BEST_LEXICON_PER_CATEGORY_SQL),
    ("polarity_flips", study.polarity_flips, study_sql.POLARITY_FLIPS_SQL),
    ("top_polar_words", study.top_polar_words, study_sql.TOP_POLAR_WORDS_SQL),
    ("lexicon_similarity", study.lexicon_similarity, study_sql.LEXICON_SIMILARITY_SQL),
    ("scan_json_reviews", study.scan_json_reviews, study_sql.SCAN_JSON_REVIEWS_SQL),
    ("quarantine_bad_lines", study.quarantine_bad_lines, study_sql.QUARANTINE_BAD_LINES_SQL),
    ("ingest_landed_json", study.ingest_landed_json, study_sql.INGEST_LANDED_JSON_SQL),
    ("landing_lateness_report", study.landing_lateness_report, study_sql.LANDING_LATENESS_REPORT_SQL),
    ("merge_redelivered_reviews", study.merge_redelivered_reviews, study_sql.MERGE_REDELIVERED_REVIEWS_SQL),
    ("refresh_category_reviews", study.refresh_category_reviews, study_sql.REFRESH_CATEGORY_REVIEWS_SQL),
    ("predict_landed_reviews", study.predict_landed_reviews, study_sql.PREDICT_LANDED_REVIEWS_SQL),
    ("streaming_review_ingest", study.streaming_review_ingest, study_sql.STREAMING_REVIEW_INGEST_SQL),
    ("streaming_class_word_counts", study.streaming_class_word_counts, study_sql.STREAMING_CLASS_WORD_COUNTS_SQL),
    ("streaming_predict_landed_reviews", study.streaming_predict_landed_reviews,
     study_sql.STREAMING_PREDICT_LANDED_REVIEWS_SQL),
    ("incremental_lexicon_update", study.incremental_lexicon_update, study_sql.INCREMENTAL_LEXICON_UPDATE_SQL),
    ("prior_sensitivity", study.prior_sensitivity, study_sql.PRIOR_SENSITIVITY_SQL),
    ("lexicon_stability", study.lexicon_stability, study_sql.LEXICON_STABILITY_SQL),
    ("misleading_words", study.misleading_words, study_sql.MISLEADING_WORDS_SQL),
    ("paired_lexicon_comparison", study.paired_lexicon_comparison, study_sql.PAIRED_LEXICON_COMPARISON_SQL),
    ("general_vs_domain_lexicon", study.general_vs_domain_lexicon, study_sql.GENERAL_VS_DOMAIN_LEXICON_SQL),
    ("transfer_vs_training_size", study.transfer_vs_training_size, study_sql.TRANSFER_VS_TRAINING_SIZE_SQL),
    ("lexicon_aging", study.lexicon_aging, study_sql.LEXICON_AGING_SQL),
    ("landed_schema_changes", study.landed_schema_changes, study_sql.LANDED_SCHEMA_CHANGES_SQL),
    ("telling_phrases", study.telling_phrases, study_sql.TELLING_PHRASES_SQL),
    ("word_sentiment_changes", study.word_sentiment_changes, study_sql.WORD_SENTIMENT_CHANGES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf001, name, query, sql):
    assert_matches_sql(query(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if c[0] in {
    "clean_text", "review_key", "prepare_reviews", "tokenize_reviews", "stratified_split", "word_counts",
    "class_word_counts", "corpus_stats", "class_priors", "word_probabilities", "lexicon", "rating_lexicon",
    "cross_domain_matrix", "data_quality_report", "conflicting_review_keys", "top_products_by_reviews",
    "review_length_stats", "category_catalog", "consolidate_lexicons", "scan_json_reviews", "quarantine_bad_lines",
    "merge_redelivered_reviews", "lexicon_stability", "misleading_words", "paired_lexicon_comparison",
    "general_vs_domain_lexicon", "transfer_vs_training_size", "lexicon_aging", "lexicon_ranking_quality",
    "landed_schema_changes", "telling_phrases", "word_sentiment_changes"}]


@pytest.mark.parametrize("name,query,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_matches_sql(query(spark, odd), odd, sql)
