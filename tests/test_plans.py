"""Physical-plan checks: native expressions only, pruning and pushdown reach the scans."""

from __future__ import annotations

import os
import re
import tempfile

from domainlex.operators import evaluation, lexicon, prepare, split
from domainlex.plans import jobs, study
from domainlex.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def test_prepare_pushes_rating_filter_and_prunes_columns(spark, sf0001):
    text = plan_text(prepare.prepare_reviews(tables.read_reviews(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(overall), Not(EqualTo(overall,3.0))" in text
    assert "reviewerName" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_training_reads_only_the_train_partition(spark, sf0001):
    root = tempfile.mkdtemp(prefix="plans-")
    split.stratified_split(study.prepared_rows(spark, sf0001)).write.partitionBy("category", "split") \
        .parquet(os.path.join(root, "split"))
    train = jobs.read_split(spark, os.path.join(root, "split"), "train")
    text = plan_text(lexicon.word_counts(train))
    assert "PartitionFilters: [isnotnull(split" in text and "(split" in text and "= train)" in text


def test_token_stream_is_never_broadcast(spark, sf0001):
    rows = study.split_rows(spark, sf0001)
    lex = study.trained_lexicons(spark, sf0001)
    text = plan_text(evaluation.cross_domain_matrix(rows, lex))
    for chunk in text.split("BroadcastExchange")[1:]:
        assert "Generate explode" not in chunk.split("Exchange")[0]


def test_no_query_plans_a_cross_product(spark, sf0001):
    for query in (study.pooled_lexicon, study.cross_domain_matrix, study.category_pair_grid, study.lexicon_drift,
                  study.prior_sensitivity, study.data_quality_report, study.top_products_by_reviews):
        text = plan_text(query(spark, sf0001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, query.__name__


def test_corpus_totals_can_be_stored(spark, sf0001):
    before = spark.conf.get("spark.sql.caseSensitive")
    path = os.path.join(tempfile.mkdtemp(prefix="plans-"), "totals")
    try:
        totals = study.corpus_stats(spark, sf0001)
        totals.write.parquet(path)
        stored = spark.read.parquet(path)
        assert stored.columns == ["category", "N", "N_pos", "N_neg", "V", "n_pos", "n_neg"]
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, totals.collect()))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def test_scoring_does_not_multiply_tokens_by_lexicons(spark, sf0001):
    for query in (study.review_scores, study.predictions, study.unscored_review_counts, study.score_distribution, study.paired_lexicon_comparison):
        assert "Generate explode(split" not in plan_text(query(spark, sf0001)), query.__name__


def test_coverage_counts_words_before_they_meet_the_lexicons(spark, sf0001):
    assert "Generate explode(split" not in plan_text(study.token_coverage(spark, sf0001))


def test_ranking_keeps_no_table_of_scores(spark, sf0001):
    """A table of all scores outgrows a task's memory; counts per cell do not."""
    text = plan_text(study.lexicon_ranking_quality(spark, sf0001))
    assert "rangepartitioning(" in text
    assert not re.search(r"Aggregate\(keys=\[[^\]]*score", text)
