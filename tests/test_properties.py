"""Laws and brute-force comparisons for operators without a plain-SQL statement."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from domainlex.operators import approx, lexicon, lexicon_studies, prepare, split, topk
from domainlex.plans import study
from domainlex.sources import tables


def brute_force_test_rows(rows, seed=42, fraction=(1, 5)):
    """Exact split by sorting each stratum in Python."""
    strata = defaultdict(list)
    for r in rows:
        strata[(r.category, r.target)].append(r)
    test = Counter()
    for members in strata.values():
        def key(r):
            h = hashlib.md5(f"{seed}:{r.reviewID}".encode()).hexdigest()
            return (h, r.reviewID, r.overall, (r.cleanedReview is not None, r.cleanedReview or ""),
                    r.source_file, r.line_no)
        ordered = sorted(members, key=key)
        for r in ordered[: len(ordered) * fraction[0] // fraction[1]]:
            test[(r.source_file, r.line_no)] += 1
    return test


@pytest.mark.parametrize("bucket_chars", [1, 2, 4])
def test_split_matches_brute_force_for_any_bucket_width(spark, odd, bucket_chars):
    prepared = study.prepared_rows(spark, odd)
    rows = prepared.collect()
    got = split.stratified_split(prepared, bucket_chars=bucket_chars)
    test = Counter((r.source_file, r.line_no) for r in got.where(F.col("split") == "test").collect())
    assert test == brute_force_test_rows(rows)
    assert got.count() == len(rows)


def test_split_ignores_partitioning(spark, sf001):
    prepared = study.prepared_rows(spark, sf001)
    a = split.stratified_split(prepared).where(F.col("split") == "test").select("source_file", "line_no")
    b = split.stratified_split(prepared.repartition(7, "reviewID")).where(F.col("split") == "test") \
        .select("source_file", "line_no")
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_with_other_fraction(spark, odd):
    prepared = study.prepared_rows(spark, odd)
    got = split.stratified_split(prepared, test_fraction=(1, 3))
    test = Counter((r.source_file, r.line_no) for r in got.where(F.col("split") == "test").collect())
    assert test == brute_force_test_rows(prepared.collect(), fraction=(1, 3))


def test_approx_split_is_a_function_of_review_id(spark, sf001):
    rows = split.approx_split(study.prepared_rows(spark, sf001)).collect()
    by_id = defaultdict(set)
    for r in rows:
        by_id[r.reviewID].add(r.split)
    assert all(len(s) == 1 for s in by_id.values())
    again = {(r.source_file, r.line_no, r.split) for r in split.approx_split(study.prepared_rows(spark, sf001)).collect()}
    assert again == {(r.source_file, r.line_no, r.split) for r in rows}


def test_approx_split_share_of_every_large_stratum(spark, sf01):
    strata = (split.approx_split(study.prepared_rows(spark, sf01)).groupBy("category", "target")
              .agg(F.count("*").alias("rows"), F.count_distinct("reviewID").alias("ids"),
                   F.avg((F.col("split") == "test").cast("int")).alias("share")).where("rows >= 1000").collect())
    assert strata
    for s in strata:
        assert abs(s.share - 0.2) <= 4 * math.sqrt(0.16 / s.ids), s


def test_top_k_matches_sorting(spark, sf001):
    lex = study.trained_lexicons(spark, sf001)
    got = topk.top_k_per_group(lex, ["category"], [F.col("score").desc(), F.col("word").asc()], 5,
                               bucket_on=["word"], spread=3)
    got = {(r.category, r["rank"]): r.word for r in got.collect()}
    by_cat = defaultdict(list)
    for r in lex.collect():
        by_cat[r.category].append((-r.score, r.word))
    expected = {}
    for cat, items in by_cat.items():
        for i, (_, word) in enumerate(sorted(items)[:5]):
            expected[(cat, i + 1)] = word
    assert got == expected


def test_approximations_stay_within_bounds(spark, sf001):
    train = study.train_rows(spark, sf001)
    exact_v = {r.category: r.V for r in lexicon.corpus_stats(train).collect()}
    for r in approx.approx_vocabulary_size(train).collect():
        assert abs(r.vocabulary_size - exact_v[r.category]) <= 0.05 * exact_v[r.category]
    prepared = study.prepared_rows(spark, sf001)
    exact_k = {r.category: r.n for r in prepared.groupBy("category").agg(
        F.count_distinct("reviewID").alias("n")).collect()}
    for r in approx.approx_review_key_count(prepared).collect():
        assert abs(r.distinct_reviews - exact_k[r.category]) <= 0.05 * exact_k[r.category]


def test_length_quantiles_rank_error(spark, sf001):
    prepared = study.prepared_rows(spark, sf001).where(F.col("cleanedReview").isNotNull())
    lengths = defaultdict(list)
    for r in prepared.select("category", "target", "cleanedReview").collect():
        lengths[(r.category, r.target)].append(sum(1 for t in r.cleanedReview.split(" ") if t))
    for r in approx.approx_review_length_quantiles(prepared).collect():
        values = sorted(lengths[(r.category, r.target)])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)


def test_frequent_words_bounds(spark, sf001):
    train = study.train_rows(spark, sf001)
    counts = defaultdict(Counter)
    for r in train.where(F.col("cleanedReview").isNotNull()).select("category", "cleanedReview").collect():
        counts[r.category].update(t for t in r.cleanedReview.split(" ") if t)
    got = defaultdict(dict)
    for r in approx.approx_frequent_words(train).collect():
        got[r.category][r.word] = r.approx_count
    for cat, c in counts.items():
        m = sum(c.values())
        for word, n in c.items():
            if n >= 0.01 * m:
                assert word in got[cat]
            if n < 0.005 * m:
                assert word not in got[cat]
        for word, a in got[cat].items():
            assert abs(a - c[word]) <= 0.02 * c[word]


def test_incremental_update_equals_full_retrain(spark, sf001):
    train = study.train_rows(spark, sf001)
    new_rows = prepare.prepare_reviews(
        study.landed_reviews(spark, sf001).select(*tables.read_reviews(spark, sf001).columns))
    counts = lexicon.class_word_counts(train)
    reviews = lexicon.review_class_counts(train)
    _, _, updated = lexicon.incremental_update(counts, reviews, lexicon.train_lexicon(train), new_rows)
    full = lexicon.train_lexicon(train.select(*new_rows.columns).unionByName(new_rows))
    got = {(r.category, r.word): r.score for r in updated.collect()}
    want = {(r.category, r.word): r.score for r in full.collect()}
    assert got.keys() == want.keys()
    assert "Snow_Sports" in {c for c, _ in got}
    for key, value in want.items():
        assert got[key] == pytest.approx(value, abs=1e-12)


def test_pooled_lexicon_equals_renamed_categories(spark, sf001):
    train = study.train_rows(spark, sf001)
    pooled = {r.word: r.score for r in lexicon.pooled_lexicon(train).collect()}
    renamed = {r.word: r.score for r in lexicon.train_lexicon(train.withColumn("category", F.lit("x"))).collect()}
    assert pooled.keys() == renamed.keys()
    for w in pooled:
        assert pooled[w] == pytest.approx(renamed[w], abs=1e-12)


@pytest.mark.parametrize("chunk", [4, 10_000])
def test_split_counts_copies_at_the_cut(spark, monkeypatch, chunk):
    monkeypatch.setattr(split, "COPY_CHUNK", chunk)
    # Lines made up for the test: one line repeated 37 times, spread over partitions.
    cols = "category string, source_file string, line_no bigint, reviewID string, asin string, reviewerID string, " \
           "overall double, cleanedReview string, target boolean"
    rows = [("c", "f", 1, "a-r", "a", "r", 5.0, "good", True)] * 37 + \
           [("c", "f", i, f"a{i}-r", f"a{i}", "r", 5.0, "fine", True) for i in range(2, 12)]
    prepared = spark.createDataFrame(rows, cols).repartition(5)
    for width in (1, 4):
        got = split.stratified_split(prepared, bucket_chars=width).collect()
        assert len(got) == 47
        assert sum(r.split == "test" for r in got) == 47 // 5
        expected = brute_force_test_rows(prepared.collect())
        assert Counter((r.source_file, r.line_no) for r in got if r.split == "test") == expected


def test_split_with_one_review_id_holding_most_rows(spark):
    # Rows made up for the test: most rows lack both keys, so they share the empty review identifier.
    cols = "category string, source_file string, line_no bigint, reviewID string, asin string, reviewerID string, " \
           "overall double, cleanedReview string, target boolean"
    rows = [("c", f"f{i % 3}", i, "", None, None, float(1 + i % 2), f"text {i % 17}", False) for i in range(300)]
    rows += [("c", "g", i, f"a{i}-r", f"a{i}", "r", 1.0, "bad", False) for i in range(40)]
    rows += [("c", "f0", 5, "", None, None, 2.0, "text 5", False)] * 9
    prepared = spark.createDataFrame(rows, cols).repartition(6)
    got = split.stratified_split(prepared).collect()
    assert len(got) == len(rows)
    assert Counter((r.source_file, r.line_no) for r in got if r.split == "test") == \
        brute_force_test_rows(prepared.collect())


def test_similarity_of_constant_scores_has_no_correlation(spark):
    from domainlex.operators import analysis
    # Scores made up for the test: category "b" gives every shared word the same score.
    rows = [("a", f"w{i}", 0.1 * i) for i in range(1, 8)] + [("b", f"w{i}", 0.1) for i in range(1, 8)] + \
           [("c", f"w{i}", -0.2 * i) for i in range(1, 8)]
    lex = spark.createDataFrame(rows, "category string, word string, score double").repartition(3)
    got = {(r.category_a, r.category_b): r for r in analysis.lexicon_similarity(lex).collect()}
    assert got[("a", "b")].correlation is None and got[("b", "c")].correlation is None
    assert got[("a", "c")].correlation == pytest.approx(-1.0)
    assert got[("a", "c")].sign_agreement == 0.0 and got[("a", "b")].shared_words == 7


def test_large_lexicon_path_gives_same_scores(spark, sf001, monkeypatch):
    from domainlex.operators import scoring
    rows = study.split_rows(spark, sf001)
    lex = study.trained_lexicons(spark, sf001)
    small = {tuple(r[:6]): (r.review_score, r.matched_tokens) for r in scoring.review_scores(rows, lex).collect()}
    monkeypatch.setattr(scoring, "HOT_WORDS", 7)
    large = scoring.review_scores(rows, lex, max_broadcast_rows=10)
    got = {tuple(r[:6]): (r.review_score, r.matched_tokens) for r in large.collect()}
    assert got.keys() == small.keys()
    for key, (score, matched) in small.items():
        assert got[key][1] == matched and got[key][0] == pytest.approx(score, abs=1e-9)


def test_splits_for_several_seeds_are_drawn_in_one_pass(spark, odd):
    """Every further seed costs two passes over the rows, for its words and its reviews, and none for its cuts."""
    prepared = study.prepared_rows(spark, odd).coalesce(2).localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    watched = prepared.mapInArrow(counted, prepared.schema)
    passes = []
    for seeds in ((7,), (7, 8, 9)):
        before = read.value
        lexicon_studies.lexicon_stability(watched, seeds)
        passes.append((read.value - before) / prepared.count())
    assert passes[1] - passes[0] <= 4


def test_stability_over_seeds_equals_single_lexicons(spark, odd):
    """Also for a seed given twice."""
    prepared = study.prepared_rows(spark, odd)
    scores = defaultdict(list)
    for seed in (42, 7, 7):
        for row in lexicon.train_lexicon(lexicon.training_rows(split.stratified_split(prepared, seed))).where("word != ''").collect():
            scores[row.category, row.word].append(row.score)
    found = lexicon_studies.lexicon_stability(prepared, (42, 7, 7)).collect()
    assert {(row.category, row.word): (row.lexicons, row.min_score, row.max_score) for row in found} == {
        word: (len(values), min(values), max(values)) for word, values in scores.items()}
