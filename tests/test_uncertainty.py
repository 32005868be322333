"""Ranking quality and error bars against brute force and known intervals. All scores are made up."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from domainlex.operators import evaluation, uncertainty
from domainlex.plans import study

WIDE = "review_category string, review_set string, reviewID string, overall double, target boolean, s0 double, s1 double"


def made_up_scores(spark, rng, count):
    rows = [(rng.choice("AAB"), rng.choice(["train", "test"]), str(i), 5.0, rng.random() < 0.6,
             rng.choice([None, -0.0, 0.0, 1.0, 2.0, rng.random()]), rng.gauss(0, 1)) for i in range(count)]
    return rows, spark.createDataFrame(rows, WIDE)


def test_area_under_the_curve_counts_all_pairs(spark):
    rng = random.Random(1)
    rows, frame = made_up_scores(spark, rng, 700)
    grid = evaluation.category_pair_grid(spark.createDataFrame([("A",), ("B",), ("C",)], "category string"))
    found = {tuple(row)[:3]: tuple(row)[3:] for row in uncertainty.ranking_quality(uncertainty.cell_scores(frame, ["A", "B"]), grid).collect()}
    assert len(found) == 18
    for review, (column, lexicon), side in product("ABC", ((5, "A"), (6, "B"), (5, "C")), ("train", "test")):
        mine = [row for row in rows if row[0] == review and row[1] == side and row[column] is not None and lexicon != "C"]
        positive, negative = ([row[column] for row in mine if row[4] is label] for label in (True, False))
        pairs = [(p > n) + (p == n) / 2 for p in positive for n in negative]
        assert found[review, lexicon, side] == (len(positive), len(negative), pytest.approx(sum(pairs) / len(pairs)) if pairs else None)


def test_ranking_of_odd_rows(spark, monkeypatch):
    """Many ranges, many equal scores; reviews without a label, a score or a listed cell count nowhere."""
    monkeypatch.setattr(uncertainty, "SCORES_A_TASK", 3)
    scores = [(1.0, True)] * 30 + [(1.0, False)] * 20 + [(2.0, True), (0.0, False), (3.0, None), (None, True)]
    rows = [(category, "test", str(i), 5.0, label, score, None) for category in ("A", None) for i, (score, label) in enumerate(scores)]
    grid = evaluation.category_pair_grid(spark.createDataFrame([("A",)], "category string"), review_sets=("test",))
    found = uncertainty.ranking_quality(uncertainty.cell_scores(spark.createDataFrame(rows, WIDE), ["A", "B"]), grid).collect()
    assert [tuple(row) for row in found] == [("A", "A", "test", 31, 21, (30 * (20 / 2 + 1) + 21) / (31 * 21))]


def test_error_bars_have_the_width_of_a_sample(spark):
    """Intervals equal those of the normal approximation where that holds, and reruns agree."""
    rng = random.Random(2)
    _, frame = made_up_scores(spark, rng, 3000)
    counts = frame.select("review_category", "review_set", "target", F.inline(F.array(
        F.struct(F.lit("A").alias("lexicon_category"), F.col("s0").alias("s")),
        F.struct(F.lit("B").alias("lexicon_category"), F.col("s1").alias("s"))))).where("s IS NOT NULL")
    counts = counts.withColumn("pred", F.col("s") >= 0).groupBy(*evaluation.CELL).agg(*evaluation.confusion_aggregates())
    matrix = evaluation.fill_grid(evaluation.category_pair_grid(spark.createDataFrame([("A",), ("B",), ("C",)], "category string")), counts)
    rows = uncertainty.with_error_bars(matrix, frame, ["A", "B"]).collect()
    again = uncertainty.with_error_bars(matrix, frame.repartition(5), ["A", "B"]).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == 18
    for row in rows:
        if not row.reviews:
            assert row.accuracy_low is None and row.f1_high is None
            continue
        spread = (row.accuracy * (1 - row.accuracy) / row.reviews) ** 0.5
        assert abs(row.accuracy_low - (row.accuracy - 1.96 * spread)) <= 0.75 * spread + 1 / row.reviews
        assert abs(row.accuracy_high - (row.accuracy + 1.96 * spread)) <= 0.75 * spread + 1 / row.reviews
        assert row.f1_low <= row.f1 <= row.f1_high


def test_intervals_cover_the_true_accuracy_about_as_often_as_stated(spark):
    """300 samples of 200 reviews from a lexicon that is right four times in five."""
    rng = random.Random(3)
    rows = [(f"sample {sample}", "test", str(i), 5.0, True, 1.0 if rng.random() < 0.8 else -1.0, None) for sample in range(300) for i in range(200)]
    frame = spark.createDataFrame(rows, WIDE)
    counts = frame.withColumn("lexicon_category", F.lit("A")).withColumn("pred", F.col("s0") >= 0).groupBy(*evaluation.CELL).agg(*evaluation.confusion_aggregates())
    bars = uncertainty.with_error_bars(evaluation.with_metrics(counts), frame, ["A"]).collect()
    covered = sum(row.accuracy_low <= 0.8 <= row.accuracy_high for row in bars)
    assert len(bars) == 300 and 0.9 * 300 <= covered <= 0.99 * 300


def test_stored_matrix_with_error_bars(spark, sf001):
    rows = study.matrix_error_bars(spark, sf001).collect()
    known = {tuple(row[name] for name in evaluation.CELL): row for row in study.cross_domain_matrix(spark, sf001).collect()}
    assert len(rows) == len(known)
    for row in rows:
        cell = known[row.review_category, row.lexicon_category, row.review_set]
        assert (row.accuracy, row.f1) == (cell.accuracy, cell.f1) and (row.accuracy is None or row.accuracy_low <= row.accuracy_high)
        if row.accuracy is not None and row.reviews * row.accuracy * (1 - row.accuracy) >= 10:
            spread = (row.accuracy * (1 - row.accuracy) / row.reviews) ** 0.5
            assert abs(row.accuracy_low - (row.accuracy - 1.96 * spread)) <= 0.75 * spread + 1 / row.reviews
            assert abs(row.accuracy_high - (row.accuracy + 1.96 * spread)) <= 0.75 * spread + 1 / row.reviews
