"""Hand-computed fixtures: text cleaning, lexicon fractions, review scores and the matrix.

The reviews below are invented for the test; every expected value is an exact
fraction worked out from the lexicon formulas.
"""

from __future__ import annotations

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.operators import evaluation, lexicon, prepare, scoring

CLEANING = [
    ("Don't buy!", "don t buy ", ["don", "t", "buy", ""]),
    ("mp3 player", "mp  player", ["mp", "", "player"]),
    ("  Hi\tthere\n", "hi there", ["hi", "there"]),
    ("\xa0ok\xa0", "ok", ["ok"]),
    ("Café", "caf ", ["caf", ""]),
    ("", "", [""]),
    ("123", "   ", ["", "", "", ""]),
    ("a &amp; b", "a  amp  b", ["a", "", "amp", "", "b"]),
    ("a\U0001F600b", "a b", ["a", "b"]),
    ("İt", "i t", ["i", "t"]),
    ("　x\r\n", "x", ["x"]),
    ("K", "k", ["k"]),
]


def test_cleaning_and_tokens(spark):
    rows = spark.createDataFrame([(r,) for r, _, _ in CLEANING] + [(None,)], "t string")
    got = rows.select("t", text.clean_text("t").alias("c"), text.tokens(text.clean_text("t")).alias("k")).collect()
    expected = {r: (c, k) for r, c, k in CLEANING}
    for row in got:
        if row.t is None:
            assert row.c is None and row.k is None
        else:
            assert (row.c, list(row.k)) == expected[row.t], row.t


# category, split, asin, reviewerID, overall, text
GOLDEN = [
    ("music", "train", "M1", "U1", 5.0, "Great sound"),
    ("music", "train", "M1", "U2", 4.0, "great, fun"),
    ("music", "train", "M2", "U3", 1.0, "Bad sound"),
    ("music", "train", "M2", "U4", 2.0, "bad bad!"),
    ("music", "train", "M3", "U5", 3.0, "okay sound"),
    ("music", "train", "M3", "U6", 5.0, "fun"),
    ("music", "test", "M4", "U1", 5.0, "GREAT fun"),
    ("music", "test", "M4", "U2", 1.0, "bad sound"),
    ("music", "test", "M5", "U3", 2.0, "not great"),
    ("music", "test", "M5", "U4", 4.0, "not bad"),
    ("music", "test", "M6", "U5", 5.0, "zzz 42"),
    ("baby", "train", "Y1", "U1", 5.0, "soft quiet"),
    ("baby", "train", "Y1", "U2", 4.0, "great soft"),
    ("baby", "train", "Y2", "U3", 1.0, "loud sound"),
    ("baby", "train", "Y2", "U4", 2.0, "bad quiet"),
    ("baby", "test", "Y3", "U1", 5.0, "quiet"),
    ("baby", "test", "Y3", "U2", 1.0, "sound"),
]


@pytest.fixture(scope="module")
def split_rows(spark):
    raw = spark.createDataFrame(
        [(c, f"f{i}", i, r, a, None, None, t, o, None, None, None, None, s)
         for i, (c, s, a, r, o, t) in enumerate(GOLDEN)],
        "category string, source_file string, line_no bigint, reviewerID string, asin string, "
        "reviewerName string, helpful array<bigint>, reviewText string, overall double, summary string, "
        "unixReviewTime bigint, reviewTime string, landed_at timestamp, split string")
    prepared = prepare.prepare_reviews(raw.drop("split"))
    return prepared.join(raw.select("source_file", "split"), "source_file")


def _scores(frame, key="word"):
    return {(r.category, r[key]): r.score for r in frame.collect()}


def test_lexicon_fractions(split_rows):
    lex = _scores(lexicon.train_lexicon(lexicon.training_rows(split_rows)))
    expected = {
        ("music", ""): Fr(128, 825), ("music", "bad"): Fr(-116, 275), ("music", "fun"): Fr(544, 825),
        ("music", "great"): Fr(544, 825), ("music", "sound"): Fr(128, 825),
        ("baby", "bad"): Fr(-7, 20), ("baby", "great"): Fr(7, 20), ("baby", "loud"): Fr(-7, 20),
        ("baby", "quiet"): Fr(0), ("baby", "soft"): Fr(7, 15), ("baby", "sound"): Fr(-7, 20),
    }
    assert set(lex) == set(expected)
    for key, value in expected.items():
        assert lex[key] == pytest.approx(float(value), abs=1e-12), key


def test_corpus_stats(split_rows):
    stats = {r.category: tuple(r)[1:] for r in lexicon.corpus_stats(lexicon.training_rows(split_rows)).collect()}
    assert stats["music"] == (11, 6, 5, 5, 3, 2)
    assert stats["baby"] == (8, 4, 4, 6, 2, 2)


def test_rating_lexicon_keeps_neutral_text(spark, split_rows):
    raw = spark.createDataFrame([(c, o, t) for c, s, _, _, o, t in GOLDEN if c == "music" and s == "train"],
                                "category string, overall double, reviewText string")
    rated = raw.select("category", "overall", text.clean_text("reviewText").alias("cleanedReview"))
    lex = {r.word: r for r in lexicon.rating_lexicon(rated).collect()}
    assert (lex["okay"].c, lex["okay"].c_pos, lex["okay"].c_neg) == (1, 1, 1)
    assert lex["okay"].score == pytest.approx(209 / 910, abs=1e-12)
    assert lex["bad"].score == pytest.approx(-1387 / 3640, abs=1e-12)
    assert lex[""].score == pytest.approx(209 / 1365, abs=1e-12)


def test_review_scores_and_ties(split_rows):
    lex = lexicon.train_lexicon(lexicon.training_rows(split_rows))
    preds = scoring.predictions(split_rows.where(F.col("split") == "test"), lex)
    got = {(r.reviewID, r.lexicon_category): (r.review_score, r.pred) for r in preds.collect()}
    assert got[("M4-U1", "music")][0] == pytest.approx(1088 / 825)
    assert got[("M4-U2", "music")][0] == pytest.approx(-4 / 15)
    assert got[("Y3-U1", "baby")] == (pytest.approx(0.0, abs=1e-12), True)
    assert ("M6-U5", "music") not in got and ("M6-U5", "baby") not in got
    assert ("Y3-U1", "music") not in got


def test_cross_domain_matrix_cells(split_rows):
    lex = lexicon.train_lexicon(lexicon.training_rows(split_rows))
    matrix = {(r.review_category, r.lexicon_category, r.review_set): r
              for r in evaluation.cross_domain_matrix(split_rows, lex).collect()}
    assert len(matrix) == 8
    cell = matrix[("baby", "music", "test")]
    assert (cell.tp, cell.tn, cell.fp, cell.fn) == (0, 0, 1, 0)
    assert cell.recall is None and cell.precision == 0 and cell.accuracy == 0 and cell.f1 is None
    cell = matrix[("music", "music", "train")]
    assert (cell.tp, cell.tn, cell.fp, cell.fn) == (3, 2, 0, 0)
    cell = matrix[("baby", "music", "train")]
    assert (cell.tp, cell.tn, cell.fp, cell.fn) == (1, 1, 1, 0)
    assert cell.f1 == pytest.approx(2 / 3)


def test_swapping_labels_negates_balanced_scores(split_rows):
    baby = lexicon.training_rows(split_rows).where(F.col("category") == "baby")
    swapped = baby.withColumn("target", ~F.col("target"))
    a = _scores(lexicon.train_lexicon(baby))
    b = _scores(lexicon.train_lexicon(swapped))
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(-b[key], abs=1e-12)
