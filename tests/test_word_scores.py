"""Scores of unseen words and lexicons with a shared prior, against dense calculations. All reviews are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from domainlex import schemas
from domainlex.operators import scoring, shared_prior, unseen_words
from domainlex.plans import study


def made_up_rows(texts):
    return [(category, "file", line, f"A-{line}", "A", str(line), 5.0 if label else 1.0, text, label)
            for line, (category, label, text) in enumerate(texts)]


def dense_scores(texts, known):
    """Solve the same equations with a matrix, for one lexicon."""
    sets = [sorted(set(text.split(" ")) - {""}) for text in texts if text]
    words = sorted({word for found in sets for word in found})
    linked = set(known)
    while True:
        more = {word for found in sets if linked & set(found) for word in found}
        if more <= linked:
            break
        linked |= more
    unknown = [word for word in words if word in linked and word not in known]
    place = {word: i for i, word in enumerate(unknown)}
    matrix, right = np.eye(len(unknown)), np.zeros(len(unknown))
    rows = Counter(word for found in sets for word in found)
    for found in sets:
        for word in found:
            for other in found if word in place else ():
                part = 1 / len(found) / rows[word]
                if other in place:
                    matrix[place[word], place[other]] -= part
                else:
                    right[place[word]] += part * known[other]
    return {word: (rows[word], score) for word, score in zip(unknown, np.linalg.solve(matrix, right))}


def test_unseen_words_equal_dense_solution(spark):
    rng = random.Random(1)
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 6))) for _ in range(150)]
    texts += [texts[0]] * 3 + [None, "", "  ", "alone apart", "apart lonely", "great  new  bad"]
    texts += [f"chain{chr(97 + i)} chain{chr(98 + i)}" for i in range(12)] + ["chaina great"]
    known = {"A": {word: rng.uniform(-1, 1) for word in vocabulary[:40]} | {"great": 1.0, "bad": -0.5},
             "B": {vocabulary[50]: 0.25}, "C": {"": 3.0}}
    lexicons = spark.createDataFrame([(name, word, score) for name, words in known.items() for word, score in words.items()], "category string, word string, score double")
    prepared = spark.createDataFrame(made_up_rows([("X", True, text) for text in texts]), schemas.PREPARED)
    found = defaultdict(dict)
    for row in unseen_words.unseen_word_scores(prepared.repartition(3), lexicons, list(known)).collect():
        found[row.lexicon_category][row.word] = (row.rows, row.score)
    assert found["A"]["new"][1] == pytest.approx(0.25) and "alone" not in found["A"] and "C" not in found
    for name in ("A", "B"):
        expected = dense_scores(texts, known[name])
        assert found[name].keys() == expected.keys()
        for word, (rows, score) in expected.items():
            assert found[name][word] == (rows, pytest.approx(score, abs=1e-4))


def test_large_vocabulary_equals_dense_solution(spark, monkeypatch):
    monkeypatch.setattr(unseen_words, "MAX_SENT_VALUES", 0)
    test_unseen_words_equal_dense_solution(spark)


def test_small_vocabulary_is_solved_without_storing_places(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(unseen_words, "stage", lambda frame, label: stored.append(label) or frame.localCheckpoint())
    prepared = spark.createDataFrame(made_up_rows([("X", True, "great new"), ("X", True, "new other")]), schemas.PREPARED)
    lexicons = spark.createDataFrame([("X", "great", 1.0)], "category string, word string, score double")
    found = {row.word: row.score for row in unseen_words.unseen_word_scores(prepared, lexicons, ["X"]).collect()}
    assert found == {"new": pytest.approx(1.0), "other": pytest.approx(1.0)}
    assert "places" not in stored and "values" not in stored


def test_fewer_reviews_drop_out_with_unseen_words(spark, sf0001):
    rows, lexicons = study.split_rows(spark, sf0001), study.study_lexicons(spark, sf0001)
    unseen = study.unseen_word_scores(spark, sf0001).cache()
    bounds = lexicons.where("word != ''").groupBy(F.col("category").alias("lexicon_category")).agg(F.min("score").alias("low"), F.max("score").alias("high"))
    assert unseen.join(bounds, "lexicon_category").where("score < low - 1e-6 OR score > high + 1e-6").count() == 0
    extended = unseen_words.extended_lexicons(lexicons, unseen)
    scored = [scoring.review_scores(rows, words).agg(F.count("*"), F.sum("matched_tokens")).first() for words in (lexicons, extended)]
    assert scored[1][0] >= scored[0][0] and scored[1][1] > scored[0][1]


def likelihood(strength, counts, share):
    """Logarithm of the chance of the categories' counts, less what does not depend on the strength."""
    total = 0.0
    for words in counts.values():
        total += math.lgamma(strength) - math.lgamma(sum(words.values()) + strength)
        total += sum(math.lgamma(count + strength * share[word]) - math.lgamma(strength * share[word]) for word, count in words.items() if count)
    return total


def test_shared_prior_has_the_likeliest_strength(spark):
    rng = random.Random(2)
    texts = []
    for category, size in (("A", 60), ("B", 25), ("C", 3)):
        habit = [rng.gammavariate(0.5, 1) for _ in range(30)]
        texts += [(category, rng.random() < 0.7, " ".join(f"w{chr(97 + i)}" for i in rng.choices(range(30), habit, k=8))) for _ in range(size)]
    texts += [("D", True, None), ("A", True, "wa  wb")]
    train = spark.createDataFrame(made_up_rows(texts), schemas.PREPARED)
    counts = {kind: defaultdict(Counter) for kind in shared_prior.KINDS}
    for category, label, text in texts:
        for word in text.split(" ") if text is not None else ():
            for kind, counted in (("c", True), ("c_pos", label), ("c_neg", not label)):
                counts[kind][category][word] += counted
    probability = {}
    for kind, found in counts.items():
        overall = sum(found.values(), Counter())
        share = {word: count / overall.total() for word, count in overall.items()}
        grid = [math.exp(x / 500) for x in range(-4000, 8000)]
        for step in (1 / 500, 1 / 20_000):
            best = max(grid, key=lambda strength: likelihood(strength, found, share))
            grid = [best * math.exp(step * x / 40) for x in range(-40, 41)]
        probability[kind] = lambda category, word, best=best, found=found, share=share: (
            (found[category][word] + best * share.get(word, 0)) / (found[category].total() + best))
    rows = shared_prior.shared_prior_lexicon(train.repartition(3)).collect()
    labels = defaultdict(list)
    for category, label, _ in texts:
        labels[category].append(label)
    words = {word for found in counts["c"].values() for word in found}
    assert len(rows) == 4 * len(words) == len({(row.category, row.word) for row in rows})
    for row in rows:
        positive = sum(labels[row.category]) / len(labels[row.category])
        p, p_pos, p_neg = (probability[kind](row.category, row.word) for kind in shared_prior.KINDS)
        assert row.c == counts["c"][row.category][row.word]
        assert row.score == pytest.approx(positive * p_pos / p - (1 - positive) * p_neg / p, abs=1e-4)


def test_equal_categories_share_one_distribution(spark):
    """With the same text everywhere the likelihood only rises, so every category gets the overall shares."""
    texts = [(category, label, "good good bad") for category in "AB" for label in (True, False)]
    rows = shared_prior.shared_prior_lexicon(spark.createDataFrame(made_up_rows(texts), schemas.PREPARED)).collect()
    assert all(row.score == pytest.approx(0) for row in rows) and len(rows) == 4


def test_digamma_differences_are_exact():
    for x in (1e-9, 0.3, 2.0, 50.0, 1e9):
        for steps in (1, 2, 7, 40):
            exact = math.fsum(1 / (x + i) for i in range(steps))
            assert shared_prior.digamma_rise(np.array(x), np.array(float(steps))) == pytest.approx(exact, rel=1e-9)


def test_accuracy_of_both_lexicons_side_by_side(spark, sf001):
    rows = {row.category: row for row in study.shared_prior_accuracy(spark, sf001).collect()}
    usual = {row.category: row.accuracy for row in study.classification_metrics(spark, sf001).where("review_set = 'test'").collect()}
    assert {category: row.add_one_accuracy for category, row in rows.items()} == usual
    assert all(row.shared_prior_reviews >= row.add_one_reviews for row in rows.values())
