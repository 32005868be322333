"""Scores for words that a lexicon has never seen, from the words they occur with.

A known word keeps its lexicon score.  Any other word scores the mean, over the
texts that hold it, of the texts' means; a text's mean is taken over all of its
words.  So unknown words also depend on each other, and their scores solve a
system of linear equations.  It has one equation for each lexicon and word, is
symmetric when weighted by the words' numbers of texts, and is solved for all
lexicons at once by the method of conjugate gradients.

Every step passes the current values from words to texts and back.  While one value
per lexicon and word is little data, every task gets all of them and adds up what its
texts tell, so that only sums per word are shuffled.  With a larger vocabulary a step
is a join and two groupings over the places where an unknown word stands in a text,
and only a few numbers per lexicon reach the driver.  Texts with equal sets of words
are one text with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domainlex.functions import text
from domainlex.operators.components import connected_components
from domainlex.operators.scoring import score_table
from domainlex.session import stage

#: Iteration ends when no word's score differs by more from what its texts say.
TOLERANCE = 1e-7
MOST_STEPS = 500
#: Values of all lexicons and words together that are sent to every task: 16 MB.
MAX_SENT_VALUES = 2_000_000


def word_sets(prepared: DataFrame) -> DataFrame:
    """``set, rows, size, words``: the distinct non-empty words of the texts, equal sets once."""
    words = F.array_sort(F.array_distinct(F.filter(text.tokens("cleanedReview"), lambda word: word != "")))
    sets = prepared.select(words.alias("words")).where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("rows"))
    return sets.select(F.monotonically_increasing_id().alias("set"), "rows", F.size("words").alias("size"), "words")


def unseen_word_scores(prepared: DataFrame, lexicons: DataFrame, names: list[str], tolerance: float = TOLERANCE) -> DataFrame:
    """``lexicon_category, word, rows, score`` for every word outside a lexicon that some chain of texts links to it.

    ``names`` are the lexicons' categories; ``rows`` counts the texts with the word.
    """
    if not names:
        return prepared.limit(0).select(F.col("category").alias("lexicon_category"), F.lit("").alias("word"),
                                        F.lit(0).cast("bigint").alias("rows"), F.lit(0.0).alias("score"))
    sets = stage(word_sets(prepared), "word-sets")
    places = sets.select("set", "rows", "size", F.explode("words").alias("word"))
    counts = places.groupBy("word").agg(F.sum("rows").alias("rows"))
    vocabulary = stage(counts.join(score_table(lexicons, names), "word", "left").withColumn("number", F.monotonically_increasing_id()), "vocabulary")

    scores = [f"s{i}" for i in range(len(names))]
    # Scores are taken from their lexicon's mean, near which unknown words lie.
    means = [mean or 0.0 for mean in vocabulary.agg(*map(F.avg, scores)).first()]
    if vocabulary.count() * len(names) <= MAX_SENT_VALUES:
        solved = solve_together(sets, vocabulary, scores, means, tolerance)
    else:
        numbered = stage(places.join(vocabulary.drop("rows"), "word").select(
            "set", "rows", "size", "number", F.array(*[F.col(name) - F.lit(mean) for name, mean in zip(scores, means)]).alias("scores")), "places")
        links = stage(unknown_places(numbered, len(names)), "unknown-places")
        solved = solve(links, vocabulary.select("number", "rows"), len(names), tolerance)

    named = F.element_at(F.array(*map(F.lit, names)), F.col("lexicon") + 1)
    found = solved.join(vocabulary.select("number", "word", "rows"), "number").join(unlinked_words(sets, vocabulary, scores), ["number", "lexicon"], "left_anti")
    return found.select(named.alias("lexicon_category"), "word", "rows", (F.col("value") + per_lexicon(means)).alias("score"))


def solve_together(sets: DataFrame, vocabulary: DataFrame, scores: list[str], means: list[float], tolerance: float) -> DataFrame:
    """``lexicon, number, value`` of the unknown words, as ``solve`` finds them, for a vocabulary that every task can hold."""
    table = vocabulary.toArrow()
    words, rows = table["word"].combine_chunks(), table["rows"].to_numpy().astype(float)
    unknown = np.stack([table[name].is_null().to_numpy() for name in scores])
    known = np.stack([pc.fill_null(table[name], mean).to_numpy() - mean for name, mean in zip(scores, means)])
    rest = np.where(unknown, told(sets, words, known), 0.0)
    value, step = np.zeros_like(rest), rest / rows
    for _ in range(MOST_STEPS):
        moving = np.abs(rest / rows).max(axis=1, initial=0.0) > tolerance
        if not moving.any():
            lexicon, place = np.nonzero(unknown)
            return sets.sparkSession.createDataFrame(pa.table({
                "lexicon": pa.array(lexicon, pa.int32()), "number": table["number"].to_numpy()[place], "value": value[lexicon, place]}))
        pull = np.where(unknown, rows * step - told(sets, words, step), 0.0)
        old, curve = (rest * rest / rows).sum(axis=1), (step * pull).sum(axis=1)
        moving &= curve > 0
        length = np.divide(old, curve, out=np.zeros_like(old), where=moving)[:, None]
        value, rest = value + length * step, np.where(moving[:, None], rest - length * pull, 0.0)
        turn = np.divide((rest * rest / rows).sum(axis=1), old, out=np.zeros_like(old), where=moving)[:, None]
        step = rest / rows + turn * step
    raise ArithmeticError(f"scores still change by more than {tolerance} after {MOST_STEPS} steps")


def told(sets: DataFrame, words: pa.Array, values: np.ndarray) -> np.ndarray:
    """Per lexicon and word, the sum of the means of ``values`` over the texts that hold the word."""
    names = [f"v{i}" for i in range(len(values))]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(values.shape)
        for batch in batches:
            texts = batch.column("words")
            place = pc.index_in(texts.flatten(), words).to_numpy()
            text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(texts))
            weight = batch.column("rows").to_numpy() / batch.column("size").to_numpy()
            for total, value in zip(sums, values):
                total += np.bincount(place, (weight * np.bincount(text_of, value[place], len(texts)))[text_of], len(words))
        held = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, sums[:, held])], ["place", *names])
    parts = sets.select("rows", "size", "words").mapInArrow(summed, ", ".join(["place bigint", *(f"{name} double" for name in names)]))
    found = parts.groupBy("place").agg(*[F.sum(name).alias(name) for name in names]).toArrow()
    sums = np.zeros(values.shape)
    sums[:, found["place"].to_numpy()] = [found[name].to_numpy() for name in names]
    return sums


def per_lexicon(values: list[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(value)) for value in values]), F.col("lexicon") + 1)


def unknown_places(numbered: DataFrame, lexicons: int) -> DataFrame:
    """``lexicon, set, number, weight, known``: places of unknown words, with the sum of their text's known scores."""
    known = numbered.groupBy("set").agg(F.array(*[F.coalesce(F.sum(F.get("scores", F.lit(i))), F.lit(0.0)) for i in range(lexicons)]).alias("sums"))
    missing = F.filter(F.sequence(F.lit(0), F.lit(lexicons - 1)), lambda i: F.get("scores", i).isNull())
    places = numbered.select("set", "number", (F.col("rows") / F.col("size")).alias("weight"), F.explode(missing).alias("lexicon"))
    return places.join(known, "set").select("lexicon", "set", "number", "weight", F.get("sums", F.col("lexicon")).alias("known"))


def solve(links: DataFrame, rows: DataFrame, lexicons: int, tolerance: float) -> DataFrame:
    """``lexicon, number, value`` of the unknown words, by conjugate gradients.

    ``rest`` is what the texts of a word say beyond its ``value``, summed over its rows, and ``step`` the
    direction in which all values move next.
    """
    start = links.groupBy("lexicon", "number").agg(F.sum(F.col("weight") * F.col("known")).alias("rest")).join(rows, "number")
    state = start.select("lexicon", "number", "rows", F.lit(0.0).alias("value"), "rest", (F.col("rest") / F.col("rows")).alias("step"))
    same_text = Window.partitionBy("lexicon", "set")
    for _ in range(MOST_STEPS):
        state = stage(state, "values")
        passed = (links.select("lexicon", "set", "number", "weight").join(state.select("lexicon", "number", "step"), ["lexicon", "number"])
                  .withColumn("total", F.sum("step").over(same_text))
                  .groupBy("lexicon", "number").agg(F.sum(F.col("weight") * F.col("total")).alias("passed")))
        moved = stage(state.join(passed, ["lexicon", "number"]).withColumn("pull", F.col("rows") * F.col("step") - F.col("passed")).drop("passed"), "moves")
        rest, pull, count = F.col("rest"), F.col("pull"), F.col("rows")
        figures = {row.lexicon: row for row in moved.groupBy("lexicon").agg(
            F.max(F.abs(rest / count)).alias("error"), F.sum(rest * rest / count).alias("old"), F.sum(F.col("step") * pull).alias("curve"),
            F.sum(rest * pull / count).alias("mixed"), F.sum(pull * pull / count).alias("square")).collect()}
        moving = {i: row for i, row in figures.items() if row.error > tolerance and row.curve > 0}
        if not moving:
            return state.select("lexicon", "number", "value")
        ahead = {i: row.old / row.curve for i, row in moving.items()}
        turns = {i: max(0.0, 1 - 2 * ahead[i] * row.mixed / row.old + ahead[i] ** 2 * row.square / row.old) for i, row in moving.items()}
        length, turn = (per_lexicon([found.get(i, 0.0) for i in range(lexicons)]) for found in (ahead, turns))
        left = rest - length * pull
        state = moved.select("lexicon", "number", "rows", (F.col("value") + length * F.col("step")).alias("value"), left.alias("rest"),
                             (left / count + turn * F.col("step")).alias("step"))
    raise ArithmeticError(f"scores still change by more than {tolerance} after {MOST_STEPS} steps")


def unlinked_words(sets: DataFrame, vocabulary: DataFrame, scores: list[str]) -> DataFrame:
    """``number, lexicon`` of words that no chain of texts links to a word of the lexicon."""
    links = sets.select(F.explode("words").alias("word"), F.get("words", F.lit(0)).alias("first")).where("word > first").distinct()
    roots = connected_components(links).withColumnRenamed("node", "word")
    placed = vocabulary.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    held = placed.groupBy("root").agg(F.array(*[F.count(name) for name in scores]).alias("held"))
    lacking = held.select("root", F.explode(F.filter(F.sequence(F.lit(0), F.lit(len(scores) - 1)), lambda i: F.get("held", i) == 0)).alias("lexicon"))
    return placed.select("number", "root").join(stage(lacking, "unlinked"), "root").select("number", "lexicon")


def extended_lexicons(lexicons: DataFrame, unseen: DataFrame) -> DataFrame:
    """``category, word, score``: the lexicons together with the scores of their unseen words."""
    return lexicons.select("category", "word", "score").unionByName(unseen.select(F.col("lexicon_category").alias("category"), "word", "score"))
