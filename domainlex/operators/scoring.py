"""Scoring reviews with lexicons and predicting their sentiment.

A review is the group of split rows sharing ``(category, split, reviewID,
overall)``: repeated rows merge and all their tokens count.  Its score under a
lexicon is the sum of the lexicon scores of its non-empty token occurrences
found in that lexicon; a review with no known word gets no score.  A score of
zero or more predicts positive.

Plan shape: the lexicons become one table with a row per word and a column per
lexicon.  While that table is small, every task gets it and sums the scores of
each of its texts, so only one row per text is shuffled to be merged into its
review.  Beyond the limit the rows of the most frequent words are broadcast and
only tokens of rarer words are shuffled to a sort-merge join (``join_lexicon``).
The token stream is never the broadcast side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from domainlex.functions import text
from domainlex.session import stage

REVIEW_GROUP = ["review_category", "review_set", "reviewID", "overall", "target"]

#: Lexicons with at most this many rows (all categories together) are broadcast
#: to the token join; about 40 bytes a row, so some 80 MB at the limit.
MAX_BROADCAST_ROWS = 2_000_000

#: Beyond that limit, the lexicon rows of this many most frequent words are
#: broadcast (at most this many words times the number of categories) and only
#: tokens of the remaining words are shuffled to the join.
HOT_WORDS = 50_000


def review_tokens(split_rows: DataFrame) -> DataFrame:
    """Non-empty token occurrences keyed by their review."""
    return split_rows.select(
        F.col("category").alias("review_category"), F.col("split").alias("review_set"),
        "reviewID", "overall", "target",
        F.explode(text.tokens("cleanedReview")).alias("word"),
    ).where(F.col("word") != F.lit(""))


def usable_lexicon(lexicons: DataFrame) -> DataFrame:
    """Lexicon rows that can match: non-empty word and non-null score."""
    return lexicons.where(F.col("word").isNotNull() & (F.col("word") != F.lit("")) & F.col("score").isNotNull()) \
        .select(F.col("category").alias("lexicon_category"), "word", "score")


def frequent_words(toks: DataFrame, n: int) -> DataFrame:
    """The ``n`` most frequent words of a token stream (ties by word), one column ``word``.

    Counting is an aggregation with map-side combining, so each task ships at
    most one row per distinct word; every task then keeps its own top ``n``.
    """
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("_f"))
    return counts.orderBy(F.col("_f").desc(), "word").limit(n).select("word")


def join_lexicon(toks: DataFrame, lex: DataFrame, sized_by: DataFrame,
                 max_broadcast_rows: int | None = MAX_BROADCAST_ROWS, hot_words: int | None = None,
                 on: tuple[str, ...] = ("word",)) -> DataFrame:
    """Join tokens with lexicon rows on ``word`` without ever shuffling the frequent words.

    A lexicon within the size limit is broadcast whole.  A larger one is split:
    the rows of the ``hot_words`` most frequent words of the token stream
    (bounded by ``hot_words`` times the number of categories) are broadcast and
    join those words' tokens where they are; only tokens of the remaining,
    rarer words are shuffled into a sort-merge join.
    """
    keys = list(on)
    if max_broadcast_rows is not None and sized_by.count() <= max_broadcast_rows:
        return toks.join(F.broadcast(lex), keys)
    hot = F.broadcast(frequent_words(toks, hot_words or HOT_WORDS))
    hot_lex = F.broadcast(lex.join(hot, "word", "left_semi"))
    cold_lex = lex.join(hot, "word", "left_anti").hint("merge")
    near = toks.join(hot, "word", "left_semi").join(hot_lex, keys)
    far = toks.join(hot, "word", "left_anti").join(cold_lex, keys)
    return near.unionByName(far)


def review_scores(split_rows: DataFrame, lexicons: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  matches: bool = True) -> DataFrame:
    """Score every review with every lexicon it shares a word with.

    ``lexicons`` has ``category, word, score``; if a word is listed twice in one
    lexicon, each line adds its score per matching occurrence.  ``matched_tokens``
    is left out without ``matches``.
    """
    names = sorted(row.category for row in lexicons.where("category IS NOT NULL").select("category").distinct().collect()) or [None]
    wide = wide_scores(split_rows.where("category IS NOT NULL"), lexicons, names, max_broadcast_rows, matches)
    cells = F.array(*[F.struct(F.lit(name).cast("string").alias("lexicon_category"), F.col(f"s{i}").alias("review_score"),
                               *[F.col(f"m{i}").alias("matched_tokens")] * matches) for i, name in enumerate(names)])
    return wide.select(*REVIEW_GROUP, F.inline(cells)).where("review_score IS NOT NULL")


def score_table(lexicons: DataFrame, categories: list[str], matches: bool = False) -> DataFrame:
    """One row per word with its score in each of the lexicons as ``s0``, ``s1``, ... in the given order.

    A word that a lexicon lists twice has the sum of both scores there; one that it lacks has null.
    With ``matches``, ``m0``, ``m1``, ... count the lines that list the word.
    """
    def score(name: str) -> Column:
        return F.when(F.col("lexicon_category") == F.lit(name), F.col("score"))
    return usable_lexicon(lexicons).groupBy("word").agg(
        *[F.sum(score(name)).alias(f"s{i}") for i, name in enumerate(categories)],
        *[F.count(score(name)).alias(f"m{i}") for i, name in enumerate(categories) if matches])


def wide_scores(split_rows: DataFrame, lexicons: DataFrame, categories: list[str],
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, matches: bool = False) -> DataFrame:
    """One row per review with its score under each of the lexicons as ``s0``, ``s1``, ... (null: no known word).

    The shuffle carries one row per review instead of one per review and lexicon.
    The table of scores is sent to every task only if it takes no more room than a
    lexicon of ``max_broadcast_rows`` rows; each task then sums its texts' scores before
    the shuffle.  Otherwise tokens are joined with the table.  ``categories`` become
    columns: tens or hundreds of them, not a list that grows with the data.  With
    ``matches``, ``m0``, ``m1``, ... count the matching tokens.
    """
    table = stage(score_table(lexicons, categories, matches), "score-table")
    if table.count() <= table_limit(table, max_broadcast_rows):
        scored = text_scores(split_rows, table)
    else:
        scored = join_lexicon(review_tokens(split_rows), table, table, None)
    return summed_scores(scored, len(categories), matches)


def table_limit(table: DataFrame, max_broadcast_rows: int) -> int:
    """Rows of a table of scores that take the room of ``max_broadcast_rows`` lexicon rows."""
    # A row takes about 32 bytes and 8 more for each figure, against 40 for a lexicon row.
    return max_broadcast_rows * 40 // (32 + 8 * (len(table.columns) - 1))


def text_scores(split_rows: DataFrame, table: DataFrame) -> DataFrame:
    """The figures of ``table``, summed over the tokens of each row's text; rows without a known word are left out."""
    figures = [name for name in table.columns if name != "word"]
    known = table.toArrow()
    words = known["word"].combine_chunks()
    values = [(pc.fill_null(known[name], 0).to_numpy(), known[name].is_valid().to_numpy()) for name in figures]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toks = pc.split_pattern(batch.column("cleanedReview"), text.TOKEN_SEPARATOR)
            place = pc.index_in(toks.flatten(), words)
            row = np.repeat(np.arange(len(toks)), pc.fill_null(pc.list_value_length(toks), 0))
            row, place = row[place.is_valid().to_numpy(zero_copy_only=False)], place.drop_null().to_numpy()
            columns = []
            for name, (value, listed) in zip(figures, values):
                total = np.bincount(row, value[place], len(toks))
                lacking = np.bincount(row, listed[place], len(toks)) == 0
                columns.append(pa.array(total if name.startswith("s") else total.astype(np.int64), mask=lacking))
            scored = pa.RecordBatch.from_arrays([*map(batch.column, REVIEW_GROUP), *columns], [*REVIEW_GROUP, *figures])
            yield scored.filter(pa.array(np.bincount(row, minlength=len(toks)) > 0))
    rows = split_rows.select(F.col("category").alias("review_category"), F.col("split").alias("review_set"),
                             "reviewID", "overall", "target", "cleanedReview")
    kinds = [*rows.drop("cleanedReview").schema, *table.drop("word").schema]
    return rows.mapInArrow(summed, StructType([StructField(kind.name, kind.dataType) for kind in kinds]))


def summed_scores(tokens: DataFrame, lexicons: int, matches: bool = False) -> DataFrame:
    """Sums of the score columns ``s0``, ``s1``, ... per review."""
    figures = [f"{kind}{i}" for kind in ("s", "m")[:1 + matches] for i in range(lexicons)]
    return tokens.groupBy(*REVIEW_GROUP).agg(*[F.sum(name).alias(name) for name in figures])


def prediction_counts(split_rows: DataFrame, lexicons: DataFrame, categories: list[str],
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Per review category, review set, label and lexicon: reviews that got a score, and those predicted positive.

    Tokens are joined with the lexicons, so that the matrix runs on native expressions alone.
    """
    # Without any lexicon, one that never matches keeps the columns.
    names = categories or [None]
    table = stage(score_table(lexicons, names), "score-table")
    joined = join_lexicon(review_tokens(split_rows), table, table, table_limit(table, max_broadcast_rows))
    return count_predictions(summed_scores(joined, len(names)), names)


def count_predictions(reviews: DataFrame, names: list[str]) -> DataFrame:
    """``prediction_counts`` of reviews with their scores ``s0``, ``s1``, ... under the named lexicons."""
    counts = reviews.groupBy("review_category", "review_set", "target").agg(*[
        count for i in range(len(names))
        for count in (F.count(f"s{i}").alias(f"n{i}"), F.count_if(F.col(f"s{i}") >= 0).alias(f"p{i}"))])
    cells = F.array(*[F.struct(F.lit(name).cast("string").alias("lexicon_category"), F.col(f"n{i}").alias("scored"),
                               F.col(f"p{i}").alias("positive")) for i, name in enumerate(names)])
    return counts.select("review_category", "review_set", "target", F.inline(cells))


def with_prediction(scores: DataFrame) -> DataFrame:
    """``pred`` = ``review_score >= 0`` on the unrounded sum: a tie is positive."""
    return scores.withColumn("pred", F.col("review_score") >= F.lit(0.0))


def predictions(split_rows: DataFrame, lexicons: DataFrame,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return with_prediction(review_scores(split_rows, lexicons, max_broadcast_rows, matches=False)).select(
        "review_category", "review_set", "reviewID", "overall", "target",
        "lexicon_category", "review_score", "pred")


def score_rows(rows: DataFrame, lexicons: DataFrame, keys: list[str]) -> DataFrame:
    """Score each row (not review group) with its own category's lexicon.

    ``rows`` has ``category``, ``cleanedReview`` and the ``keys`` columns; the
    result has ``keys``, ``category``, ``review_score`` and ``pred``, one row per
    row with at least one known word.
    """
    toks = rows.select(*keys, "category", F.explode(text.tokens("cleanedReview")).alias("word")) \
        .where(F.col("word") != F.lit(""))
    lex = usable_lexicon(lexicons).withColumnRenamed("lexicon_category", "category")
    joined = join_lexicon(toks, lex, lexicons, on=("category", "word"))
    return with_prediction(joined.groupBy(*keys, "category").agg(F.sum("score").alias("review_score")))


def own_review_scores(split_rows: DataFrame, lexicons: DataFrame,
                      max_broadcast_rows: int | None = MAX_BROADCAST_ROWS) -> DataFrame:
    """Score every review with its own category's lexicon only.

    The same rows as ``review_scores`` where the lexicon category equals the
    review category, computed by joining on ``(category, word)`` so each token
    meets one lexicon instead of all of them.
    """
    toks = split_rows.select("category", F.col("split").alias("review_set"), "reviewID", "overall", "target",
                             F.explode(text.tokens("cleanedReview")).alias("word")) \
        .where(F.col("word") != F.lit(""))
    lex = usable_lexicon(lexicons).withColumnRenamed("lexicon_category", "category")
    joined = join_lexicon(toks, lex, lexicons, max_broadcast_rows, on=("category", "word"))
    sums = joined.groupBy("category", "review_set", "reviewID", "overall", "target").agg(
        F.sum("score").alias("review_score"), F.count(F.lit(1)).alias("matched_tokens"))
    return sums.select(F.col("category").alias("review_category"), "review_set", "reviewID", "overall", "target",
                       F.col("category").alias("lexicon_category"), "review_score", "matched_tokens")
