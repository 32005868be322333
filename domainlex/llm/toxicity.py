"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: case, accents, look-alike letters of other scripts and
digits that stand for letters.  Lexicon terms are beginnings of words, so they
also match inflected forms; words too short for that are matched whole.
Exception phrases cancel the matches inside them.
Weights, exceptions and the final calibration are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from domainlex.session import stage

#: Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOK_ALIKE = ("авеіјкмнорѕстухԁԛԝ" "αβεικνορτυχ", "abeijkmhopsctyxdqw" "abeikvoptux")
#: Digits and signs that stand for letters, and the letters.
SUBSTITUTES = ("013457@$", "oieastas")
#: Labelled rows used for learning; those with the smallest hash of their id.
MAX_LABELLED = 20_000
#: Lexicon size, so that the broadcast lexicon is bounded.
MAX_TERMS = 2_000
PREFIX_LENGTHS = (4, 5, 6, 8)
LETTERS = re.compile(r"[^\W\d_]+")


def folding_table() -> dict[int, str]:
    """Every accented or styled letter to its base letter, by Unicode decomposition, then the two lists above."""
    table = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B), *range(0x1D400, 0x1D7CC)):
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        if base.isascii() and base.isalpha():
            table[code] = base
    table |= str.maketrans(*LOOK_ALIKE) | str.maketrans(*SUBSTITUTES)
    return table


def folded(text: str, table: dict[int, str]) -> str:
    """The text's words in folded form, with one space before each and one at the end."""
    return f" {' '.join(LETTERS.findall(text.lower().translate(table)))} "


@dataclass
class Lexicon:
    """Term weights, exception phrases, and the calibration of (bias, evidence, density)."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    calibration: tuple[float, float, float] = (-5.0, 0.0, 0.0)


class Matcher:
    """Finds a lexicon's terms in texts. Terms and phrases start at a word's beginning; a term with a space at its end is a whole word."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.table, self.automaton = lexicon, folding_table(), ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(f" {term}", (len(term), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        self.automaton.make_automaton()

    def hits(self, words: str) -> dict[int, float]:
        """Start of each matched word in a folded text, and the weight of the longest term there."""
        if not len(self.automaton):
            return {}
        found, excepted = {}, []
        for end, (length, weight) in self.automaton.iter(words):
            if weight is None:
                excepted.append((end - length, end))
            else:
                found[end - length + 1] = weight  # terms with the same start come in order of length
        return {at: w for at, w in found.items() if not any(a < at < b for a, b in excepted)} if excepted else found

    def features(self, text: str) -> tuple[float, float]:
        """Total weight of the matches, and the weight per 100 words, both on a logarithmic scale."""
        words = folded(text, self.table)
        total = sum(self.hits(words).values())
        return math.log1p(total), math.log1p(100 * total / max(words.count(" ") - 1, 20))

    def score(self, text: str) -> float:
        bias, evidence, density = self.lexicon.calibration
        one, other = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + evidence * one + density * other))))


def learn_lexicon(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "toxic", max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn a lexicon from at most ``max_labelled`` labelled documents.

    Rows with a null id or label, and labels without a document, are left out; null texts are empty.
    Copies of a text count once, with the largest of their labels.  Without labels of both kinds the lexicon is empty and every score
    is low.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = stage(texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("label").alias("label")).repartition(16), "labelled")
    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return Lexicon()
    lexicon = Lexicon(weights=_chosen_terms(_counted(sample, None), totals))
    phrases = _counted(sample, lexicon).where("toxic = 0 AND clean >= 5").orderBy(F.desc("clean"), "term").limit(MAX_TERMS)
    lexicon.exceptions = tuple(row.term for row in phrases.collect())
    lexicon.calibration = _calibrated(sample, lexicon)
    return lexicon


def _counted(sample: DataFrame, lexicon: Lexicon | None) -> DataFrame:
    """Clean and toxic texts per word beginning or short word or, given a lexicon, per two-word phrase around its matches."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, counts = Matcher(lexicon or Lexicon()), (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = folded(text, matcher.table)
                counts[label > 0].update(set(_phrases(words, matcher.hits(words)) if lexicon else _beginnings(words)))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()), "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
                                          "toxic": pa.array([counts[1][t] for t in terms], pa.int64())})
    return (sample.mapInArrow(rows, "term string, clean bigint, toxic bigint")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def _beginnings(words: str) -> Iterator[str]:
    for word in set(words.split()):
        yield from (word[:length] for length in PREFIX_LENGTHS if len(word) > length)
        yield word if len(word) >= PREFIX_LENGTHS[0] else f"{word} "


def _phrases(words: str, hits: dict[int, float]) -> Iterator[str]:
    for at in hits:
        end = words.index(" ", at)
        before, after = words.rfind(" ", 0, max(0, at - 1)), words.find(" ", end + 1)
        if before >= 0:
            yield words[before + 1:end]
        if after > 0:
            yield words[at:after]


def _chosen_terms(counts: DataFrame, totals: dict[int, int]) -> dict[str, float]:
    """Terms that are surely more frequent in toxic texts, weighted by the lower end of their log odds."""
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(toxic / (totals[1] + 1)) - F.log(clean / (totals[0] + 1))
    sure = odds - 1.5 * F.sqrt(1 / toxic + 1 / clean)
    rows = (counts.where("toxic >= 3").select("term", sure.alias("weight")).where("weight > 2")
            .orderBy(F.desc("weight"), "term").limit(MAX_TERMS).collect())
    found = {row.term: row.weight for row in rows}
    # A longer term goes if a beginning of it says as much.
    return {term: weight for term, weight in found.items()
            if not any(found.get(term[:length], 0) >= weight for length in range(1, len(term)))}


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression of the label on the two features, by Newton's method."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = np.array([matcher.features(text) for text in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1].copy()), batch.column("label")],
                                             ["evidence", "density", "label"])
    # Most texts have no match, so equal features are counted before they leave their task; in order, reruns agree.
    counts = sample.mapInArrow(rows, "evidence double, density double, label int").groupBy("evidence", "density", "label").count()
    table = np.array(sorted(map(tuple, counts.collect())), dtype=float)
    inputs, wanted, times = np.column_stack([np.ones(len(table)), table[:, :2]]), (table[:, 2] > 0).astype(float), table[:, 3]
    weights = np.zeros(3)
    for _ in range(25):
        given = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (times * (wanted - given)) - 0.1 * weights
        curve = (inputs * (times * given * (1 - given))[:, None]).T @ inputs + 0.1 * np.eye(3)
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(map(float, weights))


def score_texts(documents: DataFrame, lexicon: Lexicon, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1; null texts score like empty ones. A column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions, lexicon.calibration))
    others = [name for name in documents.columns if name != score_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(Lexicon(*shared.value))
        for batch in batches:
            scores = [matcher.score(text or "") for text in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(scores, pa.float64())], [*others, score_column])

    kept = documents.select(*(f"`{name}`" for name in others))
    return kept.mapInArrow(rows, StructType([*kept.schema, StructField(score_column, DoubleType())]))
