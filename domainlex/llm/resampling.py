"""Drawing the documents that look most like a target corpus, by importance resampling.

Runs of words are hashed into buckets.  A bucket's gain is the logarithm of how
much more frequent it is in the target than in the documents, and a document's
weight is the sum of its features' gains.  Adding Gumbel noise, fixed by a hash of
the id, to the weights and taking the highest scores draws without replacement in
proportion to them.

The cutoff is found without sorting all scores: a quantile sketch gives a narrow
bracket around it, exact counts of the scores outside prove that it lies inside or
widen the bracket, and only the rows in it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.llm.terms import column_terms
from domainlex.operators.ranking import numbered
from domainlex.session import stage

#: Relative rank error of the quantile sketch is 1 / ACCURACY.
ACCURACY = 10_000
#: Words whose buckets a worker remembers; when full, it starts anew.
REMEMBERED = 500_000


class Buckets(dict):
    """Buckets of words and runs of words: the checksum of their bytes modulo the number of buckets."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = zlib.crc32(feature) % self.count
        return bucket

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """One bucket per run of 1 to ``longest`` words."""
        found = list(map(self.__getitem__, words))
        for size in range(2, longest + 1):
            found += [zlib.crc32(b" ".join(words[at:at + size])) % self.count for at in range(len(words) - size + 1)]
        return np.array(found, dtype=np.int64)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """Features per bucket over all rows of a one-column table of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for words in column_terms(batch.column(0)):
                total += np.bincount(known.of(words, longest), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])
    found = np.zeros(buckets, dtype=np.int64)
    for bucket, features in texts.mapInArrow(count, "bucket bigint, features bigint").groupBy("bucket").agg(F.sum("features")).collect():
        found[bucket] = features
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the source, add-one smoothed."""
    buckets, held, wanted = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (held + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(source.astype(float), target.astype(float))], dtype=np.int64)


def weigh(texts: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``id, n_words, n_features, weight`` for a table of ``id, text``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(gains))
        for batch in batches:
            words, features, weights = [], [], []
            for terms in column_terms(batch.column("text")):
                found = known.of(terms, longest)
                words.append(len(terms))
                features.append(len(found))
                weights.append(int(gains[found].sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in (words, features, weights))],
                                             ["id", "n_words", "n_features", "weight"])
    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(identifier: Column, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable that depends only on the seed and the identifier."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), identifier.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("bigint")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_features, weight, score`` and, if it is drawn, its ``rank`` from 1.

    ``percent`` % of the documents with at least ``min_words`` words are drawn, rounded down; of equal
    scores the smaller id goes first.  ``target`` has the wanted texts in its column ``text_column``.
    Null and empty texts have no features and weight 0.  Rows without an id have no score and are neither
    drawn nor counted.  Rows that repeat an id are drawn one by one.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets, longest), bucket_counts(target.select(text_column), buckets, longest))
    scored = stage(weigh(texts, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    fits = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    candidates = scored.where(fits).select("id", "score")
    wanted = percent * candidates.count() // 100
    cut = cutoff(candidates, wanted)
    drawn = fits & (F.lit(False) if cut is None else (F.col("score") > cut.score) | ((F.col("score") == cut.score) & (F.col("id") <= cut.id)))
    ranked = numbered(scored.where(drawn), [F.col("score").desc(), F.col("id").asc()])
    # Rows that repeat the last drawn id may be one too many.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint")
    return (ranked.withColumn("rank", rank).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")))
            .select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank"))


def cutoff(candidates: DataFrame, wanted: int):
    """The row with the ``wanted``-th highest score, ties by ascending id; none if no row is wanted."""
    if not wanted:
        return None
    total, margin = candidates.count(), 2 / ACCURACY
    score = F.col("score")
    while True:
        share = 1 - wanted / total
        bounds = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = candidates.agg(F.percentile_approx("score", bounds, ACCURACY)).first()[0]
        if bounds[1] == 1.0:
            high = math.inf
        if bounds[0] == 0.0:
            low = -math.inf
        above, reached = candidates.agg(F.count_if(score > high), F.count_if(score >= low)).first()
        if above < wanted <= reached:
            bracket = candidates.where((score >= low) & (score <= high))
            return numbered(bracket, [score.desc(), F.col("id").asc()]).where(F.col("rank") == wanted - above).first()
        margin *= 4
