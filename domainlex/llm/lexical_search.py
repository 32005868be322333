"""Ranked lexical search of all documents for a set of items.

A document's score for an item depends only on how often it holds the item's
terms and on its length factor.  So each document is restricted to the terms that
any item asks for, documents with the same counts and factor form a class, and
each class is scored once.  Only the classes that reach the top are expanded into
their documents again.

Classes are ordered by score and by their smallest id.  A document outside the
first k classes has at least k documents before it, one per class, so k classes
are enough for the k best documents.  For the same reason, so are the k smallest
ids of each class.

Items are searched in blocks of bounded size, so any number of them can be ranked.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domainlex.llm.shingles import list_column
from domainlex.llm.terms import column_terms, split_terms
from domainlex.session import stage

#: Bytes of item texts that are searched together.
BLOCK_BYTES = 16_000_000
#: Scores that a worker holds at a time.
SCORES = 2_000_000
#: A document's length factor is 10 plus 90 times its length over the mean length.
FLAT, SLOPE = 10, 90
BAG = ["factor", "terms", "counts"]


def rank_documents(documents: DataFrame, items: DataFrame, best: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The ``best`` documents of each item: its id, ``rank`` from 1, the document's id and ``score`` above 0.

    Equal scores are ranked by ascending id.  ``items`` has its texts in ``text_column``; rows with the same
    item id, or without one, are one item with the terms of all.  Null texts have no terms.  Ids of documents
    are integers; rows without one count in the statistics but are not ranked, and rows that repeat an id are
    ranked one by one.  Other columns are ignored.
    """
    wanted = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    blocks = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    ranked = reduce(DataFrame.unionByName, [rank_block(texts, wanted.where(block == number), best) for number in range(blocks)])
    return ranked.select(F.col("item").alias(item_column), F.col("rank").cast("int").alias("rank"),
                         F.col("id").cast(documents.schema[id_column].dataType).alias(id_column), "score")


def rank_block(texts: DataFrame, wanted: DataFrame, best: int) -> DataFrame:
    """``item, rank, id, score`` for items that fit into memory together."""
    terms_of: dict[object, set[bytes]] = defaultdict(set)
    for item, text in wanted.collect():
        terms_of[item].update(split_terms(text.encode()))
    numbers = {term: number for number, term in enumerate(sorted(set().union(*terms_of.values())))}

    bags = stage(bag_texts(texts, numbers), "bags")
    holders, length = bags.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    found = np.zeros(len(numbers), dtype=np.int64)
    for term, documents in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = documents
    weights = np.array([math.floor(1000 * math.log((2 * holders + 2) / (2 * int(df) + 1))) for df in found], dtype=np.int64)

    factor = F.expr(f"{FLAT} + ({SLOPE} * n_terms * {holders}) div {max(length or 0, 1)}")
    hashed = (bags.where("id IS NOT NULL AND size(terms) > 0").withColumn("factor", factor)
              .withColumn("hash", F.xxhash64(*BAG)).select("id", "hash", *BAG))
    # Grouping by the hash and the bag itself puts equal bags together and checks that they are equal.
    classes = hashed.groupBy("hash", *BAG).agg(F.min("id").alias("first"))
    asked = [[numbers[term] for term in terms] for terms in terms_of.values()]
    tops = classes.select("hash", "first", *BAG).mapInArrow(lambda batches: best_classes(batches, asked, weights, best),
                                                            "number int, score bigint, first bigint, hash bigint")
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "first")
    winners = stage(tops.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best), "winners")

    # At most ``best`` classes per item of the block.
    hashes = F.broadcast(winners.select("hash").distinct())
    same = Window.partitionBy("hash", *BAG)
    members = (hashed.join(hashes, "hash", "left_semi").withColumn("place", F.row_number().over(same.orderBy("id")))
               .where(F.col("place") <= best).withColumn("first", F.min("id").over(same)).select("hash", "first", "id"))
    final = Window.partitionBy("number").orderBy(F.col("score").desc(), "id")
    ranked = (winners.select("number", "score", "first", "hash").join(members, ["hash", "first"])
              .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= best))
    names = texts.sparkSession.createDataFrame(list(enumerate(terms_of)), f"number int, item {wanted.schema['item'].dataType.simpleString()}")
    return ranked.join(F.broadcast(names), "number").select("item", "rank", "id", "score")


def bag_texts(texts: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``id, n_terms`` (all terms, with repeats), and the numbers of known terms with their ``counts``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for words in column_terms(batch.column("text")):
                known = np.fromiter(map(numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
                found, times = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), list_column(terms, pa.int32()),
                                              list_column(counts, pa.int32())], ["id", "n_terms", "terms", "counts"])
    return texts.mapInArrow(rows, "id bigint, n_terms bigint, terms array<int>, counts array<int>")


def best_classes(batches: Iterator[pa.RecordBatch], items: list[list[int]], weights: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` classes of these batches for each item, by score and then by smallest id."""
    # The items of term t are asking[starts[t]:starts[t + 1]].
    pairs = np.array(sorted((term, item) for item, terms in enumerate(items) for term in terms), dtype=np.int64).reshape(-1, 2)
    starts, asking = np.searchsorted(pairs[:, 0], np.arange(len(weights) + 1)), pairs[:, 1]
    kept = np.empty((0, 4), dtype=np.int64)
    least = np.ones(len(items), dtype=np.int64)
    for batch in batches:
        for at in range(0, len(batch), max(1, SCORES // max(1, len(items)))):
            part = batch.slice(at, max(1, SCORES // max(1, len(items))))
            scores = class_scores(part, starts, asking, weights, len(items))
            row, item = np.nonzero(scores >= least)
            first, hashes = (part.column(name).to_numpy() for name in ("first", "hash"))
            kept = np.concatenate([kept, np.stack([item, scores[row, item], first[row], hashes[row]], axis=1)])
            kept = kept[np.lexsort((kept[:, 2], -kept[:, 1], kept[:, 0]))]
            place = np.arange(len(kept)) - np.searchsorted(kept[:, 0], kept[:, 0])
            kept, place = kept[place < best], place[place < best]
            last = kept[place == best - 1]
            least[last[:, 0]] = last[:, 1]
    yield pa.RecordBatch.from_arrays([pa.array(kept[:, 0].astype(np.int32)), *(pa.array(kept[:, column]) for column in (1, 2, 3))],
                                     ["number", "score", "first", "hash"])


def class_scores(part: pa.RecordBatch, starts: np.ndarray, asking: np.ndarray, weights: np.ndarray, items: int) -> np.ndarray:
    """Scores of every class (row) for every item (column)."""
    terms, counts = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
    row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
    factor = part.column("factor").to_numpy()[row]
    gains = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * factor))
    times = starts[terms + 1] - starts[terms]
    # Every occurrence meets the items that ask for its term.
    place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(starts[terms], times)
    scores = np.zeros(len(part) * items, dtype=np.int64)
    np.add.at(scores, np.repeat(row, times) * items + asking[place], np.repeat(gains, times))
    return scores.reshape(len(part), items)
