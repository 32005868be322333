"""Document fingerprints by MinHash, and their likeness.

A fingerprint is the list of minima of a text's word shingles under many
universal hash permutations, written as hexadecimal digits.  The share of equal
minima of two fingerprints estimates how much of their shingles two texts share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.llm import near_duplicates
from domainlex.llm.linking import link_documents, signatures
from domainlex.llm.shingles import MinHasher, ShingleHasher, pieces
from domainlex.session import stage

PERMUTATIONS = 128
BAND_ROWS = 4
WIDTH = 5


def fingerprint_text(minima: np.ndarray) -> str:
    return minima.astype(">u4").tobytes().hex()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal minima: 1 for equal shingle sets, about 0 for unrelated texts."""
    return float((one == other).mean())


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 width: int = WIDTH) -> DataFrame:
    """``id, fingerprint`` per row. Null, empty and blank texts share the fingerprint of the empty set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, hasher = ShingleHasher(width), MinHasher(PERMUTATIONS)
        for batch in pieces(batches):
            found = [fingerprint_text(hasher.minima(s)) for s in shingler.sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], [id_column, "fingerprint"])
    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(rows, f"`{id_column}` {kind}, fingerprint string")


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WIDTH,
                      percent: int = 80) -> DataFrame:
    """``id, component_id``: documents whose fingerprints share a band and whose shingle sets are ``percent`` % alike.

    Before full sets are compared, longer sketches than the fingerprints leave out pairs that are clearly less alike.
    Rows without an id or without words get their own id as component.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stage(signatures(texts, width, PERMUTATIONS, BAND_ROWS), "fingerprints")

    def alike(one: Column, other: Column) -> Column:
        return near_duplicates.estimated_similarity(one, other) >= percent / 100 - near_duplicates.MARGIN

    components = link_documents(texts, signed, width, percent, near_duplicates.low_bit_sketcher, alike)
    return (signed.join(components, ["set_low", "set_high"], "left")
            .select(F.col("id").alias(id_column),
                    F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id")))


def compare_with_next(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = WIDTH, groups: DataFrame | None = None) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    Documents follow each other by descending id, and the first follows the last.  The last
    ``n_chars // 3`` characters of a text are replaced by as many of the next text's first ones, or
    by all of them if it is shorter.  Returns ``id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next``; likenesses are shares of equal minima.

    Null texts count as empty.  Rows without an id come last; rows that share an id follow each
    other by their text's hash, and equal rows in any order.

    ``groups`` may hold ``id, component_id`` with one row per id.  Then each row also gets its
    ``component_id``, or its own id where ``groups`` lacks it.  Groups travel to the texts' ranges, so
    that the fingerprints, which are much wider, need no join afterwards.

    Ids are cut into ranges of about equal row counts.  Each range is sorted by itself and also
    gets the row that follows its last one, so no text passes through more than one extra task.
    """
    spark = documents.sparkSession
    ids = F.col("id").cast("bigint")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.percentile_approx(ids, [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    # Range 0 holds the largest ids; rows without an id join the last range.
    placed = texts.withColumn("range", range_number(cuts)(ids)).withColumn("hash", F.xxhash64("text"))
    order = F.struct(F.col("id").isNull(), -ids, "hash")
    # One row per range: its first document, which also follows the last one of the range before.
    heads = sorted(placed.groupBy("range").agg(F.min(order).alias("key")).collect(), key=lambda row: row.range)
    leads = spark.createDataFrame([(now.range, None if now.key[0] else -now.key[1], now.key[2], before.range)
                                   for before, now in zip([*heads[-1:], *heads[:-1]], heads)], "at int, first bigint, start bigint, lead int")
    led = placed.join(F.broadcast(leads), (F.col("range") == F.col("at")) & (F.col("hash") == F.col("start")) & ids.eqNullSafe(F.col("first")), "left")
    homes = F.filter(F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("guest")),
                             F.struct(F.col("lead").alias("range"), F.lit(1).alias("guest"))), lambda home: home["range"].isNotNull())
    kind = texts.schema["id"].dataType.simpleString()
    rows = (led.select("id", "text", F.explode(homes).alias("home"))
            .select("id", "text", "home.*", F.lit(None).cast(kind).alias("component_id")))
    if groups is not None:
        # A group's row has no text and stands before the texts of its id.
        named = groups.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col("component_id").cast(kind).alias("component_id"))
        rows = rows.unionByName(named.select("id", F.lit(None).cast("string").alias("text"), range_number(cuts)(ids).alias("range"),
                                             F.lit(0).alias("guest"), "component_id"))
    dealt = (rows.repartition(parts, "range")
             .sortWithinPartitions("range", "guest", F.col("id").desc_nulls_last(), F.col("text").isNotNull(), F.xxhash64("text")))
    compared = dealt.mapInArrow(
        lambda batches: _compared(batches, width),
        f"id {kind}, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
        f"near_edited double, near_next double, component_id {kind}").withColumnRenamed("id", id_column)
    return compared.drop("component_id") if groups is None else compared


def range_number(cuts: list[int]) -> Callable[[Column], Column]:
    """The number of cuts that are not below an id; all of them for a missing id."""
    edges = np.array(cuts, dtype=np.int64)

    def place(ids: pd.Series) -> pd.Series:
        below = np.searchsorted(edges, ids.fillna(0).astype("int64"), side="left")
        return pd.Series(np.where(ids.notna(), len(edges) - below, len(edges)).astype("int32"))
    return F.pandas_udf(place, "int")


def _compared(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Pair every text with the one after it in its range; guests only follow, and rows without a text name the group of an id."""
    shingler, hasher = ShingleHasher(width), MinHasher(PERMUTATIONS)
    before = group = None
    for batch in pieces(batches):
        ranges, guests = batch.column("range").to_pylist(), batch.column("guest").to_pylist()
        texts, ids = batch.column("text").to_pylist(), batch.column("id").to_pylist()
        minima = [hasher.minima(s) for s in shingler.sets(batch.column("text"))]
        pairs = []
        for row in zip(ranges, guests, ids, texts, minima, batch.column("component_id").to_pylist()):
            if row[3] is None:
                group = row
                continue
            row = (*row[:5], group[5] if group and group[2] == row[2] else row[2])
            if before and before[0] == row[0] and not before[1]:
                pairs.append((before, row))
            before = row
        edited = [now[3][:len(now[3]) - len(now[3]) // 3] + after[3][:len(now[3]) // 3] for now, after in pairs]
        changed = [hasher.minima(s) for s in shingler.sets(pa.array(edited, pa.string()))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([now[2] for now, _ in pairs], batch.schema.field("id").type),
             pa.array([len(now[3]) for now, _ in pairs], pa.int64()), pa.array(edited, pa.string()),
             pa.array([fingerprint_text(now[4]) for now, _ in pairs], pa.string()),
             pa.array(list(map(fingerprint_text, changed)), pa.string()),
             pa.array([likeness(now[4], other) for (now, _), other in zip(pairs, changed)], pa.float64()),
             pa.array([likeness(now[4], after[4]) for now, after in pairs], pa.float64()),
             pa.array([now[5] for now, _ in pairs], batch.schema.field("id").type)],
            ["id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "component_id"])
