"""Groups of similar documents from MinHash bands, confirmed on full shingle sets.

Texts with equal shingle sets first collapse into one representative, so exact
copies never meet each other.  Representatives that share a band key are
candidates.  Instead of all pairs of a bucket, a first pass compares its members
with the one that shares most buckets with others, often the original of a family
of copies, and merges what is confirmed.  A second pass compares members outside
the bucket's leading group with the rest, as far as short sketches of both leave
a link possible.  No candidate is dropped for the size of its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.operators.components import connected_components
from domainlex.llm.shingles import MinHasher, ShingleHasher, band_keys, list_column, mix, pieces
from domainlex.session import stage


def link_documents(texts: DataFrame, signed: DataFrame, width: int, percent: int,
                   sketch: Callable[[], Callable[[np.ndarray], np.ndarray]],
                   plausible: Callable[[Column, Column], Column]) -> DataFrame:
    """``set_low, set_high, component_id`` for every distinct shingle set of ``signed``.

    ``texts`` holds ``id, text``; ``signed`` holds ``id, n_shingles, set_low, set_high, bands``.
    Sets are linked when 100 * intersection >= percent * union.  ``sketch`` makes a function from a
    shingle set to a few 64-bit words, and ``plausible`` tells from two sketches whether the sets
    can be linked; it must not reject pairs that are.
    """
    sets = stage(signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_low", "set_high")
                 .agg(F.min(F.struct("id", "bands")).alias("first"))
                 .select("set_low", "set_high", F.col("first.id").alias("id"), "first.bands"), "sets")
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("members"))
              .where("low < high").select("band", "members"))
    members = stage(banded.join(shared, "band"), "buckets")
    known = stage(members.groupBy("id").agg(F.sum("members").alias("reach")), "members")
    shingles = stage(shingle_table(texts.join(known.select("id"), "id"), width, sketch), "shingles")

    reached = members.select("id", "band").join(known, "id")
    leaders = reached.groupBy("band").agg(F.max_by("id", F.struct("reach", "id")).alias("leader"))
    stars = (members.join(leaders, "band").where("id != leader")
             .select(F.least("id", "leader").alias("left_id"), F.greatest("id", "leader").alias("right_id")).distinct())
    roots = connected_components(_confirmed(stars, shingles, percent))
    groups = stage(known.join(roots.withColumnRenamed("node", "id"), "id", "left")
                   .select("id", "reach", F.coalesce("root", "id").alias("group")), "groups")

    pairs = stage(_across_groups(members.select("id", "band"), groups, sets, shingles, plausible), "pairs")
    merged = connected_components(_confirmed(pairs, shingles, percent)
                                  .join(groups.select(F.col("id").alias("left_id"), F.col("group").alias("left_group")), "left_id")
                                  .join(groups.select(F.col("id").alias("right_id"), F.col("group").alias("right_group")), "right_id")
                                  .select("left_group", "right_group"))
    final = (groups.join(merged.withColumnRenamed("node", "group"), "group", "left")
             .select("id", F.coalesce("root", "group").alias("component_id")))
    return (sets.join(final, "id", "left")
            .select("set_low", "set_high", F.coalesce("component_id", "id").alias("component_id")))


def _across_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, shingles: DataFrame,
                   plausible: Callable[[Column, Column], Column]) -> DataFrame:
    """Plausible pairs of a bucket's members in different groups, each pair in the first bucket it shares."""
    placed = members.join(groups, "id")
    unsettled = (placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                            F.max_by("group", F.struct("reach", "id")).alias("lead"))
                 .where("low < high").select("band", "lead"))
    full = (placed.join(unsettled, "band").join(sets.select("id", "bands"), "id")
            .join(shingles.select("id", "sketch"), "id"))
    left, right = full.where("group != lead").alias("left"), full.alias("right")
    first_shared = F.get(F.array_intersect("left.bands", "right.bands"), F.lit(0)) == F.col("left.band")
    return (left.join(right, (F.col("left.band") == F.col("right.band")) & (F.col("left.group") != F.col("right.group"))
                      & ((F.col("right.group") == F.col("right.lead")) | (F.col("left.id") < F.col("right.id")))
                      & plausible(F.col("left.sketch"), F.col("right.sketch")) & first_shared)
            .select(F.col("left.id").alias("left_id"), F.col("right.id").alias("right_id")).distinct())


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets are similar enough."""
    left = shingles.select(F.col("id").alias("left_id"), F.col("shingles").alias("left_set"))
    right = shingles.select(F.col("id").alias("right_id"), F.col("shingles").alias("right_set"))
    common = F.size(F.array_intersect("left_set", "right_set"))
    return (pairs.join(right, "right_id").join(left, "left_id").withColumn("common", common)
            .where(F.col("common") * 100 >= (F.size("left_set") + F.size("right_set") - F.col("common")) * percent)
            .select("left_id", "right_id"))


def shingle_table(texts: DataFrame, width: int, sketch: Callable[[], Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """``id, shingles, sketch`` with the distinct shingle hashes of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, short = ShingleHasher(width), sketch()
        for batch in pieces(batches):
            sets = list(hasher.sets(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), list_column(sets, pa.int64()), list_column(list(map(short, sets)), pa.int64())],
                                             ["id", "shingles", "sketch"])
    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(rows, f"id {kind}, shingles array<bigint>, sketch array<bigint>")


def signatures(texts: DataFrame, width: int, permutations: int, band_rows: int) -> DataFrame:
    """``id, n_shingles``, a 128-bit key of the shingle set, and its band keys, for every text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, hasher = ShingleHasher(width), MinHasher(permutations)
        for batch in pieces(batches):
            sizes, lows, highs, bands = [], [], [], []
            for shingles in shingler.sets(batch.column("text")):
                sizes.append(len(shingles))
                lows.append(shingles.sum(dtype=np.uint64))
                highs.append(mix(shingles).sum(dtype=np.uint64))
                bands.append(band_keys(hasher.minima(shingles), band_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(lows, np.uint64).view(np.int64)),
                 pa.array(np.array(highs, np.uint64).view(np.int64)), list_column(bands, pa.int64())],
                ["id", "n_shingles", "set_low", "set_high", "bands"])
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {kind}, n_shingles bigint, set_low bigint, set_high bigint, bands array<bigint>")
