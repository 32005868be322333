"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the unit sphere level by level: a random direction per level,
and per node the median of its members' projections.  Vectors close to a median
go to both sides.  Vectors are compared within leaves only; links found there
are exact, and trees with other directions catch pairs that one tree parts.
Deeper trees part more pairs, so trees are added until made pairs right at the
threshold are found at the rate ``RECALL``.  Where that would cost more than
comparing all vectors with each other, they are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from domainlex.operators.components import connected_components
from domainlex.llm.shingles import list_column
from domainlex.session import stage

#: Fewest trees of a forest.
TREES = 8
#: Share of the pairs right at the threshold that a forest must find; closer pairs are found more often.
#: What is missed may all lie in one dense part of the vectors, so that the rate there is lower.
RECALL = 0.999
#: Made pairs on which that is measured.
PROBES = 2_000
LEAF_ROWS = 500
#: Vectors on which the medians are fitted; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Half the width of the overlap, as a part of the usual distance of a linked pair in projection.
SPILL = 0.25
#: Rows of a leaf that one task compares with as many others.
BLOCK_ROWS = 1_000
#: Leaves of other trees that are looked at together when rows of a leaf are compared.
LEAVES_AT_ONCE = 4_096


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, n_links, component_id, kept`` per row: vectors with a cosine of ``min_cosine`` or more are linked.

    ``n_links`` counts other rows; ``component_id`` is the smallest id reachable.  Null and zero
    vectors and those with null or non-finite components link with nothing, nor do vectors of
    different lengths.  Rows without an id are not compared and are kept.  Equal vectors are
    compared once, whatever their number.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False))
    distinct = stage(rows.where(usable).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    found = stage(_compared(distinct, min_cosine), "leaf-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root"))
    merged = (distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("root", "id").alias("component_id")))
    known = rows.withColumn("usable", usable).join(merged.withColumn("usable", F.lit(True)), ["vector", "usable"], "left")
    return known.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


class Forest:
    """Directions and medians for ``count`` vectors of one length."""

    def __init__(self, sample: np.ndarray, count: int, min_cosine: float):
        length = sample.shape[1]
        rng = np.random.default_rng(length)
        self.depth = max(0, ceil(log2(max(1, count) / LEAF_ROWS)))
        self.spill = SPILL * sqrt(2 - 2 * min_cosine) / sqrt(length)
        self.trees: list[tuple[np.ndarray, np.ndarray]] = []
        # A tenth of the sample is kept from the medians, which would favour it.
        held = max(1, len(sample) // 10)
        probes = np.resize(sample[:held], (PROBES, length))
        partners = _partners(probes, min_cosine, rng)
        found, copies = np.zeros(PROBES, dtype=bool), 0.0
        while self.depth and (len(self.trees) < TREES or found.mean() < RECALL):
            self.trees.append(self._tree(sample[held:] if len(sample) > held else sample, rng))
            rows, nodes = self._nodes(probes, *self.trees[-1])
            other_rows, other_nodes = self._nodes(partners, *self.trees[-1])
            shared = np.isin(rows << self.depth + 1 | nodes, other_rows << self.depth + 1 | other_nodes)
            found[rows[shared]] = True
            copies += len(rows) / PROBES
            if copies * BLOCK_ROWS > count:
                self.depth = 0
        if not self.depth:
            self.trees = [(np.zeros((length, 0)), np.zeros(2))]

    def _tree(self, sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        directions = rng.standard_normal((sample.shape[1], self.depth))
        directions /= np.linalg.norm(directions, axis=0, keepdims=True)
        medians, places = np.zeros(2 << self.depth), sample @ directions
        nodes = np.ones(len(sample), dtype=np.int64)
        for level in range(self.depth):
            order = np.lexsort((places[:, level], nodes))
            names, firsts, counts = np.unique(nodes[order], return_index=True, return_counts=True)
            # Nodes that the sample doesn't reach are cut at the median of all.
            medians[1 << level:2 << level] = np.median(places[:, level])
            medians[names] = places[order[firsts + counts // 2], level]
            nodes = 2 * nodes + (places[:, level] >= medians[nodes])
        return directions, medians

    def _nodes(self, vectors: np.ndarray, directions: np.ndarray, medians: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves in one tree; a row near a median is in several leaves."""
        places = vectors @ directions
        rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
        for level in range(self.depth):
            offset = places[rows, level] - medians[nodes]
            low, high = offset < self.spill, offset >= -self.spill
            rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
        return rows, nodes

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The leaves of every vector, numbered through all trees."""
        found = [self._nodes(vectors, *tree) for tree in self.trees]
        rows = np.concatenate([rows for rows, _ in found])
        leaves = np.concatenate([nodes * len(found) + tree for tree, (_, nodes) in enumerate(found)])
        order = np.lexsort((leaves, rows))
        return np.split(leaves[order], np.searchsorted(rows[order], np.arange(1, len(vectors))))


def _partners(vectors: np.ndarray, cosine: float, rng: np.random.Generator) -> np.ndarray:
    """For every unit vector another one, with the given cosine to it.

    It lies towards the nearest vector that is less close, as links within a dense group do: they
    point to the group's middle, where medians are, and are parted more often than random ones.
    """
    cosines = vectors @ vectors.T
    cosines[cosines >= cosine] = -1
    across = vectors[cosines.argmax(axis=1)] + 0.1 * unit(rng.standard_normal(vectors.shape))
    across -= (across * vectors).sum(axis=1, keepdims=True) * vectors
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-9)
    return cosine * vectors + sqrt(1 - cosine ** 2) * across


def unit(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, dtype=np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # else squares of tiny or huge values are lost
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compared(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``id, links, root``: per vector and leaf, its links not counted in another leaf, and its group there."""
    spark = distinct.sparkSession
    sample: dict[int, list] = {}
    for row in distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    counts = dict(map(tuple, distinct.groupBy(F.size("vector")).count().collect()))
    forests = spark.sparkContext.broadcast({length: Forest(unit(rows), counts[length], min_cosine).__dict__ for length, rows in sample.items()})

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            found: list = [np.zeros(1, dtype=np.int64)] * len(vectors)
            for length in set(map(len, vectors)) & forests.value.keys():
                forest = Forest.__new__(Forest)
                forest.__dict__ = forests.value[length]
                at = [i for i, vector in enumerate(vectors) if len(vector) == length]
                for i, leaves in zip(at, forest.leaves(unit([vectors[i] for i in at]))):
                    found[i] = leaves
            yield pa.RecordBatch.from_arrays([*batch.columns, list_column(found, pa.int64())], [*batch.schema.names, "leaves"])

    index = stage(distinct.mapInArrow(indexed, StructType([*distinct.schema, StructField("leaves", ArrayType(LongType()))])), "index")
    length = F.size("vector").alias("length")
    placed = index.select("*", length, F.explode("leaves").alias("leaf"))
    large = (placed.groupBy("length", "leaf").count().where(F.col("count") > BLOCK_ROWS)
             .select("length", "leaf", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A large leaf is compared block by block: every pair of blocks is a group of its own.
    dealt = (placed.join(large, ["length", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
             .select("length", "leaf", "first", "second", "block", "id", "vector", "copies", "leaves"))
    id_type = distinct.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        return compare_leaf(table, min_cosine)
    return dealt.groupBy("length", "leaf", "first", "second").applyInArrow(compare, f"id {id_type}, links bigint, root {id_type}")


def compare_leaf(table: pa.Table, min_cosine: float) -> pa.Table:
    """Links within one leaf or between two of its blocks."""
    table = table.sort_by("id").combine_chunks()
    leaf, ids = table["leaf"][0].as_py(), table["id"]
    vectors, copies, block = unit(table["vector"].to_pylist()), table["copies"].to_numpy(), table["block"].to_numpy()
    linked = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(linked, False)
    if table["first"][0] != table["second"][0]:
        linked &= block[:, None] != block[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, copies = linked[np.ix_(some, some)], ids.take(some), copies[some]
    # A pair that shares several leaves counts in the first of them.
    lists = table["leaves"].take(some).combine_chunks()
    leaves, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    rows, leaves = rows[leaves < leaf], leaves[leaves < leaf]
    _, columns, members = np.unique(leaves, return_inverse=True, return_counts=True)
    rows, columns = rows[members[columns] > 1], (np.cumsum(members > 1) - 1)[columns[members[columns] > 1]]
    counted = linked.copy()
    for start in range(0, int((members > 1).sum()), LEAVES_AT_ONCE):
        part = (columns >= start) & (columns < start + LEAVES_AT_ONCE)
        before = np.zeros((len(ids), LEAVES_AT_ONCE), dtype=np.float32)
        before[rows[part], columns[part] - start] = 1
        counted &= before @ before.T == 0
    roots = np.arange(len(ids))
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(ids)).min(axis=1, initial=len(ids)))
        lower = lower[lower]
        if (lower == roots).all():
            break
        roots = lower
    return pa.table({"id": ids, "links": pa.array((counted @ copies).astype(np.int64)), "root": ids.take(roots)})
