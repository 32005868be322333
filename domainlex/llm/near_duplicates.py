"""Near-duplicate documents by b-bit MinHash.

Of each minimum only the low two bits are kept.  Equal bits also arise by
chance, in a quarter of all unequal minima, so the share of agreeing pairs of
bits is corrected for such collisions before it estimates a similarity.  The
bits are packed into two planes of 64-bit words: one exclusive or, one or and
one bit count per word compare 64 minima.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domainlex.llm.linking import link_documents, signatures
from domainlex.llm.shingles import MinHasher, mix
from domainlex.session import stage

#: 32 bands of 4 minima: a pair at similarity 0.8 shares no band once in 20 million cases.
PERMUTATIONS = 128
BAND_ROWS = 4
#: Minima whose low bits make a candidate's sketch, and the bits kept of each.
SKETCH_MINIMA = 1024
SKETCH_BITS = 2
#: The estimate errs by 0.015 (one standard deviation) at similarity 0.8; candidates this far below go.
MARGIN = 0.065


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row: its id, ``n_shingles``, ``component_id`` (smallest linked id, itself included) and ``kept``.

    Documents are linked when their shingle sets share ``percent`` % of their union.  Null, empty
    and blank texts have no shingles and stay alone.  Rows that repeat an id count as one document.
    Rows without an id are compared with nothing, get a null component and are kept.  Other columns
    of ``documents`` are ignored.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stage(signatures(texts, width, PERMUTATIONS, BAND_ROWS), "signatures")
    least = percent / 100 - MARGIN
    components = link_documents(texts, signed, width, percent, low_bit_sketcher,
                                lambda one, other: estimated_similarity(one, other) >= least)
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id"))
    return (signed.join(components, ["set_low", "set_high"], "left").withColumn("component_id", component)
            .select(F.col("id").alias(id_column), "n_shingles", "component_id",
                    F.expr("id IS NULL OR id = component_id").alias("kept")))


def low_bit_sketcher() -> Callable[[np.ndarray], np.ndarray]:
    hasher = MinHasher(SKETCH_MINIMA)
    return lambda shingles: packed_low_bits(hasher.minima(shingles))


def packed_low_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, packed, followed by the next lowest ones."""
    mixed = mix(minima.astype(np.uint64))
    planes = [np.packbits(((mixed >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)) for bit in range(SKETCH_BITS)]
    return np.concatenate(planes).view(np.uint64)


def estimated_similarity(one: Column, other: Column) -> Column:
    """Jaccard similarity estimated from two sketches, corrected for bits that agree by chance."""
    words = SKETCH_MINIMA // 64
    unequal = F.lit(0)
    for word in range(words):
        planes = [F.get(one, F.lit(word + plane * words)).bitwiseXOR(F.get(other, F.lit(word + plane * words))) for plane in range(SKETCH_BITS)]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        unequal = unequal + F.bit_count(either)
    chance = 0.5**SKETCH_BITS
    return (1 - unequal / SKETCH_MINIMA - chance) / (1 - chance)
