"""Packing tokenised documents into sequences of a fixed length with little padding.

Documents longer than a sequence are cut at multiples of its length.  What to put
together depends only on how many pieces of each length there are: lengths are
placed longest first, each into the packs with the fewest tokens so far, and equal
packs are kept as one pattern with a count.  The patterns then say for the first,
second, ... piece of each length in which sequence and where it lies.

The driver holds one number per length and the patterns, which do not grow with
the documents.  Pieces are numbered where they were made, from counts per task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domainlex.llm.byte_bpe import SPLIT_PATTERN
from domainlex.llm.shingles import list_column
from domainlex.session import stage

#: The text that stands for the end of a document, and its id.
END_TEXT, END_TEXT_ID = "<|endoftext|>", 50256
#: Pieces of one length are numbered up to 2**RANK_BITS.
RANK_BITS = 48


class Run(NamedTuple):
    """Equal pieces side by side: ``times`` pieces of ``length`` tokens in each of ``packs`` sequences."""

    length: int
    first_rank: int
    times: int
    packs: int
    first_sequence: int
    offset: int


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """Patterns of packs for so many pieces of each length: ``(packs, ((length, times), ...))``."""
    open_packs: dict[int, dict[tuple, int]] = defaultdict(dict)

    def add(room: int, pattern: tuple, packs: int) -> None:
        if packs:
            open_packs[room][pattern] = open_packs[room].get(pattern, 0) + packs

    for length in sorted(histogram, reverse=True):
        left, room = histogram[length], capacity
        while left:
            while room >= length and not open_packs[room]:
                room -= 1
            if room < length:  # fits nowhere: fill new packs with pieces of this length
                times = capacity // length
                add(capacity - times * length, ((length, times),), left // times)
                if left % times:
                    add(capacity - left % times * length, ((length, left % times),), 1)
                break
            pattern, packs = open_packs[room].popitem()
            taken = min(left, packs)
            add(room, pattern, packs - taken)
            *others, (last, times) = pattern
            longer = (*others, (last, times + 1)) if last == length else (*pattern, (length, 1))
            add(room - length, longer, taken)
            left -= taken
    return [(packs, pattern) for patterns in open_packs.values() for pattern, packs in patterns.items()]


def runs(patterns: list[tuple[int, tuple[tuple[int, int], ...]]]) -> list[Run]:
    """Where the pieces of each length go, in the order of their numbers."""
    used: dict[int, int] = defaultdict(int)
    found, sequence = [], 0
    for packs, pattern in patterns:
        offset = 0
        for length, times in pattern:
            found.append(Run(length, used[length], times, packs, sequence, offset))
            used[length] += times * packs
            offset += times * length
        sequence += packs
    return sorted(found)


def pack_documents(documents: DataFrame, ranks: dict[bytes, int], capacity: int = 1024, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = True) -> DataFrame:
    """One row per piece: id, ``start, length, ids_crc32, doc_tokens, sequence_id, offset`` and ``token_ids``.

    ``ranks`` is a byte-level BPE vocabulary.  Every document's ids are followed by ``end_id``.  A null text
    counts as empty, so its only piece is that id.  Every row is packed, also with a repeated or a null id.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers; without ``keep_ids`` the ids
    themselves are left out, which saves storing them.  Other columns of ``documents`` are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    columns = f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, place bigint"
    pieces = stage(texts.mapInArrow(lambda batches: cut_texts(batches, ranks, capacity, end_id, keep_ids),
                                    columns + ", token_ids array<int>" * keep_ids), "pieces")
    counts = stage(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {row.length: row.pieces for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = np.array(runs(shortest_pack_first(histogram, capacity)), dtype=np.int64).reshape(-1, len(Run._fields))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("first") + F.col("place")).drop("first", "part", "place")
    kept = [name for name in ranked.columns if name not in ("id", "rank")]
    schema = ", ".join([f"`{id_column}` {kind}", *(f"{name} {ranked.schema[name].dataType.simpleString()}" for name in kept),
                        "sequence_id bigint, offset bigint"])
    return ranked.select("id", *kept, "rank").mapInArrow(lambda batches: place_pieces(batches, slots, id_column), schema)


def cut_texts(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], capacity: int, end_id: int,
              keep_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of every text, numbered per length within this task."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_TEXT: END_TEXT_ID})
    part, numbers = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
    for batch in batches:
        owners, starts, lengths, checks, totals, places, tokens = [], [], [], [], [], [], []
        for row, text in enumerate(batch.column("text")):
            ids = np.append(encoding.encode_to_numpy(text.as_py(), allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start:start + capacity]
                owners.append(row)
                starts.append(start)
                lengths.append(len(piece))
                checks.append(zlib.crc32(piece.tobytes()))
                totals.append(len(ids))
                places.append(numbers[len(piece)])
                numbers[len(piece)] += 1
                if keep_ids:
                    tokens.append(piece.astype(np.int32))
        columns = [batch.column("id").take(pa.array(owners, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, lengths, checks, totals)),
                   pa.array([part] * len(owners), pa.int32()), pa.array(places, pa.int64())]
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]
        if keep_ids:
            columns.append(list_column(tokens, pa.int32()))
            names.append("token_ids")
        yield pa.RecordBatch.from_arrays(columns, names)


def place_pieces(batches: Iterator[pa.RecordBatch], slots: np.ndarray, id_column: str) -> Iterator[pa.RecordBatch]:
    """Replace every piece's rank among those of its length by its sequence and its offset there.

    ``slots`` holds the runs, one per row, by length and first rank.
    """
    firsts = (slots[:, 0] << RANK_BITS) + slots[:, 1]
    for batch in batches:
        lengths, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        run = slots[np.searchsorted(firsts, (lengths << RANK_BITS) + rank, side="right") - 1]
        inside = rank - run[:, 1]
        sequence = run[:, 4] + inside // run[:, 2]
        offset = run[:, 5] + inside % run[:, 2] * lengths
        names = [id_column if name == "id" else name for name in batch.schema.names if name != "rank"]
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i, name in enumerate(batch.schema.names) if name != "rank"),
                                          pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])
