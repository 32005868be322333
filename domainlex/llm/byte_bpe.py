"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every byte prefix of a piece has exactly one last token with which its BPE
encoding can end.  Storing that token for each prefix gives the encoding of
any prefix by walking back, so appending bytes only adds entries, and after an
edit the entries before it stay valid.

A token may end a prefix if it fits behind the last token of the shorter
prefix, that is, if BPE would leave the two side by side when it encodes their
joined bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: How the rank files' vocabulary cuts a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces and token pairs that a worker remembers; when full, it starts anew.
REMEMBERED = 1_000_000
#: Longer pieces are encoded each time.
REMEMBERED_CHARS = 40
#: Texts that are held as Python objects at a time.
ROWS = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a local file with a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks of tokens, and which tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Finds all tokens that end at a position; bytes are written as the characters with their values.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.neighbours: dict[tuple[int, int], bool] = {}

    def merged(self, piece: bytes) -> list[int]:
        """Plain BPE by repeated merging of the pair with the lowest rank; for short input."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) + 1), i) for i in range(len(parts) - 1))
            if rank > len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fit(self, left: int, right: int) -> bool:
        found = self.neighbours.get((left, right))
        if found is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            found = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self.neighbours[left, right] = found
        return found


class PrefixEncoding:
    """The BPE encoding of one piece, kept for all of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", []
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; stored prefixes stay as they are."""
        last, known, fit = self.last, self.vocabulary.neighbours, self.vocabulary.fit
        start = max(0, len(last) - self.vocabulary.longest)
        self.piece += more
        for at, (token, length) in self.vocabulary.endings.iter(self.piece[start:].decode("latin-1")):
            end = start + at + 1
            if end > len(last):
                before = end - length
                if not before or known.get(pair := (last[before - 1], token)) or pair not in known and fit(*pair):
                    last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; only prefixes that reach beyond ``start`` are encoded anew."""
        rest = new + self.piece[end:]
        self.piece, self.last = self.piece[:start], self.last[:start]
        self.append(rest)

    def ids(self, length: int | None = None) -> list[int]:
        """Token ids of the whole piece or of its first ``length`` bytes."""
        at, found = len(self.piece) if length is None else length, []
        while at:
            token = self.last[at - 1]
            found.append(token)
            at -= len(self.vocabulary.tokens[token])
        return found[::-1]


class Tokenizer(dict):
    """Encodes texts piece by piece; as a dict, it remembers the ids of short pieces."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.vocabulary, self.pieces = Vocabulary(ranks), regex.compile(pattern)

    def __missing__(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = [whole] if whole is not None else PrefixEncoding(self.vocabulary, data).ids()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.pieces.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


def _tokenizer(shared: dict, pattern: str) -> Tokenizer:
    """One tokenizer per worker process: it stays with the broadcast ranks, which tasks of a worker share."""
    if "tokenizer" not in shared:
        shared["tokenizer"] = Tokenizer(shared["ranks"], pattern)
    return shared["tokenizer"]


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "token_ids",
                 pattern: str = SPLIT_PATTERN, decoded_column: str | None = None) -> DataFrame:
    """All columns of ``documents`` but the text, and its token ids. A null text has no tokens.

    With ``decoded_column``, the ids are also decoded again, for a check against the text.  The
    vocabulary, at most a few megabytes, is broadcast.  Columns already named like the new ones are
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"ranks": ranks})
    others = [name for name in documents.columns if name not in (text_column, ids_column, decoded_column)]
    names = [*others, ids_column, *([decoded_column] if decoded_column else [])]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, pattern)
        for batch in small_batches(batches):
            ids = [tokenizer.encode(text or "") for text in batch.column(text_column).to_pylist()]
            decoded = [pa.array(map(tokenizer.decode, ids), pa.binary())] if decoded_column else []
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(ids, pa.list_(pa.int32())), *decoded], names)

    schema = StructType([*(documents.schema[name] for name in others), StructField(ids_column, ArrayType(IntegerType())),
                         *([StructField(decoded_column, BinaryType())] if decoded_column else [])])
    return documents.select(*(f"`{name}`" for name in [*others, text_column])).mapInArrow(rows, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for. Null ids give no bytes; unknown ids are an error."""
    shared = encoded.sparkSession.sparkContext.broadcast({"ranks": ranks})
    others = [name for name in encoded.columns if name != bytes_column]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, SPLIT_PATTERN)
        for batch in small_batches(batches):
            texts = [tokenizer.decode(ids or []) for ids in batch.column(ids_column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(texts, pa.binary())], [*others, bytes_column])

    kept = encoded.select(*(f"`{name}`" for name in others))
    return kept.mapInArrow(rows, StructType([*kept.schema, StructField(bytes_column, BinaryType())]))
