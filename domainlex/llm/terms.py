"""Terms of a text: runs of ASCII letters, digits and characters beyond ASCII, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of terms stay, all others become spaces. In UTF-8, characters beyond ASCII consist of bytes from 128 on.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def column_terms(texts: pa.Array) -> Iterator[list[bytes]]:
    """The terms of each text of a column; a null text has none. Only one text at a time is held as Python objects."""
    for text in texts.cast(pa.large_binary()):
        yield split_terms(text.as_py() or b"")
