"""Words of UTF-8 texts: runs of bytes without ASCII white space; and long texts in parts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_ANY_SPACE = re.compile(r"\s")


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The texts of a batch in UTF-8; null counts as empty."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All words of a text in order, about ``size`` bytes at a time, so that a very long text isn't split up at once."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end].split()
        start = end


def slices(text: str, size: int = 1 << 20) -> Iterator[str]:
    """The text in parts of about a million characters that end at white space, to bound memory."""
    at = 0
    while len(text) - at > size:
        cut = _ANY_SPACE.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]
