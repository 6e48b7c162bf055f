"""Lower-case words of whole texts, as letters, digits and everything beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A-Z become a-z, and every other ASCII character but a-z and 0-9 becomes a space.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes | None) -> bytes:
    """The words of a UTF-8 text, each followed by one space but the last."""
    return b" ".join(text.translate(TO_WORDS).split()) if text else b""


def in_portions(column: pa.Array, size: int = 16 << 20) -> Iterator[slice]:
    """Cuts a binary column into runs of about `size` bytes, or of one value that is longer."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
        yield slice(start, max(end, start + 1))
        start = max(end, start + 1)


class WordCounts(NamedTuple):
    """How often each text holds each of its words; one entry per text and distinct word."""

    text: np.ndarray
    word: np.ndarray
    count: np.ndarray
    words: pa.Array  # what the numbers in `word` mean
    lengths: np.ndarray  # words of each text, repeats included


def count_words(texts: pa.Array) -> WordCounts:
    """Count the words of UTF-8 texts (binary, nulls have none)."""
    plain = pa.array([t.as_py().translate(TO_WORDS) if t.is_valid else b"" for t in texts], pa.large_binary())
    parts = pc.ascii_split_whitespace(plain.cast(pa.large_string(), safe=False))
    coded = parts.flatten().dictionary_encode()
    text = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy(zero_copy_only=False))
    code, size = coded.indices.to_numpy(), max(1, len(coded.dictionary))
    blank = pc.index(coded.dictionary, pa.scalar("", pa.large_string())).as_py()  # beside spaces at the ends
    if blank >= 0:
        text, code = text[code != blank], code[code != blank]
    pairs, count = np.unique(text * size + code, return_counts=True)
    return WordCounts(pairs // size, pairs % size, count, coded.dictionary, np.bincount(text, minlength=len(texts)))
