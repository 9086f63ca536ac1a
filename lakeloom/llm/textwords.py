"""Words and word hashes of whole columns of text, computed on UTF-8 bytes with numpy.

The texts of one Arrow batch are joined into one buffer, so the cost per document is
small; the buffer is handled in slices, so the memory stays bounded however long a
text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BATCH_BYTES = 4 << 20

_RNG = np.random.default_rng(20240611)
_BASE = int(_RNG.integers(1 << 62, dtype=np.int64)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, size=256, dtype=np.int64).astype(np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z


def word_bytes(separators: bytes) -> np.ndarray:
    """A 256-entry table that is true for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators, dtype=np.uint8)] = False
    return table


# Words of letters, digits and all non-ASCII characters.
ALNUM_WORDS = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
ALNUM_WORDS[65:91] = True  # A-Z are lower-cased first
# Words between spaces, tabs and line ends.
SPACED_WORDS = word_bytes(bytes([0x20, *range(0x09, 0x0E)]))


def powers_of(factor: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``factor`` modulo 2**64."""
    steps = np.full(size, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of several documents: byte ranges, hashes, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry more than documents

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _slice_end(data: np.ndarray, start: int, table: np.ndarray) -> int:
    """The end of a slice from ``start``, moved so that it cuts no word."""
    end = min(start + SLICE_BYTES, len(data))
    back = end
    while back > start and back < len(data) and table[data[back - 1]]:
        step = max(start, back - 4096)
        gaps = np.flatnonzero(~table[data[step:back]])
        if len(gaps):
            return step + int(gaps[-1]) + 1
        back = step
    if back > start:
        return back
    while end < len(data):  # one word fills the slice: go on to its end
        gaps = np.flatnonzero(~table[data[end:end + SLICE_BYTES]])
        if len(gaps):
            return end + int(gaps[0]) + 1
        end = min(end + SLICE_BYTES, len(data))
    return end


def words_of(texts: list[bytes | None], table: np.ndarray) -> Words:
    """Find and hash the words of each text; a null text has none."""
    texts = [text or b"" for text in texts]
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    starts, ends, hashes = [], [], []
    powers = inverses = np.zeros(0, dtype=np.uint64)
    at = 0
    while at < len(data):
        to = _slice_end(data, at, table)
        piece = data[at:to]
        inside = np.zeros(len(piece) + 2, dtype=np.int8)
        inside[1:-1] = table[piece]
        edges = np.flatnonzero(np.diff(inside))
        begin, end = edges[::2], edges[1::2]
        if len(powers) <= len(piece):
            size = max(min(len(data), SLICE_BYTES), len(piece)) + 1
            powers, inverses = powers_of(_BASE, size), powers_of(_INVERSE, size)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers[:len(piece)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * inverses[begin]
                          + (end - begin).astype(np.uint64)))
        starts.append(begin + at)
        ends.append(end + at)
        at = to
    joined = [np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
              for parts, kind in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    first = np.concatenate([[0], np.searchsorted(joined[0], text_ends)]).astype(np.int64)
    return Words(data, *joined, first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for shift in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[shift:shift + count]
    return mix(total + np.uint64(size))


def document_windows(words: Words, size: int) -> np.ndarray:
    """True for each window start whose ``size`` words lie in one document."""
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=bool)
    document = words.document_of_word()
    return document[:count] == document[size - 1:]


def small_batches(batch: pa.RecordBatch, text: str = "text",
                  limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one document."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
    start, size = 0, 0
    for row, length in enumerate(pc.binary_length(column).to_pylist()):
        length = length or 0
        if row > start and size + length > limit:
            yield batch.slice(start, row - start), column.slice(start, row - start).to_pylist()
            start, size = row, 0
        size += length
    if start < len(column):
        yield batch.slice(start), column.slice(start).to_pylist()
