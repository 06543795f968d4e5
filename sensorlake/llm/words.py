"""Word splitting and hashing over Arrow string columns, whole batches at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _table(is_word) -> bytes:
    """Byte map: A-Z to a-z, bytes that are not part of words to a space."""
    return bytes(b if is_word(b) else 0x20 for b in bytes(range(256)).lower())


#: Words are runs of anything but ASCII white space, letters kept as they are.
SPACED = bytes(0x20 if b in b"\t\n\v\f\r" else b for b in range(256))
#: Words are runs of digits, letters (A-Z folded) and non-ASCII characters.
ALPHANUMERIC = _table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
#: The same without digits.
LETTERS = _table(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, row offsets, bytes) of consecutive row ranges of a string column.

    A null counts as an empty text.  Each range holds at most ``SLICE_BYTES``
    bytes unless a single text is longer.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE | np.uint64(1), np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


def word_hashes(offsets: np.ndarray, data: np.ndarray, table: bytes, *stems: int) -> tuple[np.ndarray, ...]:
    """64-bit hashes of all words of some texts, and the number of words before each text.

    The last array has one entry more than there are texts, so text ``i``
    owns the hashes from ``counts[i]`` to ``counts[i + 1]``.  For each number
    in ``stems`` there is one more array, before the last: hashes of the words' first so many bytes.
    """
    data = np.frombuffer(table, np.uint8)[data]
    inside = data != 0x20
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    start[cut] = inside[cut]
    first = np.flatnonzero(start)
    counts = np.searchsorted(first, offsets)
    if not len(first):
        return *[np.zeros(0, np.uint64)] * (1 + len(stems)), counts
    at = np.flatnonzero(inside)
    bounds = np.searchsorted(at, first)
    within = at - np.repeat(first, np.diff(np.append(bounds, len(at))))
    values = _BYTE_VALUES[data[at]] * _powers(int(within.max()) + 1)[within]
    hashes = [mix(np.add.reduceat(values, bounds))]
    for n in stems:
        hashes.append(mix(np.add.reduceat(np.where(within < n, values, np.uint64(0)), bounds) + np.uint64(n)))
    return *hashes, counts


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word; runs may cross texts."""
    size = max(0, len(words) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * _STEP + words[i : i + size]
    return mix(out)


def owners(counts: np.ndarray, n: int = 1) -> np.ndarray:
    """Text number of each run of ``n`` words, -1 for a run that crosses into the next text."""
    text = np.repeat(np.arange(len(counts) - 1), np.diff(counts))
    size = max(0, len(text) - n + 1)
    return np.where(text[:size] == text[n - 1 : n - 1 + size], text[:size], -1)
