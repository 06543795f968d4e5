"""Rearrange documents for fill-in-the-middle training, by a piece table.

A document is a row of descriptors over two buffers that never change: its text and the
marks ``<P>``, ``<S>`` and ``<M>``.  Cutting it into prefix, middle and suffix splits
descriptors, and an arrangement permutes them; no text is copied until the result is
written.  The inverse permutation restores the document, and hashes read the descriptors one by one.

Units are words with the white space before them; white space that closes a text is a unit of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import text_slices

MARKS = b"<P><S><M>"
MARK_SIZE = 3
TEXT, MARK = 0, 1

#: Order of the pieces prefix, middle, suffix, <P>, <S> and <M> in each form.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

#: Percentage of documents that are rearranged, and of these the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80


class PieceTable:
    """A text as descriptors ``(buffer, start, end)`` in reading order."""

    def __init__(self, text: memoryview | bytes) -> None:
        self.buffers = (memoryview(text), memoryview(MARKS))
        self.pieces = [(TEXT, 0, len(text))]

    def cut(self, place: int) -> None:
        """Split the piece that holds the byte ``place``; one of its parts may be empty."""
        for i, (buffer, start, end) in enumerate(self.pieces):
            if place <= end - start:
                self.pieces[i : i + 1] = [(buffer, start, start + place), (buffer, start + place, end)]
                return
            place -= end - start
        raise IndexError("cut behind the end of the text")

    def mark(self) -> None:
        """Append the three marks as pieces."""
        self.pieces += [(MARK, i, i + MARK_SIZE) for i in range(0, len(MARKS), MARK_SIZE)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def parts(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self.parts())


def has_marks(text: bytes) -> bool:
    return any(MARKS[i : i + MARK_SIZE] in text for i in range(0, len(MARKS), MARK_SIZE))


def arranged(text: memoryview | bytes, first: int, second: int, form: str) -> PieceTable:
    """The text in one of ``FORMS``, cut at two ascending bytes."""
    table = PieceTable(text)
    table.cut(second)
    table.cut(first)
    table.mark()
    table.arrange(FORMS[form])
    return table


def restored(output: bytes, form: str) -> PieceTable:
    """The document behind an arranged text."""
    table = PieceTable(output)
    if form in FORMS:
        order = FORMS[form]
        marks = [MARKS[(i - 3) * MARK_SIZE : (i - 2) * MARK_SIZE] for i in order if i >= 3]
        at = 0
        places = []
        for m in marks:
            at = output.index(m, at)
            places += [at, at + MARK_SIZE]
        for place in reversed(places[1:]):
            table.cut(place)
        table.arrange(np.argsort(order)[:3])
    return table


def _unit_ends(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte behind each unit of some texts, and the number of units before each text."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    end = ~space
    end[:-1] &= space[1:]
    end[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(end) + 1
    return ends, np.searchsorted(ends, offsets, "right")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``(id, n_units, form, prefix_chars, middle_chars, output, output_sha256)`` for every row.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm``
    (suffix, prefix, middle).  Cuts and form follow from the seed and the id alone, so reruns
    agree and repeated rows come out alike.  Texts that are empty, null or contain a mark stay
    plain, with null lengths; a null id counts as an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_pylist()
            for row, offsets, data in text_slices(batch.column(1)):
                ends, before = _unit_ends(offsets, data)
                chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                whole = memoryview(np.ascontiguousarray(data))
                out = []
                for i, (start, stop) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    n = int(before[i + 1] - before[i])
                    h1, h2, h3, h4 = (int(keys[row + i][j : j + 8], 16) for j in (0, 8, 16, 24))
                    text = whole[start:stop]
                    if not n or h3 % 100 >= rearranged or has_marks(bytes(text)):
                        table = PieceTable(text)
                        out.append((n, "plain", None, None, bytes(table), table.sha256()))
                        continue
                    form = "spm" if h4 % 100 < suffix_first else "psm"
                    first, second = (int(ends[before[i] + k - 1]) if k else start for k in sorted((h1 % (n + 1), h2 % (n + 1))))
                    table = arranged(text, first - start, second - start, form)
                    out.append((n, form, chars[first] - chars[start], chars[second] - chars[first], bytes(table), table.sha256()))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(out)), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                    ["id", "n_units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.sha2(key, 256).alias("key"))
    return rows.mapInArrow(arrange, f"id {kind}, n_units long, form string, prefix_chars long, middle_chars long, "
                                    "output string, output_sha256 string")


def restore(rows: DataFrame, output_col: str = "output", form_col: str = "form", restored_col: str = "restored") -> DataFrame:
    """Adds the original text of each arranged one; null stays null."""

    @F.pandas_udf("string")
    def original(outputs, forms):
        import pandas as pd

        return pd.Series([None if o is None else bytes(restored(o.encode(), f)).decode() for o, f in zip(outputs, forms)], dtype=object)

    return rows.withColumn(restored_col, original(output_col, form_col))
