"""Value cleaning shared by the silver build and the null handlers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


# White space as Unicode defines it: tab, line feed, vertical tab, form feed, carriage return,
# the four information separators, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_white_space(c: str | Column) -> Column:
    """Text with surrounding white space (any Unicode white space) removed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def trimmed_or_null(c: str | Column) -> Column:
    """Text with surrounding white space removed; empty text becomes NULL."""
    t = strip_white_space(c)
    return F.when(F.length(t) > 0, t)
