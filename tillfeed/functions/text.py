"""Text column helpers.

The records come from JVM producers, so "trimmed" means what ``String.trim``
does there: every character from U+0000 to U+0020 is removed from both ends,
tabs and line breaks included.  Spark's one-argument ``trim`` only strips
spaces, so an explicit character set is passed to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM string trim removes.
BLANKS = "".join(chr(i) for i in range(0x21))


def jvm_trim(c: Column) -> Column:
    """Remove U+0000..U+0020 from both ends; an all-blank value becomes ''.

    Spaces are stripped first with the plain ``trim``, which is a fast scan;
    ``btrim`` with the full character set then only sees the short remainder.
    Both strip subsets of the same set, so the result is the same as one
    ``btrim`` with the full set, without its per-character set lookup over long
    blank padding.
    """
    return F.btrim(F.trim(c), F.lit(BLANKS))


def utf8_text(c: Column) -> Column:
    """Binary message value as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(c.cast("string"))


def first_line(c: Column) -> Column:
    """The characters before the first line break (CR, LF, U+0085, U+2028, U+2029)."""
    return F.regexp_extract(c, "^[^\\r\\n\\u0085\\u2028\\u2029]*", 0)
