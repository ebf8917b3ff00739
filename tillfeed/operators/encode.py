"""From table rows back to fixed-width record bodies: the reverse of decoding.

Numbers lose their decimal point and are padded with zeros; text is padded with
blanks.  A value that its field cannot hold makes the whole row a misfit, since a
cut number or a shifted body would be read back as something else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfeed.layout import Field, Layout
from tillfeed.operators.envelope import BODY_LENGTH

LINE_BREAK = "[\\r\\n\\u0085\\u2028\\u2029]"
STAMP = Field("rtimestamp", "long", 1, 14)


def span(field: Field, length: int = BODY_LENGTH) -> tuple[int, int]:
    """First and last character of a field, counted from the start of a body of ``length``."""
    return tuple(p if p > 0 else length + p for p in (field.start, field.end))


def _whole(value: Column, field: Field) -> Column:
    """The value without its decimal point, halves rounded away from zero; null if no long can hold it."""
    if field.data_type != "float":
        return F.coalesce(value.cast("bigint"), F.lit(0))
    # A float has 24 significant bits, so a double holds it times a small power of ten exactly.
    scaled = F.coalesce(value.cast("double"), F.lit(0.0)) * 10.0 ** field.implied_decimals
    return (F.signum(scaled) * F.floor(F.abs(scaled) + 0.5).cast("double")).try_cast("bigint")


def misfit(value: Column, field: Field) -> Column:
    """Why a value does not fit its field: ``not_finite``, ``line_break`` or ``too_wide``; null if it fits."""
    first, last = span(field)
    if not field.numeric:
        return (F.when(value.rlike(LINE_BREAK), "line_break")
                .when(F.char_length(value) > last - first + 1, "too_wide"))
    too_wide = F.coalesce(F.length(_whole(value, field).cast("string")) > last - first + 1, F.lit(True))
    if field.data_type != "float":
        return F.when(too_wide, "too_wide")
    not_finite = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(not_finite, "not_finite").when(too_wide, "too_wide")


def field_text(value: Column, field: Field) -> Column:
    """The characters of one field; null if the value does not fit."""
    first, last = span(field)
    width = last - first + 1
    if not field.numeric:
        text = F.rpad(F.coalesce(value, F.lit("")), width, " ")
    else:
        whole = _whole(value, field)
        digits = F.ltrim(whole.cast("string"), F.lit("-"))
        text = F.when(whole < 0, F.concat(F.lit("-"), F.lpad(digits, width - 1, "0"))).otherwise(F.lpad(digits, width, "0"))
    return F.when(misfit(value, field).isNull(), text)


def encode_message(layout: Layout, source: str) -> Column:
    """A row's enveloped message, from ``rtimestamp`` and the layout's columns; null if any value does not fit."""
    parts, done = [F.lit(f"ac01_{source}_m"), field_text(F.col(STAMP.name), STAMP), F.lit("|")], 0
    for field in sorted(layout.fields, key=span):
        first, last = span(field)
        if first <= done:
            raise ValueError(f"field {field.name} overlaps the one before it")
        parts += [F.lit(" " * (first - done - 1)), field_text(F.col(field.name), field)]
        done = last
    return F.concat(*parts, F.lit(" " * (BODY_LENGTH - done)))


def misfit_reason(layout: Layout) -> Column:
    """The first column whose value does not fit, and why: ``filler: line_break``."""
    return F.coalesce(*[F.concat(F.lit(f"{f.name}: "), misfit(F.col(f.name), f)) for f in (STAMP, *layout.fields)])
