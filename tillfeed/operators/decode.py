"""Decoding fixed-width bodies into typed columns.

Every field is a ``substring`` of the body at the positions its layout
declares, converted by the lenient or the strict rule (see
:mod:`tillfeed.functions.numbers`).  The whole decode is one narrow projection
over the input, so it pipelines with the scan and the sink in a single stage,
for batch and streaming frames alike.

Modes:

* ``lenient``: a field that does not parse is 0; a body shorter than the
  layout needs gives the default row (zeros and empty strings) with the error
  ``bad_length``.
* ``strict``: numbers are trimmed and must parse; otherwise the error is
  ``bad_number`` (or ``bad_length`` for a short body) and all fields are null.

``exact=True`` keeps float fields as exact decimals (``DECIMAL(width, n)``),
unrounded, instead of 32-bit floats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.numbers import exact_decimal, finish_stage, parse_stage
from tillfeed.functions.text import jvm_trim
from tillfeed.layout import Field, Layout
from tillfeed.operators.envelope import BAD_LENGTH, BAD_NUMBER

LENIENT = "lenient"
STRICT = "strict"


def _position(pos: int, length: Column | int) -> Column | int:
    """Absolute 1-based position of a declared one (0 and below count from the end)."""
    if pos > 0:
        return pos
    if isinstance(length, int):
        return length + pos
    return length + F.lit(pos)


def cut(body: Column, f: Field, length: Column | int | None = None) -> Column:
    """The raw text of one field, untrimmed."""
    if not f.from_end:
        return F.substring(body, f.start, f.end - f.start + 1)
    if length is None:
        length = F.length(body)
    start = _position(f.start, length)
    end = _position(f.end, length)
    if isinstance(start, int) and isinstance(end, int):
        return F.substring(body, start, max(end - start + 1, 0))
    start_c = start if isinstance(start, Column) else F.lit(start)
    end_c = end if isinstance(end, Column) else F.lit(end)
    return body.substr(start_c, F.greatest(end_c - start_c + F.lit(1), F.lit(0)))


def split_fields(df: DataFrame, layout: Layout, body: str = "body",
                 length: Column | int | None = None) -> DataFrame:
    """Cut ``body`` into the layout's fields as raw text columns."""
    b = F.col(body)
    return df.select("*", *[cut(b, f, length).alias(f.name) for f in layout.fields])


def parsed_value(raw: Column, f: Field, mode: str, exact: bool = False) -> Column:
    """First projection of :func:`decode`: trimmed text, parsed number or exact decimal."""
    if not f.numeric:
        return jvm_trim(raw)
    if exact and f.data_type == "float":
        return exact_decimal(raw, f.width or 38, f.implied_decimals)
    return parse_stage(raw, f.data_type, mode)


def finished_value(parsed: Column, f: Field, mode: str, exact: bool = False) -> Column:
    """Second projection of :func:`decode`: scaling, rounding and lenient zeros."""
    if not f.numeric:
        return parsed
    if exact and f.data_type == "float":
        if mode == LENIENT:
            return F.coalesce(parsed, F.lit(0).cast(output_type(f, exact)))
        return parsed
    return finish_stage(parsed, f.data_type, mode, f.implied_decimals, f.round_places)


def default_value(f: Field, exact: bool = False) -> Column:
    """The default row's value: 0 for numbers, '' for text."""
    if not f.numeric:
        return F.lit("")
    if exact and f.data_type == "float":
        return F.lit(0).cast(f"decimal({f.width or 38},{f.implied_decimals})")
    return F.lit(0).cast(f.spark_type)


def output_type(f: Field, exact: bool = False) -> str:
    if exact and f.data_type == "float":
        return f"decimal({f.width or 38},{f.implied_decimals})"
    return f.spark_type


def decode(df: DataFrame, layout: Layout, mode: str = LENIENT, body: str = "body",
           length: Column | int | None = None, exact: bool = False,
           error: str = "body_error") -> DataFrame:
    """Add the layout's typed columns and a ``body_error`` column.

    ``length`` is the body length to measure end-anchored fields from: an int
    when every body has the same length (message bodies are 400 characters),
    else a column; by default the length of ``body``.
    """
    if mode not in (LENIENT, STRICT):
        raise ValueError(f"unknown mode {mode!r}")
    b = F.col(body)
    n = length if length is not None else F.length(b)
    too_short = (F.lit(n) if isinstance(n, int) else n) < F.lit(layout.min_length)

    raw = df.select("*", too_short.alias("_short"),
                    *[cut(b, f, n).alias(f"_raw_{f.name}") for f in layout.fields])
    parsed = raw.select(
        *df.columns, "_short",
        *[parsed_value(F.col(f"_raw_{f.name}"), f, mode, exact).alias(f"_parsed_{f.name}")
          for f in layout.fields])
    typed = parsed.select(
        *df.columns, "_short",
        *[finished_value(F.col(f"_parsed_{f.name}"), f, mode, exact).alias(f.name)
          for f in layout.fields])
    if mode == LENIENT:
        short = F.col("_short")
        return typed.select(
            *df.columns,
            *[F.when(short, default_value(f, exact)).otherwise(F.col(f.name))
              .cast(output_type(f, exact)).alias(f.name) for f in layout.fields],
            F.when(short, F.lit(BAD_LENGTH)).alias(error))
    failed = F.lit(False)
    for f in layout.numeric_fields:
        failed = failed | F.col(f.name).isNull()
    err = F.when(F.col("_short"), F.lit(BAD_LENGTH)).when(failed, F.lit(BAD_NUMBER))
    # The error depends on every numeric field.  Producing it from a one-row
    # generator keeps a later filter on it from being pushed below, where the
    # optimizer would inline every field's conversion into the filter.
    flagged = typed.select(*df.columns, *layout.names, F.explode(F.array(err)).alias(error))
    return flagged.select(
        *df.columns,
        *[F.when(F.col(error).isNull(), F.col(f.name)).cast(output_type(f, exact)).alias(f.name)
          for f in layout.fields],
        error)
