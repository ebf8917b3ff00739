"""Column-cleaning operators over whole DataFrames.

Each takes a frame and the columns to treat and returns the frame with those
columns replaced, so they chain with ``DataFrame.transform``.  They are the
DataFrame-level face of :mod:`tillfeed.functions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.numbers import (
    exact_decimal,
    finish_stage,
    parse_stage,
    round_half_up,
    scale_float,
)
from tillfeed.functions.text import jvm_trim

LENIENT = "lenient"
STRICT = "strict"


def _replace(df: DataFrame, new: dict[str, Column], extra: list[Column] | None = None) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(c) for c in df.columns], *(extra or []))


def cast_columns(df: DataFrame, types: dict[str, str], mode: str = LENIENT,
                 error: str = "error") -> DataFrame:
    """Convert text columns to ``int``, ``long`` or ``float``.

    Lenient: a value that does not convert becomes 0 (integers are read
    untrimmed, so space padding does not convert).  Strict: values are trimmed
    first, a failure (or a missing value) is null, and ``error`` names the
    first failing column in the order given.
    """
    parsed = _replace(df, {c: parse_stage(F.col(c), t, mode) for c, t in types.items()})
    finished = _replace(parsed, {c: finish_stage(F.col(c), t, mode) for c, t in types.items()})
    if mode == LENIENT:
        return finished
    first = F.lit(None).cast("string")
    for c in reversed(list(types)):
        first = F.when(F.col(c).isNull(), F.lit(c)).otherwise(first)
    return finished.select("*", first.alias(error))


def scale_columns(df: DataFrame, scales: dict[str, int], exact: bool = False,
                  width: int = 18) -> DataFrame:
    """Divide numeric columns by 10^n: as 32-bit floats, or exactly as decimals from text."""
    if exact:
        return _replace(df, {c: exact_decimal(F.col(c), width, n) for c, n in scales.items()})
    return _replace(df, {c: scale_float(F.col(c).try_cast("float"), n) for c, n in scales.items()})


def round_columns(df: DataFrame, places: dict[str, int]) -> DataFrame:
    """Round float columns half away from zero on their exact values; NaN and infinity give 0."""
    return _replace(df, {c: round_half_up(F.col(c).try_cast("float"), p) for c, p in places.items()})


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip U+0000..U+0020 from both ends of text columns; blank becomes ''."""
    return _replace(df, {c: jvm_trim(F.col(c)) for c in columns})


def with_stamp(df: DataFrame, stamp: int | str | Column, name: str = "rtimestamp") -> DataFrame:
    """Append one stamp to every row: a constant, or a column such as one cut from a file name."""
    value = stamp if isinstance(stamp, Column) else F.lit(stamp)
    return df.withColumn(name, value.cast("bigint"))
