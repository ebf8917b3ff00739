"""Number parsing, scaling and rounding as Spark column expressions.

Two parsing rules exist side by side:

* lenient: integers are read from the raw text as it is (no trimming), so a
  space-padded field is not a number; a field that does not parse becomes 0.
* strict: the text is trimmed first, and a field that does not parse is an
  error for the whole record (the expression returns null, and the caller
  records the failure).

Floats are 32-bit.  Scaling divides by 10^n in float arithmetic, and rounding
acts on the float's exact binary value with ties away from zero, so the
factor text ``0011450`` becomes 1.14 at two places, not 1.15.

Everything here is a built-in expression, so it runs inside whole-stage code
generation; ``try_cast`` keeps ANSI mode from failing a task on bad text.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillfeed.functions.text import jvm_trim

# Optionally signed ASCII digits, nothing else (\z: no trailing newline).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# From 2^23 on, a 32-bit float has no fraction to round.
WHOLE_FLOATS = float(2 ** 23)

_INT_TYPES = {"int": "int", "long": "bigint"}


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_PATTERN)


def is_decimal_number(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def parse_integer(c: Column, data_type: str) -> Column:
    """Optionally signed ASCII digits that fit the type, else null."""
    return F.when(is_integer_text(c), c.try_cast(_INT_TYPES[data_type]))


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_float(c: Column) -> Column:
    """A finite decimal number as the nearest 32-bit float, else null."""
    v = F.when(is_decimal_number(c), c.try_cast("float"))
    return F.when(_finite(v), v)


def scale_float(c: Column, implied_decimals: int) -> Column:
    """Divide by 10^n and keep the 32-bit result.

    Spark divides in double; narrowing the double quotient of two floats gives
    the same value as a float division, because a double has more than twice
    the precision of a float.
    """
    if not implied_decimals:
        return c
    return (c / F.lit(10 ** implied_decimals)).cast("float")


def round_half_up(c: Column, places: int) -> Column:
    """Round a float's exact value half away from zero; NaN and infinity give 0.

    A float has 24 significant bits, so its double value times 10^places
    (places up to 4) is exact in a double, and so is adding one half below
    2^52: ``floor(|x| * 10^p + 0.5)`` is the exact half-up rounding, with no
    decimal conversion.  Dividing back gives the double nearest to the rounded
    decimal, which is then narrowed to the nearest float.
    """
    if places > 4:
        rounded = F.round(c.cast("double"), places).cast("float")
    else:
        d = c.cast("double")
        scale = float(10 ** places)
        units = F.floor(F.abs(d) * F.lit(scale) + F.lit(0.5)).cast("double")
        rounded = (F.signum(d) * units / F.lit(scale)).cast("float")
    rounded = F.when(F.abs(c) >= F.lit(WHOLE_FLOATS), c).otherwise(rounded)
    return F.when(c.isNull(), None).when(_finite(c), rounded).otherwise(F.lit(0.0).cast("float"))


def lenient_float(raw: Column, implied_decimals: int, places: int | None) -> Column:
    """Trimmed text as a float, scaled and rounded; anything unreadable is 0."""
    value = F.coalesce(parse_float(jvm_trim(raw)), F.lit(0.0).cast("float"))
    scaled = scale_float(value, implied_decimals)
    return scaled if places is None else round_half_up(scaled, places)


def strict_float(raw: Column, implied_decimals: int, places: int | None) -> Column:
    """Trimmed text as a float, scaled and rounded; null when it does not parse."""
    value = parse_float(jvm_trim(raw))
    scaled = scale_float(value, implied_decimals)
    return scaled if places is None else round_half_up(scaled, places)


def parse_stage(raw: Column, data_type: str, mode: str) -> Column:
    """First half of a conversion: the parsed value, or null when the text does not parse.

    Lenient integers are read untrimmed; everything else is trimmed first.
    Floats are parsed but not yet checked, scaled or rounded.  Splitting the
    conversion over two projections lets the rest reference the parsed value
    many times while the text is parsed once.
    """
    if data_type == "float":
        text = jvm_trim(raw)
        return F.when(is_decimal_number(text), text.try_cast("float"))
    return parse_integer(raw if mode == "lenient" else jvm_trim(raw), data_type)


def finish_stage(parsed: Column, data_type: str, mode: str, implied_decimals: int = 0,
                 places: int | None = None) -> Column:
    """Second half of a conversion: finiteness, scaling, rounding, and zero for failures in lenient mode."""
    if data_type == "float":
        value = F.when(_finite(parsed), parsed)
        if mode == "lenient":
            value = F.coalesce(value, F.lit(0.0).cast("float"))
        scaled = scale_float(value, implied_decimals)
        return scaled if places is None else round_half_up(scaled, places)
    if mode == "lenient":
        return F.coalesce(parsed, F.lit(0).cast(_INT_TYPES[data_type]))
    return parsed


def lenient_number(raw: Column, data_type: str, implied_decimals: int = 0,
                   places: int | None = None) -> Column:
    """Lenient conversion of one raw field: failures become zero."""
    if data_type == "float":
        return lenient_float(raw, implied_decimals, places)
    return F.coalesce(parse_integer(raw, data_type), F.lit(0).cast(_INT_TYPES[data_type]))


def strict_number(raw: Column, data_type: str, implied_decimals: int = 0,
                  places: int | None = None) -> Column:
    """Strict conversion of one raw field: trimmed, and null when it fails."""
    if data_type == "float":
        return strict_float(raw, implied_decimals, places)
    return parse_integer(jvm_trim(raw), data_type)


def exact_decimal(raw: Column, width: int, implied_decimals: int) -> Column:
    """Trimmed digits divided by 10^n exactly, as DECIMAL(width, n); else null."""
    text = jvm_trim(raw)
    whole = F.when(is_integer_text(text), text.try_cast(f"decimal({width},0)"))
    if implied_decimals:
        whole = whole * F.lit(Decimal(1).scaleb(-implied_decimals))
    return whole.cast(f"decimal({width},{implied_decimals})")
