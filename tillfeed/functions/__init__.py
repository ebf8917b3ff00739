"""Column functions: lenient and strict number parsing, scaling, rounding, trimming."""

from tillfeed.functions.numbers import (
    exact_decimal,
    is_decimal_number,
    is_integer_text,
    lenient_float,
    lenient_number,
    parse_integer,
    round_half_up,
    scale_float,
    strict_float,
    strict_number,
)
from tillfeed.functions.text import (
    BLANKS,
    first_line,
    jvm_trim,
    utf8_text,
)

__all__ = [
    "BLANKS", "exact_decimal", "first_line", "is_decimal_number", "is_integer_text",
    "jvm_trim", "lenient_float", "lenient_number", "parse_integer", "round_half_up",
    "scale_float", "strict_float", "strict_number", "utf8_text",
]
