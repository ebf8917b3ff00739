"""Message envelopes: ``ac01_<source>_m<14-character stamp>|<400-character body>``.

The envelope is recognised by one regular expression, evaluated once per
message: its whole match is extracted, and source, stamp and body are cut from
the match by position (the body is its last 400 characters, the stamp the 14
before the pipe).  The pattern has no end anchor, so text after the body is
ignored; ``.`` does not cross line breaks, and widths count characters, not
bytes.  The source group is greedy, so it may itself contain ``_m``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.numbers import parse_integer
from tillfeed.functions.text import jvm_trim, utf8_text

ENVELOPE_PATTERN = r"^ac01_(.*)_m(.{14})\|(.{400})"
BODY_LENGTH = 400

# Reasons a message is rejected, in the order they are checked.
NULL_RECORD = "null_record"
BAD_ENVELOPE = "bad_envelope"
BAD_STAMP = "bad_stamp"
BAD_NUMBER = "bad_number"
BAD_LENGTH = "bad_length"


def envelope_match(text: Column) -> Column:
    """Whole envelope match, '' when the text does not match, null for null."""
    return F.regexp_extract(text, ENVELOPE_PATTERN, 0)


def with_envelope(df: DataFrame, value: str = "value", text: str = "text",
                  keep_match: bool = False) -> DataFrame:
    """Add ``text`` (the value as UTF-8), ``matched``, ``source``, ``stamp`` and ``body``.

    The match is computed in its own projection and passed through a one-row
    generator, so optimizer rules that copy expressions into filters cannot
    duplicate the regular expression.
    """
    if value != text:
        df = df.withColumn(text, utf8_text(F.col(value)) if
                           dict(df.dtypes)[value] == "binary" else F.col(value))
    with_match = df.select("*", F.explode(F.array(envelope_match(F.col(text)))).alias("_match"))
    m = F.col("_match")
    n = F.length(m)
    matched = m.isNotNull() & (n > 0)
    out = with_match.select(
        "*",
        matched.alias("matched"),
        F.when(matched, F.substring(m, F.lit(6), n - F.lit(422))).alias("source"),
        F.when(matched, F.substring(m, n - F.lit(414), F.lit(14))).alias("stamp"),
        F.when(matched, F.substring(m, n - F.lit(399), F.lit(BODY_LENGTH))).alias("body"),
    )
    return out if keep_match else out.drop("_match")


def stamp_value(stamp: Column) -> Column:
    """The trimmed stamp as a long: optionally signed digits that fit, else null."""
    return parse_integer(jvm_trim(stamp), "long")


def envelope_error(text: Column, matched: Column, rtimestamp: Column) -> Column:
    """First envelope-level reason a message is rejected, or null."""
    return (F.when(text.isNull(), F.lit(NULL_RECORD))
            .when(~matched, F.lit(BAD_ENVELOPE))
            .when(rtimestamp.isNull(), F.lit(BAD_STAMP)))


def split_envelope(df: DataFrame, value: str = "value") -> DataFrame:
    """Source, stamp (untrimmed) and body of each message; null where it does not match."""
    return with_envelope(df, value=value).drop("matched")
