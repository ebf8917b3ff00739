"""From messages and dump lines to decoded price records.

``decode_messages`` turns enveloped messages into rows of position, stamp,
the layout's fields and an ``error`` column naming why a message was rejected
(``null_record``, ``bad_envelope``, ``bad_stamp`` and, in strict mode,
``bad_number``).  ``decode_lines`` does the same for store dump lines, which
have no envelope and take their stamp from the dump's file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillfeed.functions.text import first_line
from tillfeed.layout import Layout
from tillfeed.operators.decode import LENIENT, decode
from tillfeed.operators.envelope import (
    BODY_LENGTH,
    envelope_error,
    stamp_value,
    with_envelope,
)
from tillfeed.operators.rejects import apply_policy
from tillfeed.operators.upsert import latest_per_key

POSITION = ["topic", "partition", "offset"]
# Arrival order of messages: broker time, then partition and offset.
ARRIVAL = ["timestamp", "partition", "offset"]
LINE_POSITION = ["file_name", "line_number"]

STAMP_IN_FILE_NAME = r"_m([0-9]{14})"
STORE_IN_FILE_NAME = r"loja([0-9]{4})"


def distinct_positions(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message position, replayed copies counted once.

    Copies of one position are identical rows, so a hash ``distinct`` over the
    needed columns removes them with a map-side partial aggregate and no sort.
    """
    cols = list(dict.fromkeys((columns or []) + POSITION))
    return messages.select(*cols).distinct()


def decode_messages(messages: DataFrame, layout: Layout, mode: str = LENIENT,
                    exact: bool = False, keep: list[str] | None = None,
                    value: str = "value", with_body: bool = False,
                    on_error: str | dict[str, str] | None = None) -> DataFrame:
    """Decode enveloped messages.

    Returns ``keep`` (the position by default), ``rtimestamp``, the layout's
    fields and ``error``.  Fields are null where ``error`` is set, unless
    ``on_error`` applies a policy to rejected rows (see
    :func:`tillfeed.operators.rejects.apply_policy`).
    """
    keep = list(POSITION if keep is None else keep)
    src = messages.select(*dict.fromkeys(keep + [value]))
    env = with_envelope(src, value=value)
    env = env.withColumn("rtimestamp", stamp_value(F.col("stamp")))
    dec = decode(env, layout, mode, body="body", length=BODY_LENGTH, exact=exact)
    err = F.coalesce(envelope_error(F.col("text"), F.col("matched"), F.col("rtimestamp")),
                     F.col("body_error"))
    flagged = dec.select(*keep, *(["body"] if with_body else []), "rtimestamp",
                         *layout.names, err.alias("error"))
    ok = F.col("error").isNull()
    out = flagged.select(
        *keep, *(["body"] if with_body else []),
        F.when(ok, F.col("rtimestamp")).alias("rtimestamp"),
        *[F.when(ok, F.col(n)).alias(n) for n in layout.names],
        "error")
    return out if on_error is None else apply_policy(out, layout, on_error, describe=keep, exact=exact)


def decoded_bodies(messages: DataFrame, layout: Layout, mode: str = LENIENT,
                   exact: bool = False, keep: list[str] | None = None,
                   value: str = "value") -> DataFrame:
    """Decode the body of every message that matches the envelope, stamp unchecked."""
    keep = list(POSITION if keep is None else keep)
    env = with_envelope(messages.select(*dict.fromkeys(keep + [value])), value=value)
    env = env.filter(F.col("matched"))
    dec = decode(env, layout, mode, body="body", length=BODY_LENGTH, exact=exact,
                 error="error")
    return dec.select(*keep, *layout.names, "error")


def file_stamp(file_name: Column) -> Column:
    """The 14 digits after ``_m`` in a dump file name, as a long."""
    return F.regexp_extract(file_name, STAMP_IN_FILE_NAME, 1).try_cast("bigint")


def file_store(file_name: Column) -> Column:
    """The 4 digits after ``loja`` in a dump file name, as an int."""
    return F.regexp_extract(file_name, STORE_IN_FILE_NAME, 1).try_cast("int")


def line_length(line: Column) -> Column:
    """Characters before the first line break, else the whole line."""
    return F.length(first_line(line))


def decode_lines(lines: DataFrame, layout: Layout, mode: str = LENIENT,
                 exact: bool = False, keep: list[str] | None = None,
                 line: str = "line", stamp: bool = True) -> DataFrame:
    """Decode dump lines (one body per line, no envelope).

    Lenient decoding reads the text before the first line break, as a regular
    expression that stops at line breaks does; strict decoding measures the
    whole line.  ``rtimestamp`` is the dump's stamp from ``file_name``.
    Adds ``L`` (the measured length) and ``error`` (``bad_length`` or
    ``bad_number``).
    """
    keep = list(LINE_POSITION if keep is None else keep)
    cols = list(dict.fromkeys(keep + [line] + (["file_name"] if stamp else [])))
    src = lines.select(*cols)
    body = first_line(F.col(line)) if mode == LENIENT else F.col(line)
    src = src.select(*cols, body.alias("_body"))
    src = src.withColumn("L", F.length("_body"))
    dec = decode(src, layout, mode, body="_body", length=F.col("L"), exact=exact,
                 error="error")
    extra = [file_stamp(F.col("file_name")).alias("rtimestamp")] if stamp else []
    return dec.select(*keep, "L", *layout.names, *extra, "error")


def latest_records(messages: DataFrame, layout: Layout, keys: list[str], order: list[str],
                   mode: str = LENIENT, exact: bool = False, keep: list[str] | None = None,
                   value: str = "value") -> DataFrame:
    """The latest decoded message per key, with ``keep``, ``rtimestamp`` and the layout's fields.

    In lenient mode a message that passes the envelope and stamp checks always
    decodes, so only the key fields are decoded before the shuffle; the raw
    body travels with the partial group limit and the full layout is decoded
    for the winning rows alone.  Strict mode must see every number to reject a
    message, so it decodes everything first.
    """
    keep = list(POSITION + ["timestamp"] if keep is None else keep)
    if mode != LENIENT:
        decoded = decode_messages(messages, layout, mode, exact=exact, keep=keep, value=value)
        good = decoded.filter(F.col("error").isNull()).drop("error")
        return latest_per_key(good, keys, order)
    key_layout = Layout(layout.name, tuple(layout.field(k) for k in keys))
    narrow = decode_messages(messages, key_layout, mode, keep=keep, value=value, with_body=True)
    winners = latest_per_key(narrow.filter(F.col("error").isNull()).drop("error"), keys, order)
    others = [c for c in winners.columns if c not in keys]
    full = decode(winners.select(*others), layout, mode, body="body", length=BODY_LENGTH,
                  exact=exact, error="_body_error")
    return full.select(*keep, "rtimestamp", *layout.names)
