"""Inputs shared by the jobs: the feed folder's tables, layouts and decoded feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.layout import KEY_COLUMNS, RECORD_COLUMNS, Layout
from tillfeed.operators.decode import LENIENT, STRICT
from tillfeed.operators.records import POSITION, decode_messages, distinct_positions, latest_records
from tillfeed.operators.upsert import arrival_order, stamp_order, upsert
from tillfeed.sources.tables import CATALOG, LINES, MESSAGES, read_layout, read_table

TABLE_COLUMNS = ["rtimestamp"] + RECORD_COLUMNS


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG)


def lenient(spark: SparkSession, folder: str) -> Layout:
    return read_layout(spark, folder, LENIENT)


def strict(spark: SparkSession, folder: str) -> Layout:
    return read_layout(spark, folder, STRICT)


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Whole messages with one row per position (replayed copies once)."""
    return distinct_positions(messages(spark, folder), ["value"])


def decoded_feed(spark: SparkSession, folder: str, mode: str = LENIENT, exact: bool = False,
                 distinct: bool = True, with_body: bool = False,
                 layout: Layout | None = None) -> DataFrame:
    """Every message decoded, with position, broker time and ``error``.

    Replayed copies are removed from the decoded rows, so the raw messages are
    not shuffled.  ``distinct=False`` keeps them: jobs that keep one row per key
    need no de-duplication, since copies are identical and tie, and jobs that
    need few columns remove copies after selecting them.
    """
    keep = POSITION + ["timestamp"]
    layout = layout or (lenient(spark, folder) if mode == LENIENT else strict(spark, folder))
    decoded = decode_messages(messages(spark, folder), layout, mode, exact=exact, keep=keep, with_body=with_body)
    return decoded.distinct() if distinct else decoded


def good(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("error").isNull()).drop("error")


def latest(spark: SparkSession, folder: str, by_stamp: bool = False) -> DataFrame:
    """The last decoded message per store and item, by arrival or by newest stamp.

    Replayed copies need no de-duplication: they are identical and tie.
    """
    order = stamp_order() if by_stamp else arrival_order()
    return latest_records(messages(spark, folder), lenient(spark, folder), KEY_COLUMNS, order)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed table after the feed: the catalog, each key of a decoded message
    replaced by its last decoded message by arrival."""
    return upsert(catalog(spark, folder), latest(spark, folder), KEY_COLUMNS, arrival_order(), latest=True)
