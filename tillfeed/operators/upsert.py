"""Keyed upsert of change rows into a table, expressed as DataFrame operations.

Two rules decide which row a key ends with:

* last change wins (``stamp=None``): the latest change per key, by the given
  order, replaces every stored row of the key, whatever their stamps;
* newest stamp wins (``stamp="rtimestamp"``): the latest change replaces the
  stored rows unless one of them carries a greater stamp.

Plan shape: the latest change per key is a ``row_number() = 1`` window, which
Spark splits into a partial group limit before the shuffle and a final one
after it, so at most one row per key and map task crosses the network even
when one store or item is very hot.  Stored rows and winning changes are then
unioned and resolved with one window partitioned by key: the table is
shuffled once and no join is needed.  Keys without changes keep all their
stored rows untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(order: list[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in order]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` values for each key."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def upsert(target: DataFrame, changes: DataFrame, keys: list[str], order: list[str | Column],
           stamp: str | None = None, latest: bool = False) -> DataFrame:
    """The table after applying ``changes`` to ``target``.

    ``order`` ranks changes of one key (greatest wins).  ``latest=True`` says
    ``changes`` already holds at most one row per key.  The result has the
    target's columns; changes are cast to the target's types.
    """
    winners = changes if latest else latest_per_key(changes, keys, order)
    types = dict(target.dtypes)
    cols = target.columns
    stored = target.select(*cols, F.lit(0).alias("_src"))
    incoming = winners.select(*[F.col(c).cast(types[c]).alias(c) for c in cols], F.lit(1).alias("_src"))
    both = stored.unionByName(incoming)

    w = Window.partitionBy(*keys)
    src = F.col("_src")
    has_change = F.max(src).over(w) == 1
    if stamp is None:
        accept = has_change
    else:
        change_stamp = F.max(F.when(src == 1, F.col(stamp))).over(w)
        stored_stamp = F.max(F.when(src == 0, F.col(stamp))).over(w)
        accept = has_change & (stored_stamp.isNull() | (change_stamp >= stored_stamp))
    keep = F.when(src == 1, F.col("_accept")).otherwise(~F.col("_accept"))
    return (both.withColumn("_accept", accept)
            .filter(keep)
            .select(*cols))


#: Columns that rank changes of a stored table, most important first, with their types.
#: Of records with one stamp, messages rank above lines of dump files, which have no arrival.
ARRIVAL_TYPES = {"timestamp": "timestamp", "partition": "int", "offset": "bigint"}
STAMP_TYPES = {"rtimestamp": "bigint", **ARRIVAL_TYPES, "file_name": "string", "line_number": "bigint"}


def arrival_order() -> list[str]:
    """Order of messages by arrival: broker time, partition, offset."""
    return ["timestamp", "partition", "offset"]


def stamp_order() -> list[str]:
    """Newest stamp first, ties to the later arrival."""
    return ["rtimestamp", "timestamp", "partition", "offset"]
