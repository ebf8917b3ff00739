"""Jobs that compare states of the keyed price table: its history, two snapshots, the stores' own dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfeed.functions import jvm_trim, parse_integer, round_half_up, scale_float
from tillfeed.functions.numbers import parse_float
from tillfeed.layout import KEY_COLUMNS, Layout
from tillfeed.operators.decode import cut
from tillfeed.operators.encode import encode_message, misfit_reason
from tillfeed.operators.records import ARRIVAL, POSITION, decode_messages, file_stamp
from tillfeed.operators.upsert import latest_per_key
from tillfeed.plans import common
from tillfeed.plans.common import TABLE_COLUMNS
from tillfeed.sources.tables import CATALOG_LATER, read_table
from tillfeed.workspace import new_folder

PRICE = "preco_venda_1_atu"


def record_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each item's record, with the time span in which the keyed table held it.

    A version ends when the next message for its item arrives.  That is looked up among
    the item's messages of the same hour, else in a small table with the first arrival
    of each item and hour, so an item with very many messages is spread over its hours.
    """
    layout = common.lenient(spark, folder)
    messages = common.messages(spark, folder)
    hour = F.date_trunc("hour", "timestamp").alias("_hour")
    versions = common.good(decode_messages(messages, layout, keep=POSITION + ["timestamp"]))
    # Copies of a position fall into one partition here, so removing them needs no shuffle of its own.
    versions = versions.select("*", hour).repartition(*KEY_COLUMNS, "_hour").distinct()
    following = Window.partitionBy(*KEY_COLUMNS, "_hour").orderBy(*ARRIVAL)
    versions = versions.withColumn("_next", F.lead("timestamp").over(following))

    keys = Layout(layout.name, tuple(layout.field(k) for k in KEY_COLUMNS))
    arrivals = common.good(decode_messages(messages, keys, keep=["timestamp"]))
    hours = arrivals.select(*KEY_COLUMNS, hour, "timestamp").groupBy(*KEY_COLUMNS, "_hour").agg(F.min("timestamp").alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(*KEY_COLUMNS).orderBy("_hour"))
    sent = (versions.join(hours.withColumn("_later", later), [*KEY_COLUMNS, "_hour"])
            .select(*TABLE_COLUMNS, F.col("timestamp").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to")))
    first = hours.groupBy(*KEY_COLUMNS).agg(F.min("_first").alias("valid_to"))
    stored = (common.catalog(spark, folder).join(first, KEY_COLUMNS, "left")
              .select(*TABLE_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    return stored.unionByName(sent)


def changed_keys(older: DataFrame, newer: DataFrame, keys: list[str], stamp: str) -> DataFrame:
    """Keys inserted, replaced or removed from one snapshot to the next, with their newest stamps.

    A key is replaced unless both snapshots hold the same set of rows for it.  Whole
    numbers compare whatever their width; nulls equal nulls only.  Both snapshots are
    shuffled once, by key: their rows are grouped by all columns there, and a row that
    only one snapshot has makes its key a changed one.
    """
    def side(snapshot: DataFrame, is_new: bool) -> DataFrame:
        whole = {c for c, kind in snapshot.dtypes if kind in ("tinyint", "smallint", "int")}
        return snapshot.select(*[F.col(c).cast("bigint").alias(c) if c in whole else F.col(c) for c in older.columns],
                               F.lit(is_new).alias("_new"))

    rows = side(older, False).unionByName(side(newer, True)).repartition(*keys)
    rows = rows.groupBy(*older.columns).agg(F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new"))
    found = rows.groupBy(*keys).agg(
        F.bool_or("_in_old").alias("had"), F.bool_or("_in_new").alias("has"),
        F.bool_or(F.col("_in_old") != F.col("_in_new")).alias("differs"),
        F.max(F.when(F.col("_in_old"), F.col(stamp))).alias(f"old_{stamp}"),
        F.max(F.when(F.col("_in_new"), F.col(stamp))).alias(f"new_{stamp}"))
    change = F.when(~F.col("had"), "inserted").when(~F.col("has"), "removed").otherwise("replaced")
    return found.filter("differs").select(*keys, change.alias("change"), f"old_{stamp}", f"new_{stamp}")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys inserted, replaced and removed between the stored catalog and its later snapshot."""
    return changed_keys(common.catalog(spark, folder), read_table(spark, folder, CATALOG_LATER), KEY_COLUMNS, "rtimestamp")


def store_dump_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose current sale price differs between the keyed table and the stores' dumps, or that one side lacks.

    Only stores that sent a dump are compared.
    """
    layout = common.lenient(spark, folder)
    raw = {name: jvm_trim(cut(F.col("line"), layout.field(name))) for name in [*KEY_COLUMNS, PRICE]}
    price = layout.field(PRICE)
    lines = common.lines(spark, folder).select(
        *[parse_integer(raw[k], "int").alias(k) for k in KEY_COLUMNS], "file_name", "line_number",
        file_stamp(F.col("file_name")).alias("dump_stamp"),
        round_half_up(scale_float(parse_float(raw[PRICE]), price.implied_decimals), price.round_places).alias("dump_price"))
    lines = lines.dropna(subset=KEY_COLUMNS)
    dumped = latest_per_key(lines, KEY_COLUMNS, ["dump_stamp", "file_name", "line_number"])
    table = common.catalog(spark, folder).join(lines.select("loja").distinct(), "loja", "left_semi")
    table = latest_per_key(table.select(*KEY_COLUMNS, F.col(PRICE).alias("table_price"), F.col("rtimestamp").alias("table_stamp")),
                           KEY_COLUMNS, ["table_stamp", "table_price"])
    # Both sides are partitioned by key already, so the join moves nothing.
    both = (dumped.withColumn("_dumped", F.lit(True))
            .join(table.withColumn("_stored", F.lit(True)), KEY_COLUMNS, "full_outer"))
    status = (F.when(F.col("_stored").isNull(), "missing_in_table").when(F.col("_dumped").isNull(), "missing_in_dump")
              .when(~F.col("dump_price").eqNullSafe(F.col("table_price")), "price_differs"))
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*KEY_COLUMNS, "status", "dump_price", "table_price", "dump_stamp", "table_stamp"))


def catalog_republish(spark: SparkSession, folder: str) -> DataFrame:
    """The later snapshot as enveloped messages, from which a new topic or consumer can be filled.

    Both the ``messages`` and the ``misfits``, rows that the record layout cannot hold, with the
    reason, are written as tables; the first is returned.
    """
    layout, out = common.lenient(spark, folder), new_folder(spark, "republish")
    table = read_table(spark, folder, CATALOG_LATER)
    (table.select(*TABLE_COLUMNS, misfit_reason(layout).alias("reason")).filter("reason IS NOT NULL")
     .write.parquet(f"{out}/misfits"))
    # Nulls go when they are read back: a filter here would work out every message twice.
    table.select(*KEY_COLUMNS, encode_message(layout, "catalog").alias("value")).write.parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages").filter("value IS NOT NULL")
