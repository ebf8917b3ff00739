"""Audits of the message feed: current records, arrival order, replays, stamps, volumes.

Per-key results (current record, winners) need no de-duplication of replayed
copies, because copies are identical and tie; their latest-row windows get a
partial group limit before the shuffle.  Per-position results de-duplicate
first, after narrowing to the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillfeed.layout import KEY_COLUMNS
from tillfeed.operators.envelope import with_envelope
from tillfeed.operators.records import POSITION, distinct_positions
from tillfeed.operators.upsert import arrival_order, stamp_order
from tillfeed.plans import common
from tillfeed.plans.common import TABLE_COLUMNS
from tillfeed.sources.tables import OFFSETS, read_table
from tillfeed.workspace import checkpointed


def current_price_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and item, the last decoded message by arrival."""
    return common.latest(spark, folder).select(*TABLE_COLUMNS)


def current_price_by_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and item, the decoded message with the newest stamp (ties: later arrival)."""
    return common.latest(spark, folder, by_stamp=True).select(*TABLE_COLUMNS)


def _decoded_keys(spark: SparkSession, folder: str, distinct: bool = True,
                  with_body: bool = False) -> DataFrame:
    cols = POSITION + ["timestamp", "rtimestamp", "loja", "plu"] + (["body"] if with_body else [])
    good = common.good(common.decoded_feed(spark, folder, distinct=False, with_body=with_body))
    narrowed = good.select(*cols)
    return narrowed.distinct() if distinct else narrowed


PERIOD = "hour"


def _period(col: str = "timestamp") -> F.Column:
    """Arrival period: a key's rows are windowed per period, so no task holds a hot key whole."""
    return F.date_trunc(PERIOD, F.col(col))


def _by_period(rows: DataFrame) -> DataFrame:
    """Narrow rows hash-partitioned by key and arrival period, replayed copies removed.

    The per-period window and the per-period summary both read these rows, so
    they are written once to the shared checkpoint folder (``checkpoint()``)
    rather than decoded twice; this also cuts the lineage, so a lost executor
    costs no recomputation of the decode.  The de-duplication needs no shuffle
    of its own, since rows equal in every column share key and period.
    """
    keyed = rows.withColumn("_period", _period())
    return checkpointed(keyed.repartition(*KEY_COLUMNS, "_period").distinct())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages carrying an older stamp than one that arrived before them for the key.

    The newest earlier stamp is a running maximum in arrival order.  It is
    computed per key and hour of arrival (a window over a bounded group), plus
    the maximum of all earlier hours of the key, taken from a small table with
    one row per key and hour.  An item holding a large share of the feed is
    thus spread over as many tasks as it has hours.
    """
    per_period = [*KEY_COLUMNS, "_period"]
    keyed = _by_period(_decoded_keys(spark, folder, distinct=False))
    w = Window.partitionBy(*per_period).orderBy(*arrival_order()).rowsBetween(Window.unboundedPreceding, -1)
    within = keyed.withColumn("_within", F.max("rtimestamp").over(w))
    periods = keyed.groupBy(*per_period).agg(F.max("rtimestamp").alias("_period_max"))
    before = Window.partitionBy(*KEY_COLUMNS).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carry = periods.select(*per_period, F.max("_period_max").over(before).alias("_carry"))
    newest = (within.join(carry, per_period)
              .withColumn("newest_earlier_rtimestamp", F.greatest("_within", "_carry")))
    return (newest.filter(F.col("rtimestamp") < F.col("newest_earlier_rtimestamp"))
            .select(*POSITION, "loja", "plu", "rtimestamp", "newest_earlier_rtimestamp"))


def arrival_stamp_winner_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose last arrival and newest stamp are different messages.

    Both winners come from one aggregation (maximum of an ordering struct), so
    each map task sends at most one partial row per key.
    """
    keyed = _decoded_keys(spark, folder, distinct=False)
    arrival = F.struct(*[F.col(c) for c in arrival_order()], "rtimestamp")
    stamp = F.struct(*[F.col(c) for c in stamp_order()])
    winners = keyed.groupBy(*KEY_COLUMNS).agg(F.max(arrival).alias("a"), F.max(stamp).alias("s"))
    return (winners
            .filter((F.col("a.partition") != F.col("s.partition")) | (F.col("a.offset") != F.col("s.offset")))
            .select(*KEY_COLUMNS,
                    F.col("a.partition").alias("arrival_partition"),
                    F.col("a.offset").alias("arrival_offset"),
                    F.col("a.rtimestamp").alias("arrival_rtimestamp"),
                    F.col("s.partition").alias("stamp_partition"),
                    F.col("s.offset").alias("stamp_offset"),
                    F.col("s.rtimestamp").alias("stamp_rtimestamp")))


def replayed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Positions delivered more than once, with the number of copies."""
    return (common.messages(spark, folder).groupBy(*POSITION)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Values published at two or more distinct positions, compared byte for byte.

    Most values occur once.  Positions are counted by a short hash of the value first,
    so only values whose hash repeats are held in memory and compared as a whole.
    """
    src = common.messages(spark, folder).filter(F.col("value").isNotNull()).withColumn("_hash", F.xxhash64("value"))
    repeated = distinct_positions(src, ["_hash"]).groupBy("_hash").count().filter("count >= 2").select("_hash")
    # A hash join passes the values on as they come, where a merge join would sort them all.
    suspects = src.join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    per_position = distinct_positions(suspects, ["value", "timestamp"])
    return (per_position.groupBy("value")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("deliveries") >= 2)
            .select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
                    "deliveries", "first_timestamp", "last_timestamp"))


def non_ascii_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Messages holding bytes of 0x80 or above, with character and byte lengths."""
    src = common.messages(spark, folder).filter(F.col("value").isNotNull())
    text = F.make_valid_utf8(F.col("value").cast("string"))
    flagged = src.filter(text.rlike("[^\\x00-\\x7F]"))
    narrowed = distinct_positions(flagged, ["value"])
    env = with_envelope(narrowed, value="value")
    return env.select(*POSITION, F.char_length("text").alias("char_length"),
                      F.octet_length("value").alias("byte_length"), F.col("matched").alias("decodes"))


def _days_in_month(year: F.Column, month: F.Column) -> F.Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def stamp_validity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose stamp is not a real yyyyMMddHHmmss date and time."""
    keyed = common.good(common.decoded_feed(spark, folder, distinct=False)).select(*POSITION, "rtimestamp").distinct()
    t = F.col("rtimestamp")
    year = F.floor(t / 10 ** 10)
    month = F.floor(t / 10 ** 8) % 100
    day = F.floor(t / 10 ** 6) % 100
    hour = F.floor(t / 10 ** 4) % 100
    minute = F.floor(t / 100) % 100
    second = t % 100
    bad_calendar = ((month < 1) | (month > 12) | (day < 1) | (day > _days_in_month(year, month))
                    | (hour > 23) | (minute > 59) | (second > 59))
    problem = (F.when((t < 10 ** 13) | (t > 10 ** 14 - 1), F.lit("not_14_digits"))
               .when(bad_calendar, F.lit("bad_calendar")))
    return keyed.select(*POSITION, "rtimestamp", problem.alias("problem")).filter(F.col("problem").isNotNull())


def source_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per envelope source and stamp day (first 8 stamp characters)."""
    env = with_envelope(common.messages(spark, folder), value="value").filter(F.col("matched"))
    days = env.select(*POSITION, "source", F.substring("stamp", 1, 8).alias("stamp_day")).distinct()
    return (days.groupBy("source", "stamp_day")
            .agg(F.count(F.lit(1)).alias("messages")))


def same_stamp_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and stamps that received two or more different bodies.

    Replayed copies share their body, so counting distinct bodies needs no
    de-duplication of positions.
    """
    keyed = _decoded_keys(spark, folder, distinct=False, with_body=True)
    return (keyed.groupBy(*KEY_COLUMNS, "rtimestamp")
            .agg(F.count_distinct("body").alias("versions"))
            .filter(F.col("versions") >= 2))


def _price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages that changed a key's sale price, with broker time.

    The previous price comes from a window per key and hour of arrival; the
    first message of an hour takes the last price of the key's previous hour
    from a small table with one row per key and hour.
    """
    good = common.good(common.decoded_feed(spark, folder, distinct=False))
    cols = POSITION + ["timestamp", "loja", "plu", "rtimestamp", "preco_venda_1_atu"]
    keyed = _by_period(good.select(*cols))
    per_period = [*KEY_COLUMNS, "_period"]
    w = Window.partitionBy(*per_period).orderBy(*arrival_order())
    within = keyed.withColumn("_prev", F.lag("preco_venda_1_atu").over(w))
    arrival = F.struct(*[F.col(c) for c in arrival_order()])
    periods = keyed.groupBy(*per_period).agg(F.max_by("preco_venda_1_atu", arrival).alias("_last"))
    before = Window.partitionBy(*KEY_COLUMNS).orderBy("_period")
    carry = periods.select(*per_period, F.lag("_last").over(before).alias("_carry"))
    with_prev = (within.join(carry, per_period)
                 .withColumn("old_price", F.coalesce("_prev", "_carry")))
    return (with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("preco_venda_1_atu")))
            .select(*POSITION, "timestamp", "loja", "plu", "rtimestamp", "old_price",
                    F.col("preco_venda_1_atu").alias("new_price")))


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages that changed a key's current sale price from the previous message."""
    return _price_changes(spark, folder).drop("timestamp")


def store_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and UTC day of arrival: sale-price changes up and down, from consecutive messages per item."""
    changes = _price_changes(spark, folder)
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("timestamp")) / 86400).cast("int"))
    return (changes.groupBy("loja", utc_day.alias("day"))
            .agg(F.count_if(F.col("new_price") > F.col("old_price")).alias("increases"),
                 F.count_if(F.col("new_price") < F.col("old_price")).alias("decreases")))


def approx_distinct_items_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items per store, counted from distinct (store, item) pairs, so exact for every store."""
    keyed = common.good(common.decoded_feed(spark, folder, distinct=False)).select("loja", "plu")
    return keyed.distinct().groupBy("loja").agg(F.count("*").alias("approx_items"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and topic partition: committed offset, end offset, messages pending."""
    offsets = common.messages(spark, folder).select("topic", "partition", "offset").distinct()
    ends = offsets.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_all"))
    commits = (read_table(spark, folder, OFFSETS)
               .groupBy("group_id", "topic", "partition")
               .agg(F.max("committed_offset").alias("committed_offset")))
    groups = commits.select("group_id").distinct()
    # The result has a row for every group and partition, including partitions a
    # group never committed; both sides are metadata, one row per consumer group
    # and one per topic partition, so this product is small by construction.
    grid = groups.crossJoin(ends)
    pending = (offsets.join(commits, ["topic", "partition"])
               .filter(F.col("offset") >= F.col("committed_offset"))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("_pending")))
    return (grid.join(commits, ["group_id", "topic", "partition"], "left")
            .join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    F.when(F.col("committed_offset").isNull(), F.col("_all"))
                    .otherwise(F.coalesce("_pending", F.lit(0))).cast("bigint").alias("pending")))


def reject_rate_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct messages, decoded ones, and rejects by reason."""
    decoded = common.decoded_feed(spark, folder, distinct=False).select(*POSITION, "error").distinct()
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("error").isNull()).alias("decoded"),
        F.count_if(F.col("error") == "null_record").alias("null_record"),
        F.count_if(F.col("error") == "bad_envelope").alias("bad_envelope"),
        F.count_if(F.col("error") == "bad_stamp").alias("bad_stamp"))
