"""Monitors of a topic as a stream: copies dropped, counts per minute, late records per hour, rejects.

The streams share one watermark: the newest broker time so far, less a delay.  What is
newer than that is kept as it came; what is older is summed up.  Messages behind the
watermark still count.  They are compared with the summed-up state and correct windows
that were emitted before.  So results don't depend on how the stream is cut into batches.

Windows are emitted as rows of counts.  A window's first row comes once the watermark has
passed its end; a later row of the same window is a correction, to be added to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillfeed.layout import KEY_COLUMNS, Layout
from tillfeed.operators.envelope import stamp_value, with_envelope
from tillfeed.operators.records import ARRIVAL, POSITION, decode_messages
from tillfeed.sources.keyed_table import KeyedTable
from tillfeed.streaming.batch_state import BatchState, State
from tillfeed.streaming.changelog import REJECTS, read_kind

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestamp_type"]
#: Minutes that the watermark stays behind the newest message.
DELAY = 60
#: Ranges of offsets are cut at multiples of this, so that no task gets all ranges of a topic partition.
BLOCK = 1_000_000


def micros(column: str = "timestamp") -> Column:
    return F.coalesce(F.unix_micros(column), F.lit(0))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets with neighbouring and overlapping ones joined, per topic partition and block."""
    group = [*POSITION[:2], "block"]
    before = Window.partitionBy(*group).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    upto = Window.partitionBy(*group).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranges.withColumn("_begins", begins).withColumn("_range", F.sum(F.col("_begins").cast("int")).over(upto))
    return numbered.groupBy(*group, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def new_messages(batch: DataFrame, before: State | None) -> DataFrame:
    """The messages of a batch whose position no earlier batch held, each once.

    Copies of a message have the same time.  Ahead of the watermark they are looked up
    among the recent positions, behind it in the ranges of older offsets.
    """
    batch = batch.dropDuplicates(POSITION)
    if before is None:
        return batch
    recent = micros() >= before.values["watermark"]
    on_time = batch.filter(recent).join(before.tables["recent"].select(*POSITION), POSITION, "left_anti")
    late, ranges = batch.filter(~recent).alias("m"), before.tables["ranges"].alias("r")
    same = [F.col(f"m.{c}") == F.col(f"r.{c}") for c in POSITION[:2]]
    inside = (F.floor(F.col("m.offset") / BLOCK) == F.col("r.block")) & F.col("m.offset").between(F.col("r.first"), F.col("r.last"))
    return on_time.unionByName(late.join(ranges, reduce(Column.__and__, same, inside), "left_anti"))


def seen_positions(new: DataFrame, before: State | None, watermark: int) -> dict[str, DataFrame]:
    """All positions so far: recent ones one by one, those behind the watermark as ranges of offsets."""
    positions = new.select(*POSITION, "timestamp")
    if before is not None:
        positions = positions.unionByName(before.tables["recent"])
    recent = micros() >= watermark
    ranges = positions.filter(~recent).select(*POSITION[:2], F.floor(F.col("offset") / BLOCK).cast("bigint").alias("block"),
                                              F.col("offset").alias("first"), F.col("offset").alias("last"))
    if before is not None:
        ranges = ranges.unionByName(before.tables["ranges"])
    return {"recent": positions.filter(recent), "ranges": merged_ranges(ranges)}


def start_monitor(messages: DataFrame, checkpoint: str, step: Callable, emit: Callable | None = None,
                  trigger: dict | None = None, delay: int = DELAY) -> StreamingQuery:
    """Run ``step(new, batch_id, before, watermark, keep)`` on each batch's new messages.

    It returns further values and tables of the batch's state.  ``keep`` caches a table
    until the state is written.  ``emit(state, batch_id)`` then writes what the batch gives out.
    """
    states = BatchState(messages.sparkSession, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        before, cached = states.load(batch_id - 1), []

        def keep(table: DataFrame) -> DataFrame:
            cached.append(table.persist())
            return table

        try:
            new = keep(new_messages(batch, before))
            newest = max(new.agg(F.max(micros())).first()[0] or 0, before.values["newest"] if before else 0)
            watermark = max(newest - delay * 60_000_000, before.values["watermark"] if before else 0)
            values, tables = step(new, batch_id, before, watermark, keep)
            state = states.save(batch_id, {"newest": newest, "watermark": watermark, **values},
                                {**tables, **seen_positions(new, before, watermark)})
            if emit is not None:
                emit(state, batch_id)
        finally:
            for table in cached:
                table.unpersist()

    return (messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def start_dedupe(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                 delay: int = DELAY) -> StreamingQuery:
    """Write every message position once to Parquet files under ``out``."""
    def step(new: DataFrame, batch_id: int, *_) -> tuple[dict, dict]:
        new.select(*MESSAGE_COLUMNS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        return {}, {}

    return start_monitor(messages, checkpoint, step, None, trigger, delay)


class Windows(NamedTuple):
    """Counts per window: the columns of its key, its start last, what is counted, and its length."""
    keys: dict[str, str]
    counts: list[str]
    minutes: int

    def start(self) -> Column:
        length = self.minutes * 60_000_000
        return F.timestamp_micros(micros() - F.pmod(micros(), F.lit(length))).alias(list(self.keys)[-1])

    def passed(self, state: State) -> Column:
        return micros(list(self.keys)[-1]) + self.minutes * 60_000_000 <= state.values["watermark"]

    def counted(self, counts: DataFrame, before: State | None) -> DataFrame:
        """A batch's counts, with those of the windows that were open before it."""
        if before is not None:
            counts = counts.unionByName(before.tables["counted"].filter(~self.passed(before)))
        return counts.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.counts])

    def emit(self, out: str) -> Callable:
        """Write the windows that the watermark has passed."""
        changed = reduce(Column.__or__, [F.col(c) != 0 for c in self.counts])

        def write(state: State, batch_id: int) -> None:
            rows = state.tables["counted"].filter(self.passed(state) & changed)
            rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

        return write

    def emit_open(self, spark: SparkSession, checkpoint: str, out: str) -> None:
        """Write the windows that are still open, once a finite input has ended."""
        states = BatchState(spark, checkpoint)
        last = states.load(states.newest())
        if last is not None:
            last.tables["counted"].filter(~self.passed(last)).write.mode("overwrite").parquet(f"{out}/batch_id=end")

    def totals(self, spark: SparkSession, out: str) -> DataFrame:
        """One row for each emitted window, with its corrections added."""
        schema = ", ".join([*(f"{k} {kind}" for k, kind in self.keys.items()), *(f"{c} bigint" for c in self.counts)])
        emitted = spark.read.schema(schema).parquet(out)
        return emitted.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.counts])


MINUTES = Windows({"window_start": "timestamp"}, ["messages", "decoded", "rejected"], 1)
STORE_HOURS = Windows({"loja": "int", "hour_start": "timestamp"}, ["decoded", "late"], 60)


def classify(messages: DataFrame) -> DataFrame:
    """Flag each message as decoded (envelope and stamp valid) or rejected."""
    env = with_envelope(messages.select(*POSITION, "timestamp", "value"), value="value")
    ok = F.col("matched") & stamp_value(F.col("stamp")).isNotNull()
    return env.select(*POSITION, "timestamp", F.coalesce(ok, F.lit(False)).alias("decoded"))


def minute_counts(classified: DataFrame) -> DataFrame:
    return (classified.groupBy(MINUTES.start())
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if("decoded").alias("decoded"),
                 F.count_if(~F.col("decoded")).alias("rejected")))


def start_minute_metrics(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                         delay: int = DELAY) -> StreamingQuery:
    """Count messages read, decoded and rejected per minute of broker time."""
    def step(new: DataFrame, batch_id: int, before: State | None, *_) -> tuple[dict, dict]:
        return {}, {"counted": MINUTES.counted(minute_counts(classify(new)), before)}

    return start_monitor(messages, checkpoint, step, MINUTES.emit(out), trigger, delay)


def late_changes(new: DataFrame, known: DataFrame, settled: DataFrame) -> DataFrame:
    """By how much new messages change the decoded and the late ones of each store and hour.

    A message is late if an earlier one for its item has a newer stamp.  ``known`` holds
    earlier messages of the same items, which new ones may precede and so make late;
    ``settled`` has the newest stamp of all still earlier ones.  The newest stamp before a
    message is looked up within its hour and, for the hours before, in a table with one
    row for each item and hour, so a busy item is spread over its hours.
    """
    rows = new.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False))).select("*", STORE_HOURS.start())
    stamps = {"all": F.col("rtimestamp"), "known": F.when(~F.col("_new"), F.col("rtimestamp"))}
    earlier = Window.partitionBy(*KEY_COLUMNS, "hour_start").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"_{name}": F.max(stamp).over(earlier) for name, stamp in stamps.items()})
    before = Window.partitionBy(*KEY_COLUMNS).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(*KEY_COLUMNS, "hour_start").agg(*[F.max(stamp).alias(name) for name, stamp in stamps.items()])
             .select(*KEY_COLUMNS, "hour_start", *[F.max(name).over(before).alias(f"{name}_before") for name in stamps]))
    rows = (rows.join(hours, [*KEY_COLUMNS, "hour_start"])
            .join(settled.select(*KEY_COLUMNS, F.col("rtimestamp").alias("_settled")), KEY_COLUMNS, "left"))
    late = {name: F.coalesce(F.col("rtimestamp") < F.greatest(f"_{name}", f"{name}_before", "_settled"), F.lit(False))
            for name in stamps}
    return rows.groupBy(*STORE_HOURS.keys).agg(
        F.count_if("_new").alias("decoded"),
        (F.count_if(late["all"]) - F.count_if(~F.col("_new") & late["known"])).alias("late"))


def start_late_rate(messages: DataFrame, layout: Layout, out: str, checkpoint: str, trigger: dict | None = None,
                    delay: int = DELAY) -> StreamingQuery:
    """Count decoded messages, and those with an older stamp than an earlier one for their item, per store and hour.

    Recent messages are kept one by one.  Of older ones a keyed table holds each item's
    newest stamp, and an archive all of them; only items with a message behind the
    watermark are looked up there.
    """
    spark = messages.sparkSession
    keys = Layout(layout.name, tuple(layout.field(k) for k in KEY_COLUMNS))
    columns = [*KEY_COLUMNS, *ARRIVAL, "rtimestamp"]
    schema = "loja int, plu int, timestamp timestamp, partition int, offset bigint, rtimestamp bigint"
    newest, archive = KeyedTable(spark, f"{checkpoint}/newest"), f"{checkpoint}/archive"
    if not newest.exists():
        KeyedTable.create(spark.createDataFrame([], "loja int, plu int, rtimestamp bigint"), newest.path, KEY_COLUMNS,
                          {"rtimestamp": "bigint"})

    def step(new: DataFrame, batch_id: int, before: State | None, watermark: int, keep: Callable) -> tuple[dict, dict]:
        decoded = keep(decode_messages(new, keys, keep=[*POSITION, "timestamp"]).filter("error IS NULL").select(*columns))
        # A batch that runs again must see the table as it was when it ran first.
        settled = newest.current(before.values["version"] if before else 0)
        known, everything = spark.createDataFrame([], schema), decoded
        if before is not None:
            known, everything = before.tables["messages"], decoded.unionByName(before.tables["messages"])
            behind = keep(decoded.filter(micros() < before.values["watermark"]).select(*KEY_COLUMNS).distinct())
            if not behind.isEmpty():
                old = spark.read.schema(schema).parquet(archive).filter(F.col("batch_id") < batch_id)
                known = known.unionByName(old.select(*columns).join(behind, KEY_COLUMNS, "left_semi"))
                settled = settled.join(behind, KEY_COLUMNS, "left_anti")
        known = known.join(decoded.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "left_semi")
        passed = f"{archive}/batch_id={batch_id}"
        everything.filter(micros() < watermark).write.mode("overwrite").parquet(passed)
        newest.apply(spark.read.schema(schema).parquet(passed), "archive", batch_id)
        return ({"version": newest.state()["version"]},
                {"messages": everything.filter(micros() >= watermark),
                 "counted": STORE_HOURS.counted(late_changes(decoded, known, settled), before)})

    return start_monitor(messages, checkpoint, step, STORE_HOURS.emit(out), trigger, delay)


class Sessions(NamedTuple):
    """Runs of a store's messages in which no two neighbours are more than some minutes apart.

    All sessions so far stay in the state, one small row each, because a message behind
    the watermark may lengthen an old one or join two.  A session is emitted as a row
    with ``copies`` 1; a correction takes it back with -1.
    """
    minutes: int
    schema = "loja int, session_start timestamp, session_end timestamp, messages bigint"
    columns = ["loja", "session_start", "session_end", "messages"]

    def parts(self, decoded: DataFrame) -> DataFrame:
        """Messages summed up by slots of the clock; those in one slot are always of one session."""
        slot = F.floor(micros() / (self.minutes * 60_000_000))
        return decoded.groupBy("loja", slot.alias("_slot")).agg(
            F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
            F.count("*").alias("messages")).drop("_slot")

    def joined(self, parts: DataFrame) -> DataFrame:
        """Sessions from parts of sessions."""
        order = Window.partitionBy("loja").orderBy("session_start", "session_end")
        ended = F.max(F.unix_micros("session_end")).over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = F.coalesce(F.unix_micros("session_start") - ended > self.minutes * 60_000_000, F.lit(True))
        return (parts.withColumn("_begins", begins.cast("int")).withColumn("_no", F.sum("_begins").over(order.rowsBetween(
            Window.unboundedPreceding, 0))).groupBy("loja", "_no").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages")).drop("_no"))

    def passed(self, sessions: DataFrame, watermark: int) -> DataFrame:
        return sessions.filter(micros("session_end") + self.minutes * 60_000_000 < watermark)

    def emit_open(self, spark: SparkSession, checkpoint: str, out: str) -> None:
        """Write the sessions that are still open, once a finite input has ended."""
        states = BatchState(spark, checkpoint)
        last = states.load(states.newest())
        if last is not None:
            sessions = last.tables["sessions"]
            still_open = sessions.join(self.passed(sessions, last.values["watermark"]), self.columns, "left_anti")
            still_open.withColumn("copies", F.lit(1).cast("bigint")).write.mode("overwrite").parquet(f"{out}/batch_id=end")

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """The emitted sessions with their corrections applied."""
        emitted = spark.read.schema(f"{self.schema}, copies bigint").parquet(out)
        return emitted.groupBy(*self.columns).agg(F.sum("copies").alias("copies")).filter("copies > 0").drop("copies")


STORE_SESSIONS = Sessions(30)


def start_sessions(messages: DataFrame, layout: Layout, out: str, checkpoint: str, trigger: dict | None = None,
                   delay: int = DELAY) -> StreamingQuery:
    """Cut each store's decoded messages into sessions that 30 silent minutes end."""
    store = Layout(layout.name, (layout.field("loja"),))

    def step(new: DataFrame, batch_id: int, before: State | None, watermark: int, keep: Callable) -> tuple[dict, dict]:
        sessions = STORE_SESSIONS.parts(decode_messages(new, store, keep=["timestamp"]).filter("error IS NULL"))
        if before is not None:
            sessions = sessions.unionByName(before.tables["sessions"])
        sessions = keep(STORE_SESSIONS.joined(sessions))
        changes = STORE_SESSIONS.passed(sessions, watermark).withColumn("copies", F.lit(1))
        if before is not None:
            was = STORE_SESSIONS.passed(before.tables["sessions"], before.values["watermark"])
            changes = changes.unionByName(was.withColumn("copies", F.lit(-1)))
        changes = changes.groupBy(*STORE_SESSIONS.columns).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
        return {}, {"sessions": sessions, "changes": changes}

    def emit(state: State, batch_id: int) -> None:
        state.tables["changes"].write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_monitor(messages, checkpoint, step, emit, trigger, delay)


def reject_log(spark: SparkSession, table: str) -> DataFrame:
    """Every rejected message once, from all batches of an ingest table."""
    rejects = read_kind(spark, table, REJECTS)
    if rejects is None:
        return spark.createDataFrame([], "topic string, partition int, offset bigint, "
                                         "timestamp timestamp, value string, error string")
    return rejects.select(*POSITION, "timestamp", "value", "error").distinct()
