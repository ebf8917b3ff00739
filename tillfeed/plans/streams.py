"""Streaming jobs over a feed folder, each run to the end of its input.

The folder's ``price_messages`` table is read with the file stream source
(the same columns a Kafka topic gives) and processed with an
``availableNow`` trigger, so every job finishes once the input is consumed;
against a topic the same code runs with a processing-time trigger.  Each run
writes to a fresh folder under the shared checkpoint root and returns the
table it produced.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.layout import Layout
from tillfeed.operators.decode import LENIENT, STRICT, output_type
from tillfeed.operators.records import decode_lines
from tillfeed.plans import common
from tillfeed.plans.common import TABLE_COLUMNS
from tillfeed.sources.messages import DEFAULT_RATE, MESSAGE_SCHEMA, from_committed, read_message_files
from tillfeed.sources.tables import MESSAGES, OFFSETS, read_table, table_path
from tillfeed.streaming.changelog import compact, create_table, keyed_table
from tillfeed.streaming.ingest import ARRIVAL, STAMP, IngestSettings, start_ingest
from tillfeed.streaming.monitor import (
    MINUTES, STORE_HOURS, STORE_SESSIONS, reject_log, start_dedupe, start_late_rate, start_minute_metrics, start_sessions,
)
from tillfeed.workspace import new_folder

RUN_TO_END = {"availableNow": True}
INGEST_GROUP = "price-ingest"


def topic_files(folder: str) -> str:
    """The stored topic, one file or a folder of files.  The file source takes either only from a pattern."""
    return table_path(folder, MESSAGES).removesuffix("t") + "[t]"


def message_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_files(spark, topic_files(folder))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def new_table(spark: SparkSession, folder: str, order: str = ARRIVAL, exact: bool = False) -> str:
    """Folder of a new stream table that starts from the stored catalog."""
    table = new_folder(spark, "price-table")
    snapshot = common.catalog(spark, folder)
    if exact:
        snapshot = with_decimals(snapshot, common.lenient(spark, folder), f"{table}/too_wide")
    create_table(snapshot, table, by_stamp=order == STAMP)
    return table


def with_decimals(snapshot: DataFrame, layout: Layout, too_wide: str) -> DataFrame:
    """``snapshot`` with its float fields as exact decimals, rounded half-up.

    A stored float can exceed what the record's digits hold.  Such values become null,
    and their rows are written unchanged to the folder ``too_wide``.
    """
    decimals = {f.name: output_type(f, exact=True) for f in layout.fields if f.data_type == "float"}
    lost = [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in decimals.items()]
    snapshot.filter(reduce(or_, lost)).write.parquet(too_wide)
    return snapshot.withColumns({c: F.col(c).try_cast(t) for c, t in decimals.items()})


def _ingest(spark: SparkSession, folder: str, table: str | None = None, mode: str = LENIENT,
            exact: bool = False, order: str = ARRIVAL, messages: DataFrame | None = None) -> str:
    table = table or new_table(spark, folder, order, exact)
    layout = common.lenient(spark, folder) if mode == LENIENT else common.strict(spark, folder)
    settings = IngestSettings(layout=layout, table=table, checkpoint=new_folder(spark, "checkpoint"),
                              mode=mode, exact=exact, order=order, trigger=RUN_TO_END)
    _run(start_ingest(messages if messages is not None else message_stream(spark, folder), settings))
    return table


def _table(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table(spark, table).current().select(*TABLE_COLUMNS)


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream from the earliest offsets, every column unchanged.

    A trigger reads at most 500 messages per topic partition and second of its interval.
    """
    out = new_folder(spark, "topic-copy")
    partitions = common.messages(spark, folder).select("topic", "partition").distinct().count()
    messages = read_message_files(spark, topic_files(folder), rate_per_partition=DEFAULT_RATE,
                                  partitions=partitions)
    q = (messages.writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", new_folder(spark, "checkpoint"))
         .trigger(**RUN_TO_END).start())
    _run(q)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


def stream_ingest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient ingest stream; the table after it, last arrival winning per key."""
    return _table(spark, _ingest(spark, folder))


def stream_upsert_by_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest stream where the newest stamp wins per key, against stored rows too."""
    return _table(spark, _ingest(spark, folder, order=STAMP))


def stream_ingest_strict_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Strict ingest stream: bad numbers are quarantined, the rest upserted."""
    return _table(spark, _ingest(spark, folder, mode=STRICT))


def stream_ingest_exact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest stream keeping prices and factor as exact decimals."""
    return _table(spark, _ingest(spark, folder, exact=True))


def stream_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the ingest stream rejected, once, with its reason."""
    return reject_log(spark, _ingest(spark, folder))


def stream_restart_from_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Resume from the ingest group's committed offsets and bring the table up to date."""
    commits = read_table(spark, folder, OFFSETS)
    resumed = from_committed(message_stream(spark, folder), commits, INGEST_GROUP)
    return _table(spark, _ingest(spark, folder, messages=resumed))


def stream_replay_from_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """A finished run, then the whole topic replayed with a fresh checkpoint into the same table."""
    table = _ingest(spark, folder)
    _ingest(spark, folder, table=table)
    return _table(spark, table)


def catalog_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The table that the ingest stream's change batches were merged into, as a new snapshot folder."""
    table = keyed_table(spark, _ingest(spark, folder))
    return compact(table, new_folder(spark, "snapshot")).select(*TABLE_COLUMNS)


def shared_table_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One table that store dumps and the message stream both load, the newest stamp winning."""
    table = new_table(spark, folder, STAMP)
    lines = decode_lines(common.lines(spark, folder), common.lenient(spark, folder))
    keyed_table(spark, table).apply(lines.filter("error IS NULL"), run="dumps")
    return _table(spark, _ingest(spark, folder, table, order=STAMP))


def stream_dedupe_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The topic streamed with replayed copies of seen positions dropped."""
    out = new_folder(spark, "deduped")
    _run(start_dedupe(message_stream(spark, folder), out, new_folder(spark, "checkpoint"),
                      trigger=RUN_TO_END))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out).drop("batch_id")


def stream_ingest_metrics_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read, decoded and rejected per minute of broker time."""
    out, checkpoint = new_folder(spark, "minute-metrics"), new_folder(spark, "checkpoint")
    _run(start_minute_metrics(message_stream(spark, folder), out, checkpoint, trigger=RUN_TO_END))
    MINUTES.emit_open(spark, checkpoint, out)
    return MINUTES.totals(spark, out)


def stream_late_record_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and hour, the share of decoded messages that came after a newer stamp for their item."""
    out, checkpoint = new_folder(spark, "late-rate"), new_folder(spark, "checkpoint")
    _run(start_late_rate(message_stream(spark, folder), common.lenient(spark, folder), out, checkpoint, trigger=RUN_TO_END))
    STORE_HOURS.emit_open(spark, checkpoint, out)
    return STORE_HOURS.totals(spark, out).withColumn("late_share", F.col("late") / F.col("decoded"))


def stream_store_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's messages cut into sessions, to see when its feed fell silent and came back."""
    out, checkpoint = new_folder(spark, "sessions"), new_folder(spark, "checkpoint")
    _run(start_sessions(message_stream(spark, folder), common.lenient(spark, folder), out, checkpoint, trigger=RUN_TO_END))
    STORE_SESSIONS.emit_open(spark, checkpoint, out)
    return STORE_SESSIONS.read(spark, out)


__all__ = [
    "catalog_compaction", "read_message_stream", "shared_table_ingest",
    "stream_dedupe_replays", "stream_ingest_exact_upsert", "stream_ingest_metrics_per_minute",
    "stream_ingest_strict_upsert", "stream_ingest_upsert", "stream_late_record_rate", "stream_reject_log",
    "stream_replay_from_earliest", "stream_restart_from_commits", "stream_store_sessions",
    "stream_upsert_by_stamp",
]
