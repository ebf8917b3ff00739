"""Message sources: a Kafka topic, or files holding the same columns.

Both give Kafka's source schema (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), so everything downstream is the
same code.  Files use the name ``timestamp_type`` for the last column, as the
stored price topic does; :func:`read_messages` renames Kafka's to match.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Offset reset policies of older consumers and the names Spark's source uses.
OFFSET_RESET = {"smallest": "earliest", "largest": "latest",
                "earliest": "earliest", "latest": "latest"}


def max_offsets_per_trigger(rate_per_partition: int, partitions: int, interval_s: float) -> int:
    """Kafka's per-trigger cap is a total: rate x partitions x interval."""
    return max(1, int(rate_per_partition * partitions * interval_s))


def starting_offsets_json(topic: str, committed: dict[int, int], partitions: list[int]) -> str:
    """``startingOffsets`` for a group's commits; -2 (earliest) where a partition has none."""
    return json.dumps({topic: {str(p): int(committed.get(p, -2)) for p in sorted(partitions)}})


def group_starting_offsets(commits: DataFrame, group: str, topic: str, partitions: list[int]) -> str:
    """``startingOffsets`` JSON for resuming a topic from a consumer group's commits.

    ``commits`` has the columns of a consumer-offsets table.  It holds one row
    per group and partition, so the group's commits for one topic (at most one
    per partition) are read on the driver to build the option.
    """
    rows = (commits.filter((F.col("group_id") == group) & (F.col("topic") == topic)
                           & F.col("partition").isin(*partitions))
            .groupBy("partition").agg(F.max("committed_offset").alias("committed"))
            .collect())
    committed = {int(r["partition"]): int(r["committed"]) for r in rows}
    return starting_offsets_json(topic, committed, partitions)


#: Messages read per partition and second unless asked otherwise.
DEFAULT_RATE = 500


def kafka_options(brokers: str, topic: str, starting_offsets: str = "earliest",
                  group_prefix: str | None = None, rate_per_partition: int | None = None,
                  partitions: int | None = None, interval_s: float = 1.0,
                  **extra: str) -> dict[str, str]:
    """Source options for one topic.

    ``starting_offsets`` takes ``smallest``/``largest`` too, or a JSON offset map.
    ``rate_per_partition`` with ``partitions`` sets ``maxOffsetsPerTrigger``;
    it is 500 a second unless given, and 0 lifts the cap.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": OFFSET_RESET.get(starting_offsets, starting_offsets),
    }
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if partitions:
        opts["minPartitions"] = str(partitions)
        rate_per_partition = DEFAULT_RATE if rate_per_partition is None else rate_per_partition
    if rate_per_partition:
        if not partitions:
            raise ValueError("a per-partition rate needs the partition count")
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger(rate_per_partition, partitions, interval_s))
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_messages(spark: SparkSession, brokers: str, topic: str, **options) -> DataFrame:
    """A topic as a stream with the message columns (needs Spark's Kafka connector)."""
    df = spark.readStream.format("kafka").options(**kafka_options(brokers, topic, **options)).load()
    return df.withColumnRenamed("timestampType", "timestamp_type")


#: Stored size of a message, from which a rate of messages becomes a cap on the bytes of files.
MESSAGE_BYTES = 500


def read_message_files(spark: SparkSession, folder: str, path_glob: str | None = None,
                       max_files_per_trigger: int | None = None, file_format: str = "parquet",
                       rate_per_partition: int | None = None, partitions: int = 1, interval_s: float = 1.0) -> DataFrame:
    """Message files of a folder as a stream; each file is read once, in order of arrival.

    ``path_glob`` selects file names inside the folder.  A rate caps each trigger as it
    does for a topic, but by the size of files: a trigger takes whole files, one at least.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(file_format)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if rate_per_partition:
        most = max_offsets_per_trigger(rate_per_partition, partitions, interval_s)
        reader = reader.option("maxBytesPerTrigger", most * MESSAGE_BYTES)
    return reader.load(folder)


def message_values(messages: DataFrame) -> DataFrame:
    """Drop the key and keep each value as UTF-8 text with its position."""
    return messages.select("topic", "partition", "offset",
                           F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def from_committed(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Messages at or above the group's committed offset; all of a partition without one.

    ``commits`` has one row per group and partition, so the filter is a join
    against a table the size of the partition list.
    """
    c = (commits.filter(F.col("group_id") == group)
         .groupBy("topic", "partition").agg(F.max("committed_offset").alias("_committed")))
    joined = messages.join(c, ["topic", "partition"], "left")
    return (joined.filter(F.col("_committed").isNull() | (F.col("offset") >= F.col("_committed")))
            .drop("_committed"))
