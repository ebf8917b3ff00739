"""Source settings: Kafka options, starting offsets from commits, and resuming from commits."""

import json

import pytest

from tillfeed.sources.messages import (
    from_committed,
    kafka_options,
    max_offsets_per_trigger,
    starting_offsets_json,
)


def test_kafka_options_map_settings():
    opts = kafka_options("b1:9092,b2:9092", "retail.price_records", starting_offsets="smallest",
                         group_prefix="price-ingest", rate_per_partition=500, partitions=8, interval_s=1)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "retail.price_records"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "price-ingest"
    assert opts["maxOffsetsPerTrigger"] == "4000"
    assert kafka_options("b", "t", starting_offsets="largest")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        kafka_options("b", "t", rate_per_partition=500)


def test_rate_cap_is_a_total():
    assert max_offsets_per_trigger(500, 3, 2.0) == 3000


def test_starting_offsets_from_commits():
    got = json.loads(starting_offsets_json("t", {0: 697, 2: 10}, [0, 1, 2]))
    assert got == {"t": {"0": 697, "1": -2, "2": 10}}


def test_resume_from_committed_offsets(spark):
    # Made-up positions and consumer-group commits.
    messages = spark.createDataFrame([("t", p, o) for p in range(3) for o in range(5)],
                                     "topic string, partition int, offset bigint")
    commits = spark.createDataFrame([("g", "t", 0, 3), ("g", "t", 2, 5), ("other", "t", 1, 4)],
                                    "group_id string, topic string, partition int, committed_offset bigint")
    got = sorted((r["partition"], r["offset"]) for r in from_committed(messages, commits, "g").collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]


def test_group_starting_offsets(spark):
    from tillfeed.sources.messages import group_starting_offsets

    # Made-up consumer-group commits.
    commits = spark.createDataFrame(
        [("price-ingest", "t", 0, 697), ("price-ingest", "t", 2, 10), ("price-audit", "t", 1, 4),
         ("price-ingest", "other", 1, 99)],
        "group_id string, topic string, partition int, committed_offset bigint")
    got = json.loads(group_starting_offsets(commits, "price-ingest", "t", [0, 1, 2]))
    assert got == {"t": {"0": 697, "1": -2, "2": 10}}
