"""The command that ingests a topic: the source options and trigger it asks for."""

from __future__ import annotations

import pytest

from tillfeed.sources.messages import kafka_options
from tillfeed.streaming.__main__ import parser, source_arguments, trigger

PLACES = ["broker:9092", "prices", "/data", "/table", "/checkpoint"]


def test_defaults_start_at_the_earliest_offset_under_a_rate_cap():
    args = parser().parse_args([*PLACES, "--partitions", "8"])
    assert kafka_options(**source_arguments(args)) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "prices", "startingOffsets": "earliest",
        "groupIdPrefix": "price-ingest", "minPartitions": "8", "maxOffsetsPerTrigger": "4000"}
    assert trigger(args) == {"processingTime": "1000 milliseconds"}


def test_cap_follows_the_interval_and_can_be_lifted():
    args = parser().parse_args([*PLACES, "--partitions", "2", "--interval", "2.5", "--rate", "100", "--offsets", "largest"])
    options = kafka_options(**source_arguments(args))
    assert options["maxOffsetsPerTrigger"] == "500" and options["startingOffsets"] == "latest"
    free = parser().parse_args([*PLACES, "--partitions", "2", "--rate", "0"])
    assert "maxOffsetsPerTrigger" not in kafka_options(**source_arguments(free))


def test_the_partition_count_is_required():
    with pytest.raises(SystemExit):
        parser().parse_args(PLACES)
