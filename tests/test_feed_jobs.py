"""Feed jobs on a few made-up messages, with the expected rows written by hand."""

from datetime import datetime

import pytest

from records import body, message
from tillfeed.plans import feed
from tillfeed.sources.messages import MESSAGE_SCHEMA
from tillfeed.sources.tables import CATALOG, LAYOUTS, MESSAGES, OFFSETS, read_table, table_path

ITEM_1, ITEM_2 = {"p7": "0000001"}, {"p7": "0000002"}
NEW, OLD = "20260305120000", "20260304120000"


def sent(partition, offset, hour, minute, text):
    value = None if text is None else text.encode()
    return None, value, "prices", partition, offset, datetime(2026, 3, 6, hour, minute), 0


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Items 1 and 2 of store 4; the first message comes twice, one is broken and one is null."""
    first = sent(0, 10, 9, 0, message(body(**ITEM_1, p33="00000000100"), NEW))
    rows = [first, first,
            sent(0, 11, 9, 5, message(body(**ITEM_1, p33="00000000150"), OLD)),
            sent(1, 3, 10, 0, message(body(**ITEM_1, p33="00000000150"), OLD)),
            sent(1, 4, 10, 1, message(body(**ITEM_1, p33="00000000200"), NEW)),
            sent(1, 5, 10, 2, message(body(**ITEM_2, p33="00000000300"), NEW)),
            sent(1, 7, 10, 3, "no envelope"), sent(1, 8, 10, 4, None)]
    out = str(tmp_path_factory.mktemp("feed"))
    small = f"{data_dir}/sf0.001"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(table_path(out, MESSAGES))
    read_table(spark, small, LAYOUTS).write.parquet(table_path(out, LAYOUTS))
    stored = ", ".join(f"{name} {kind}" for name, kind in read_table(spark, small, CATALOG).dtypes)
    spark.createDataFrame([{"loja": 4, "plu": 2}, {"loja": 4, "plu": 9}, {"loja": 5, "plu": 1}], stored).write.parquet(
        table_path(out, CATALOG))
    kinds = ", ".join(f"{name} {kind}" for name, kind in read_table(spark, small, OFFSETS).dtypes)
    spark.createDataFrame([{"group_id": "g", "topic": "prices", "partition": 1, "committed_offset": at} for at in (4, 5)],
                          kinds).write.parquet(table_path(out, OFFSETS))
    return out


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_arrivals_look_back_over_earlier_hours(spark, folder):
    old, new = int(OLD), int(NEW)
    assert rows(feed.late_arrivals(spark, folder)) == [("prices", 0, 11, 4, 1, old, new), ("prices", 1, 3, 4, 1, old, new)]


def test_price_changes_compare_with_the_message_before(spark, folder):
    assert rows(feed.price_change_history(spark, folder)) == [
        ("prices", 0, 11, 4, 1, int(OLD), 1.0, 1.5), ("prices", 1, 4, 4, 1, int(NEW), 1.5, 2.0)]


def test_resent_values_are_found_at_other_positions_and_not_in_copies(spark, folder):
    df = feed.resent_payloads(spark, folder)
    text = message(body(**ITEM_1, p33="00000000150"), OLD)
    assert rows(df) == [(text, 2, datetime(2026, 3, 6, 9, 5), datetime(2026, 3, 6, 10, 0))]
    # Values are grouped only above the join that leaves those whose hash repeats.
    below = df._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")[1]
    assert not any("Aggregate" in line and "value#" in line for line in below.split("\n"))


def test_conflicts_need_different_bodies_under_one_stamp(spark, folder):
    assert rows(feed.same_stamp_conflicts(spark, folder)) == [(4, 1, int(NEW), 2)]


def test_lag_counts_messages_and_not_gaps_or_copies(spark, folder):
    assert [tuple(r) for r in feed.consumer_lag(spark, folder).orderBy("partition").collect()] == [
        ("g", "prices", 0, None, 12, 2), ("g", "prices", 1, 5, 9, 3)]
