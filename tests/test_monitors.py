"""Monitors of a topic: any split into batches gives the same rows, and windows are emitted, then corrected."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from records import body, message
from tillfeed.layout import LENIENT
from tillfeed.plans import common
from tillfeed.sources.messages import MESSAGE_SCHEMA, read_message_files
from tillfeed.streaming.batch_state import BatchState
from tillfeed.streaming.monitor import (
    MINUTES, STORE_HOURS, STORE_SESSIONS, classify, minute_counts, start_dedupe, start_late_rate, start_minute_metrics, start_sessions,
)

START = datetime(2026, 3, 6, 9)
TO_END = {"availableNow": True}


def sent(offset, minutes, stamp, item="0000001", partition=0):
    """A made-up message of store 4; one without a stamp has no envelope."""
    value = "no envelope" if stamp is None else message(body(p7=item), f"202603050000{stamp:02}")
    return None, value.encode(), "prices", partition, offset, START + timedelta(minutes=minutes), 0


def inbox(spark, folder, batches):
    """One file for each batch, named so that a stream reads them in this order."""
    folder.mkdir()
    for k, rows in enumerate(batches):
        part = folder.parent / f"{folder.name}-{k}"
        frame = rows if hasattr(rows, "write") else spark.createDataFrame(rows, MESSAGE_SCHEMA)
        frame.coalesce(1).write.parquet(str(part))
        next(part.glob("*.parquet")).rename(folder / f"{k:03}.parquet")
    return str(folder)


def stream(spark, folder):
    return read_message_files(spark, folder, path_glob="*.parquet", max_files_per_trigger=1)


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_minute_is_emitted_once_then_corrected(spark, tmp_path):
    batches = [[sent(0, 0, 1), sent(1, 0, None)], [sent(2, 30, 2)], [sent(3, 40, 2), sent(0, 0, 1)],
               [sent(4, 0, 3, partition=1), sent(1, 0, None)]]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    finish(start_minute_metrics(stream(spark, inbox(spark, tmp_path / "in", batches)), out, checkpoint, TO_END, delay=10))
    emitted = spark.read.parquet(out).filter(F.col("window_start") == START)
    assert rows(emitted.select("batch_id", *MINUTES.counts)) == [(1, 2, 1, 1), (3, 1, 1, 0)]
    assert spark.read.parquet(out).filter(F.col("window_start") == START + timedelta(minutes=40)).isEmpty()
    MINUTES.emit_open(spark, checkpoint, out)
    assert rows(MINUTES.totals(spark, out)) == [
        (START, 3, 2, 1), (START + timedelta(minutes=30), 1, 1, 0), (START + timedelta(minutes=40), 1, 1, 0)]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0], [2, 5, 0, 3, 1, 4]])
def test_late_records_do_not_depend_on_the_batches(spark, tmp_path, order):
    # By arrival the stamps of item 1 are 5, 3, 7, 6, 7 over three hours; the 3 and the 6 are late.
    found = [sent(0, 0, 5), sent(1, 5, 3), sent(2, 61, 7), sent(3, 62, 6), sent(4, 125, 7), sent(5, 126, 1, "0000002")]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    batches = [[found[k], found[0]] for k in order]
    finish(start_late_rate(stream(spark, inbox(spark, tmp_path / "in", batches)), LENIENT, out, checkpoint, TO_END, delay=10))
    STORE_HOURS.emit_open(spark, checkpoint, out)
    assert rows(STORE_HOURS.totals(spark, out)) == [
        (4, START, 2, 1), (4, START + timedelta(hours=1), 2, 1), (4, START + timedelta(hours=2), 2, 0)]


def test_no_message_is_lost_and_state_stays_small(spark, data_dir, tmp_path):
    """Each file holds one topic partition, so all but the first are far behind the newest message; copies come last."""
    messages = common.messages(spark, f"{data_dir}/sf0.001")
    parts = [messages.filter(F.col("partition") == p) for (p,) in messages.select("partition").distinct().collect()]
    folder = inbox(spark, tmp_path / "in", [*parts, messages.limit(300)])
    originals = messages.dropDuplicates(["topic", "partition", "offset"])
    out, checkpoint = str(tmp_path / "copy"), str(tmp_path / "copy-state")
    finish(start_dedupe(stream(spark, folder), out, checkpoint, TO_END))
    assert rows(spark.read.parquet(out).select("partition", "offset")) == rows(originals.select("partition", "offset"))
    states = BatchState(spark, checkpoint)
    held = states.load(states.newest()).tables
    assert held["recent"].count() + held["ranges"].count() < originals.count() / 5

    out, checkpoint = str(tmp_path / "minutes"), str(tmp_path / "minutes-state")
    finish(start_minute_metrics(stream(spark, folder), out, checkpoint, TO_END))
    MINUTES.emit_open(spark, checkpoint, out)
    assert rows(MINUTES.totals(spark, out)) == rows(minute_counts(classify(originals)))


def test_a_message_behind_the_watermark_joins_two_sessions(spark, data_dir, tmp_path):
    batches = [[sent(1, 0, 1), sent(2, 50, 1)], [sent(3, 300, 1)], [sent(4, 25, 1), sent(3, 300, 1)]]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    layout = common.lenient(spark, f"{data_dir}/sf0.001")
    finish(start_sessions(stream(spark, inbox(spark, tmp_path / "in", batches)), layout, out, checkpoint, TO_END))

    def at(minutes):
        return START + timedelta(minutes=minutes)

    columns = [*STORE_SESSIONS.columns, "copies"]
    assert rows(spark.read.parquet(f"{out}/batch_id=1").select(columns)) == [(4, at(0), at(0), 1, 1), (4, at(50), at(50), 1, 1)]
    assert rows(STORE_SESSIONS.read(spark, out)) == [(4, at(0), at(50), 3)]
    STORE_SESSIONS.emit_open(spark, checkpoint, out)
    assert rows(STORE_SESSIONS.read(spark, out)) == [(4, at(0), at(50), 3), (4, at(300), at(300), 1)]
