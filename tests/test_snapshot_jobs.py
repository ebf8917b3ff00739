"""History, snapshot and recovery jobs on a few made-up records, with the expected rows written by hand."""

from datetime import datetime

import pytest

from records import body, message
from tillfeed.operators.recovery import recover_records
from tillfeed.plans import snapshots
from tillfeed.plans.streams import shared_table_ingest, stream_ingest_exact_upsert
from tillfeed.sources.messages import MESSAGE_SCHEMA
from tillfeed.sources.tables import CATALOG, CATALOG_LATER, LAYOUTS, LINES, MESSAGES, read_table, table_path

ITEM_1, ITEM_2, ITEM_3 = ({"p7": f"000000{k}"} for k in (1, 2, 3))
OLD, NEW = 20260304120000, 20260305120000


def at(hour, minute):
    return datetime(2026, 3, 6, hour, minute)


def sent(offset, when, text):
    return None, text.encode(), "prices", 0, offset, when, 0


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out, small = str(tmp_path_factory.mktemp("feed")), f"{data_dir}/sf0.001"
    first = sent(1, at(9, 0), message(body(**ITEM_1, p33="00000000100"), str(NEW)))
    rows = [first, first, sent(2, at(9, 5), message(body(**ITEM_1, p33="00000000150"), str(OLD))),
            sent(3, at(11, 0), message(body(**ITEM_1, p33="00000000200"), str(NEW))),
            sent(4, at(10, 0), message(body(**ITEM_2), str(OLD))), sent(5, at(10, 1), "no envelope")]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(table_path(out, MESSAGES))
    read_table(spark, small, LAYOUTS).write.parquet(table_path(out, LAYOUTS))
    dumps = [("20260305120000", 1, body(**ITEM_1, p33="00000000300")), ("20260306120000", 1, body(**ITEM_2, p33="00000000400")),
             ("20260306120000", 2, body(**ITEM_3, p33="00000000500")[:170]), ("20260306120000", 3, "TRAILER2")]
    spark.createDataFrame([(f"ac01_loja0004_m{stamp}.txt", n, line) for stamp, n, line in dumps],
                          "file_name string, line_number bigint, line string").write.parquet(table_path(out, LINES))

    def snapshot(name, *items):
        schema = ", ".join(f"{column} {kind}" for column, kind in read_table(spark, small, name).dtypes)
        rows = [{"loja": s, "plu": p, "rtimestamp": t, "preco_venda_1_atu": price, "filler": text} for s, p, t, price, text in items]
        spark.createDataFrame(rows, schema).write.parquet(table_path(out, name))

    snapshot(CATALOG, (4, 1, OLD, 3.0, ""), (4, 2, OLD, 4.5, ""), (4, 9, OLD, 1e9, ""), (5, 1, OLD, 1.0, None), (5, 2, OLD, 1.0, "a"),
             (5, 2, OLD, 2.0, "a"))
    snapshot(CATALOG_LATER, (4, 1, OLD, 3.0, ""), (4, 2, NEW, 4.5, ""), (4, 8, NEW, 1.0, ""), (5, 1, OLD, 1.0, ""), (5, 2, OLD, 2.0, "a"),
             (5, 2, OLD, 1.0, "a"))
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_version_lasts_until_the_next_arrival(spark, folder):
    history = snapshots.record_version_history(spark, folder).filter("loja = 4")
    assert rows(history.select("plu", "preco_venda_1_atu", "valid_from", "valid_to")) == sorted([
        (1, 3.0, None, at(9, 0)), (1, 1.0, at(9, 0), at(9, 5)), (1, 1.5, at(9, 5), at(11, 0)), (1, 2.0, at(11, 0), None),
        (2, 4.5, None, at(10, 0)), (2, 24.75, at(10, 0), None), (9, 1e9, None, None)], key=str)


def test_snapshots_compare_sets_of_rows(spark, folder):
    assert rows(snapshots.snapshot_diff(spark, folder)) == [
        (4, 2, "replaced", OLD, NEW), (4, 8, "inserted", None, NEW), (4, 9, "removed", OLD, None), (5, 1, "replaced", OLD, OLD)]
    older, newer = read_table(spark, folder, CATALOG), read_table(spark, folder, CATALOG_LATER)
    back = snapshots.changed_keys(newer, older, ["loja", "plu"], "rtimestamp")
    assert rows(back) == [
        (4, 2, "replaced", NEW, OLD), (4, 8, "removed", NEW, None), (4, 9, "inserted", None, OLD), (5, 1, "replaced", OLD, OLD)]
    assert snapshots.changed_keys(older, older, ["loja", "plu"], "rtimestamp").isEmpty()


def test_dumps_are_compared_with_the_table_for_stores_that_sent_one(spark, folder):
    stamp = 20260306120000
    assert rows(snapshots.store_dump_reconciliation(spark, folder)) == [
        (4, 2, "price_differs", 4.0, 4.5, stamp, OLD), (4, 3, "missing_in_table", 5.0, None, stamp, None),
        (4, 9, "missing_in_dump", None, 1e9, None, OLD)]


def test_messages_and_dumps_share_a_table(spark, folder):
    table = shared_table_ingest(spark, folder).filter("loja = 4").select("plu", "rtimestamp", "preco_venda_1_atu")
    stamp = 20260306120000
    assert rows(table) == [(1, NEW, 2.0), (2, stamp, 4.0), (3, stamp, 5.0), (9, OLD, 1e9)]


def test_a_stored_price_too_wide_for_its_digits_does_not_stop_the_exact_stream(spark, folder):
    table = stream_ingest_exact_upsert(spark, folder).filter("loja = 4").select("plu", "preco_venda_1_atu")
    assert [(plu, None if price is None else float(price)) for plu, price in rows(table)] == [(1, 2.0), (2, 24.75), (9, None)]


def test_cut_and_packed_bodies_become_messages(spark):
    before = f"ac01_made_m{NEW}|"
    cut, second, third = body(**ITEM_1)[:200], body(**ITEM_2), body(**ITEM_3)[:162]
    found = [sent(1, at(9, 0), before + cut), sent(2, at(9, 1), f"{before}{body()}\r\n{second}extra\nshort\n{third}"),
             sent(3, at(9, 2), before + body()), sent(4, at(9, 3), before + cut[:161]),
             sent(5, at(9, 4), f"ac01_made_m2026030X120000|{cut}"), sent(6, at(9, 5), before + cut + "\n")]
    messages = spark.createDataFrame([*found, found[0], (None, None, "prices", 0, 7, at(9, 6), 0)], MESSAGE_SCHEMA)
    got = recover_records(messages, 162).select("offset", "body_no", "value")
    assert rows(got) == [(1, 1, before + cut.ljust(400)), (2, 2, before + second), (2, 3, before + third.ljust(400))]
