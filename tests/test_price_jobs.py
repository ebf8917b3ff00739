"""Price timelines, cuts and the republished table on made-up records, with expected rows written by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from compare import differences
from tillfeed.operators.encode import encode_message, misfit_reason
from tillfeed.operators.records import decode_messages
from tillfeed.plans import common, prices, snapshots
from tillfeed.plans.common import TABLE_COLUMNS
from tillfeed.sources.tables import CATALOG_LATER, read_table


def test_only_real_days_count(spark):
    numbers = [20240229, 20230229, 20261301, 0, -20260101, 10101, 202601011, None]
    days = spark.createDataFrame([(n,) for n in numbers], "n bigint").select(prices.calendar_day(F.col("n"))).collect()
    assert [d[0] for d in days] == [date(2024, 2, 29), None, None, None, None, date(1, 1, 1), None, None]


@pytest.mark.parametrize("per_span", [1, 3, 100])
def test_a_cut_lasts_until_its_regular_price_is_back(spark, per_span):
    # Two cuts from the same price of 10, a rise, and a fall that never ends; the second item only rises.
    steps = [10, 8, 7, 9, 10, 6, 12, 12, 11, 5, 11]
    rows = [("a", n, n // per_span, float(p)) for n, p in enumerate(steps)] + [("b", n, n // per_span, float(n)) for n in range(5)]
    sales = spark.createDataFrame(rows, "item string, no int, span int, price float")
    cuts = prices.price_cuts(sales, ["item"], ["no"], "price")
    assert sorted(tuple(r) for r in cuts.collect()) == [("a", 10.0, 6.0, 5, 6), ("a", 10.0, 7.0, 1, 4), ("a", 12.0, 5.0, 8, None)]


def test_messages_are_decoded_once_for_all_steps_of_the_cuts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(prices, "price_cuts", lambda sales, *others: sales)
    sales = prices.temporary_price_cuts(spark, f"{data_dir}/sf0.001")
    assert "regexp" not in sales._jdf.queryExecution().optimizedPlan().toString()
    assert not sales.isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_republished_messages_decode_to_the_table(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    sent = snapshots.catalog_republish(spark, folder).withColumn("value", F.encode("value", "UTF-8"))
    back = decode_messages(sent, common.lenient(spark, folder), keep=[]).select("error", *TABLE_COLUMNS).collect()
    table = read_table(spark, folder, CATALOG_LATER).select(F.lit(None).alias("error"), *TABLE_COLUMNS)
    stored = table.fillna(0).fillna("", subset=[c for c, kind in table.dtypes if kind == "string"]).collect()

    def exact(rows):
        """Rows without prices that a 32-bit float holds to less than a cent."""
        return [tuple(r) for r in rows if all(v < 131_072 for v in r if isinstance(v, float))]

    assert exact(back) and not differences(exact(back), exact(stored))


def test_values_that_do_not_fit_are_named(spark, data_dir):
    layout = common.lenient(spark, f"{data_dir}/sf0.001")
    table = read_table(spark, f"{data_dir}/sf0.001", CATALOG_LATER)
    row = table.first().asDict()
    changes = {"loja: too_wide": {"loja": 10_000}, "rv: too_wide": {"rv": -10}, "filler: line_break": {"filler": "a\u2028b"},
               "preco_venda_1_atu: not_finite": {"preco_venda_1_atu": float("nan")}, "rtimestamp: too_wide": {"rtimestamp": 10**14},
               "preco_venda_1_atu: too_wide": {"preco_venda_1_atu": 1e30}, "indicador_exclusao: too_wide": {"indicador_exclusao": "EE"},
               None: {"rv": -5, "preco_venda_1_atu": -12.345, "filler": None}}
    changed = spark.createDataFrame([row | change for change in changes.values()], table.schema)
    found = dict(tuple(r) for r in changed.select(misfit_reason(layout), encode_message(layout, "made")).collect())
    text = found.pop(None).split("|", 1)[1]
    assert (len(text), text[4:6], text[32:43], text[161:399]) == (400, "-5", "-0000001235", " " * 238)
    assert found == {reason: None for reason in changes if reason}
