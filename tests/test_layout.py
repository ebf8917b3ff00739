"""Layouts as data: presets, the shortest body they can cut, and layouts read from a table."""

from pyspark.sql import functions as F

from tillfeed.layout import LENIENT, STRICT, layout_from_table
from tillfeed.operators.records import decoded_bodies
from tillfeed.sources.tables import LAYOUTS, MESSAGES, read_table


def test_shortest_bodies():
    assert LENIENT.min_length == 162
    assert STRICT.min_length == 163


def test_table_layouts_equal_presets(spark, data_dir):
    table = read_table(spark, f"{data_dir}/sf0.001", LAYOUTS)
    assert layout_from_table(table, "lenient") == LENIENT
    assert layout_from_table(table, "strict") == STRICT


def test_changed_layout_table_changes_the_decode(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    table = read_table(spark, folder, LAYOUTS)
    # A layout that reads the item code two characters wider, into the manufacturer.
    wider = table.withColumn("end_pos", F.when((F.col("layout") == "lenient") & (F.col("column_name") == "plu"),
                                               F.col("end_pos") + 2).otherwise(F.col("end_pos")))
    layout = layout_from_table(wider, "lenient")
    assert layout.field("plu").end == 15
    messages = read_table(spark, folder, MESSAGES)
    base = {r["offset"]: r["plu"] for r in decoded_bodies(messages, LENIENT).collect()}
    wide = decoded_bodies(messages, layout).collect()
    changed = [r for r in wide if r["plu"] != base[r["offset"]]]
    assert changed
