"""The stored tables of a feed folder: one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillfeed.layout import Layout, layout_from_table

MESSAGES = "price_messages"
LINES = "price_lines"
CATALOG = "price_catalog"
CATALOG_LATER = "price_catalog_later"
OFFSETS = "consumer_offsets"
LAYOUTS = "record_layout"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_layout(spark: SparkSession, folder: str, name: str) -> Layout:
    """A layout from the folder's ``record_layout`` table."""
    return layout_from_table(read_table(spark, folder, LAYOUTS), name)
