"""Intermediate tables written once to the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillfeed.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Costly steps that several later ones read run once, and a lost executor
    costs no more than the tasks it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
