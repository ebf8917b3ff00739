"""Connected components of a table of links, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every end of the links ``a``, ``b``.

    In each round an id takes the smallest label among its neighbours, then the
    label of that label, so chains shorten by half or more; it ends when no
    label changes.  Only the number of changes reaches the driver.
    """
    links = stored(links.select("a", "b"), "links")
    both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other")))
    labels = stored(both.groupBy("id").agg(F.min("other").alias("other"))
                    .select("id", F.least("id", "other").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        labels = stored(lower.join(jump, "next", "left")
                        .select("id", F.least("next", F.coalesce("beyond", "next")).alias("component"), "old"), "labels")
        if labels.filter("component < old").isEmpty():
            return labels.select("id", "component")
        labels = labels.select("id", "component")
