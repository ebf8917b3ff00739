"""State that a stream's micro-batches hand on to one another, as tables in its checkpoint folder.

Each batch reads what the batch before it left and writes its own tables, with a small
file of values last.  So a batch that Spark runs again after a failure starts from the
same state.  Tables that this run wrote and no batch will need again are removed.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillfeed.sources.small_files import SmallFiles

#: State of this many batches is kept, the latest included.
KEPT = 3


class State(NamedTuple):
    """What a batch left: values, and tables by name."""
    values: dict
    tables: dict[str, DataFrame]


class BatchState:
    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.folder, self.files = spark, f"{checkpoint.rstrip('/')}/state", SmallFiles(spark)
        self._written: list[int] = []

    def load(self, batch_id: int) -> State | None:
        """What a batch left; None before the first one."""
        text = self.files.read(f"{self.folder}/{batch_id}.json")
        if text is None:
            return None
        found = json.loads(text)
        return State(found["values"], {name: self.spark.read.schema(schema).parquet(f"{self.folder}/{batch_id}/{name}")
                                       for name, schema in found["tables"].items()})

    def newest(self) -> int:
        """Number of the last batch that left its state, or -1."""
        return max((int(name.removesuffix(".json")) for name in self.files.names(self.folder)
                    if name.endswith(".json") and not name.startswith(".")), default=-1)

    def save(self, batch_id: int, values: dict, tables: dict[str, DataFrame]) -> State:
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{self.folder}/{batch_id}/{name}")
        schemas = {name: ", ".join(f"`{c}` {kind}" for c, kind in table.dtypes) for name, table in tables.items()}
        self.files.replace(f"{self.folder}/{batch_id}.json", json.dumps({"values": values, "tables": schemas}))
        self._written.append(batch_id)
        while len(self._written) > KEPT:
            old = self._written.pop(0)
            self.files.remove(f"{self.folder}/{old}.json")
            self.files.remove(f"{self.folder}/{old}")
        return self.load(batch_id)
