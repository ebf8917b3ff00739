"""Delimited export: ``<path>/<name>.csv`` as a directory holding the parts.

Format: header line, ``;`` separators, values written as they are (empty
strings bare, nulls as nothing, floats with the fewest digits that read back as
the same 32-bit float, so whole numbers keep ``.0``).  A value is quoted only when it contains the
separator, a quote or a line break.

``single_file=True`` writes one part.  The rows are first repartitioned to one
partition (a shuffle), not coalesced, so decoding and formatting upstream still
run in parallel and only the final byte stream goes through a single writer
task.  Large exports should use ``single_file=False``: one part per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.csv"


def float_text(value: Column) -> Column:
    """A 32-bit float as text: ``44.0``, and in E notation from 10^7 (``5.118221E8``).

    From 10^7 on, the JVM may print more digits than needed, so the first text
    that reads back as the same float is taken.
    """
    texts = [F.format_string(f"%.{digits}e", value.cast("double")) for digits in range(1, 9)]
    shortest = F.coalesce(*[F.when(t.cast("float") == value, t) for t in texts])
    return (F.when(F.abs(value) >= 1e7, F.regexp_replace(shortest, r"e\+0*", "E"))
            .otherwise(value.cast("string")))


def export_csv(df: DataFrame, path: str, name: str, single_file: bool = True,
               sep: str = ";") -> str:
    """Write ``df`` to ``<path>/<name>.csv``, replacing it; returns that directory."""
    out = csv_path(path, name)
    floats = {f.name: float_text(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.FloatType)}
    data = df.withColumns(floats) if floats else df
    data = data.repartition(1) if single_file else data
    (data.write.mode("overwrite")
     .option("header", True)
     .option("sep", sep)
     .option("emptyValue", "")
     .option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(out))
    return out


def read_export_lines(spark: SparkSession, directory: str) -> DataFrame:
    """The lines of an export, header included, as one ``line`` column."""
    return spark.read.text(directory).withColumnRenamed("value", "line")


def read_export(spark: SparkSession, directory: str, schema: T.StructType,
                sep: str = ";") -> DataFrame:
    """Read an export back with its declared types.

    The file writes empty strings and nulls the same way (nothing between two
    separators), and the CSV reader returns null for such a field, so text
    columns read it back as ''.
    """
    df = (spark.read.option("header", True).option("sep", sep)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST")
          .schema(schema).csv(directory))
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name)
                       for f in schema.fields])
