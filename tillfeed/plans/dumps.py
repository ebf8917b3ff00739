"""Jobs over store dump files: decoding, stamping, exports, file summaries and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfeed.layout import Layout
from tillfeed.operators.decode import LENIENT, STRICT, output_type
from tillfeed.operators.export import export_csv, read_export
from tillfeed.operators.records import LINE_POSITION, decode_lines, file_stamp, file_store
from tillfeed.operators.rejects import fill_defaults
from tillfeed.plans import common
from tillfeed.sources.lines import read_lines
from tillfeed.workspace import new_folder

KEY_CANDIDATES = {
    "loja,plu": ["loja", "plu"],
    "loja,fabricante,produto": ["loja", "fabricante", "produto"],
}


def _lenient_lines(spark: SparkSession, folder: str, lines: DataFrame | None = None) -> DataFrame:
    layout = common.lenient(spark, folder)
    src = common.lines(spark, folder) if lines is None else lines
    return fill_defaults(decode_lines(src, layout, LENIENT), layout, stamp=None)


_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "float": T.FloatType(), "string": T.StringType()}


def _schema(layout: Layout, stamp: bool) -> T.StructType:
    fields = [T.StructField(f.name, _TYPES[output_type(f)]) for f in layout.fields]
    if stamp:
        fields.append(T.StructField("rtimestamp", T.LongType()))
    return T.StructType(fields)


def batch_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line decoded leniently, with the dump's stamp from the file name."""
    layout = common.lenient(spark, folder)
    return _lenient_lines(spark, folder).select(*LINE_POSITION, *layout.names, "rtimestamp")


def _export_lines(spark: SparkSession, folder: str, stamp: bool) -> DataFrame:
    layout = common.lenient(spark, folder)
    cols = layout.names + (["rtimestamp"] if stamp else [])
    decoded = _lenient_lines(spark, folder).select(*cols)
    name = "cadastro_stamped" if stamp else "cadastro"
    out = export_csv(decoded, new_folder(spark, "export"), name)
    return read_export(spark, out, _schema(layout, stamp))


def file_decode_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines decoded leniently and exported as one ';' CSV file; the file's rows."""
    return _export_lines(spark, folder, stamp=False)


def stamped_file_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """As the plain export, with the dump stamp as the last column."""
    return _export_lines(spark, folder, stamp=True)


def decode_lines_strict_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines the strict decoder refuses: too short, or a number that does not parse."""
    decoded = decode_lines(common.lines(spark, folder), common.strict(spark, folder), STRICT, stamp=False)
    return decoded.filter(F.col("error").isNotNull()).select(*LINE_POSITION, "error")


def key_candidate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether (store, item) or (store, manufacturer, product) repeats inside a dump file.

    Every decoded line is unpivoted into one row per candidate key, so both
    candidates are counted in the same aggregations from one scan.
    """
    decoded = decode_lines(common.lines(spark, folder), common.lenient(spark, folder), LENIENT, stamp=False)
    fields = sorted({c for cols in KEY_CANDIDATES.values() for c in cols})
    per_candidate = F.explode(F.array(*[
        F.struct(F.lit(name).alias("candidate"),
                 F.struct(*[(F.col(c) if c in cols else F.lit(None).cast("int")).alias(c) for c in fields]).alias("k"))
        for name, cols in KEY_CANDIDATES.items()]))
    keys = (decoded.filter(F.col("error").isNull())
            .select("file_name", per_candidate.alias("c")).select("file_name", "c.candidate", "c.k"))
    repeated = keys.groupBy("candidate", "file_name", "k").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    per_file = repeated.groupBy("candidate", "file_name").agg(F.count(F.lit(1)).alias("groups"))
    found = per_file.groupBy("candidate").agg(F.sum("groups").cast("bigint").alias("duplicate_groups"),
                                              F.count(F.lit(1)).alias("files_affected"))
    names = spark.createDataFrame([(n,) for n in KEY_CANDIDATES], "candidate string")
    return (names.join(found, "candidate", "left")
            .select("candidate", F.coalesce("duplicate_groups", F.lit(0)).cast("bigint").alias("duplicate_groups"),
                    F.coalesce("files_affected", F.lit(0)).cast("bigint").alias("files_affected")))


def store_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: store, stamp, lines, short lines, flagged lines, distinct items."""
    layout = common.lenient(spark, folder)
    decoded = decode_lines(common.lines(spark, folder), layout, LENIENT, stamp=False)
    short = F.col("error").isNotNull()
    flag = F.col("indicador_exclusao") == "E"
    return decoded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(short).alias("short_lines"),
        F.count_if(~short & flag).alias("flagged"),
        F.count_distinct(F.when(~short, F.col("plu"))).alias("items"),
    ).select("file_name", file_store(F.col("file_name")).alias("loja"),
             file_stamp(F.col("file_name")).alias("file_stamp"),
             "lines", "short_lines", "flagged", "items")


def read_text_lines(spark: SparkSession, dump_folder: str) -> DataFrame:
    """Dump files in a folder as one row per line: base file name, line number, line."""
    return read_lines(spark, dump_folder, path_glob="*.txt")


def decode_dump_files(spark: SparkSession, dump_folder: str, layout: Layout) -> DataFrame:
    """Dump files in a folder, decoded leniently with their stamps."""
    return decode_lines(read_text_lines(spark, dump_folder), layout, LENIENT)
