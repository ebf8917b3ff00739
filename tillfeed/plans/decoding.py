"""Decoding jobs over the message feed: one row per message position.

Each job reads the feed folder's ``price_messages`` and ``record_layout``
tables and counts replayed copies of a position once.  Copies are removed after
decoding, so the raw messages do not cross the network: only jobs that return
the message text itself shuffle it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfeed.functions.numbers import (
    exact_decimal,
    lenient_float,
    lenient_number,
    parse_float,
    parse_integer,
    parse_stage,
    round_half_up,
)
from tillfeed.functions.text import jvm_trim, utf8_text
from tillfeed.layout import Layout
from tillfeed.operators.decode import LENIENT, STRICT, cut, decode
from tillfeed.operators.envelope import BODY_LENGTH, envelope_error, stamp_value, with_envelope
from tillfeed.operators.export import export_csv
from tillfeed.operators.recovery import recover_records
from tillfeed.operators.records import POSITION, decode_messages, decoded_bodies
from tillfeed.operators.rejects import fill_defaults, require_valid
from tillfeed.plans import common
from tillfeed.sources.messages import message_values as to_values
from tillfeed.sources.tables import read_layout
from tillfeed.workspace import new_folder

CAST_COLUMNS = ["loja", "plu", "fabricante", "data_fora_linha", "preco_venda_1_atu", "fator_calculo"]
TEXT_COLUMNS = ["politica_preco", "peso_variavel", "filler", "indicador_exclusao"]


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value matches the envelope, with the body; replayed copies are kept."""
    env = with_envelope(common.messages(spark, folder), value="value")
    return env.filter(F.col("matched")).select(*POSITION, "body")


def _raw(layout: Layout, name: str) -> F.Column:
    return cut(F.col("body"), layout.field(name), BODY_LENGTH)


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's value as text with its position; the key is dropped."""
    return to_values(common.positions(spark, folder))


def envelope_split(spark: SparkSession, folder: str) -> DataFrame:
    """Source, stamp and body of each message; null where the envelope does not match."""
    env = with_envelope(common.positions(spark, folder), value="value")
    return env.select(*POSITION, "source", "stamp", "body")


def fixed_width_split(spark: SparkSession, folder: str) -> DataFrame:
    """The 24 raw fields of each matching body, untrimmed."""
    layout = common.lenient(spark, folder)
    return _bodies(spark, folder).select(
        *POSITION, *[_raw(layout, f.name).alias(f.name) for f in layout.fields]).distinct()


def cast_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient numbers, unscaled: failures become zero."""
    layout = common.lenient(spark, folder)
    cols = []
    for name in CAST_COLUMNS:
        f = layout.field(name)
        raw = _raw(layout, name)
        value = (lenient_float(raw, 0, None) if f.data_type == "float"
                 else lenient_number(raw, f.data_type))
        cols.append(value.alias(name))
    return _bodies(spark, folder).select(*POSITION, *cols).distinct()


def cast_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed numbers, unscaled; ``error`` names the first field that fails."""
    layout = common.strict(spark, folder)
    cols = []
    for name in CAST_COLUMNS:
        f = layout.field(name)
        text = jvm_trim(_raw(layout, name))
        value = parse_float(text) if f.data_type == "float" else parse_integer(text, f.data_type)
        cols.append(value.alias(name))
    typed = _bodies(spark, folder).select(*POSITION, *cols).distinct()
    error = F.lit(None).cast("string")
    for name in reversed(CAST_COLUMNS):
        error = F.when(F.col(name).isNull(), F.lit(name)).otherwise(error)
    return typed.select("*", error.alias("error"))


def implied_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Price and factor scaled by their implied decimals: 32-bit float and exact decimal."""
    layout = common.lenient(spark, folder)
    cols = []
    for name in ("preco_venda_1_atu", "fator_calculo"):
        f = layout.field(name)
        raw = _raw(layout, name)
        cols.append(lenient_float(raw, f.implied_decimals, None).alias(name))
        cols.append(exact_decimal(raw, f.width, f.implied_decimals).alias(f"{name}_exact"))
    return _bodies(spark, folder).select(*POSITION, *cols).distinct()


def round_half_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled price and factor rounded half away from zero on their float values."""
    layout = common.lenient(spark, folder)
    price = layout.field("preco_venda_1_atu")
    factor = layout.field("fator_calculo")
    p = lenient_float(_raw(layout, price.name), price.implied_decimals, None)
    k = lenient_float(_raw(layout, factor.name), factor.implied_decimals, None)
    return _bodies(spark, folder).select(
        *POSITION, round_half_up(p, 2).alias("preco_2"), round_half_up(k, 2).alias("fator_2"),
        round_half_up(k, 4).alias("fator_4")).distinct()


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text fields without edge characters U+0000..U+0020."""
    layout = common.lenient(spark, folder)
    return _bodies(spark, folder).select(
        *POSITION, *[jvm_trim(_raw(layout, n)).alias(n) for n in TEXT_COLUMNS]).distinct()


def decode_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching body decoded leniently (stamp unchecked)."""
    layout = common.lenient(spark, folder)
    return decoded_bodies(common.messages(spark, folder), layout, LENIENT).drop("error").distinct()


def decode_by_layout(spark: SparkSession, folder: str, layout_name: str = LENIENT) -> DataFrame:
    """Lenient decoding driven only by the rows of the layout table."""
    layout = read_layout(spark, folder, layout_name)
    return decoded_bodies(common.messages(spark, folder), layout, LENIENT).drop("error").distinct()


def decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every matching body decoded strictly, with ``bad_number`` where a number fails."""
    layout = common.strict(spark, folder)
    return decoded_bodies(common.messages(spark, folder), layout, STRICT).distinct()


def decode_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 25-column record table (stamp first), rejected messages left out."""
    return common.good(common.decoded_feed(spark, folder)).drop("timestamp")


def exact_decimal_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient records with prices and factor as exact decimals."""
    return common.good(common.decoded_feed(spark, folder, exact=True)).drop("timestamp")


def default_row(spark: SparkSession, folder: str) -> DataFrame:
    """A row per message; undecodable ones become the default row of zeros and ''."""
    layout = common.lenient(spark, folder)
    decoded = common.decoded_feed(spark, folder, layout=layout).drop("timestamp")
    return fill_defaults(decoded, layout)


def reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Why each message is rejected under the lenient and the strict decoder (null: decodes)."""
    strict = common.strict(spark, folder)
    env = with_envelope(common.messages(spark, folder), value="value")
    env = env.withColumn("rtimestamp", stamp_value(F.col("stamp")))
    env = env.withColumn("error_lenient", envelope_error(F.col("text"), F.col("matched"), F.col("rtimestamp")))
    dec = decode(env, strict, STRICT, body="body", length=BODY_LENGTH, error="_strict_body")
    return dec.select(*POSITION, "error_lenient",
                      F.coalesce(F.col("error_lenient"), F.col("_strict_body")).alias("error_strict")).distinct()


def strict_require_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Strict records, or a failed job naming a bad message and its reason."""
    layout = common.strict(spark, folder)
    decoded = decode_messages(common.messages(spark, folder), layout, STRICT, keep=POSITION).distinct()
    return require_valid(decoded, ["topic", "partition", "offset"])


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per outcome under each decoder."""
    r = reject_malformed(spark, folder)
    both = r.select(F.explode(F.array(
        F.struct(F.lit("lenient").alias("mode"), F.coalesce("error_lenient", F.lit("ok")).alias("outcome")),
        F.struct(F.lit("strict").alias("mode"), F.coalesce("error_strict", F.lit("ok")).alias("outcome")),
    )).alias("o")).select("o.*")
    return both.groupBy("mode", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def lenient_strict_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Fields whose lenient and strict values differ, for messages both decoders accept.

    The body is decoded twice, once per layout, each with the two-projection
    decode, and the 24 pairs are compared null-safely.
    """
    lenient = common.lenient(spark, folder)
    strict = common.strict(spark, folder)
    env = with_envelope(common.messages(spark, folder), value="value")
    bodies = env.filter(F.col("matched") & stamp_value(F.col("stamp")).isNotNull()).select(*POSITION, "body")
    by_lenient = decode(bodies, lenient, LENIENT, body="body", length=BODY_LENGTH, error="_lenient_error")
    by_lenient = by_lenient.select(*POSITION, "body", *[F.col(n).alias(f"l_{n}") for n in lenient.names])
    both = decode(by_lenient, strict, STRICT, body="body", length=BODY_LENGTH, error="_strict_error")
    names = [n for n in lenient.names if n in set(strict.names)]
    differs = F.array(*[F.when(~F.col(f"l_{n}").eqNullSafe(F.col(n)), F.lit(n)) for n in names])
    return (both.filter(F.col("_strict_error").isNull())
            .select(*POSITION, F.explode(F.array_compact(differs)).alias("column_name")).distinct())


def field_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric field: matching bodies, blank texts, lenient zeroings, strict failures.

    Each field is cut, then parsed once per rule in its own projection; the
    per-field flags are unpivoted and counted in one aggregation.
    """
    layout = common.lenient(spark, folder)
    numeric = layout.numeric_fields
    raws = _bodies(spark, folder).distinct().select(
        *[cut(F.col("body"), f, BODY_LENGTH).alias(f"r_{f.name}") for f in numeric])
    parsed = raws.select(*[c for f in numeric for c in (
        F.col(f"r_{f.name}").rlike(r"^ +\z").alias(f"b_{f.name}"),
        parse_stage(F.col(f"r_{f.name}"), f.data_type, LENIENT).alias(f"l_{f.name}"),
        parse_stage(F.col(f"r_{f.name}"), f.data_type, STRICT).alias(f"s_{f.name}"))])

    def ok(c: str, f) -> F.Column:
        v = F.col(c)
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) if f.data_type == "float" \
            else v.isNotNull()

    checks = [F.struct(F.lit(f.name).alias("column_name"),
                       F.col(f"b_{f.name}").alias("blank"),
                       (~F.col(f"b_{f.name}") & ~ok(f"l_{f.name}", f)).alias("lenient_invalid"),
                       (~ok(f"s_{f.name}", f)).alias("strict_invalid"))
              for f in numeric]
    per_field = parsed.select(F.explode(F.array(*checks)).alias("c")).select("c.*")
    return per_field.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count_if("blank").alias("blank"),
        F.count_if("lenient_invalid").alias("lenient_invalid"),
        F.count_if("strict_invalid").alias("strict_invalid"))


def float_precision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded prices whose 32-bit float value loses cents against the exact value."""
    layout = common.lenient(spark, folder)
    env = with_envelope(common.messages(spark, folder), value="value")
    env = env.filter(F.col("matched") & stamp_value(F.col("stamp")).isNotNull())
    rows = []
    for f in layout.fields:
        if not f.name.startswith("preco_"):
            continue
        raw = cut(F.col("body"), f, BODY_LENGTH)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            lenient_number(raw, f.data_type, f.implied_decimals, f.round_places).alias("float_value"),
            exact_decimal(raw, f.width, f.implied_decimals).alias("exact_value")))
    per_price = env.select(*POSITION, F.explode(F.array(*rows)).alias("p")).select(*POSITION, "p.*")
    rounded = F.round(F.col("float_value").cast("double"), 2).cast("decimal(20,2)")
    return per_price.filter(F.col("exact_value").isNotNull() & (rounded != F.col("exact_value"))).distinct()


__all__ = [
    "cast_or_zero", "cast_strict", "decode_by_layout", "decode_lenient", "decode_messages_job",
    "decode_strict", "default_row", "envelope_split", "exact_decimal_decode",
    "field_quality_profile", "fixed_width_split", "float_precision_audit", "implied_decimals",
    "lenient_strict_disagreement", "message_values", "reject_malformed", "reject_summary",
    "round_half_up_job", "strict_decode_quarantine", "strict_require_valid", "trim_text",
]


def strict_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Strict records; failures go to a quarantine table with their reason.

    Writes ``quarantine`` (position, value text, reason) and ``records`` as
    Parquet, and the good records as ';' CSV with a header, one part per partition.
    """
    layout = common.strict(spark, folder)
    decoded = decode_messages(common.positions(spark, folder), layout, STRICT,
                              keep=POSITION + ["value"]).persist()
    out = new_folder(spark, "strict-decode")
    try:
        (decoded.filter(F.col("error").isNotNull())
         .select(*POSITION, utf8_text(F.col("value")).alias("value"), F.col("error").alias("reason"))
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
        (decoded.filter(F.col("error").isNull()).drop("value", "error")
         .write.mode("overwrite").parquet(f"{out}/records"))
    finally:
        decoded.unpersist()
    records = spark.read.parquet(f"{out}/records")
    export_csv(records, out, "records", single_file=False)
    return records


def lost_record_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cut or packed messages lose on ingest, as complete messages ready to send again."""
    return recover_records(common.messages(spark, folder), common.lenient(spark, folder).min_length)
