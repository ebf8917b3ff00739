import pytest
from pyspark.sql import functions as F

from records import body, message
from tillfeed.layout import LENIENT, STRICT
from tillfeed.operators.decode import decode
from tillfeed.operators.records import decode_lines, decode_messages


def _decode_body(spark, text, layout, mode):
    df = spark.createDataFrame([(text,)], "body string")
    return decode(df, layout, mode, body="body", length=None).first().asDict()


def test_worked_record_lenient(spark):
    row = _decode_body(spark, body(), LENIENT, "lenient")
    assert (row["loja"], row["rv"], row["plu"], row["fabricante"], row["produto"]) == (4, 12, 4821, 7350, 22608)
    assert row["politica_preco"] == "P"
    assert row["preco_venda_1_atu"] == pytest.approx(24.75, abs=1e-5)
    assert row["data_validade_preco_venda_1_atu"] == 20260110
    assert row["fator_calculo"] == pytest.approx(1.14, abs=1e-6)
    assert row["peso_variavel"] == "" and row["filler"] == "" and row["indicador_exclusao"] == ""
    assert row["body_error"] is None


def test_worked_record_strict_keeps_four_places(spark):
    row = _decode_body(spark, body(), STRICT, "strict")
    assert row["fator_calculo"] == pytest.approx(1.145, abs=1e-6)
    assert row["body_error"] is None


# Made-up store fields: padded, signed, blank and corrupted text.
@pytest.mark.parametrize("loja, lenient, strict", [
    ("  12", 0, 12),
    ("-012", -12, -12),
    ("    ", 0, None),
    ("12AB", 0, None),
    ("01.5", 0, None),
])
def test_store_field_cases(spark, loja, lenient, strict):
    b = body(p1=loja)
    assert _decode_body(spark, b, LENIENT, "lenient")["loja"] == lenient
    s = _decode_body(spark, b, STRICT, "strict")
    assert s["loja"] == strict
    assert s["body_error"] == (None if strict is not None else "bad_number")


# Made-up price fields, including NaN, infinity and values beyond float precision.
@pytest.mark.parametrize("price, lenient, strict", [
    ("       2475", 24.75, 24.75),
    ("        NaN", 0.0, None),
    ("   Infinity", 0.0, None),
    ("00016777217", 167772.16, 167772.16),
    ("99999999999", 1.0e9, 1.0e9),
])
def test_price_cases(spark, price, lenient, strict):
    b = body(p33=price)
    assert _decode_body(spark, b, LENIENT, "lenient")["preco_venda_1_atu"] == pytest.approx(lenient, rel=1e-7)
    s = _decode_body(spark, b, STRICT, "strict")["preco_venda_1_atu"]
    assert (s is None) if strict is None else s == pytest.approx(strict, rel=1e-7)


def test_flag_positions_differ_between_decoders(spark):
    last = _decode_body(spark, body(p400="E"), LENIENT, "lenient")
    assert last["indicador_exclusao"] == "E"
    strict_last = _decode_body(spark, body(p400="E"), STRICT, "strict")
    assert strict_last["indicador_exclusao"] == "" and strict_last["filler"] == ""
    before = _decode_body(spark, body(p399="E"), LENIENT, "lenient")
    assert before["filler"] == "E" and before["indicador_exclusao"] == ""
    assert _decode_body(spark, body(p399="E"), STRICT, "strict")["indicador_exclusao"] == "E"


def test_tab_policy_is_trimmed(spark):
    assert _decode_body(spark, body(p24="\t"), LENIENT, "lenient")["politica_preco"] == ""


def test_short_bodies(spark):
    assert _decode_body(spark, body()[:162], LENIENT, "lenient")["body_error"] is None
    assert _decode_body(spark, body()[:162], STRICT, "strict")["body_error"] == "bad_length"
    short = _decode_body(spark, body()[:161], LENIENT, "lenient")
    assert short["body_error"] == "bad_length" and short["loja"] == 0 and short["filler"] == ""


def test_message_outcomes(spark):
    # Made-up messages, most of them deliberately corrupted.
    good = body()
    rows = [
        (0, message(good)),
        (1, "not a record"),
        (2, message(good[:399])),
        (3, message(good, stamp="X" * 14)),
        (4, None),
        (5, message(good) + "TAIL"),
        (6, message(good, stamp="99999999999999")),
        (7, message(body(p33="00000O02475"))),
        (8, message(good, source="src_main_m2")),
    ]
    df = spark.createDataFrame([("t", 0, o, v.encode() if v else None) for o, v in rows],
                               "topic string, partition int, offset bigint, value binary")
    lenient = {r["offset"]: r for r in decode_messages(df, LENIENT, "lenient").collect()}
    strict = {r["offset"]: r for r in decode_messages(df, STRICT, "strict").collect()}
    assert [lenient[i]["error"] for i in range(9)] == [
        None, "bad_envelope", "bad_envelope", "bad_stamp", "null_record", None, None, None, None]
    assert strict[7]["error"] == "bad_number" and lenient[7]["preco_venda_1_atu"] == 0.0
    assert lenient[6]["rtimestamp"] == 99999999999999
    assert lenient[0]["rtimestamp"] == 20260305120000


# Ties, values below a tie in binary, and floats without a fraction (2^23 and more).
@pytest.mark.parametrize("value, rounded", [
    (0.125, 0.13), (-0.125, -0.13), (2.675, 2.67), (1.145, 1.14), (8388607.5, 8388607.5), (8388609.0, 8388609.0), (1e17, 1e17), (3e38, 3e38),
])
def test_rounding(spark, value, rounded):
    from tillfeed.functions.numbers import round_half_up

    v = spark.range(1).select(round_half_up(F.lit(value).cast("float"), 2).alias("r")).first()["r"]
    assert v == pytest.approx(rounded, rel=1e-7)


def test_a_bad_record_stops_the_job_before_any_output(spark):
    from tillfeed.operators.rejects import require_valid

    rows = spark.createDataFrame([(1, None), (2, "bad_number")], "offset int, error string")
    with pytest.raises(ValueError, match="offset=2 reason=bad_number"):
        require_valid(rows, ["offset"])
    assert [tuple(r) for r in require_valid(rows.filter("offset = 1"), ["offset"]).collect()] == [(1,)]


def test_dump_lines_measure_before_line_break(spark):
    # Made-up dump lines: a trailing carriage return, stripped blanks, an empty line.
    lines = [("ac01_loja0004_m20260305120000.txt", 1, body() + "\r"),
             ("ac01_loja0004_m20260305120000.txt", 2, body(p161="N00000000000").rstrip()),
             ("ac01_loja0004_m20260305120000.txt", 3, "")]
    df = spark.createDataFrame(lines, "file_name string, line_number bigint, line string")
    out = {r["line_number"]: r for r in decode_lines(df, LENIENT, "lenient").collect()}
    assert out[1]["L"] == 400 and out[1]["error"] is None and out[1]["rtimestamp"] == 20260305120000
    assert out[2]["L"] == 172 and out[2]["error"] is None and out[2]["fator_calculo"] == pytest.approx(1.14)
    assert out[2]["filler"] == "0000000000" and out[2]["indicador_exclusao"] == "0"
    assert out[3]["error"] == "bad_length"
    strict = {r["line_number"]: r for r in decode_lines(df, STRICT, "strict").collect()}
    assert strict[1]["L"] == 401


def test_error_policies(spark):
    from tillfeed.operators.rejects import apply_policy

    # Made-up messages: a good one, one with no envelope, one with letters in the stamp.
    rows = [(0, message(body())), (1, "not a record"), (2, message(body(), stamp="X" * 14))]
    df = spark.createDataFrame([("t", 0, o, v.encode()) for o, v in rows],
                               "topic string, partition int, offset bigint, value binary")
    decoded = decode_messages(df, LENIENT, "lenient")
    kept = {r["offset"]: r["error"] for r in apply_policy(decoded, LENIENT, "reject").collect()}
    assert kept == {0: None, 1: "bad_envelope", 2: "bad_stamp"}
    defaults = {r["offset"]: r for r in apply_policy(decoded, LENIENT, "default").collect()}
    assert defaults[1]["loja"] == 0 and defaults[1]["rtimestamp"] == 0 and defaults[1]["filler"] == ""
    assert defaults[0]["loja"] == 4
    mixed = {r["offset"]: r for r in apply_policy(decoded, LENIENT, {"bad_stamp": "default"}).collect()}
    assert mixed[2]["error"] is None and mixed[2]["rtimestamp"] == 0 and mixed[1]["error"] == "bad_envelope"
    with pytest.raises(Exception, match="bad_envelope"):
        apply_policy(decoded, LENIENT, {"bad_envelope": "fail"}, describe=["offset"]).collect()


def test_decode_messages_policy_argument(spark):
    # Made-up messages: one good, one null.
    df = spark.createDataFrame([("t", 0, 0, message(body()).encode()), ("t", 0, 1, None)],
                               "topic string, partition int, offset bigint, value binary")
    rows = {r["offset"]: r for r in decode_messages(df, LENIENT, "lenient", on_error="default").collect()}
    assert rows[1]["rtimestamp"] == 0 and rows[1]["error"] is None and rows[0]["plu"] == 4821
