"""Dump files read back with line numbers, and the CSV export format."""

import pytest
from pyspark.sql import functions as F

from tillfeed.operators.export import export_csv, read_export_lines


def test_csv_export_format(spark, tmp_path):
    df = spark.createDataFrame([(1, 44.0, "", "E"), (2, 1.0e7, "x", None), (3, 0.95, "a b", "")],
                               "loja int, preco float, filler string, flag string")
    out = export_csv(df, str(tmp_path), "cadastro")
    assert out.endswith("/cadastro.csv")
    parts = [p for p in (tmp_path / "cadastro.csv").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    lines = sorted(r["line"] for r in read_export_lines(spark, out).collect())
    assert lines == sorted(["loja;preco;filler;flag", "1;44.0;;E", "2;1.0E7;x;", "3;0.95;a b;"])
    export_csv(df.filter(F.col("loja") == 1), str(tmp_path), "cadastro")
    assert len(read_export_lines(spark, out).collect()) == 2


def test_large_floats_are_written_with_the_fewest_digits(spark):
    from tillfeed.operators.export import float_text

    values = [511822112.0, 1e7, -99999999.0, 1e9, 3.4e38, 16777216.0, 44.0, 0.95, None]
    rows = spark.createDataFrame([(v,) for v in values], "v float").select(float_text(F.col("v")).alias("t")).collect()
    assert [r["t"] for r in rows] == [None if v is None else _jvm_float(v) for v in values]


def _jvm_float(v) -> str:
    """A 32-bit float as the export prints it: shortest round-trip digits, at least
    one digit after the point, E notation from 10^7 or below 10^-3."""
    import numpy as np

    f = np.float32(v)
    if f == 0:
        return "-0.0" if np.signbit(f) else "0.0"
    if 1e-3 <= abs(f) < 1e7:
        return np.format_float_positional(f, unique=True, trim="0")
    mantissa, exponent = np.format_float_scientific(f, unique=True, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def _expected_line(row, types) -> str:
    out = []
    for value, kind in zip(row, types):
        if value is None:
            out.append("")
        elif kind == "float":
            out.append(_jvm_float(value))
        else:
            out.append(str(value))
    return ";".join(out)


def test_csv_export_in_parts(spark, tmp_path):
    df = spark.range(100).repartition(4).selectExpr("cast(id as int) as loja", "cast(id as float) / 3 as preco")
    out = export_csv(df, str(tmp_path), "big", single_file=False)
    parts = [p for p in (tmp_path / "big.csv").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 4
    lines = [r["line"] for r in read_export_lines(spark, out).collect()]
    assert len([line for line in lines if line != "loja;preco"]) == 100
