"""Column-cleaning operators on small made-up rows, odd values included."""

import pytest

from tillfeed.operators.clean import cast_columns, round_columns, scale_columns, trim_columns, with_stamp


def test_cast_columns_lenient_and_strict(spark):
    df = spark.createDataFrame([("0012", " 3399", "x"), ("  12", "NaN", "7"), ("-012", "12f", None)],
                               "a string, p string, b string")
    lenient = [tuple(r) for r in cast_columns(df, {"a": "int", "p": "float", "b": "long"}).collect()]
    assert lenient == [(12, 3399.0, 0), (0, 0.0, 7), (-12, 0.0, 0)]
    strict = [tuple(r) for r in cast_columns(df, {"a": "int", "p": "float", "b": "long"}, mode="strict").collect()]
    assert strict == [(12, 3399.0, None, "b"), (12, None, 7, "p"), (-12, None, None, "p")]


def test_scale_round_trim_and_stamp(spark):
    df = spark.createDataFrame([("0011450", "\t M \r"), ("00016777217", "")], "f string, t string")
    scaled = scale_columns(df, {"f": 4})
    assert scaled.first()["f"] == pytest.approx(1.145, abs=1e-6)
    rounded = round_columns(scaled, {"f": 2}).collect()
    assert rounded[0]["f"] == pytest.approx(1.14, abs=1e-7)
    exact = scale_columns(df, {"f": 2}, exact=True, width=11).collect()
    assert str(exact[1]["f"]) == "167772.17"
    assert [r["t"] for r in trim_columns(df, ["t"]).collect()] == ["M", ""]
    assert with_stamp(df, 20260305120000).first()["rtimestamp"] == 20260305120000
