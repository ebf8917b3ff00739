"""Generated records decode back to the values they were built from."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tillfeed.layout import LENIENT, STRICT
from tillfeed.operators.records import decode_messages


def _text(value: int, width: int) -> str:
    return f"{value:0{width}d}" if value >= 0 else "-" + f"{-value:0{width - 1}d}"


record = st.fixed_dictionaries({
    "loja": st.integers(0, 9999), "rv": st.integers(0, 99), "plu": st.integers(-999999, 9999999),
    "fabricante": st.integers(0, 99999), "produto": st.integers(0, 99999),
    "politica_preco": st.sampled_from(["P", "M", "D", " "]),
    "data_fora_linha": st.integers(0, 99999999),
    "cents": st.lists(st.integers(0, 99999999999), min_size=6, max_size=6),
    "dates": st.lists(st.integers(0, 99999999), min_size=6, max_size=6),
    "factor": st.integers(0, 9999999), "plu_original": st.integers(0, 9999999),
    "peso_variavel": st.sampled_from(["S", "N", " "]),
    "filler": st.text(alphabet="0 ABCé", min_size=238, max_size=238),
    "flag": st.sampled_from(["E", " "]),
})


def _body(r: dict) -> str:
    parts = [_text(r["loja"], 4), _text(r["rv"], 2), _text(r["plu"], 7), _text(r["fabricante"], 5),
             _text(r["produto"], 5), r["politica_preco"], _text(r["data_fora_linha"], 8)]
    for cents, date in zip(r["cents"], r["dates"]):
        parts += [_text(cents, 11), _text(date, 8)]
    parts += [_text(r["factor"], 7), _text(r["plu_original"], 7), r["peso_variavel"], r["filler"], r["flag"]]
    body = "".join(parts)
    assert len(body) == 400
    return body


@settings(max_examples=25, deadline=None)
@given(st.lists(record, min_size=1, max_size=5))
def test_generated_records_round_trip(spark, records):
    # Made-up messages built from generated field values.
    rows = [("t", 0, i, f"ac01_gen_m20260301120000|{_body(r)}".encode()) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    for layout, mode in ((LENIENT, "lenient"), (STRICT, "strict")):
        got = {r["offset"]: r for r in decode_messages(df, layout, mode).collect()}
        for i, r in enumerate(records):
            row = got[i]
            assert row["error"] is None
            assert (row["loja"], row["rv"], row["plu"], row["fabricante"], row["produto"]) == \
                (r["loja"], r["rv"], r["plu"], r["fabricante"], r["produto"])
            assert row["politica_preco"] == r["politica_preco"].strip()
            assert row["preco_venda_1_atu"] == float(f"{r['cents'][0] / 100:.2f}") or \
                abs(row["preco_venda_1_atu"] - r["cents"][0] / 100) <= max(1e-7 * r["cents"][0] / 100, 0.01)
            assert row["dt_validade_preco_sugestao_3_ant_2"] == r["dates"][5]
            assert row["plu_original"] == r["plu_original"]
            if mode == "lenient":
                assert row["filler"] == r["filler"].strip(" ") and row["indicador_exclusao"] == r["flag"].strip()
            else:
                assert row["indicador_exclusao"] == r["filler"][-1].strip()
