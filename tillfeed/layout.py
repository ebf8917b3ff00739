"""Record layouts as data.

A layout lists the positional fields of a fixed-width record body: name, type,
first and last character, implied decimals and rounding.  Positions are
1-based; a position of 0 or below counts from the end of the body (0 is the
last character, -1 the one before it), which is how the padding field and the
deletion flag are declared.

Layouts usually come from a ``record_layout`` table (:func:`layout_from_table`);
the two presets below describe the retail price record as the lenient and the
strict decoder cut it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

NUMERIC_TYPES = ("int", "long", "float")
SPARK_TYPES = {"int": "int", "long": "bigint", "float": "float", "string": "string"}


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    start: int
    end: int
    implied_decimals: int = 0
    round_places: int | None = None

    @property
    def numeric(self) -> bool:
        return self.data_type in NUMERIC_TYPES

    @property
    def from_end(self) -> bool:
        return self.start <= 0 or self.end <= 0

    @property
    def width(self) -> int | None:
        """Fixed width, or None when the field depends on the body length."""
        if self.start > 0 and self.end > 0:
            return self.end - self.start + 1
        if self.start <= 0 and self.end <= 0:
            return self.end - self.start + 1
        return None

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.data_type]


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]

    def __post_init__(self):
        for f in self.fields:
            if f.data_type not in SPARK_TYPES:
                raise ValueError(f"field {f.name}: unknown type {f.data_type!r}")
            if f.data_type == "float" and f.round_places is None:
                raise ValueError(f"field {f.name}: float fields need round_places")

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def numeric_fields(self) -> list[Field]:
        return [f for f in self.fields if f.numeric]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    @property
    def min_length(self) -> int:
        """Shortest body every field can be cut from.

        Fields anchored at the start need the body to reach their last
        character; fields anchored at the end must not reach back into them,
        and a field spanning both ends may be empty but not negative.
        """
        head_end = max((f.end for f in self.fields if f.start > 0 and f.end > 0), default=0)
        need = head_end
        for f in self.fields:
            if f.start > 0 and f.end <= 0:
                need = max(need, f.start - 1 - f.end)
            elif f.start <= 0:
                need = max(need, head_end + 1 - f.start)
        return need

    def with_round_places(self, name: str, places: int) -> "Layout":
        return Layout(self.name, tuple(
            Field(f.name, f.data_type, f.start, f.end, f.implied_decimals, places)
            if f.name == name else f for f in self.fields))


def _f(name, data_type, start, end, decimals=0, places=None):
    return Field(name, data_type, start, end, decimals, places)


# The retail price record body: 24 fields, as the lenient decoder cuts it.
# Store, code, item, manufacturer, product, pricing policy, discontinued date,
# three sale prices and three suggested prices with their validity dates
# (prices in cents), the calculation factor (4 implied decimals), the
# original item code, the sold-by-weight flag, padding and the deletion flag.
LENIENT = Layout("lenient", (
    _f("loja", "int", 1, 4),
    _f("rv", "int", 5, 6),
    _f("plu", "int", 7, 13),
    _f("fabricante", "int", 14, 18),
    _f("produto", "int", 19, 23),
    _f("politica_preco", "string", 24, 24),
    _f("data_fora_linha", "long", 25, 32),
    _f("preco_venda_1_atu", "float", 33, 43, 2, 2),
    _f("data_validade_preco_venda_1_atu", "long", 44, 51),
    _f("preco_venda_2_ant_1", "float", 52, 62, 2, 2),
    _f("dt_validade_preco_venda_2_ant_1", "long", 63, 70),
    _f("preco_venda_3_ant_2", "float", 71, 81, 2, 2),
    _f("dt_validade_preco_venda_3_ant_2", "long", 82, 89),
    _f("preco_sugestao_1_atu", "float", 90, 100, 2, 2),
    _f("dt_validade_preco_sugestao_1_atu", "long", 101, 108),
    _f("preco_sugestao_2_ant_1", "float", 109, 119, 2, 2),
    _f("dt_validade_preco_sugestao_2_ant_1", "long", 120, 127),
    _f("preco_sugestao_3_ant_2", "float", 128, 138, 2, 2),
    _f("dt_validade_preco_sugestao_3_ant_2", "long", 139, 146),
    _f("fator_calculo", "float", 147, 153, 4, 2),
    _f("plu_original", "int", 154, 160),
    _f("peso_variavel", "string", 161, 161),
    _f("filler", "string", 162, -1),
    _f("indicador_exclusao", "string", 0, 0),
))

# The strict decoder keeps four places on the factor and reads the padding
# and the flag one character earlier, ignoring the last character.
STRICT = Layout("strict", tuple(
    _f("fator_calculo", "float", 147, 153, 4, 4) if f.name == "fator_calculo"
    else _f("filler", "string", 162, -2) if f.name == "filler"
    else _f("indicador_exclusao", "string", -1, -1) if f.name == "indicador_exclusao"
    else f
    for f in LENIENT.fields
))

PRESETS = {"lenient": LENIENT, "strict": STRICT}

PRICE_FIELDS = [f.name for f in LENIENT.fields if f.name.startswith("preco_")]
RECORD_COLUMNS = LENIENT.names
KEY_COLUMNS = ["loja", "plu"]


def layout_from_rows(name: str, rows) -> Layout:
    """Build a layout from rows shaped like the ``record_layout`` table."""
    fields = []
    for r in sorted(rows, key=lambda r: r["field_no"]):
        places = r["round_places"]
        fields.append(Field(r["column_name"], r["data_type"], int(r["start_pos"]),
                            int(r["end_pos"]), int(r["implied_decimals"] or 0),
                            None if places is None else int(places)))
    if not fields:
        raise ValueError(f"layout {name!r} has no fields")
    return Layout(name, tuple(fields))


def layout_from_table(layouts: DataFrame, name: str) -> Layout:
    """Read one layout from a ``record_layout`` table.

    The table holds a few dozen rows (one per field and layout), so the rows of
    one layout are brought to the driver to build the column expressions; the
    decoding itself runs on the executors.
    """
    rows = (layouts.filter(layouts["layout"] == name)
            .select("field_no", "column_name", "data_type", "start_pos", "end_pos",
                    "implied_decimals", "round_places")
            .dropDuplicates(["field_no"])
            .collect())
    return layout_from_rows(name, [r.asDict() for r in rows])
