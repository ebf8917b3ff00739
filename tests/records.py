"""Made-up price records for tests, built from the worked example record.

The worked record is store 4, item 4821, manufacturer 7350, product 22608,
policy P, three sale and three suggested prices with dates, factor text
0011450 and blank padding.
"""

from __future__ import annotations

WORKED_FIELDS = [
    "0004", "12", "0004821", "07350", "22608", "P", "00000000",
    "00000002475", "20260110", "00000002390", "20251204", "00000002250", "20251101",
    "00000002599", "20260115", "00000002480", "20251210", "00000002310", "20251105",
    "0011450", "0000000",
]


def body(**overrides: str) -> str:
    """The worked record body (400 characters) with some positions replaced.

    Keys are ``p<start>`` (1-based) and values the text written there.
    """
    text = list("".join(WORKED_FIELDS).ljust(400))
    for key, value in overrides.items():
        start = int(key[1:]) - 1
        text[start:start + len(value)] = list(value)
    out = "".join(text)
    assert len(out) == 400
    return out


def message(b: str, stamp: str = "20260305120000", source: str = "made") -> str:
    return f"ac01_{source}_m{stamp}|{b}"
