"""Conversations as training text, with the part that counts for the loss.

A conversation becomes ``<|start|>role<|message|>text<|end|>`` for each run of
turns of one role; texts within a run are parted by ``<|next|>``.  Strings that
could pass for a control string of this or a common other chat format get a
backslash after their first character, which :func:`plain` takes out again.
Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: What follows the first character of control strings such as <|end|>, </s>, [INST] and <<SYS>>.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column | str) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def plain(text: Column | str) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained: str = "assistant") -> DataFrame:
    """One row per conversation: the id column, ``formatted`` and ``pieces``.

    ``pieces`` cuts ``formatted`` into consecutive parts, each with ``text`` and
    ``in_loss``; exactly the texts of the role ``trained`` are in the loss.
    Turns with equal numbers are ordered by role and text, and repeated rows are
    turns of their own; null roles and texts are empty.  Turns without a
    conversation id form one conversation.  A conversation must fit into one row.
    """
    turn = F.struct(F.col(order_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    rows = (turns.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("begins", F.expr("filter(sequence(0, size(turns) - 1),"
                                         " i -> i = 0 OR turns[i].role != turns[greatest(i - 1, 0)].role)"))
            .withColumn("runs", F.expr("transform(begins, (b, k) ->"
                                       " slice(turns, b + 1, coalesce(get(begins, k + 1), size(turns)) - b))")))

    def piece(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def run(turns: Column) -> Column:
        role = F.get(turns, F.lit(0)).role
        head = piece(F.concat(F.lit(START), escaped(role), F.lit(MESSAGE)), F.lit(False))
        texts = F.transform(turns, lambda t, i: F.array(
            piece(F.when(i > 0, NEXT).otherwise(""), F.lit(False)), piece(escaped(t.text), role == trained)))
        return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), F.lit(False))))

    pieces = F.filter(F.flatten(F.transform("runs", run)), lambda p: p.text != "")
    return (rows.select(id_col, pieces.alias("pieces"))
            .select(id_col, F.array_join(F.transform("pieces", lambda p: p.text), "").alias("formatted"), "pieces"))


def read_turns(formatted: Column | str) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before merging."""
    def run(part: Column) -> Column:
        halves = F.split(part, r"<\|message\|>")
        role = plain(F.regexp_replace(halves[0], r"^<\|start\|>", ""))
        return F.transform(F.split(halves[1], r"<\|next\|>"),
                           lambda text: F.struct(role.alias("role"), plain(text).alias("text")))

    runs = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    return F.flatten(F.transform(runs, run))


def loss_text(pieces: Column | str) -> Column:
    """All text in the loss, unescaped and joined without a break."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.in_loss), lambda p: plain(p.text)), "")
