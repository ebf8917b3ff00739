"""Removal of passages that other documents, or earlier parts of the same one, already hold.

A window of 20 words that starts earlier elsewhere marks its words for removal.
Comparing every window of a corpus would move a row for each word, so repeats are
found level by level, doubling the length.  At the first level each window is
represented by its smallest ten-word hash, which is the same wherever the window
stands; few of these are shared.  Only windows around a ten-word run that repeats
are extended to twenty words and compared.  Texts equal to an earlier one as a
whole need no windows at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.words import Words, grams, mixed, slices, words

WINDOW = 20
#: The white space between words; any other belongs to them.
SEPARATORS = " \t\n\r\x0b\x0c"
NONE = np.uint64(2**64 - 1)
CUT = [pa.field("n_words", pa.int32()), pa.field("n_removed", pa.int32()), pa.field("kept_text", pa.string())]


def _runs(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each position on, and whether they lie in one text."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    hashes = np.full(len(text), NONE)
    inside = np.zeros(len(text), bool)
    n = len(text) - length + 1
    if n > 0:
        inside[:n] = text[:n] == text[length - 1:]
        hashes[:n] = np.where(inside[:n], grams(found.hashes, length), NONE)
    return hashes, inside


def _least(values: np.ndarray, width: int, step: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on (step 1) or up to it (step -1)."""
    out, covered = values.copy(), 1
    while covered < width:
        shift = min(covered, width - covered)
        moved = np.full(len(out), NONE)
        if step > 0:
            moved[:-shift or None] = out[shift:] if shift < len(out) else NONE
        else:
            moved[shift:] = out[:-shift] if shift < len(out) else NONE
        out = np.minimum(out, moved)
        covered += shift
    return out


def _seeds(found: Words, window: int) -> np.ndarray:
    """Positions whose half-window hash is the smallest in some window."""
    half = window // 2
    hashes, _ = _runs(found, half)
    _, whole = _runs(found, window)
    least = np.where(whole, _least(hashes, window - half + 1, 1), np.uint64(0))
    highest = ~_least(~least, window - half + 1, -1)
    return np.flatnonzero((hashes == highest) & (hashes != NONE))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Words]]:
    for begin, part in slices(batch["text"]):
        yield batch["id"].slice(begin, len(part)), words(part)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, for every row.

    A word is removed if any window that covers it has its word sequence start
    earlier: at a smaller id, or earlier in the same text.  Windows are judged on
    the input.  ``kept_text`` is the text without the removed words and the white
    space after them; null texts give an empty one.  Ids must not be null; rows
    repeated with the same id are treated alike.  ``window`` must be even.
    """
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    kind = docs.schema[id_col].dataType.simpleString()
    # Both joins below read the same columns of the documents, so Spark shuffles the texts once.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *(F.col(c).alias(f"other_{k}") for k, c in enumerate(others)))
    texts = rows.select("id", F.coalesce("text", F.lit("")).alias("text"))

    digests = texts.select("id", F.unhex(F.md5("text")).alias("digest"))
    firsts = (digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    copies = digests.join(firsts, "digest").filter("id > first").select("id").distinct()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["whole"].to_numpy()
            done = 0
            for ids, found in _rows(batch):
                at = _seeds(found, window)
                text = np.searchsorted(found.first, at, side="right") - 1
                hashes = _runs(found, window // 2)[0][at]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
                again = np.append(same, False)
                new = np.append(True, ~same)[:len(hashes)]
                yield pa.RecordBatch.from_arrays(
                    [_signed(hashes[new]), ids.take(pa.array(text[new])), pa.array(whole[done + text[new]]),
                     pa.array(again[:len(hashes)][new])], ["seed", "id", "whole", "again"])
                done += len(ids)

    found = (texts.withColumn("whole", F.hash("text"))
             .mapInArrow(seeds, f"seed long, id {kind}, whole int, again boolean"))
    # Windows over the rows of a seed, and of a key below, need one shuffle where an aggregate joined back needs two.
    here = Window.partitionBy("seed")
    repeated = F.bool_or("again").over(here) | (F.min("whole").over(here) < F.max("whole").over(here))
    suspects = (found.withColumn("repeated", repeated).filter("repeated").groupBy("id").agg(F.collect_set("seed").alias("seeds"))
                .join(copies, "id", "left_anti"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = window // 2
        for batch in batches:
            batch = batch.select(["id", "text", "seeds"]).filter(pc.is_valid(batch["seeds"]))
            seeds_of = batch["seeds"]
            done = 0
            for ids, found in _rows(batch):
                hashes, _ = _runs(found, half)
                _, whole = _runs(found, window)
                known = np.zeros(len(hashes) + 1, np.int64)
                for t in range(len(ids)):
                    a, b = found.first[t], found.first[t + 1]
                    known[a:b] = np.isin(hashes[a:b].view(np.int64), seeds_of[done + t].values.to_numpy())
                before = np.concatenate([[0], np.cumsum(known)])
                start = np.arange(len(hashes))
                last = np.minimum(start + window - half + 1, len(hashes))
                start = np.flatnonzero(whole & (before[last] > before[start]))
                keys = mixed(hashes[start] * np.uint64(3) ^ mixed(hashes[start + half]))
                text = np.searchsorted(found.first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [_signed(keys), ids.take(pa.array(text)), pa.array((start - found.first[text]).astype(np.int32))],
                    ["key", "id", "start"])
                done += len(ids)

    windows = rows.join(suspects, "id", "left").mapInArrow(extend, f"key long, id {kind}, start int")
    place = F.struct("id", "start")
    later = (windows.withColumn("earliest", F.min(place).over(Window.partitionBy("key"))).filter(place > F.col("earliest"))
             .groupBy("id").agg(F.collect_set("start").alias("starts")))
    marks = later.withColumn("copy", F.lit(False)).unionByName(
        copies.select("id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy")))

    @F.arrow_udf("n_words int, n_removed int, kept_text string")
    def cut(column: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(CUT))]
        for begin, part in slices(column):
            counts, removed, kept = [], [], []
            found = words(part)
            for t, text in enumerate(part.to_pylist()):
                n = int(found.first[t + 1] - found.first[t])
                gone = np.zeros(n, bool)
                if copy[begin + t].as_py():
                    gone[:] = n >= window
                elif starts[begin + t].is_valid:
                    edge = np.zeros(n + 1, np.int64)
                    at = starts[begin + t].values.to_numpy()
                    edge[at] += 1
                    np.subtract.at(edge, at + window, 1)
                    gone = np.cumsum(edge[:n]) > 0
                counts.append(n)
                removed.append(int(gone.sum()))
                kept.append(_without(found, t, gone) if gone.any() else text or "")
            columns = [pa.array(values, field.type) for values, field in zip((counts, removed, kept), CUT)]
            parts.append(pa.StructArray.from_arrays(columns, fields=CUT))
        return pa.concat_arrays(parts)

    result = rows.join(marks, "id", "left").withColumn("cut", cut("text", "starts", "copy"))
    names = {id_col: "id", text_col: "text"} | {c: f"other_{k}" for k, c in enumerate(others)}
    kept = [F.col(names[c]).alias(c) for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    return result.select(*kept, "cut.n_words", "cut.n_removed", "cut.kept_text")


def _without(found: Words, t: int, gone: np.ndarray) -> str:
    """Text ``t`` without the words marked in ``gone`` and the white space after each."""
    begin, end = found.offsets[t], found.offsets[t + 1]
    starts = found.starts[found.first[t]:found.first[t + 1]]
    keep = np.concatenate([[True], ~gone])
    return found.data[begin:end][np.repeat(keep, np.diff([begin, *starts, end]))].tobytes().decode().rstrip(SEPARATORS)
