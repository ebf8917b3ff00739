"""Language of whole documents, with the spans of mixed-language text.

Counting letter trigrams of labelled texts gives each language a score for any
word.  The script of a word (a range of code points) rules out the languages
that hardly use it.  A Viterbi pass over the words of a text then picks the best
sequence of languages, where each switch costs a fixed penalty, so that a few
borrowed words do not split a span but a quoted paragraph does.  A document's
language is the one that labels most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.words import slices

UNKNOWN = "und"
BUCKET_BITS = 16
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
SLICE_CHARS = 1 << 18
#: Text whose words are scored and labelled together.
SLICE_BYTES = 4 << 20

#: First and last code points of scripts; letters outside them form a script of their own.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)], "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)], "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFF)],
}


class Model(NamedTuple):
    """``scores[b, l]``: log probability of trigram bucket b in language l; ``barred[s, l]``: cost of script s."""
    languages: list[str]
    scores: np.ndarray
    barred: np.ndarray


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its script (0: not a letter) and its lower-case form."""
    script, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            script[point] = len(SCRIPTS) + 1
            lower[point] = ord(char.lower()[0])
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1][script[first:last + 1] > 0] = number
    return script, lower


class _Text(NamedTuple):
    """Letters of several texts: trigram buckets, where words begin, their scripts and places."""
    buckets: np.ndarray
    words: np.ndarray
    scripts: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def _read(texts: list[str]) -> _Text:
    points = np.frombuffer(("\0" + "\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    script, lower = _letters()
    kind = script[points]
    letter = kind > 0
    folded = np.where(letter, lower[points], 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = (folded[at - 1] * np.uint32(0x9E3779B1) + folded[at]) * np.uint32(0x85EBCA77) + folded[at + 1]
    buckets = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKET_BITS)
    words = np.flatnonzero(~letter[at - 1])
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return _Text(buckets, words, kind[at[words]], at[words], np.searchsorted(at[words], begins))


def _parts(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn every language of ``lang_col`` from all labelled texts (null texts and labels are left out).

    Each task counts its own trigrams first, so the result sent to the driver
    holds at most 65,536 buckets for each language, however many texts there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (1 << BUCKET_BITS) + len(SCRIPTS) + 2
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), dtype=object)
            texts = np.array(batch["text"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                seen = totals.setdefault(lang, np.zeros(size, np.int64))
                for part in _parts(list(texts[langs == lang])):
                    read = _read(part)
                    seen += np.bincount(read.buckets, minlength=size)
                    seen += np.bincount((1 << BUCKET_BITS) + read.scripts.astype(np.int64), minlength=size)
        for lang, seen in totals.items():
            bucket = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bucket), pa.string()),
                                              pa.array(bucket.astype(np.int32)), pa.array(seen[bucket])],
                                             ["lang", "bucket", "n"])

    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = (rows.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros(((1 << BUCKET_BITS) + len(SCRIPTS) + 2, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:1 << BUCKET_BITS], table[1 << BUCKET_BITS:]
    scores = np.log((grams + 0.1) / (grams.sum(0) + 0.1 * len(grams)))
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
    barred = np.where(allowed | ~allowed.any(1, keepdims=True), 0.0, -1e6)
    return Model(languages, scores.astype(np.float32), barred.astype(np.float32))


def _viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word; all texts advance together, one word at a time."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    best = np.zeros((len(sizes), scores.shape[1]))
    came = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    own = np.arange(scores.shape[1])
    for t in range(steps):
        k = active[t]
        now, at = best[:k], begin[:k] + t
        switched = now.max(1, keepdims=True) - penalty
        stay = now >= switched
        came[at] = np.where(stay, own, now.argmax(1)[:, None])
        best[:k] = np.where(stay, now, switched) + scores[at]
    labels = np.zeros(len(scores), came.dtype)
    state = best.argmax(1)
    for t in range(steps - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        labels[at] = state[:k]
        state[:k] = came[at, state[:k]]
    return labels


def identify(docs: DataFrame, model: Model, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a struct column ``language``: ``lang``, ``score`` and ``spans``.

    ``score`` is the share of the text's letters that carry the label ``lang``;
    ``spans`` lists start, end (code points) and language of each run of words.
    Texts that are null or have no letter get ``und``, 0 and no spans.
    """
    span = "array<struct<start:int,end:int,lang:string>>"

    @F.arrow_udf(f"lang string, score double, spans {span}")
    def label(column: pa.Array) -> pa.Array:
        parts = [_label([t or "" for t in part.to_pylist()], model, penalty) for _, part in slices(column, SLICE_BYTES)]
        return pa.concat_arrays(parts or [_label([], model, penalty)])

    # Spark would label the texts again for a filter on the result, if it were free to.
    return docs.withColumn("language", label.asNondeterministic()(F.col(text_col)))


def _label(texts: list[str], model: Model, penalty: float) -> pa.Array:
    scores, letters, starts, counts = [], [], [], []
    for part in _parts(texts):
        read = _read(part)
        counts.append(np.diff(read.first))
        if len(read.words) and model.languages:
            scores.append(np.add.reduceat(model.scores[read.buckets], read.words) + model.barred[read.scripts])
            letters.append(np.diff(read.words, append=len(read.buckets)))
            begins = np.cumsum([1, *(len(t) + 1 for t in part)])[:-1]
            starts.append(read.starts - np.repeat(begins, counts[-1]))
    first = np.cumsum([0, *np.concatenate(counts)]) if counts else np.zeros(1, int)
    if not scores:
        rows = [{"lang": UNKNOWN, "score": 0.0, "spans": []}] * len(texts)
    else:
        labels = _viterbi(np.concatenate(scores), first, penalty)
        rows = _rows(labels, np.concatenate(letters), np.concatenate(starts), first, model.languages)
    return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))]))


def _rows(labels: np.ndarray, letters: np.ndarray, starts: np.ndarray, first: np.ndarray,
          languages: list[str]) -> list[dict]:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    shares = np.zeros((len(first) - 1, len(languages)))
    np.add.at(shares, (text, labels), letters)
    total = shares.sum(1)
    winner = shares.argmax(1)
    runs = np.flatnonzero((np.diff(labels.astype(int), prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(runs[1:], len(labels)) - 1
    spans: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    for t, a, b, lang in zip(text[runs], starts[runs], starts[ends] + letters[ends], labels[runs]):
        spans[t].append({"start": int(a), "end": int(b), "lang": languages[lang]})
    return [{"lang": languages[w], "score": s[w] / n, "spans": found} if n else
            {"lang": UNKNOWN, "score": 0.0, "spans": []}
            for w, s, n, found in zip(winner, shares, total, spans)]
