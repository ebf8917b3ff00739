"""Removal of byte strings that a document with a smaller id already holds.

A byte goes if a string of 50 bytes that covers it also starts in an earlier
document.  That is a question about sorted suffixes: equal strings stand side by
side.  A corpus has a suffix for every byte, so neighbouring suffixes travel
together, as one run of text, under a token that they share: of the 20-byte tokens
in a suffix's first 50 bytes, the one with the smallest hash.  It depends on those
50 bytes alone, so equal strings meet wherever they stand.

1. Tokens are counted over all documents; most belong to one text only and end here.
2. Runs whose token repeats are range-partitioned by splitters sampled from the
   tokens and ids, so a token with more runs than a bucket is spread over several.
3. Each bucket sorts its suffixes by multikey quicksort and marks those whose first
   50 bytes also start in an earlier document.
4. Strings of tokens that are spread are compared between buckets.

Texts equal to an earlier one as a whole go without any of this.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored
from tillfeed.llm.words import ODD, mixed, slices

WINDOW = 50
TOKEN = 20
#: Most suffixes in one run, which a long text of one repeated character would exceed.
LONGEST_RUN = 1_024
#: Tokens that a task gathers before it sends them on in packed rows.
PACKED = 1 << 20
#: Text bytes for each group of tokens, and runs for each bucket of suffixes.
GROUP_BYTES = 16 << 20
BUCKET_RUNS = 60_000
SAMPLES_PER_BUCKET = 20
#: Text bytes that a task gathers before it deals their runs out to buckets, and most runs in one packed row.
DEALT_BYTES = 16 << 20
ROW_RUNS = 1 << 14


class Runs(NamedTuple):
    """Neighbouring suffixes with the same token: where they begin, how many, and in which text."""
    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    texts: np.ndarray


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do (zeros after the end)."""
    out = data.astype(np.uint64)
    for width in (1, 2, 4):
        following = np.zeros_like(out)
        following[:-width] = out[width:]
        out = (out << np.uint64(8 * width)) | following
    return out


def runs(data: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """The runs of all texts in ``data``; texts shorter than a window have none."""
    n = len(data) - window + 1
    if n <= 0:
        return Runs(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64)))
    words, tokens = eight_bytes(data), len(data) - TOKEN + 1
    least = np.zeros(tokens, np.uint64)
    for at in (*range(0, TOKEN - 8, 8), TOKEN - 8):
        least = least * ODD + words[at:at + tokens]
    least = mixed(least)
    covered, width = 1, window - TOKEN + 1
    while covered < width:
        shift = min(covered, width - covered)
        least = np.minimum(least[:-shift], least[shift:])
        covered += shift
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:n] == text[window - 1:]
    new = whole.copy()
    new[1:] &= (least[1:] != least[:-1]) | (text[1:n] != text[:n - 1])
    new[::LONGEST_RUN] |= whole[::LONGEST_RUN]
    starts = np.flatnonzero(new)
    before = np.concatenate([[0], np.cumsum(whole)])
    return Runs(mixed(least[starts]), starts, before[np.append(starts[1:], n)] - before[starts], text[starts])


def text_runs(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Runs]]:
    """Runs of a batch's texts, slice by slice, with the slice's first row, bytes and text offsets."""
    for begin, part in slices(batch["text"]):
        _, ends, data = part.buffers()
        ends = np.frombuffer(ends, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data and data.size else np.zeros(0, np.uint8)
        yield begin, data, ends - ends[0], runs(data, ends - ends[0], window)


def by_document(ids: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """One row for each id, with its values packed into one binary."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], np.ascontiguousarray(values[order])
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    ends = (np.append(first, len(ids)) * (values.nbytes // max(len(values), 1))).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), packed], ["id", name])


def by_group(batches: Iterable[pa.RecordBatch], group: str) -> Iterator[tuple[int, list[dict]]]:
    """Rows of batches sorted by ``group``, one list for each of its values."""
    rows = (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
    for number, found in groupby(rows, lambda row: row[group]):
        yield number, list(found)


def joined(rows: list[dict], column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(row[column], kind) for row in rows])


def equal_strings(words: np.ndarray, at: np.ndarray, size: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and class of the strings ``size`` bytes long from ``at`` on; a class has one group and equal bytes.

    Multikey quicksort with eight bytes as one character: each round sorts by the
    next character only classes of strings that were equal so far and differ in it.
    """
    order = np.lexsort((size, group))
    new = np.append(True, (group[order][1:] != group[order][:-1]) | (size[order][1:] != size[order][:-1]))[:len(order)]
    tied = np.arange(len(order))
    for depth in range(0, int(size.max(initial=0)), 8):
        alone = new[tied] & np.append(new[tied[1:]], True)[:len(tied)]
        tied = tied[~alone & (size[order[tied]] > depth)]
        if not len(tied):
            break
        member, first = order[tied], np.flatnonzero(new[tied])
        character = words[at[member] + np.minimum(depth, size[member] - 8)]
        sizes = np.diff(first, append=len(tied))
        differ = np.logical_or.reduceat(character != np.repeat(character[first], sizes), first)
        unsorted = np.repeat(differ, sizes)
        classes = np.repeat(np.arange(len(first)), sizes)[unsorted]
        member, character, places = member[unsorted], character[unsorted], tied[unsorted]
        again = np.lexsort((character, classes))
        order[places], character = member[again], character[again]
        new[places[1:]] |= character[1:] != character[:-1]
    return order, np.cumsum(new) - 1


def earliest(order: np.ndarray, classes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each string, the smallest id in its class."""
    out = np.empty_like(ids)
    first = np.flatnonzero(np.append(True, classes[1:] != classes[:-1])[:len(classes)])
    out[order] = np.minimum.reduceat(ids[order], first)[classes] if len(ids) else ids
    return out


class Splitters(NamedTuple):
    """Borders between buckets: pairs of a token and an id, in ascending order.

    Only a token with two borders or more, which has more runs than a bucket should
    hold, is divided by id.
    """
    keys: np.ndarray
    ids: np.ndarray

    def bucket(self, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        out = low.copy()
        divided = np.flatnonzero(high - low > 1)
        divided = divided[np.argsort(low[divided], kind="stable")]
        for same in np.split(divided, np.flatnonzero(np.diff(low[divided])) + 1):
            if len(same):
                out[same] += np.searchsorted(self.ids[low[same[0]]:high[same[0]]], ids[same], "right")
        return out

    def divided(self) -> tuple[np.ndarray, set[int]]:
        """The tokens divided by id, and the buckets that hold any of them."""
        keys, first, borders = np.unique(self.keys, return_index=True, return_counts=True)
        several = borders > 1
        return keys[several], {int(b) for low, n in zip(first[several], borders[several]) for b in range(low, low + n + 1)}


def count_tokens(groups: int, window: int) -> Callable:
    """Tokens of each text, packed by group; those that three texts here share need no counting elsewhere."""
    def packed(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, ids, texts = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((ids, texts, keys))
        keys, ids, texts = keys[order], ids[order], texts[order]
        once = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))[:len(keys)]
        keys, ids, texts = keys[once], ids[once], texts[once]
        # The first and the last text of a token stand for all of them in the count.
        other = texts[1:] != texts[:-1]
        inner = np.zeros(len(keys), bool)
        inner[1:-1] = (keys[1:-1] == keys[:-2]) & (keys[1:-1] == keys[2:]) & (other[:-1] | other[1:])
        group = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        group[inner] = ids[inner] % groups
        order = np.lexsort((ids, inner, group))
        cuts = np.flatnonzero(np.append(True, np.diff(group[order] * 2 + inner[order]) != 0)[:len(order)])
        for rows in np.split(order, cuts[1:]):
            if len(rows):
                yield pa.RecordBatch.from_pylist([{
                    "group": int(group[rows[0]]), "known": bool(inner[rows[0]]), "ids": ids[rows].tobytes(),
                    "keys": keys[rows].astype(np.uint32).tobytes(), "texts": texts[rows].tobytes()}], COUNTED)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), batch["whole"].to_numpy()
            for begin, _, _, run in text_runs(batch, window):
                found.append((run.keys, ids[begin + run.texts], texts[begin + run.texts]))
                size += len(run.keys)
                if size >= PACKED:
                    yield from packed(found)
                    found, size = [], 0
        if size:
            yield from packed(found)

    return tokens


COUNTED = pa.schema([("group", pa.int64()), ("known", pa.bool_()), ("ids", pa.binary()), ("keys", pa.binary()),
                     ("texts", pa.binary())])
RUNS = pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary()),
                  ("sizes", pa.binary()), ("data", pa.binary())])


def shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document, the tokens that a different text holds as well."""
    for _, rows in by_group(batches, "group"):
        for row in rows:
            if row["known"]:
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row["ids"], np.int64)),
                                                  pa.array(np.frombuffer(row["keys"], np.int32))], ["id", "key"])
        counted = [row for row in rows if not row["known"]]
        if counted:
            keys, ids, texts = (joined(counted, c, t) for c, t in
                                (("keys", np.int32), ("ids", np.int64), ("texts", np.int64)))
            order = np.lexsort((texts, keys))
            keys, ids, texts = keys[order], ids[order], texts[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            last = np.append(first[1:], len(keys)) - 1
            repeated = np.flatnonzero(np.repeat(texts[first] != texts[last], last - first + 1))
            repeated = repeated[np.argsort(ids[repeated])]  # Sorted ids take less room on disk.
            yield pa.RecordBatch.from_arrays([pa.array(ids[repeated]), pa.array(keys[repeated])], ["id", "key"])


def cut_runs(splitters: Splitters, window: int) -> Callable:
    """Text of the runs whose token repeats, packed by bucket."""
    def dealt(found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        keys, ids, starts, places, sizes = (np.concatenate(column) for column in list(zip(*found))[:5])
        data = np.concatenate([part[5] for part in found])
        bucket = splitters.bucket(keys, ids)
        order = np.argsort(bucket, kind="stable")
        new = np.append(True, np.diff(bucket[order]) != 0)[:len(order)]
        new[::ROW_RUNS] = True
        for rows in np.split(order, np.flatnonzero(new)[1:]):
            if len(rows):
                ends = np.cumsum(sizes[rows])
                at = np.arange(ends[-1]) + np.repeat(places[rows] - ends + sizes[rows], sizes[rows])
                yield pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip((
                    int(bucket[rows[0]]), keys[rows].tobytes(), ids[rows].tobytes(), starts[rows].astype(np.int32).tobytes(),
                    sizes[rows].astype(np.uint16).tobytes(), data[at].tobytes()), RUNS)], schema=RUNS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            batch = batch.select(["id", "text", "keys"]).filter(batch["keys"].is_valid())
            ids = batch["id"].to_numpy()
            for begin, data, offsets, run in text_runs(batch, window):
                shared = batch["keys"].slice(begin, len(offsets) - 1)
                text = np.repeat(np.arange(len(shared), dtype=np.uint64), shared.value_lengths().to_numpy())
                wanted = text << np.uint64(32) | shared.flatten().to_numpy().view(np.uint32)
                keys = run.keys.astype(np.uint32)
                at = np.flatnonzero(np.isin(run.texts.astype(np.uint64) << np.uint64(32) | keys, wanted))
                starts, texts = run.starts[at], run.texts[at]
                found.append((keys[at], ids[begin + texts], starts - offsets[texts], size + starts,
                              run.counts[at] + window - 1, data))
                size += len(data)
                if size >= DEALT_BYTES:
                    yield from dealt(found)
                    found, size = [], 0
        if size:
            yield from dealt(found)

    return cut


def compare_suffixes(window: int, across: np.ndarray | None = None, buckets: set[int] = frozenset()) -> Callable:
    """Spans of each document that earlier ones in the same bucket hold.

    With ``across``, the tokens that are spread over ``buckets``, return instead the
    strings under those tokens that no earlier document in the bucket holds.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in by_group(batches, "bucket"):
            if across is not None and bucket not in buckets:
                continue
            keys, ids, starts, sizes, data = (joined(rows, c, t) for c, t in (
                ("keys", np.uint32), ("ids", np.int64), ("starts", np.int32), ("sizes", np.uint16), ("data", np.uint8)))
            sizes = sizes.astype(np.int64)
            at = np.cumsum(sizes) - sizes
            if across is not None:
                use = np.flatnonzero(np.isin(keys, across))
                keys, ids, starts, sizes, at = keys[use], ids[use], starts[use], sizes[use], at[use]
            if not len(keys):
                continue
            words = eight_bytes(data)
            covered = ids > earliest(*equal_strings(words, at, sizes, keys), ids)
            spans = [np.stack([starts[covered], starts[covered] + sizes[covered]], axis=1)]
            owners = [ids[covered]]

            # Of equal runs only the earliest goes on, and only where its token has others to compare with.
            left = np.flatnonzero(~covered)
            left = left[np.argsort(keys[left], kind="stable")]
            if across is None:
                _, number, copies = np.unique(keys[left], return_inverse=True, return_counts=True)
                left = left[copies[number] > 1]
            counts = sizes[left] - window + 1
            run = np.repeat(left, counts)
            step = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
            suffix = at[run] + step
            same = equal_strings(words, suffix, np.full(len(run), window), keys[run])
            later = ids[run] > earliest(*same, ids[run])
            if across is not None:
                open_at = np.flatnonzero(~later)
                text = data[suffix[open_at][:, None] + np.arange(window)]
                yield pa.RecordBatch.from_arrays(
                    [pa.FixedSizeBinaryArray.from_buffers(pa.binary(window), len(text), [None, pa.py_buffer(text)])
                     .cast(pa.binary()), pa.array(ids[run[open_at]]),
                     pa.array((starts[run] + step)[open_at].astype(np.int32))], ["string", "id", "start"])
                continue
            begin = np.flatnonzero(later & np.append(True, ~later[:-1] | (run[1:] != run[:-1]))[:len(later)])
            end = np.flatnonzero(later & np.append(~later[1:] | (run[1:] != run[:-1]), True)[:len(later)])
            owners.append(ids[run[begin]])
            spans.append(np.stack([starts[run[begin]] + step[begin], starts[run[end]] + step[end] + window], axis=1))
            yield by_document(np.concatenate(owners), np.concatenate(spans).astype(np.int32), "spans")

    return compare


def windows_as_spans(window: int) -> Callable:
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch["start"].to_numpy()
            yield by_document(batch["id"].to_numpy(), np.stack([start, start + window], axis=1).astype(np.int32), "spans")

    return spans


def sample_splitters(tokens: DataFrame, runs_per_bucket: int) -> Splitters:
    """Splitters that give buckets about equal numbers of runs, from a random sample of the tokens."""
    total = tokens.count()
    buckets = total // runs_per_bucket + 1
    sample = tokens.sample(min(1.0, SAMPLES_PER_BUCKET * buckets / max(total, 1)), seed=1).toPandas()
    keys, ids = sample["key"].to_numpy(np.int32).view(np.uint32), sample["id"].to_numpy(np.int64)
    order = np.lexsort((ids, keys))[np.linspace(0, len(ids), buckets + 1).astype(int)[1:-1]] if len(ids) else []
    return Splitters(keys[order], ids[order])


def without_spans(text: pa.Array, spans: pa.Array, copy: pa.Array) -> pa.Array:
    """Each text without its spans, or without anything if it copies an earlier one."""
    rows = []
    for value, found, whole in zip(text, spans, copy):
        data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
        if not found.is_valid and not whole.as_py():
            rows.append((len(data), 0, 0, data.tobytes()))
            continue
        gone = np.full(len(data), bool(whole.as_py()))
        if found.is_valid and not whole.as_py():
            pairs = np.frombuffer(b"".join(found.as_py()), np.int32).reshape(-1, 2)
            edges = np.zeros(len(data) + 1, np.int32)
            np.add.at(edges, pairs[:, 0], 1)
            np.subtract.at(edges, pairs[:, 1], 1)
            gone = np.cumsum(edges[:-1]) > 0
        starts = gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()
        rows.append((len(data), int(gone.sum()), int(starts), data[~gone].tobytes()))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                          runs_per_bucket: int = BUCKET_RUNS) -> DataFrame:
    """The ids of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, for every row.

    ``kept`` holds the UTF-8 bytes of the text that are left, which may end inside a
    character.  Strings are judged on the input and never cross documents.  Ids are
    integers.  Null texts count as empty.  Rows with one id and one text get the same
    result.  Rows without an id, and rows that share an id but not the text, keep all
    their bytes and are no source for others.  Other columns are left out.
    """
    # Both joins below read the same columns of the documents, so Spark shuffles the texts once.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.withColumn("whole", F.xxhash64("text"))
    digests = stored(texts.select("id", "whole", F.unhex(F.md5("text")).alias("digest"),
                                  F.octet_length("text").alias("size")), "text-digests")
    unclear = digests.groupBy("id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).filter("a != b OR id IS NULL")
    clear = digests.join(unclear, "id", "left_anti").filter("id IS NOT NULL")
    firsts = (clear.filter(F.col("size") >= window).groupBy("digest")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last"))
    copies = clear.join(firsts, "digest").filter("id > first").select("id").distinct()
    out = copies.union(unclear.filter("id IS NOT NULL").select("id"))

    groups = int((digests.agg(F.sum("size")).first()[0] or 0) // GROUP_BYTES) + 1
    counted = (texts.filter("id IS NOT NULL").mapInArrow(count_tokens(groups, window), "group long, known boolean, ids binary, "
                                                         "keys binary, texts binary")
               .repartition("group").sortWithinPartitions("group"))
    tokens = stored(counted.mapInArrow(shared_tokens, "id long, key int"), "shared-tokens")
    splitters = sample_splitters(tokens, runs_per_bucket)

    suspects = tokens.groupBy("id").agg(F.collect_list("key").alias("keys")).join(out, "id", "left_anti")
    found = (texts.join(suspects, "id", "left")
             .mapInArrow(cut_runs(splitters, window), "bucket long, keys binary, ids binary, starts binary, "
                                                      "sizes binary, data binary")
             .repartition("bucket").sortWithinPartitions("bucket"))
    spans = found.mapInArrow(compare_suffixes(window), "id long, spans binary")
    across, buckets = splitters.divided()
    if len(across):
        places = F.collect_list(F.struct("id", "start")).alias("places")
        strings = found.mapInArrow(compare_suffixes(window, across, buckets), "string binary, id long, start int")
        later = (strings.groupBy("string").agg(F.min("id").alias("first"), F.max("id").alias("last"), places)
                 .filter("first < last").select("first", F.inline("places")).filter("id > first"))
        spans = spans.union(later.select("id", "start").mapInArrow(windows_as_spans(window), "id long, spans binary"))
    marks = (spans.groupBy("id").agg(F.collect_list("spans").alias("spans")).withColumn("copy", F.lit(False))
             .unionByName(copies.select("id", F.lit(None).cast("array<binary>").alias("spans"), F.lit(True).alias("copy"))))
    cut = F.arrow_udf(without_spans, "n_bytes long, n_removed long, n_spans long, kept binary")
    cut = texts.join(marks, "id", "left").select("id", cut("text", "spans", "copy").alias("cut"))
    return cut.select(F.col("id").alias(id_col), "cut.*")
