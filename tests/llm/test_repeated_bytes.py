"""Removal of repeated byte strings against a plain version, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillfeed.llm.repeated_bytes import (
    ROW_RUNS, RUNS, Splitters, cut_runs, equal_strings, remove_repeated_bytes, text_runs,
)

SCHEMA = "doc_id long, text string, id string, kept string"


def made_texts() -> list[tuple]:
    """Random letters, shared passages around the limit of 50 bytes, copies, and odd texts."""
    pick = random.Random(7)

    def letters(n, alphabet="abcdefgh é\U0001f600"):
        return "".join(pick.choices(alphabet, k=n))

    hot = letters(120)
    texts = [letters(pick.randint(0, 400)) for _ in range(40)]
    for n in (48, 49, 50, 51, 70, 300):
        passage = letters(n, "stuvwxyz")
        texts += [f"{letters(30)}{passage}{letters(30)}", f"{letters(9)}{passage}", passage, passage + letters(60)]
    texts += [f"{letters(pick.randint(0, 60))}{hot[pick.randint(0, 60):]}{letters(60)}" for _ in range(60)]
    texts += [texts[0], texts[1], texts[60], texts[60], None, "", "short", "short", "x" * 3_000, "x" * 2_500, "xy" * 900]
    order = pick.sample(range(1_000), len(texts))
    return [(k, t, "other", "column") for k, t in zip(order, texts)]


def plain(rows, window=50):
    """Mark every byte of every window that starts in a document with a smaller id."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone, own = [False] * len(data), set()
        for k in range(len(data) - window + 1):
            own.add(data[k:k + window])
            if data[k:k + window] in seen:
                gone[k:k + window] = [True] * window
        seen |= own
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("runs_per_bucket", [60_000, 25])
def test_bytes_that_earlier_documents_hold(spark, runs_per_bucket):
    rows = made_texts()
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), runs_per_bucket=runs_per_bucket).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain(rows)


def test_repeated_and_missing_ids(spark):
    text = "A made-up sentence that is longer than fifty bytes in total."
    rows = [(1, text), (1, text), (2, text), (3, "one text"), (3, text), (None, text), (None, None)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [
        (0, 0, 0), (0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60), (3, 8, 0), (3, 60, 0)]


def test_no_documents(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_runs_of_many_slices_share_a_row_for_each_bucket():
    pick = random.Random(3)
    texts = pa.array(["".join(pick.choices("abcdefgh ", k=20_000)) for _ in range(60)])  # over a megabyte of made-up letters
    batch = pa.RecordBatch.from_arrays([pa.array(range(60)), texts], ["id", "text"])
    keys = [[] for _ in range(60)]
    for begin, _, _, run in text_runs(batch, 50):
        for text, key in zip(run.texts, run.keys.astype(np.uint32).view(np.int32)):
            keys[begin + text].append(int(key))
    batch = batch.append_column("keys", pa.array(keys, pa.list_(pa.int32())))
    borders = np.linspace(0, 2**32, 21)[1:-1].astype(np.uint32)
    rows = pa.Table.from_batches(cut_runs(Splitters(borders, np.zeros(19, np.int64)), 50)(iter([batch])), RUNS)
    total = sum(map(len, keys))
    assert set(rows["bucket"].to_pylist()) == set(range(20))
    assert sum(len(k) // 4 for k in rows["keys"].to_pylist()) == total
    assert len(rows) <= 20 + total // ROW_RUNS


def test_only_tokens_with_several_borders_are_divided_by_id():
    splitters = Splitters(np.array([5, 9, 9, 12], np.uint32), np.array([40, 10, 20, 7]))
    keys, ids = np.array([5, 5, 9, 9, 9, 12, 12, 13], np.uint32), np.array([1, 90, 5, 10, 30, 1, 9, 0])
    assert splitters.bucket(keys, ids).tolist() == [0, 0, 1, 2, 3, 3, 3, 4]
    tokens, buckets = splitters.divided()
    assert (tokens.tolist(), buckets) == ([9], {1, 2, 3})


def test_classes_of_equal_strings():
    pick = random.Random(5)
    data = bytes(pick.choices(b"ab", k=3_000)) + b"ab" * 400
    words = np.array([int.from_bytes(data[k:k + 8].ljust(8, b"\0")) for k in range(len(data))], np.uint64)
    at = np.array(pick.choices(range(len(data) - 40), k=4_000))
    size, group = np.array(pick.choices([9, 12, 40], k=4_000)), np.array(pick.choices([1, 2], k=4_000))
    order, classes = equal_strings(words, at, size, group)
    strings = [(group[k], data[at[k]:at[k] + size[k]]) for k in order]
    assert sorted(order) == list(range(4_000))
    assert len(set(zip(classes.tolist(), strings))) == len(set(strings)) == classes[-1] + 1
