"""Byte-level BPE encoding of whole documents, and decoding back to their bytes.

A text longer than one chunk is cut into overlapping chunks that are
pre-tokenised in parallel.  Two neighbouring chunks may disagree at first, since
a chunk can begin inside a pre-token; they are stitched at the first place in
their overlap where both see a boundary between a word and white space.  The
pieces between those places are encoded in parallel and their ids joined in
order, which gives exactly the ids of encoding the text at once.  Chunks that
never agree (one run of letters longer than the overlap) become one piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.words import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 65_536
OVERLAP = 1_024
#: Text that a task encodes before it hands on the ids.
SLICE_BYTES = 4 << 20


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.LargeBinaryArray:
    """The bytes of each token, at the place of its rank."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return pa.array([table.get(k) for k in range(max(table) + 1)], pa.large_binary())


def _cuts(text: str, begin: int, end: int, pattern: str) -> list[int]:
    """Boundaries in ``text[begin:end]`` that follow a non-space character and precede white space."""
    found = (m.start() for m in regex.finditer(pattern, text))
    return [i for i in found if begin < i < end and text[i].isspace() and not text[i - 1].isspace()]


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The token ids of each text: the id column and ``ids`` (array of int), one row per input row.

    ``ranks_file`` is a local file of base64 tokens and ranks.  No special
    tokens are used.  Null and empty texts have no ids; repeated rows are
    encoded each; other columns are ignored.
    """
    ranks = Path(ranks_file).read_bytes()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks, pattern)
        for batch in batches:
            names = [name for name in batch.schema.names if name != "text"]
            for begin, part in slices(batch["text"], SLICE_BYTES):
                ids = [encoding.encode_to_numpy(t, disallowed_special=()) for t in part.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                found = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).view(np.int32)))
                yield pa.RecordBatch.from_arrays([*(batch[name].slice(begin, len(part)) for name in names), found],
                                                 [*names, "ids"])

    short = rows.filter(F.length("text") <= chunk).mapInArrow(to_ids, f"id {kind}, ids array<int>")
    pieces = _pieces(rows.filter(F.length("text") > chunk), kind, pattern, chunk, overlap)
    long = (pieces.repartition("row", "piece")
            .mapInArrow(to_ids, f"id {kind}, row long, piece int, ids array<int>")
            .groupBy("row").agg(F.first("id").alias("id"),
                                F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
            .select("id", F.flatten(F.transform("parts", lambda p: p.ids)).alias("ids")))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def _pieces(rows: DataFrame, kind: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Texts longer than a chunk, cut where neighbouring chunks agree: id, row, piece, text."""
    def cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, numbers = batch["text"].to_pylist(), batch["no"].to_pylist()
            heads = [_cuts(t, 0, overlap, pattern) if no else [] for t, no in zip(texts, numbers)]
            tails = [[i - chunk for i in _cuts(t, chunk, len(t), pattern)] for t in texts]
            extra = [pa.array(x, pa.list_(pa.int32())) for x in (heads, tails)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "head", "tail"])

    begins = F.sequence(F.lit(0), (F.length("text") - overlap - 1).cast("int"), F.lit(chunk))
    chunks = (rows.withColumn("row", F.monotonically_increasing_id())
              .select("id", "row", F.posexplode(F.transform(
                  begins, lambda at: F.substring("text", at + 1, chunk + overlap))).alias("no", "text"))
              .repartition("row", "no")
              .mapInArrow(cuts, f"id {kind}, row long, no int, text string, head array<int>, tail array<int>"))
    order = Window.partitionBy("row").orderBy("no")
    agreed = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    last = F.lead("no").over(order).isNull()
    stitched = (chunks.withColumns({"to": agreed, "last": last})
                .withColumn("from", F.lag("to").over(order))
                .withColumn("piece", F.count("from").over(order).cast("int")))
    begin = F.coalesce("from", F.lit(0))
    end = F.when(F.col("last"), F.length("text")).otherwise(chunk + F.coalesce("to", F.lit(0)))
    part = F.struct("no", F.substring("text", begin + 1, end - begin).alias("text"))
    return (stitched.groupBy("row", "piece")
            .agg(F.first("id").alias("id"), F.sort_array(F.collect_list(part)).alias("parts"))
            .select("id", "row", "piece", F.array_join(F.transform("parts", lambda p: p.text), "").alias("text")))


def decode(tokens: DataFrame, ranks_file: str, ids_col: str = "ids", bytes_col: str = "bytes") -> DataFrame:
    """``tokens`` with ``bytes_col``: the raw bytes of all its ids, joined (null ids: null)."""
    ranks = Path(ranks_file).read_bytes()

    @F.arrow_udf("binary")
    def joined(ids: pa.Array) -> pa.Array:
        # The bytes of all ids lie one after another in one buffer, which is cut where documents end.
        taken = _token_bytes(ranks).take(ids.flatten())
        _, offsets, data = taken.buffers()
        ends = np.cumsum([0, *pc.fill_null(ids.value_lengths(), 0).to_numpy()])
        offsets = np.frombuffer(offsets, np.int64)[taken.offset + ends]
        found = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data])
        return pc.if_else(ids.is_valid(), found, None).cast(pa.binary())

    return tokens.withColumn(bytes_col, joined(ids_col))


def decimal_ids(ids: Column) -> Column:
    """Token ids as decimal numbers joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")
