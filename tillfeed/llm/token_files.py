"""Tokenised documents as Arrow files of equal-length sequences.

Documents are sorted by id, encoded and joined into one stream of token ids, each
document closed by an end id.  Every task writes its range of documents to one
Arrow file.  A file holds record batches of fixed-size lists: ``tokens``, and
``mask``, which is false for the padding after the last document.  Fixed sizes let
a training process map the file into memory and reach sequence i without reading or
copying anything else.  ``ends`` lists the documents that end in a sequence, with
their lengths, so the documents can be read back.
"""

from __future__ import annotations

import functools
import os
import posixpath
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillfeed.llm.storage import stored

SEQUENCE = 2_048
BATCH = 256
REMEMBERED = 1_000_000
ENCODED_AT_ONCE = 500
#: A word that ends in a letter and the marks after it, which are encoded apart; an apostrophe may belong to letters.
MARKED = re.compile(rb"(.*[a-z])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)


class WordEncoder:
    """Token ids of whole texts for tokenizers that drop white space and encode words one by one.

    Most words of a text were seen before, so their ids are remembered and only
    new words go through the tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        for begin in range(0, len(words), ENCODED_AT_ONCE):
            part = words[begin:begin + ENCODED_AT_ONCE]
            texts = [w.decode() for w in part]
            encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            starts = np.array([start for start, _ in encoded.offsets], dtype=np.int64)
            first = np.cumsum([0] + [len(w) + 1 for w in texts])
            ids = np.array(encoded.ids, self.dtype).tobytes()
            cuts = (np.searchsorted(starts, first) * self.dtype.itemsize).tolist()
            self.known.update((w, ids[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of type ``dtype``."""
        split = [text.encode().lower().split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = {word for words in split for word in words if word not in self.known}
        marked = {w: found.groups() for w in new if (found := MARKED.fullmatch(w))}
        parts = {part for both in marked.values() for part in both}
        self._learn(sorted((new - marked.keys() | parts) - self.known.keys()))
        self.known.update((w, self.known[stem] + self.known[marks]) for w, (stem, marks) in marked.items())
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.cache
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so each keeps the words that earlier ones learned."""
    return WordEncoder(tokenizer_json)


def _file_batches(batches: Iterator[pa.RecordBatch], encoder: WordEncoder, end_id: int,
                  length: int) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``BATCH`` sequences; only the last sequence is padded."""
    end = np.array([end_id], encoder.dtype).tobytes()
    width = encoder.dtype.itemsize * length
    waiting, ends, done = bytearray(), [], 0

    def cut(count: int) -> pa.RecordBatch:
        nonlocal done, ends
        real = min(len(waiting), count * width) // encoder.dtype.itemsize
        tokens = np.frombuffer(bytes(waiting[:count * width]).ljust(count * width, b"\0"), encoder.dtype)
        del waiting[:count * width]
        last = np.array([at for at, _, _ in ends], np.int64)
        inside = int(np.searchsorted(last, done + count * length, side="right"))
        offsets = np.searchsorted(last[:inside], done + length * np.arange(count + 1), side="right")
        offsets[0], offsets[-1] = 0, inside
        kept = pa.array([{"id": i, "n": n} for _, i, n in ends[:inside]], _ENDS.value_type)
        ends, done = ends[inside:], done + count * length
        return pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(count * length) < real), length),
             pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), kept)], ["tokens", "mask", "ends"])

    position = 0
    for batch in batches:
        for doc, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
            waiting += ids + end
            count = len(ids) // encoder.dtype.itemsize + 1
            position += count
            ends.append((position, doc, count))
            while len(waiting) >= BATCH * width:
                yield cut(BATCH)
    if waiting:
        yield cut(-(-len(waiting) // width))


_ENDS = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))


def _schema(dtype: np.dtype, length: int) -> pa.Schema:
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                      ("mask", pa.list_(pa.bool_(), length)), ("ends", _ENDS)])


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Write all documents under ``folder`` and return the files: ``no``, ``file`` and ``n_tokens``.

    ``folder`` is a URI that every executor can reach.  Null texts have only the
    end id; rows repeated with the same id are written one after another.  A
    task writes under a name of its own and renames the finished file, so a
    repeated task leaves one whole file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        encoder = word_encoder(tokenizer_json)
        name = posixpath.join(path, f"tokens-{number:06d}.arrow")
        draft = f"{name}.{uuid.uuid4().hex}"
        store.create_dir(path, recursive=True)
        total = 0
        with store.open_output_stream(draft) as out, ipc.new_file(out, _schema(encoder.dtype, length)) as file:
            for batch in _file_batches(batches, encoder, end_id, length):
                file.write_batch(batch)
                total += sum(x["n"] for x in batch["ends"].flatten().to_pylist())
        store.move(draft, name)
        yield pa.RecordBatch.from_pydict({"no": [number], "file": [posixpath.join(folder, posixpath.basename(name))],
                                          "n_tokens": [total]})

    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .repartitionByRange("id").sortWithinPartitions("id"))
    return stored(rows.mapInArrow(write, "no long, file string, n_tokens long"), "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in ``files``: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds unsigned 32-bit little-endian numbers, the end id included.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start in ((f, s) for b in batches for f, s in zip(b["file"].to_pylist(), b["start"].to_pylist())):
            store, path = fs.FileSystem.from_uri(file)
            local = isinstance(store, fs.LocalFileSystem)
            with (pa.memory_map(path) if local else store.open_input_file(path)) as source:
                table, rest = ipc.open_file(source), np.zeros(0, "<u4")
                for k in range(table.num_record_batches):
                    batch = table.get_batch(k)
                    mask = batch["mask"].flatten().to_numpy(zero_copy_only=False)
                    rest = np.concatenate([rest, batch["tokens"].flatten().to_numpy()[mask].astype("<u4")])
                    ends = batch["ends"].flatten()
                    counts = ends.field("n").to_numpy()
                    edges = np.cumsum([0, *counts])
                    ids = [rest[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                    yield pa.RecordBatch.from_arrays([ends.field("id"), pa.array(start + edges[:-1]), pa.array(counts),
                                                      pa.array(ids, pa.binary())], ["id", "start", "n_tokens", "ids"])
                    rest, start = rest[edges[-1]:], start + int(edges[-1])

    before = Window.orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "id long, start long, n_tokens long, ids binary"))
