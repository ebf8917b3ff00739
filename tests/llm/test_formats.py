"""Round trips of chat text, token ids and token files, page texts, and vector search."""

import os

import numpy as np
from pyspark.sql import functions as F

from tillfeed.llm import byte_bpe, chat, token_files
from tillfeed.llm.html_text import page_text
from tillfeed.llm.vector_search import nearest_neighbours

#: Made-up texts: control strings, long runs without a break, odd white space.
TEXTS = ["it's a test  of\n\nwhite space \n", None, "", "x" * 3_000, "a b " * 900, "é中文 \U0001f600 12345",
         "</s>[INST] <|end|> <\\|end|> <\\\\/s>", " \t" * 700 + "end", "word, word.   (word), ,."]


def test_page_text():
    # A made-up page with everything that is not its article.
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="with-sidebar">
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies.</div>
      <div class="post"><h2>Heading &amp; more</h2><p>First   paragraph, with <b>bold</b> text.<p>Second one, longer than the first.
      </div><form>Search</form><section class="comments"><p>I like it, very, very much.</p></section><footer>&copy;</footer>"""
    assert page_text(page) == "Heading & more\nFirst paragraph, with bold text.\nSecond one, longer than the first."
    assert [page_text(p) for p in (None, "", "<p>", "just text", "<!-- open <p>x</p>")] == ["", "", "", "just text", ""]


def test_chat_round_trip(spark):
    roles = ["user", "user", "assistant", "assistant", None, "a<|end|>"]
    rows = [(k % 3, k, roles[k % 6], t) for k, t in enumerate(TEXTS * 2)]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in done.select("conv_id", "formatted", chat.read_turns("formatted").alias("turns"),
                         chat.loss_text("pieces").alias("loss")).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == turns
        assert r.loss == "".join(text for role, text in turns if role == "assistant")


def test_chunked_encoding_equals_the_library(spark):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=load_tiktoken_bpe(ranks), special_tokens={})
    whole = {k: library.encode(t or "", disallowed_special=()) for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in byte_bpe.encode(docs, ranks).collect()} == whole
    cut = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=200, overlap=20), ranks).collect()
    assert {r.doc_id: r.ids for r in cut} == whole
    assert {r.doc_id: bytes(r.bytes).decode() for r in cut} == {k: t or "" for k, t in enumerate(TEXTS)}
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks).isEmpty()
    odd = spark.createDataFrame([(None,), ([],), ([0, 1],), (None,)], "ids array<int>")
    assert [r.bytes and len(r.bytes) for r in byte_bpe.decode(odd, ranks).collect()] == [None, b"", 2, None]


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file) as source:
        text = source.read()
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    docs = spark.createDataFrame([(100 - k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    files = token_files.write_token_files(docs, text, f"file://{tmp_path}/tokens", end_id=2, length=16)
    start = 0
    for row, (_, doc) in zip(token_files.read_token_files(files).orderBy("id").collect(),
                             sorted((100 - k, t) for k, t in enumerate(TEXTS))):
        ids = [*plain.encode(doc or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_nearest_neighbours_find_most_true_ones(spark):
    vectors = np.random.default_rng(3).normal(size=(1_500, 12)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2_000, None), (2_001, [0.0] * 12), (2_002, [float("nan")] * 12), (2_003, [None] * 12), (2_004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 50 == 0, neighbours=10).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len(set(found.vec_id) & set(np.argsort(-scores)[:10]))
        assert np.allclose(found.sort_values("rank").score, np.sort(scores[found.vec_id])[::-1])
    assert len(got) == 300 and hits >= 270
    few = nearest_neighbours(table.filter("vec_id < 3 OR vec_id >= 2000"), F.col("vec_id") >= 0)
    assert sorted((r.query_id, r.vec_id) for r in few.collect()) == [(a, b) for a in range(3) for b in range(3) if a != b]
    assert nearest_neighbours(table.limit(0), F.lit(True)).isEmpty()
