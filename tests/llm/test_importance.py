"""Importance resampling of small made-up texts against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tillfeed.llm.importance import resample

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]


def plain(docs, target):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    size_s, size_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * size_s / ((s[b] + 1) * size_t))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(words), len(found), weight, weight + noise))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:25 * len(able) // 100], 1)}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in rows}


def test_resampling_equals_a_plain_version(spark):
    pick = random.Random(2)
    vocabulary = ["data", "Spark", "éclair", "中文字", "x1", "it", "a", "b" * 70, "c" * 31, "\U0001f600", "ABC9", "\x80"]
    texts = [pick.choice([" ", ", ", "\n", "-"]).join(pick.choices(vocabulary, k=pick.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "...", "a" * 5_000, "word " * 3_000]
    docs = [(7 * k % 1_009, text) for k, text in enumerate(texts)]
    target = ["data and Spark data", None, "it a it a x1"]
    got = resample(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(6),
                   spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert len(got) == len(docs)
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r.rank) for r in got} == plain(docs, target)


def test_ties_repeated_rows_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text)] * 4 + [(None, text)] * 4, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = resample(docs, none, percent=50).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4] and len({(r.doc_id, r.score) for r in got}) == 2
    assert resample(docs.limit(0), none).isEmpty()
