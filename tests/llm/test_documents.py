"""Operators on documents against plain versions, on small made-up rows with odd ones among them."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tillfeed.llm import language, mixing, simhash
from tillfeed.llm.near_duplicates import near_duplicates
from tillfeed.llm.passages import remove_passages

SCHEMA = "doc_id long, text string, source string, id int, key string, starts string"


def made_documents() -> list[tuple]:
    """Random words, copies with a few words changed, shared passages, and odd texts."""
    pick = random.Random(5)
    words = [f"W{k}" for k in range(3_000)]
    texts = [" ".join(pick.choices(words, k=pick.randint(30, 200))) for _ in range(30)]
    for text in texts[:12]:
        edited = text.split()
        for _ in range(pick.randint(0, 3)):
            edited[pick.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited))
    passage = " ".join(pick.choices(words, k=45))
    texts += [f"{t} {passage}\t{t[:40]}" for t in texts[20:28]] + [passage, f"{passage} {passage}"]
    texts += [None, "", " \n ", "one two", "ONE  two", "a b c d e", " é", "x " * 500, "x " * 700, texts[3], texts[3]]
    return [(7 * k % 101, t, None if k % 5 else "s", k, "k", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_documents(), SCHEMA)


def split(text):
    return (text or "").encode().split()


def test_near_duplicate_groups(docs):
    sets = {}
    for row in made_documents():
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets[row[0]] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for row in sorted(made_documents(), key=lambda r: r[0]):
        words = split(row[1])
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[row[0]] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    rows = remove_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, split(r.kept_text)) for r in rows} == expected
    assert rows[0].asDict().keys() == {*docs.columns, "n_words", "n_removed", "kept_text"}


def test_windows_of_each_text_are_cut_and_shuffled_once(docs):
    plan = remove_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2


def test_removal_keeps_unicode_white_space_of_words(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    ends = ["last\u3000", "last \u00a0", "last\u0085", "last\x1c", "last"]
    rows = [(0, passage)] + [(k, f"{end} \t\r\n\x0b\x0c{passage}") for k, end in enumerate(ends, 1)]
    cut = remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id > 0")
    assert [r.kept_text for r in cut.orderBy("doc_id").collect()] == ends


def test_fingerprints_and_search(docs):
    prints = simhash.fingerprints(docs).cache()
    found = {r.doc_id: r.fingerprint for r in prints.collect()}
    same = {}
    for row in made_documents():
        same.setdefault(" ".join(map(str, split(row[1]))), set()).add(found[row[0]])
    assert all(len(values) == 1 for values in same.values())
    near = {(r.query, r.fingerprint) for r in simhash.find_within(prints, prints, distance=3).collect()}
    values = set(found.values())
    assert near == {(a, b) for a in values for b in values if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}


def test_languages_of_mixed_text(spark):
    # Made-up sentences in two languages and two scripts.
    english = "the cat and the dog went with the other animals to the water"
    german = "der hund und die katze gingen mit den anderen tieren zum wasser"
    russian = "кошка и собака"
    rows = [(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("text", None)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = [english, german, russian, f"{english}. {german} {german}", "12 !", "", None]
    got = language.identify(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect()
    assert [r.language.lang for r in got] == ["en", "de", "ru", "de", "und", "und", "und"]
    assert [s.lang for s in got[3].language.spans] == ["en", "de"] and 0.5 < got[3].language.score < 1
    assert asked[3][got[3].language.spans[0].start:got[3].language.spans[0].end] == english
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert language.identify(spark.createDataFrame(rows, "text string, lang string"), nothing).first().language.lang == "und"


def test_mix_meets_its_targets(spark):
    rows = [(k, "big" if k % 3 else None, "en" if k % 4 else "de", k % 7, k % 50) for k in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, n_tokens long")
    powers = {"source": 0.0, "lang": 0.5, "topic": 1.0}
    mix = mixing.sample_mix(docs, powers).cache()
    expected = F.sum(F.col("n_tokens") * F.col("probability")).alias("n")
    for name, power in powers.items():
        now = {r[0]: r.n for r in docs.groupBy(name).agg(F.sum("n_tokens").alias("n")).collect()}
        got = {r[0]: r.n for r in mix.groupBy(name).agg(expected).collect()}
        for value, tokens in now.items():
            target = tokens ** power / sum(n ** power for n in now.values())
            assert got[value] / sum(got.values()) == pytest.approx(target, rel=0.01)
    assert mix.agg(F.max("probability")).first()[0] == pytest.approx(1.0)
    assert mix.filter("sampled AND n_tokens = 0").isEmpty()


def test_tiny_source_is_kept_whole_and_lowers_no_other_rate(spark):
    sizes = {"large": 10**9, "medium": 10**8, "tiny": 100}
    docs = spark.createDataFrame([(k, s, n // 10) for k, (s, n) in enumerate(list(sizes.items()) * 10)],
                                 "doc_id long, source string, n_tokens long")
    mix = mixing.sample_mix(docs, {"source": 0.7}, budget=0.6)
    rate = {r.source: r.probability for r in mix.select("source", "probability").distinct().collect()}
    assert rate["tiny"] == rate["medium"] == 1
    assert rate["large"] == pytest.approx((0.6 * sum(sizes.values()) - 10**8 - 100) / 10**9)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates(none).isEmpty() and remove_passages(none).isEmpty() and simhash.fingerprints(none).isEmpty()
    assert mixing.sample_mix(none.withColumn("n_tokens", F.lit(1)), {"source": 0.5}).isEmpty()
