"""Keyed upsert against a brute-force fold, and its algebraic properties."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tillfeed.operators.upsert import upsert

SCHEMA = "loja int, plu int, rtimestamp bigint, v string"
CHANGE_SCHEMA = "loja int, plu int, rtimestamp bigint, v string, seq bigint"


def brute_force(target, changes, stamp_wins=False):
    """Apply changes one by one in sequence order."""
    latest = {}
    for c in sorted(changes, key=lambda c: c[4]):
        key = c[:2]
        if stamp_wins and key in latest and latest[key][2] > c[2]:
            continue
        latest[key] = c[:4]
    out = [t for t in target if t[:2] not in latest]
    for key, row in latest.items():
        stored = [t for t in target if t[:2] == key]
        if stamp_wins and stored and max(t[2] for t in stored) > row[2]:
            out += stored
        else:
            out.append(row)
    return sorted(out)


rows = st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 5), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(rows, max_size=8, unique_by=lambda r: r), st.lists(rows, max_size=10))
def test_upsert_matches_fold(spark, target, change_rows):
    changes = [r + (i,) for i, r in enumerate(change_rows)]
    t = spark.createDataFrame(target, SCHEMA)
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    by_arrival = sorted(tuple(r) for r in upsert(t, c, ["loja", "plu"], ["seq"]).collect())
    assert by_arrival == brute_force(target, changes)
    by_stamp = sorted(tuple(r) for r in
                      upsert(t, c, ["loja", "plu"], ["rtimestamp", "seq"], stamp="rtimestamp").collect())
    # Stamp order decides among changes, so fold them in stamp order.
    stamp_sorted = [r[:4] + (i,) for i, r in enumerate(sorted(changes, key=lambda r: (r[2], r[4])))]
    assert by_stamp == brute_force(target, stamp_sorted, stamp_wins=True)


def test_upsert_twice_is_once_and_batches_compose(spark):
    # Made-up keyed rows and changes from a seeded generator.
    rnd = random.Random(7)
    target = [(rnd.randint(0, 20), rnd.randint(0, 20), rnd.randint(0, 9), "t") for _ in range(40)]
    target = list(dict.fromkeys(target))
    changes = [(rnd.randint(0, 20), rnd.randint(0, 20), rnd.randint(0, 9), rnd.choice("xyz"), i)
               for i in range(120)]
    t = spark.createDataFrame(target, SCHEMA)
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    once = upsert(t, c, ["loja", "plu"], ["seq"])
    twice = upsert(once, c, ["loja", "plu"], ["seq"])
    assert sorted(once.collect()) == sorted(twice.collect())
    first = spark.createDataFrame(changes[:60], CHANGE_SCHEMA)
    second = spark.createDataFrame(changes[60:], CHANGE_SCHEMA)
    stepwise = upsert(upsert(t, first, ["loja", "plu"], ["seq"]), second, ["loja", "plu"], ["seq"])
    assert sorted(once.collect()) == sorted(stepwise.collect())


