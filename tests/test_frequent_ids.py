"""Frequent ids against exact counts, with far more ids than counters. All ids are made up for the tests."""

import random
from collections import Counter

import pytest

from corpusloom.operators import tokenfiles


@pytest.fixture(scope="module")
def streams(spark):
    rng, rows = random.Random(2), []
    for n in range(300):
        common = rng.choices([7, 8, 9, 10], weights=[50, 12, 10.5, 8], k=80)
        ids = [i if rng.random() < 0.8 else rng.randrange(100, 10 ** 6) for i in common * 10]
        rows += [(f"f{n % 5}", "ab"[n % 5 == 0], "int32", n, ids)] * (3 if n % 40 == 0 else 1)
    return rows, spark.createDataFrame(rows, "file_name string, tokenizer string, dtype string, start long, ids array<int>")


def exact(rows):
    counts, seen = {"a": Counter(), "b": Counter()}, set()
    for name, tokenizer, _, start, ids in rows:
        if (name, start) not in seen:
            seen.add((name, start))
            counts[tokenizer].update(ids)
    return counts


def test_shares_are_within_their_bound(streams):
    rows, frame = streams
    for min_share, counters in ((0.08, 1200), (0.05, 8192)):
        found = {(r["tokenizer"], r["id"]): r["share"] for r in tokenfiles.heavy_hitters(frame, min_share, 0.05, counters).collect()}
        for tokenizer, counts in exact(rows).items():
            for i, n in counts.items():
                share = n / counts.total()
                assert ((tokenizer, i) in found) >= (share >= min_share) and ((tokenizer, i) not in found) >= (share < 0.95 * min_share)
                assert abs(found.get((tokenizer, i), share) - share) <= 1 / counters
    with pytest.raises(ValueError, match="too few"):
        tokenfiles.heavy_hitters(frame, 0.01, 0.05, 100)


def test_copies_count_once(streams):
    rows, frame = streams
    found = {(r["tokenizer"], r["id"]): r["n"] for r in tokenfiles.id_frequencies(frame).collect()}
    assert found == {(t, i): n for t, counts in exact(rows).items() for i, n in counts.items()}
