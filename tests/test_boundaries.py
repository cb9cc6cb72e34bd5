"""Documents recovered from special ids against a walk over the stream. All ids are made up for the tests."""

import random

import pytest

from corpusloom.operators import boundaries


def plain_documents(ids, bos, eos):
    """``(start, len, ended)`` by reading one id after the other."""
    found, start = [], 0
    for i, x in enumerate(ids):
        if x == bos and i > start and bos != eos:
            found.append((start, i - start, False))
            start = i
        if x == eos and not (bos == eos and i == start):
            found.append((start, i + 1 - start, True))
            start = i + 1
    return found + ([(start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("seed", range(3))
def test_documents_equal_a_walk_over_the_stream(spark, seed):
    rng, rows, want = random.Random(seed), [], set()
    kinds = {"both": (1, 2, True), "one": (0, 0, True), "end": (None, 2, False), "unused": (1, 2, False)}
    for n in range(60):
        name = rng.choice(sorted(kinds))
        bos, eos, add = kinds[name]
        ids = rng.choices([0, 1, 2, 7, 8], weights=rng.choice([(1, 1, 1, 5, 5), (9, 1, 1, 1, 0), (1, 0, 0, 0, 0)]), k=rng.randrange(1, 40))
        want |= {(f"f{n}", *d) for d in plain_documents(ids, bos if add else None, eos)}
        at = 0
        while at < len(ids):
            size = rng.choice([1, 1, 2, 9])
            rows += [(f"f{n}", name, at, ids[at:at + size])] * rng.choice([1, 1, 2]) + [(f"f{n}", name, at, [])] * rng.choice([0, 1])
            at += size
    rows += [("gap", "both", 0, [5]), ("gap", "both", 2, [5]), ("twice", "both", 0, [5]), ("twice", "both", 0, [6]),
             ("stranger", "nobody", 0, [5, 2]), ("late", "both", 3, [5])]
    files = spark.createDataFrame([(*r[:2], "int32", *r[2:]) for r in rows],
                                  "file_name string, tokenizer string, dtype string, start long, ids array<int>")
    specs = spark.createDataFrame([(k, *v) for k, v in kinds.items()], "tokenizer string, bos_id int, eos_id int, add_bos boolean")
    left_out = boundaries.files_left_out(files, specs)
    assert dict(map(tuple, left_out.collect())) == {"gap": "not_tiled", "twice": "not_tiled", "late": "not_tiled",
                                                    "stranger": "unknown_tokenizer"}
    found = [tuple(r) for r in boundaries.recover_documents(files, specs, left_out).collect()]
    assert len(found) == len(set(found)) and set(found) == want
