"""Two-level prefix scans equal a brute-force running sum, with null groups, skew and any partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from corpusloom.operators.ordering import prefix_scan, range_bucket, rank_by, seeded_shuffle, width_bucket


def _brute(rows):
    """Per group, in order of o: position and the sum of v before each row."""
    out, seen = {}, {}
    for g, o, v in sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), r[1])):
        n, s = seen.get(g, (0, 0))
        out[(g, o)] = (n, s)
        seen[g] = (n + 1, s + v)
    return out


def _scan(spark, rows, parts, width):
    df = spark.createDataFrame(rows, "g string, o long, v long").repartition(parts)
    out = prefix_scan(df, ["o"], width_bucket("o", width), ["g"], pos="pos", sum_of="v", start="start")
    return {(r["g"], r["o"]): (r["pos"], r["start"]) for r in out.collect()}


def test_scan_with_a_hot_group_and_a_null_group(spark):
    rng = random.Random(3)
    rows = [("hot", i, rng.randint(0, 50)) for i in range(3000)]
    rows += [("cold", i, rng.randint(0, 50)) for i in range(0, 300, 7)]
    rows += [(None, i, rng.randint(0, 50)) for i in range(40)]
    expect = _brute(rows)
    for parts in (1, 3, 8):
        assert _scan(spark, rows, parts, 64) == expect


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 10_000), st.integers(0, 1000)),
                max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_scan_equals_brute_force(spark, rows):
    if not rows:
        return
    assert _scan(spark, rows, 3, 97) == _brute(rows)


def test_range_bucket_rank_is_exact_for_clustered_values(spark):
    vals = [0, 1, 2, 10**12, 10**12 + 1] + list(range(5_000, 5_100))
    df = spark.createDataFrame([(v,) for v in vals], "x long")
    out = rank_by(df, "x", pos="pos", n_buckets=16)
    got = {r["x"]: r["pos"] for r in out.collect()}
    assert got == {v: i for i, v in enumerate(sorted(vals))}
    assert range_bucket(df.where("x < 0"), "x") is not None


def test_offsets_beyond_32_bits_stay_exact(spark):
    rows = [("s", i, 2**33) for i in range(4)]
    out = _scan(spark, rows, 2, 2)
    assert out[("s", 3)] == (3, 3 * 2**33)


def test_seeded_shuffle_is_a_permutation_independent_of_partitioning(spark):
    res = []
    for parts in (1, 5):
        df = spark.range(777, numPartitions=parts).withColumnRenamed("id", "doc_id")
        res.append({r["doc_id"]: r["pos"] for r in seeded_shuffle(df, "doc_id", 2357).collect()})
    assert res[0] == res[1]
    assert sorted(res[0].values()) == list(range(777))
    assert [d for d, _ in sorted(res[0].items(), key=lambda kv: kv[1])][:10] != list(range(10))


def test_row_window_is_partitioned_by_bucket(spark):
    df = spark.range(1000).withColumnRenamed("id", "doc_id")
    plan = seeded_shuffle(df, "doc_id", 1)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    row_level = [w for w in windows if "row_number()" in w]
    assert row_level and all("windowspecdefinition(_bkt" in w for w in row_level)
    # the only unpartitioned window runs over the per-bucket totals, one row per bucket
    assert all("row_number()" not in w for w in windows if "windowspecdefinition(_bkt" not in w)


def test_bucket_counts_grow_with_the_data():
    from corpusloom.operators.ordering import hex_digits_for

    assert hex_digits_for(1_000) == 2
    assert 16 ** hex_digits_for(2 * 10**10) >= 2 * 10**10 / 100_000
    assert hex_digits_for(10**15) == 8
