"""Exact, seeded splits: sizes, rounding, shipped splits, aliases and independence of partitioning."""

import pytest
from pyspark.sql import functions as F

from corpusloom.operators import splits
from corpusloom.operators.sampling import sample_exact


def _docs(spark, n, parts=4):
    return spark.range(n, numPartitions=parts).withColumnRenamed("id", "doc_id").withColumn("text", F.lit("x"))


@pytest.mark.parametrize("n,val,ft,expect", [
    (200, 0.05, None, (10, 0, 190)),
    (1000, 0.0005, None, (1, 0, 999)),
    (1000, 0.05, None, (50, 0, 950)),
    (1000, 0.0005, 0.167, (1, 167, 832)),
    (1000, 0.05, 0.167, (50, 159, 791)),
    (100, 0.07, None, (8, 0, 92)),
])
def test_split_sizes_are_exact(spark, n, val, ft, expect):
    out = splits.split_holdout(_docs(spark, n), "doc_id", val, 2357, ft)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert (counts.get("validation", 0), counts.get("finetune", 0), counts.get("train", 0)) == expect
    # every position of every split appears once
    for split, size in counts.items():
        got = sorted(r["pos"] for r in out.where(F.col("split") == split).select("pos").collect())
        assert got == list(range(size))


def test_double_rounding_matches_python():
    assert splits.holdout_size(0.07, 100) == 8


def test_members_do_not_depend_on_partitioning(spark):
    results = []
    for parts in (1, 3, 8):
        out = splits.split_holdout(_docs(spark, 500, parts), "doc_id", 0.05, 2357, 0.167)
        results.append(sorted(tuple(r) for r in out.select("doc_id", "split", "pos").collect()))
    assert results[0] == results[1] == results[2]


def test_other_seed_gives_other_members(spark):
    a = splits.split_holdout(_docs(spark, 500), "doc_id", 0.05, 1).where("split = 'validation'")
    b = splits.split_holdout(_docs(spark, 500), "doc_id", 0.05, 2).where("split = 'validation'")
    assert {r[0] for r in a.select("doc_id").collect()} != {r[0] for r in b.select("doc_id").collect()}


@pytest.mark.parametrize("n,val", [(1, 0.5), (10, 1.0)])
def test_degenerate_splits_fail(spark, n, val):
    with pytest.raises(splits.SplitError):
        splits.split_holdout(_docs(spark, n), "doc_id", val, 2357)


def test_shipped_validation_is_kept(spark):
    rows = [(i, "train", "t") for i in range(40)] + [(100 + i, "validation", "v") for i in range(3)]
    df = spark.createDataFrame(rows, "book_id long, split string, text string")
    out = splits.split_shipped(df, "book_id", "split", 0.0005, 2357, 0.167)
    got = {r["book_id"]: r["split"] for r in out.collect()}
    assert all(got[100 + i] == "validation" for i in range(3))
    assert sum(1 for s in got.values() if s == "finetune") == 7  # ceil(0.167 * 40)
    assert sum(1 for s in got.values() if s == "train") == 33


def test_alias_splits_expose_validation_as_test(spark):
    out = splits.split_holdout(_docs(spark, 100), "doc_id", 0.05, 2357)
    aliased = splits.alias_splits(out, present={"train", "validation"})
    val = sorted(tuple(r) for r in aliased.where("split = 'validation'").select("doc_id", "pos").collect())
    test = sorted(tuple(r) for r in aliased.where("split = 'test'").select("doc_id", "pos").collect())
    assert val == test and len(val) == 5


def test_sample_exact_size_and_order(spark):
    df = spark.range(27900).withColumnRenamed("id", "shard_id")
    s = sample_exact(df, "shard_id", one_in=20, seed=0)
    rows = s.collect()
    assert len(rows) == 1395
    assert sorted(r["pos"] for r in rows) == list(range(1395))
    assert len({r["shard_id"] for r in rows}) == 1395
    small = sample_exact(spark.range(21).withColumnRenamed("id", "shard_id"), "shard_id", one_in=20, seed=0)
    assert small.count() == 2
