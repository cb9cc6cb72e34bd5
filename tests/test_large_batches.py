"""What a task holds at a time stays small however many rows it is given."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusloom.functions.batches import SLICE_BYTES, arrow_function
from corpusloom.operators import shards
from corpusloom.session import BATCH_BYTES


def test_functions_see_slices_of_a_large_batch(spark):
    def seen(values: pa.Array) -> pa.Array:
        return pa.array([values.nbytes] * len(values), pa.int64())

    texts = spark.range(0, 6000, 1, 1).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    rows = texts.select("id", arrow_function(seen, "long")("text").alias("n")).collect()
    assert sorted(r.id for r in rows) == list(range(6000))
    assert 0 < max(r.n for r in rows) <= SLICE_BYTES + 2000


def test_parsed_lines_can_be_filtered_and_counted(spark):
    lines = spark.createDataFrame([("a", 0, '{"text": "x"}'), ("a", 1, " "), ("a", 2, "{")], "shard string, line_no long, line string")
    kept = shards.keep_text(lines)
    counts = shards.classify(lines).groupBy("shard").agg(F.count_if(F.col("status") == "ok").alias("n"))
    assert [r.n for r in counts.collect()] == [1]
    assert [(r.line_no, r.status) for r in kept.orderBy("line_no").collect()] == [(0, "ok"), (2, "bad_json")]


def test_workers_get_batches_of_a_few_megabytes(spark):
    def whole(values: pa.Array) -> pa.Array:
        return pa.array([values.buffers()[2].size] * len(values), pa.int64())

    texts = spark.range(0, 9000, 1, 1).select(F.repeat(F.lit("x"), 2000).alias("text"))
    sizes = texts.select(arrow_function(whole, "long")("text").alias("n")).agg(F.max("n")).first()[0]
    assert 0 < sizes <= 2 * BATCH_BYTES


@pytest.mark.parametrize("wanted", [shards.keep_text, shards.quarantine, shards.text_records, shards.approx_distinct_texts])
def test_filters_on_the_status_do_not_parse_again(spark, wanted):
    lines = spark.createDataFrame([("a", 0, '{"text": "x"}'), ("a", 1, "{")], "shard string, line_no long, line string")
    plan = wanted(lines)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
