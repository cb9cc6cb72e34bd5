"""The ids of consecutive documents are joined where their texts lie together."""

from corpusloom.plans import document_jobs


def test_ids_of_batches_are_built_last(spark, tmp_path):
    texts = ["ab", "", "é", "d", "ef"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_jobs.concat_tokens(spark, str(tmp_path), batch_docs=2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.index("ArrowEvalPython") < plan.index("Exchange")
    ids = [[1, *[b + 3 for b in t.encode()], *([2] if t else [])] for t in texts]
    wanted = [ids[0] + ids[1], ids[2] + ids[3], ids[4]]
    rows = found.orderBy("batch").collect()
    assert [r.input_ids for r in rows] == wanted
    assert [(r.batch, r.len, r.start, r.len_offset) for r in rows] == [(0, 5, 0, 5), (1, 7, 5, 12), (2, 4, 12, 16)]


def test_repeated_ids_keep_lengths_and_texts_together(spark, tmp_path):
    rows = [(n // 4, "x" * (n * 7 % 40)) for n in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_jobs.concat_tokens(spark, str(tmp_path), batch_docs=3).collect()
    assert len(found) == 20 and all(r.len == len(r.input_ids) for r in found)
