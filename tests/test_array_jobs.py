"""Whole preparation jobs: from JSON lines to arrays and back to texts. All texts are made up for the tests."""

import hashlib
import json
import math
import os
from collections import defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from corpusloom.functions.batches import computed_once
from corpusloom.operators.pieces import PieceVocabulary
from corpusloom.plans import array_jobs
from corpusloom.session import read_table
from corpusloom.sources import jsonl

TEXTS = ["one text", "", " leading  spaces ", "tab\tline\nbreak\r\n", "<s> and </s>", "卞 \U0001f600 é", "one text", "12.50", None,
         "long " * 9000] + [f"text number {i}" for i in range(40)]


def plain_ids(vocabulary, text):
    return [1, *vocabulary.encode(text), 2] if text else [1]


def test_json_lines_become_one_array_for_each_split(spark, sf_small, tmp_path):
    vocab = read_table(spark, sf_small, "piece_vocab")
    plain = PieceVocabulary({r["piece"]: r["piece_id"] for r in vocab.collect()})
    paths = [str(tmp_path / name) for name in ("a.jsonl", "b.jsonl")]
    for path, texts in zip(paths, (TEXTS[:20], TEXTS[20:])):
        with open(path, "w", encoding="utf-8") as fh:
            fh.writelines(json.dumps({"n": 1, "text": 12.5 if t == "12.50" else t}).replace("12.5", "12.50") + "\n" for t in texts)
    out = str(tmp_path / "out")
    rows = array_jobs.jsonl_to_arrays(spark, paths, vocab, out, val_ratio=0.1).collect()

    n = len(TEXTS) - 1
    held, tuned = math.ceil(0.1 * n), math.ceil(0.167 * (n - math.ceil(0.1 * n)))
    split = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["start"]):
        split[r["split"]].append(r)
    assert {s: len(x) for s, x in split.items()} == {"validation": held, "finetune": tuned, "train": n - held - tuned}
    for name, records in split.items():
        ids = [plain_ids(plain, TEXTS[r["line"] + 20 * (r["file"] == "b.jsonl")]) for r in records]
        folder = os.path.join(out, "arrays", name)
        stored = np.concatenate([np.load(os.path.join(folder, f)) for f in sorted(os.listdir(folder))])
        assert stored.tolist() == [i for x in ids for i in x]
        assert [r["sha256"] for r in records] == [hashlib.sha256(np.array(x, "<u2").tobytes()).hexdigest() for x in ids]
        assert [r["len"] for r in records] == list(map(len, ids))
    listed = json.load(open(os.path.join(out, "arrays", "splits.json")))
    assert listed["test"] == listed["validation"] and set(listed) == {"train", "validation", "finetune", "test"}
    assert [r["line"] for r in spark.read.parquet(os.path.join(out, "without_text")).collect()] == [8]
    with pytest.raises(ValueError, match="same name"):
        array_jobs.jsonl_to_arrays(spark, [paths[0], "other/a.jsonl"], vocab, out)


def counted(spark, column, kind):
    """``column`` as it is, and an accumulator of how often its rows were computed."""
    seen = spark.sparkContext.accumulator(0)

    def same(value):
        seen.add(1)
        return value

    return computed_once(F.udf(same, kind)(column)), seen


def test_files_are_parsed_once_for_arrays_and_for_records_without_text(spark, sf_small, tmp_path, monkeypatch):
    path, read, counts = tmp_path / "a.jsonl", jsonl.read_jsonl, []
    path.write_text("".join(json.dumps({"text": t}) + "\n" for t in TEXTS))

    def read_counted(*args):
        text, seen = counted(spark, "text", "string")
        counts.append(seen)
        return read(*args).withColumn("text", text)

    monkeypatch.setattr(jsonl, "read_jsonl", read_counted)
    found = array_jobs.jsonl_to_arrays(spark, [str(path)], read_table(spark, sf_small, "piece_vocab"), str(tmp_path / "out"), val_ratio=0.1)
    assert {r["line"] for r in found.collect()} == {i for i, t in enumerate(TEXTS) if t is not None}
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "out" / "without_text")).collect()] == [8]
    assert [c.value for c in counts] == [len(TEXTS)]


def test_ids_are_read_once_to_write_arrays(spark, tmp_path):
    docs = [("a", "train", 0, [1, 5, 2]), ("b", "train", 3, [1]), ("c", "validation", 0, [1, 7, 7, 2])]
    rows = spark.createDataFrame(docs, "_doc_key string, split string, start long, ids array<int>").withColumn("len", F.size("ids"))
    ids, seen = counted(spark, "ids", "array<int>")
    listed = array_jobs.write_split_arrays(rows.select("_doc_key", ids.alias("ids")), rows.drop("ids"), str(tmp_path), {"test": "validation"})
    assert {split: facts["n_tokens"] for split, facts in listed.items()} == {"train": 4, "validation": 4, "test": 4}
    assert np.load(tmp_path / "train" / "00000000.npy").tolist() == [1, 5, 2, 1]
    assert seen.value == len(docs)


def test_chunks_are_tiled_by_documents(spark, sf_small):
    rows = sorted(array_jobs.chunk_documents(spark, sf_small).collect(), key=lambda r: (r["split"], r["chunk"], r["chunk_from"]))
    at, seen = {}, defaultdict(int)
    for r in rows:
        place = r["chunk"] * 2048 + r["chunk_from"]
        assert place == at.get(r["split"], 0) and r["chunk_from"] + r["n"] <= 2048
        assert r["doc_from"] == seen[r["split"], r["shard"], r["line_no"]]
        seen[r["split"], r["shard"], r["line_no"]] += r["n"]
        at[r["split"]] = place + r["n"]
    placed = array_jobs.tokenize_offsets_real(spark, sf_small).collect()
    assert seen == {(r["split"], r["shard"], r["line_no"]): r["len"] for r in placed}
