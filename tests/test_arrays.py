"""Split arrays, ranges of streams and the commit log, against NumPy and plain loops."""

import hashlib
import json
import os
import random

import numpy as np
import pytest

from corpusloom.operators import ranges
from corpusloom.plans import array_jobs
from corpusloom.sources import arrays, commits, files


@pytest.fixture(scope="module")
def streams():
    """Documents that tile two streams: ``{(group, start): ids}``. One is very long, many are short."""
    rng, made = random.Random(1), {}
    for group, sizes in (("a", [1, 5, 300, 1, 1, 40, 7]), ("b", [rng.randint(1, 12) for _ in range(60)])):
        at = 0
        for n in sizes:
            made[group, at] = [rng.randrange(65536) for _ in range(n)]
            at += n
    return made


def whole(streams, group):
    return [i for (g, _), ids in sorted(streams.items()) if g == group for i in ids]


def placed(spark, streams):
    return spark.createDataFrame([(g, s, ids) for (g, s), ids in streams.items()], "split string, start long, ids array<int>")


def test_arrays_load_with_numpy_and_read_back_by_document(spark, streams, tmp_path, monkeypatch):
    monkeypatch.setattr(arrays, "READ_IDS", 16)
    path = str(tmp_path / "arrays")
    listed = arrays.write_arrays(placed(spark, streams), path, aliases={"test": "b"}, array_ids=50)
    assert json.load(open(os.path.join(path, arrays.SPLITS_NAME))) == listed
    for split, group in (("a", "a"), ("b", "b"), ("test", "b")):
        folder = os.path.join(path, split)
        parts = [np.load(os.path.join(folder, f)) for f in sorted(os.listdir(folder))]
        assert {p.dtype for p in parts} == {np.dtype("<u2")} and all(len(p) == 50 for p in parts[:-1])
        assert np.concatenate(parts).tolist() == whole(streams, group)
        assert listed[split] == {"dtype": "uint16", "n_tokens": len(whole(streams, group))}

    docs = spark.createDataFrame([(g, s, len(ids), f"{g}{s}") for (g, s), ids in streams.items()] + [("a", 3, 0, "none")],
                                 "split string, start long, len long, name string")
    read = arrays.read_documents(spark, path, docs, ["name"])
    found = {r["name"]: (r["ids"], r["sha"]) for r in read.withColumn("sha", arrays.ids_sha256("ids")).collect()}
    want = {f"{g}{s}": ids for (g, s), ids in streams.items()} | {"none": []}
    assert found == {k: (v, hashlib.sha256(np.array(v, "<u2").tobytes()).hexdigest()) for k, v in want.items()}


def test_ids_too_large_for_the_array_stop_the_job(spark, tmp_path):
    rows = spark.createDataFrame([("a", 0, [65536])], "split string, start long, ids array<int>")
    with pytest.raises(Exception, match="cannot hold"):
        arrays.write_arrays(rows, str(tmp_path / "arrays"))


def test_filters_open_only_the_files_they_need(spark, streams, tmp_path, monkeypatch):
    monkeypatch.setattr(arrays, "READ_IDS", 16)
    path = str(tmp_path / "arrays")
    arrays.write_arrays(placed(spark, streams), path, array_ids=50)
    for name in os.listdir(os.path.join(path, "a")):
        if not name.startswith("00000002"):
            open(os.path.join(path, "a", name), "w").close()  # cut off, so that reading it would fail
    rows = arrays.read_arrays(spark, path).where("split = 'a' and start >= 112 and start < 128").collect()
    assert [(r["start"], r["ids"]) for r in rows] == [(112, whole(streams, "a")[112:128])]
    assert arrays.read_arrays(spark, path).where("split in ('b', 'c') and start > 10000").count() == 0


def test_planning_pairs_each_range_with_its_shards(tmp_path):
    sizes = [5, 0, 7, 20, 1]
    rows = [{"name": f"f/{i:08d}.bin", "n_items": n} for i, n in enumerate(sizes)]
    (tmp_path / "manifest.jsonl").write_text("".join(json.dumps(r) + "\n" for r in rows))
    reader = files.TokenReader({"manifest": str(tmp_path / "manifest.jsonl"), "segment_tokens": "4", "partition_tokens": "4"})
    for part in reader.partitions():
        needed = {p["name"] for p in rows_with_starts(rows) if p["start"] < part.end and p["start"] + p["n_items"] > part.start}
        assert needed <= {p["name"] for p in part.pieces} and len(part.pieces) <= len(needed) + 1


def rows_with_starts(rows):
    at = 0
    for r in rows:
        yield {**r, "start": at}
        at += r["n_items"]


@pytest.mark.parametrize("size", [1, 7, 1000])
def test_overlaps_equal_all_comparisons(spark, size):
    rng = random.Random(size)
    left, right = ([(rng.choice("ab"), rng.randrange(200), rng.choice([0, 1, 5, 90]), i) for i in range(60)] for _ in range(2))
    want = sorted((a[3], b[3], max(a[1], b[1]), min(a[1] + a[2], b[1] + b[2]) - max(a[1], b[1])) for a in left for b in right
                  if a[0] == b[0] and min(a[1] + a[2], b[1] + b[2]) > max(a[1], b[1]))
    frames = [spark.createDataFrame(rows, f"g string, start long, len long, {name} int")
              for rows, name in ((left, "l"), (right, "r"))]
    found = ranges.overlaps(*frames, ["g"], size).select("l", "r", "at", "n").collect()
    assert sorted(map(tuple, found)) == want


def test_of_two_writers_one_is_late(tmp_path):
    log, other = commits.CommitLog(str(tmp_path / "log")), commits.CommitLog(str(tmp_path / "log"))
    assert log.entries() == []
    assert log.add(1, {"by": "first"}) and not other.add(1, {"by": "second"}) and other.add(2, {"by": "second"})
    assert log.entries() == other.entries() == [{"by": "first"}, {"by": "second"}]
    assert len(os.listdir(tmp_path / "log")) == 2


def test_held_out_documents_just_reach_the_budget(spark):
    rows = [(f"d{i}", 1000 if i % 50 == 0 else i % 7) for i in range(300)]
    found = array_jobs.hold_out_tokens(spark.createDataFrame(rows, "id string, len long"), "id", (1, 10)).collect()
    found.sort(key=lambda r: r["pos"])
    assert [r["pos"] for r in found] == list(range(300))
    held = [r["len"] for r in found if r["split"] == "validation"]
    assert {r["split"] for r in found[:len(held)]} == {"validation"}
    total = sum(n for _, n in rows)
    assert 10 * sum(held) >= total > 10 * sum(held[:-1])
