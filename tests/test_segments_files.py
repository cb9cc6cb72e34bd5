"""Token segments, chunks, casts and file exports, checked against NumPy."""

import os

import numpy as np
import pytest

from corpusloom.operators.segments import canonical_segments, cast_ids, chunk_stream, concat_streams
from corpusloom.plans.token_reports import export_tokens
from corpusloom.sources.files import npy_header, read_token_export

STREAM = [[1, 10, 11, 2], [1], [1, 12, 2], [1, 10, 11, 12, 2]]
SCHEMA = "file_name string, tokenizer string, dtype string, start bigint, ids array<int>"


def _segments(spark, name="f.npy", dtype="uint16", extra=()):
    rows, at = [], 0
    for ids in STREAM:
        rows.append((name, "toy", dtype, at, ids))
        at += len(ids)
    # an empty segment shares its start with the next one; a retried write repeats a row exactly
    rows += [(name, "toy", dtype, 4, []), (name, "toy", dtype, 5, [1, 12, 2]), *extra]
    return spark.createDataFrame(rows, SCHEMA)


def _flat():
    return [i for ids in STREAM for i in ids]


def test_canonical_segments_tile_the_stream(spark):
    canon = sorted(canonical_segments(_segments(spark)).select("start", "ids").collect())
    assert [r["start"] for r in canon] == [0, 4, 5, 8]
    assert [i for r in canon for i in r["ids"]] == _flat()


def test_chunks_of_three_ignore_document_borders(spark):
    canon = canonical_segments(_segments(spark))
    chunks = sorted(chunk_stream(canon, 3).select("chunk", "start", "ids").collect())
    assert [r["ids"] for r in chunks] == [[1, 10, 11], [2, 1, 1], [12, 2, 1], [10, 11, 12], [2]]
    assert [r["start"] for r in chunks] == [0, 3, 6, 9, 12]


def test_concat_streams_shifts_the_second_member(spark):
    a = canonical_segments(_segments(spark, "a"))
    b = canonical_segments(spark.createDataFrame([("b", "toy", "uint16", 0, [7, 8])], SCHEMA))
    both = concat_streams(a.unionByName(b), "file_name")
    starts = {(r["file_name"], r["start"]) for r in both.collect()}
    assert ("b", 13) in starts
    assert sum(r["n_ids"] for r in both.collect()) == 15


def test_int16_cast_range(spark):
    ok = spark.createDataFrame([([32767, -32768],)], "ids array<int>")
    assert ok.select(cast_ids("ids", "int16")).first()[0] == [32767, -32768]
    bad = spark.createDataFrame([([32768],)], "ids array<int>")
    with pytest.raises(Exception, match="int16"):
        bad.select(cast_ids("ids", "int16")).collect()


def test_npy_header_matches_numpy(tmp_path):
    arr = np.array([1, 40000, 65535, 2], dtype="<u2")
    path = tmp_path / "a.npy"
    np.save(path, arr)
    blob = npy_header("uint16", 4) + arr.tobytes()
    assert blob == path.read_bytes()
    assert len(blob) == 136
    assert arr.tobytes() == bytes([0x01, 0x00, 0x40, 0x9C, 0xFF, 0xFF, 0x02, 0x00])


@pytest.mark.parametrize("header,dtype", [("npy", "uint16"), ("none", "int32")])
def test_exported_shards_join_to_the_stream(spark, tmp_path, header, dtype):
    big = [("g.npy", "toy", dtype, 13, [40000 if dtype == "int32" else 9, 65535, 5])]
    seg = _segments(spark, "g.npy", dtype, extra=big)
    folder = str(tmp_path / f"export-{header}")
    report = sorted(export_tokens(seg, folder, header=header, shard_tokens=5).collect(), key=lambda r: r["shard"])
    np_dtype = "<u2" if dtype == "uint16" else "<i4"
    parts = []
    for r in report:
        path = os.path.join(folder, "g.npy", f"{r['shard']:08d}.{'npy' if header == 'npy' else 'bin'}")
        arr = np.load(path) if header == "npy" else np.fromfile(path, dtype=np_dtype)
        assert arr.dtype == np.dtype(np_dtype) and len(arr) == r["n_tokens"]
        parts.append(arr)
    expect = _flat() + big[0][4]
    assert np.concatenate(parts).tolist() == expect
    assert [r["start"] for r in report] == list(range(0, len(expect), 5))


def test_export_reads_back_by_ranges(spark, tmp_path):
    folder = str(tmp_path / "export-bin")
    export_tokens(_segments(spark, "h.bin"), folder, header="none", shard_tokens=4).collect()
    back = read_token_export(spark, folder, segment_tokens=3, partition_tokens=6)
    rows = sorted((r["start"], r["ids"]) for r in back.where("file_name = 'h.bin'").collect())
    assert [i for _, ids in rows for i in ids] == _flat()
    assert all(len(ids) <= 3 for _, ids in rows)
