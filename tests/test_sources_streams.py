"""Readers, fetching and the streaming extraction, on small files the tests write."""

import hashlib
import os

import zstandard

from corpusloom.operators import shards
from corpusloom.sources import fetch, jsonl


def _zst(path, chunks):
    """One zstd frame per chunk, concatenated: a multi-frame file."""
    with open(path, "wb") as fh:
        for chunk in chunks:
            fh.write(zstandard.ZstdCompressor().compress(chunk.encode("utf-8")))


def test_read_jsonl_zst_reads_only_shards_in_the_folder(spark, tmp_path):
    folder = tmp_path / "shards"
    folder.mkdir()
    # made up for the test: shard lines with a blank line, a bad line and a raw U+2028 inside a text
    _zst(folder / "a.jsonl.zst", ['{"text":"one","url":"u"}\n\n', '{"text":"two still two"}\n{"text":\n'])
    _zst(folder / "b.jsonl.zst", ['{"text":null}\n{"text":5}\n'])
    (folder / "notes.txt").write_text('{"text":"not a shard"}\n')
    (folder / "nested").mkdir()
    _zst(folder / "nested" / "c.jsonl.zst", ['{"text":"hidden"}\n'])
    rows, unparsed = jsonl.read_jsonl_zst(spark, str(folder))
    got = sorted((r["file"], r["line"], r["text"]) for r in rows.collect())
    assert got == [("a.jsonl.zst", 0, "one"), ("a.jsonl.zst", 2, "two still two"),
                   ("b.jsonl.zst", 0, None), ("b.jsonl.zst", 1, "5")]
    assert {r["file"]: r["n_unparsed"] for r in unparsed.collect()} == {"a.jsonl.zst": 1}


def test_fetch_from_file_urls_with_a_missing_source(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    payloads = {f"s{i}.jsonl.zst": os.urandom(1000 + i) for i in range(5)}
    for name, blob in payloads.items():
        (src / name).write_bytes(blob)
    rows = [(f"file://{src}/{name}", f"g_01_{name}") for name in payloads] + [(f"file://{src}/gone.zst", "gone.zst")]
    manifest = spark.createDataFrame(rows, "url string, dest_name string")
    dest = tmp_path / "dest"
    results = {r["dest_name"]: r for r in fetch.fetch_shards(manifest, str(dest), parallelism=3, retries=2,
                                                             timeout=5).collect()}
    for name, blob in payloads.items():
        r = results[f"g_01_{name}"]
        assert r["status"] == "ok" and r["n_bytes"] == len(blob)
        assert r["sha256"] == hashlib.sha256(blob).hexdigest()
        assert (dest / f"g_01_{name}").read_bytes() == blob
    assert results["gone.zst"]["status"] == "failed" and not (dest / "gone.zst").exists()
    # a rerun finds the fetched files in place and fetches only what is missing
    again = {r["dest_name"]: r["status"] for r in fetch.fetch_shards(manifest, str(dest), parallelism=3, retries=1,
                                                                     timeout=5).collect()}
    assert {again[f"g_01_{name}"] for name in payloads} == {"exists"}
    assert not [p for p in os.listdir(dest) if p.endswith(".tmp")]


def test_large_shards_are_written_in_pieces_and_joined_in_order(spark, tmp_path):
    import json

    # made up for the test: a hot shard of 500 records and two small ones, one record a null text
    rows = [("hot.jsonl.zst", i, f"line {i} é") for i in range(500)]
    rows += [("a.jsonl.zst", 3, "only"), ("b.jsonl.zst", 0, None), ("b.jsonl.zst", 7, "x")]
    records = spark.createDataFrame(rows, "shard string, line_no long, text string")
    for compression in ("none", "zstd"):
        folder = tmp_path / f"out-{compression}"
        report = {r["shard"]: r for r in jsonl.write_jsonl_shards(records, str(folder), compression,
                                                                  piece_lines=37).collect()}
        assert report["hot.jsonl.zst"]["n_records"] == 500
        suffix = ".zst" if compression == "zstd" else ""
        for shard in ("hot", "a", "b"):
            raw = (folder / f"{shard}.jsonl{suffix}").read_bytes()
            if compression == "zstd":
                raw = zstandard.ZstdDecompressor().stream_reader(raw, read_across_frames=True).read()
            texts = [json.loads(line)["text"] for line in raw.decode("utf-8").splitlines()]
            assert texts == [t for s, _, t in sorted(rows) if s == f"{shard}.jsonl.zst"]
        assert not (folder / ".pieces").exists()
        manifest = [json.loads(line) for line in (folder / "manifest.jsonl").read_text().splitlines()]
        assert sorted(m["name"] for m in manifest) == sorted(f"{s}.jsonl{suffix}" for s in ("hot", "a", "b"))
        hot = next(m for m in manifest if m["name"].startswith("hot"))
        plain = "".join(json.dumps({"text": f"line {i} é"}, ensure_ascii=False, separators=(",", ":")) + "\n"
                        for i in range(500))
        assert hot["data_sha256"] == hashlib.sha256(plain.encode("utf-8")).hexdigest()


def test_line_numbers_hold_across_file_splits(spark, tmp_path):
    from corpusloom.session import session_conf

    # made up for the test: two plain JSON-lines files, one large enough to be read as many splits
    big = tmp_path / "big.jsonl"
    big.write_text("".join('{"text": "%s"}\n' % ("line %d " % i + "x" * (i % 50)) for i in range(3000)))
    small = tmp_path / "small.jsonl"
    small.write_text('{"text": "a"}\n{"text": "b"}\n')
    with session_conf(spark, **{"spark.sql.files.maxPartitionBytes": "4096",
                                "spark.sql.files.openCostInBytes": "0"}):
        rows = jsonl.read_jsonl(spark, [str(big), str(small)]).collect()
    got = {(r["file"], r["line"]): r["text"] for r in rows}
    expect = {(str(big), i): "line %d " % i + "x" * (i % 50) for i in range(3000)}
    expect.update({(str(small), 0): "a", (str(small), 1): "b"})
    assert got == expect
