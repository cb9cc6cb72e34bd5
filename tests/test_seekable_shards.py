"""Seekable shards against the plain text of their lines. All lines are made up for the tests."""

import hashlib
import os
import random

import zstandard

from corpusloom.sources import seekable


def test_frames_read_alone_and_together(spark, tmp_path):
    rng, path = random.Random(1), str(tmp_path / "shards")
    shards = {"a/b.jsonl.zst": [rng.choice(["", "é" * 9, "x" * rng.randrange(90), "cr\r", "u v"]) for _ in range(400)],
              "c.jsonl.zst": ["only"], "long.jsonl.zst": ["y" * 5000, "", "z" * 300]}
    rows = [(s, 3 * i + 5, line) for s, lines in shards.items() for i, line in enumerate(lines)]
    rng.shuffle(rows)
    frames = seekable.write_seekable_shards(spark.createDataFrame(rows, "shard string, line_no long, line string"), path, 256)

    want = set()
    for shard, lines in shards.items():
        texts, start = {}, 0
        for i, line in enumerate(lines):
            raw = (line + "\n").encode()
            first, at, text = texts.get(start // 256, (i, start, b""))
            texts[start // 256] = (first, at, text + raw)
            start += len(raw)
        want |= {(shard, frame, first, text.count(b"\n"), at, len(text), hashlib.sha256(text).hexdigest())
                 for frame, (first, at, text) in texts.items()}
    assert set(map(tuple, frames.collect())) == want and frames.count() == len(want)

    for shard, lines in shards.items():
        with open(os.path.join(path, shard), "rb") as fh, zstandard.ZstdDecompressor().stream_reader(fh, read_across_frames=True) as plain:
            assert plain.read() == "".join(f"{x}\n" for x in lines).encode()
        read = seekable.read_seekable_shard(spark, path, shard).orderBy("line").collect()
        assert [tuple(r) for r in read] == list(enumerate(lines))
    part = seekable.read_seekable_shard(spark, path, "a/b.jsonl.zst", 100, 120).orderBy("line").collect()
    assert [tuple(r) for r in part] == list(enumerate(shards["a/b.jsonl.zst"]))[100:121]
    assert not [f for _, _, names in os.walk(path) for f in names if "frames-" in f]
