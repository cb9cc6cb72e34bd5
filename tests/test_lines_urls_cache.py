"""Shard line classification, URL rules and the cache's as-of lookup."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from corpusloom.functions import urls
from corpusloom.operators import shards

# made up for the test: raw shard lines covering every status
LINES = [
    ('{"text":"a b","url":"u","meta":{"k":1}}', "ok", "a b"),
    ('{"meta":{"k":1},"text":"a b"}', "ok", "a b"),
    ('{"text":"\\u00e9\\n\\u4e2d"}', "ok", "é\n中"),
    ('{"text":"é\\n中"}', "ok", "é\n中"),
    ('{"text":""}', "ok", ""),
    ('{"text":"  "}', "ok", "  "),
    ('{"text":null}', "null_text", None),
    ('{"url":"u"}', "missing_text", None),
    ('{"text":5}', "ok", "5"),
    ('{"text":true}', "bad_type", None),
    ('{"text":["a"]}', "bad_type", None),
    ('{"text":', "bad_json", None),
    ('["text"]', "not_object", None),
    ('{"text":"crlf"}\r', "ok", "crlf"),
    ('{"text":"a b"}', "ok", "a b"),
    ('{"text":"a"} trailing', "bad_json", None),
    ('{"text":"a"}{"text":"b"}', "bad_json", None),
    ('{"text":"a","k":1,"k":2}', "ok", "a"),
    ('{"text":"a","text":"b"}', "ok", "b"),
    ('{"text":1.50}', "ok", "1.50"),
    ('{"text":1e5}', "ok", "1e5"),
    ('{"text":-1.0}', "ok", "-1.0"),
    ('{"text":1E400}', "ok", "1E400"),
    ('{"text":NaN}', "bad_json", None),
    ('{"text":"\\ud83d\\ude00 \\ud83d"}', "ok", "\U0001f600 \ufffd"),
    ("", "blank", None),
    ("   ", "blank", None),
]


def test_line_status_and_text(spark):
    df = spark.createDataFrame([("s", i, line) for i, (line, _, _) in enumerate(LINES)],
                               "shard string, line_no long, line string")
    got = {r["line_no"]: (r["status"], r["text"]) for r in shards.classify(df).collect()}
    assert got == {i: (status, text) for i, (_, status, text) in enumerate(LINES)}
    kept = {r["line_no"] for r in shards.keep_text(df).collect()}
    assert kept == {i for i, (_, s, _) in enumerate(LINES) if s != "blank"}


def test_very_long_lines_keep_their_text(spark):
    # made up for the test: lines of about 20 MiB and 40 MiB
    sizes = spark.createDataFrame([("s", 0, 20 * 2 ** 20), ("s", 1, 40 * 2 ** 20)], "shard string, line_no long, n int")
    lines = sizes.selectExpr("shard", "line_no", """concat('{"text":"', repeat('x', n), '"}') AS line""")
    got = shards.classify(lines).selectExpr("line_no", "status", "length(text) AS n", "left(text, 3) AS head").collect()
    assert sorted(map(tuple, got)) == [(0, "ok", 20 * 2 ** 20, "xxx"), (1, "ok", 40 * 2 ** 20, "xxx")]


def test_url_normalization_and_shard_names(spark):
    rows = [("  HTTPS://Example.ORG/c/g_01/l_1/s_00000000.jsonl.zst?download=true ",),
            ("https://example.org/c/g_01/l_1/s_00000000.jsonl.zst",),
            ("https://example.org/c/G_01/l_1/s_00000000.jsonl.zst",)]
    df = spark.createDataFrame(rows, "line string")
    out = df.select(urls.normalize_url(urls.first_field("line")).alias("u")).select(
        "u", urls.shard_path("u").alias("p"), urls.dest_name("u").alias("d")).collect()
    assert out[0]["u"] == out[1]["u"] == "https://example.org/c/g_01/l_1/s_00000000.jsonl.zst"
    assert out[2]["u"] != out[1]["u"]  # the path keeps its case
    assert out[0]["p"] == "g_01/l_1/s_00000000.jsonl.zst"
    assert out[0]["d"] == "g_01_l_1_s_00000000.jsonl.zst"


def test_grid_decode_and_url_template(spark):
    df = spark.createDataFrame([(0,), (278,), (279,), (2790,), (27899,)], "shard_id long")
    d = df.select("shard_id", urls.decode_shard_id("shard_id").alias("g")).select("shard_id", "g.*")
    got = {r["shard_id"]: (r["global_id"], r["local_id"], r["file_id"]) for r in d.collect()}
    assert got == {0: (1, 0, 0), 278: (1, 0, 278), 279: (1, 1, 0), 2790: (2, 0, 0), 27899: (10, 9, 278)}
    tpl = "https://example.org/c/g_%02d/l_%d/s_%08d.jsonl.zst?download=true"
    named = d.select("shard_id", urls.dest_name(urls.strip_download_suffix(
        urls.shard_url(F.col("global_id"), F.col("local_id"), F.col("file_id"), tpl))).alias("n")).collect()
    names = {r["shard_id"]: r["n"] for r in named}
    assert names[279] == "g_01_l_1_s_00000000.jsonl.zst"
    assert len({names[0], names[279], names[2790]}) == 3


def _brute_hits(requests, entries):
    """Per request: the finished entry of its configuration with the latest manifest no later than it."""
    out = {}
    for rid, cfg, at in requests:
        cands = sorted((-(mat - dt.datetime(2000, 1, 1)).total_seconds(), edir)
                       for edir, ecfg, mat in entries if ecfg == cfg and mat is not None and mat <= at)
        out[rid] = (True, cands[0][1]) if cands else (False, None)
    return out


def test_gates_fail_before_downloading_or_writing(spark, tmp_path):
    from corpusloom.operators import links
    from corpusloom.plans.link_reports import write_manifests

    # made up for the test: a plain list repeating a URL, and two URLs that name the same local file
    rows = [("links_a", 0, "https://h/x/g_01/l_1/s_1.jsonl.zst?download=true"),
            ("links_a", 1, "https://h/x/g_01/l_1/s_1.jsonl.zst?download=true"),
            ("links_a", 2, "https://h/y/g_01/l_1/s_1.jsonl.zst"),
            ("links_b", 0, "https://h/x/g_02/l_0/s_5.jsonl.zst")]
    lines = spark.createDataFrame(rows, "list_file string, line_no long, line string")
    with pytest.raises(links.ManifestError, match="s_1.jsonl.zst.*x2"):
        links.assert_unique(lines)
    unique_b = lines.where("list_file = 'links_b'")
    assert links.assert_unique(unique_b).first()["is_unique"]

    out = tmp_path / "manifests"
    with pytest.raises(links.ManifestError, match="g_01_l_1_s_1.jsonl.zst"):
        write_manifests(links.manifest_lines(lines), str(out))
    assert not out.exists() or not any(out.iterdir())
    write_manifests(links.manifest_lines(unique_b), str(out))
    assert (out / "processed_links_b").read_text() == (
        "https://h/x/g_02/l_0/s_5.jsonl.zst g_02_l_0_s_5.jsonl.zst\n")


def test_json_values_stay_as_written(spark, tmp_path):
    from corpusloom.sources import jsonl

    # made up for the test: numbers that lose digits as doubles, and values that are very long
    values = ["1.50", "1e5", "1E400", "9" * 5000, '"' + "x" * (21 << 20) + '"', "null", '[1.50,{"a":1E400}]', "true", '"é\\u00e9"']
    path = tmp_path / "lines.jsonl"
    path.write_text("".join(f'{{"text": {v}, "n": {i}}}\n' for i, v in enumerate(values)), encoding="utf-8")
    rows = jsonl.read_jsonl(spark, [str(path)], "text string, n long").orderBy("line").collect()
    assert [r["text"] for r in rows] == [*values[:4], "x" * (21 << 20), None, *values[6:8], "éé"]
    assert [r["n"] for r in rows] == list(range(9))
    path.write_text('{"text": "a"}\n[1]\n')
    with pytest.raises(Exception, match="not a JSON object"):
        jsonl.read_jsonl(spark, [str(path)]).collect()


def test_long_integers_inside_lists_are_read(spark):
    from corpusloom.functions import jsonline

    digits = "7" * 5000
    rows = spark.createDataFrame([(f'{{"text": [{digits}]}}',)], "line string").select(jsonline.object_text("line").alias("r"))
    assert rows.first()["r"].asDict() == {"kind": "object", "text": f"[{digits}]"}
