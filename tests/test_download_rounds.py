"""Draws of grid shards, and fetching that only accepts whole files."""

import io
from types import SimpleNamespace

import pytest

from corpusloom.functions.urls import DEFAULT_URL_TEMPLATE
from corpusloom.plans import download
from corpusloom.sources import fetch


def _lines(spark, ids):
    # made up for the test: a link list naming grid shards, some twice or in another spelling
    urls = [DEFAULT_URL_TEMPLATE % (i // 2790 + 1, i // 279 % 10, i % 279) for i in ids]
    rows = [("links_a", n, u) for n, u in enumerate(urls)]
    rows += [("links_b", n, u.removesuffix("?download=true").replace("https://data", "HTTPS://Data")) for n, u in enumerate(urls[:5])]
    return spark.createDataFrame([*rows, ("links_b", 99, "https://h/off/the/grid.zst")], "list_file string, line_no long, line string")


def test_rounds_never_repeat_a_shard(spark):
    lines = _lines(spark, range(0, 27900, 7))
    first = download.next_round(lines, 1395).collect()
    assert sorted(r["pos"] for r in first) == list(range(1395))
    ids = {r["shard_id"] for r in first}
    assert len(ids) == 1395 and not ids & set(range(0, 27900, 7))
    again = download.next_round(lines.unionByName(_lines(spark, sorted(ids)).where("list_file = 'links_a'")), 1395)
    assert not ids & {r["shard_id"] for r in again.collect()}
    left = download.next_round(_lines(spark, range(27890)), 1395).collect()
    assert {r["shard_id"] for r in left} == set(range(27890, 27900))


def test_manifest_names_each_shard_once(spark):
    rows = download.grid_manifest(_lines(spark, range(100, 145))).collect()
    assert {r["shard_id"] for r in rows} == set(range(100, 145))
    assert sorted(r["pos"] for r in rows if r["pos"] is not None) == [0, 1, 2]
    assert all(r["dest"] == "global-shard_01_of_10_local-shard_0_of_10_shard_%08d_processed.jsonl.zst" % r["shard_id"] for r in rows)


class _Response(io.BytesIO):
    """Stands in for a web server's answer."""

    def __init__(self, body, length):
        super().__init__(body)
        self.headers = {"Content-Length": str(length)}


@pytest.mark.parametrize("bodies, status, attempts", [([b"ab", b"abcd"], "ok", 2), ([b"ab", b"abc"], "failed", 2)])
def test_short_bodies_are_tried_again(monkeypatch, tmp_path, bodies, status, attempts):
    answers = iter(bodies)
    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: _Response(next(answers), 4))
    got = fetch.fetch_one("http://h/x", str(tmp_path / "x"), retries=2, backoff=0)
    assert (got["status"], got["attempts"]) == (status, attempts)
    assert [p.name for p in tmp_path.iterdir()] == (["x"] if status == "ok" else [])


def test_failed_copies_share_one_wait_before_a_round(monkeypatch, tmp_path):
    waits = []
    monkeypatch.setattr(fetch, "time", SimpleNamespace(sleep=waits.append))
    (tmp_path / "there").write_bytes(b"abc")
    sources = [(f"file://{tmp_path}/{name}", str(tmp_path / f"out-{name}")) for name in ("gone-1", "there", "gone-2", "gone-3")]
    got = fetch.fetch_all(sources, retries=3)
    assert [(r["status"], r["attempts"]) for r in got] == [("failed", 3), ("ok", 1), ("failed", 3), ("failed", 3)]
    assert waits == [1.0, 2.0]
