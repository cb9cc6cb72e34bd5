"""Token stores: appends are applied once, extending leaves stored tokens alone, and reading gives them back."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from corpusloom.plans import store_reports, store_versions
from corpusloom.sources import commits


@pytest.fixture()
def tables(spark):
    # made up for the test: three files, one with an exact repeat and an id beyond 16 bits
    files = [("a", 0, [1, 2, 3]), ("a", 3, [4, 5]), ("a", 3, [4, 5]), ("b", 0, [6]), ("c", 0, [40000, 7])]
    files = spark.createDataFrame([(f, "t", "int32", s, i) for f, s, i in files],
                                  "file_name string, tokenizer string, dtype string, start long, ids array<int>")
    day = lambda d: dt.datetime(2026, 3, d)
    log = [("1", "s", "a", "started", 1), ("1", "s", "a", "committed", 2), ("1", "s", "a", "committed", 9),
           ("2", "s/compact", "a", "committed", 3), ("3", "s", "b", "committed", 4), ("4", "s/compact", "c", "committed", 5),
           ("5", "s", "a", "committed", 6), ("6", "s", "b", "started", 7)]
    log = spark.createDataFrame([(i, s, f, 5, state, day(d)) for i, s, f, state, d in log],
                                "append_id string, store string, file_name string, n_tokens long, state string, at timestamp")
    return log, files


def _placed(rows):
    return sorted((r["store"], r["append_id"], r["start"], r["end"]) for r in rows.collect())


def test_extended_stores_equal_those_built_in_one_go(spark, tables, tmp_path):
    log, files = tables
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    want = [("s", "1", 0, 5), ("s", "3", 5, 6), ("s", "5", 6, 11), ("s/compact", "2", 0, 5)]
    assert _placed(store_reports.extend_stores(log, files, whole)) == want

    early = log.where("at < timestamp'2026-03-04'")
    assert _placed(store_reports.extend_stores(early, files, parts)) == [want[0], want[3]]
    assert _placed(store_reports.extend_stores(log, files, parts)) == want[1:3]
    assert store_reports.extend_stores(log, files, parts).count() == 0
    assert _placed(store_reports.read_manifests(spark, parts)) == want

    for path in (whole, parts):
        store_reports.check_stores(spark, path, files)
        got = sorted((r["store"], r["start"], r["ids"]) for r in store_reports.read_stores(spark, path, 4).collect())
        assert got == [("s", 0, [1, 2, 3, 4]), ("s", 4, [5, 6, 1, 2]), ("s", 8, [3, 4, 5]),
                       ("s/compact", 0, [1, 2, 3, 4]), ("s/compact", 4, [5])]
    assert dict(spark.read.parquet(f"{whole}/extensions/*/compact").dtypes)["ids"] == "array<smallint>"
    with pytest.raises(ValueError, match="differs"):
        store_reports.check_stores(spark, whole, files.where("file_name = 'a'"))


def _stored(spark, path):
    return [(r["store"], r["start"], r["ids"]) for r in store_reports.read_stores(spark, path, 100).orderBy("store").collect()]


WHOLE = [("s", 0, [1, 2, 3, 4, 5, 6, 1, 2, 3, 4, 5]), ("s/compact", 0, [1, 2, 3, 4, 5])]


@pytest.mark.parametrize("writes", range(5))
def test_an_append_that_stops_anywhere_can_be_repeated(spark, tables, tmp_path, monkeypatch, writes):
    log, files = tables
    path = str(tmp_path / "stores")
    store_reports.extend_stores(log.where("at < timestamp'2026-03-04'"), files, path)
    before, real, done = _stored(spark, path), DataFrameWriter.parquet, []

    def stopping(self, target, *args, **kwargs):
        if "extensions" in target:
            if len(done) == writes:
                raise KeyboardInterrupt
            done.append(target)
        return real(self, target, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        patch.setattr(commits.CommitLog, "add", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store_reports.extend_stores(log, files, path)
    assert len(done) == min(writes, 4) and _stored(spark, path) == before
    store_reports.extend_stores(log, files, path)
    assert _stored(spark, path) == WHOLE
    assert [r["append_id"] for r in store_reports.read_rejections(spark, path).collect()] == ["4"]


def test_a_writer_that_is_late_starts_again(spark, tables, tmp_path, monkeypatch):
    log, files = tables
    path, real = str(tmp_path / "stores"), commits.CommitLog.add

    def overtaken(self, number, entry):
        monkeypatch.setattr(commits.CommitLog, "add", real)
        store_reports.extend_stores(log.where("at < timestamp'2026-03-05'"), files, path)
        return real(self, number, entry)

    monkeypatch.setattr(commits.CommitLog, "add", overtaken)
    assert [r["append_id"] for r in store_reports.extend_stores(log, files, path).collect()] == ["5"]
    assert _stored(spark, path) == WHOLE


def test_versions_name_the_attempts_that_won(spark, tables, tmp_path):
    _, files = tables
    path, day = str(tmp_path / "stores"), lambda d: dt.datetime(2026, 3, d)
    rows = [("1", "s", "a", "started", 1), ("1", "s", "a", "started", 2), ("1", "s", "a", "committed", 3), ("1", "s", "a", "started", 4),
            ("2", "s", "b", "committed", 5), ("3", "s", "c", "started", 6), ("1", "s", "b", "started", 2)]
    log = spark.createDataFrame([(i, s, f, 5, state, day(d)) for i, s, f, state, d in rows],
                                "append_id string, store string, file_name string, n_tokens long, state string, at timestamp")
    attempts = store_versions.attempts_of(log)
    assert {(r["append_id"], r["file_name"], r["started_at"].day) for r in attempts.where("wins").collect()} == {("1", "a", 2), ("2", "b", 5)}
    assert attempts.count() == 6 == attempts.select("attempt").distinct().count()

    store_versions.write_attempts(attempts, files, path)
    assert store_versions.versions(spark, path).count() == 0
    n_files = store_versions.unnamed_files(spark, path).count()
    sizes = spark.createDataFrame([("a", 5), ("b", 1)], "file_name string, n_tokens long")
    won = attempts.where("wins").join(sizes, "file_name").select(
        "store", "append_id", "attempt", F.when(F.col("append_id") == "1", F.lit(day(3))).otherwise(F.lit(day(5))).alias("committed_at"), "n_tokens")
    store_versions.publish(won.where("append_id = '1'"), path)
    for _ in range(2):  # what is published already changes nothing
        store_versions.publish(won, path)

    def read(version):
        return [i for r in store_versions.read_version(spark, path, "s", version).orderBy("start").collect() for i in r["ids"]]

    assert [read(v) for v in (0, 1, 2, None)] == [[], [1, 2, 3, 4, 5], [1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 6]]
    found = store_versions.versions(spark, path).orderBy("version").select("version", "append_id", "start", "total_tokens").collect()
    assert list(map(tuple, found)) == [(1, "1", 0, 5), (2, "2", 5, 6)]
    named = store_versions.versions(spark, path).select(F.explode("files")).count()
    assert store_versions.unnamed_files(spark, path).count() == n_files - named > 0
