"""Token stores with a history: each commit names the files of one attempt, and any version can be read.

An attempt to append writes its tokens into a folder of its own and changes nothing
that can be read. Publishing gives appends the next versions of their store, in
one commit that names exactly the files of the attempts that won. So an attempt
that stopped, was repeated or ran beside another one never loses or doubles tokens.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import stores
from corpusloom.operators.ordering import prefix_scan
from corpusloom.operators.segments import canonical_segments
from corpusloom.sources.commits import CommitLog

APPEND = ["append_id", "store", "file_name"]
VERSION = ("store string, version bigint, append_id string, attempt string, start bigint, n_tokens bigint, "
           "total_tokens bigint, files array<string>")


def attempts_of(log: DataFrame) -> DataFrame:
    """Every attempt in an append log: ``append_id, store, file_name, started_at, attempt, wins``.

    An attempt is a distinct ``started`` row. The one that wins a committed append is
    the latest for its store and file that started by the commit; without one, the
    commit stands for an attempt of its own. ``attempt`` names the attempt's folder.
    """
    started = log.where("state = 'started'").select(*APPEND, F.col("at").alias("started_at")).distinct()
    done = stores.committed_appends(log).select(*APPEND, "committed_at")
    latest = (started.join(done, APPEND).where("started_at <= committed_at").groupBy(*APPEND)
              .agg(F.max("started_at").alias("latest")))
    winners = done.join(latest, APPEND, "left").select(*APPEND, F.coalesce("latest", "committed_at").alias("started_at"),
                                                       F.lit(True).alias("wins"))
    name = F.md5(F.to_json(F.struct(*APPEND, F.unix_micros("started_at").alias("at"))))
    return (started.withColumn("wins", F.lit(False)).unionByName(winners).groupBy(*APPEND, "started_at")
            .agg(F.max("wins").alias("wins")).withColumn("attempt", name))


def write_attempts(attempts: DataFrame, token_files: DataFrame, path: str) -> None:
    """Write the tokens of attempts (``attempt, file_name``), each apart from all others. Nothing becomes visible."""
    segments = canonical_segments(token_files).select("file_name", "start", "ids")
    (attempts.select("attempt", "file_name").join(segments, "file_name").drop("file_name")
     .repartitionByRange("attempt", "start").write.mode("append").partitionBy("attempt").parquet(os.path.join(path, "attempts")))


def _written(spark: SparkSession, path: str) -> DataFrame:
    """Stored token rows of all attempts, with the file that holds each."""
    rows = spark.read.schema("start bigint, ids array<int>, attempt string").parquet(os.path.join(path, "attempts"))
    return rows.select("attempt", "start", "ids", F.col("_metadata.file_name").alias("file"))


def versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all stores: what each added, from which files, and the tokens held then."""
    folders = [os.path.join(path, entry["versions"]) for entry in CommitLog(os.path.join(path, "commits")).entries()]
    return spark.read.schema(VERSION).parquet(*folders) if folders else spark.createDataFrame([], VERSION)


def publish(appends: DataFrame, path: str) -> None:
    """Make appends (``store, append_id, attempt, committed_at, n_tokens``) the next versions of their stores.

    They follow in order of commit time and id; an append that a store has already is
    passed over. All become visible at once, or none if the run stops. A run that
    finds its commit's number taken looks at what the other one added and starts again.
    """
    spark = appends.sparkSession
    commits = CommitLog(os.path.join(path, "commits"))
    files = _written(spark, path).select("attempt", "file").distinct().groupBy("attempt").agg(
        F.sort_array(F.collect_list("file")).alias("files"))
    while True:
        number, folder = len(commits.entries()) + 1, f"versions/{uuid.uuid4().hex}"
        held = versions(spark, path)
        new = appends.join(held.select("append_id"), "append_id", "left_anti")
        day = F.floor(F.unix_micros("committed_at") / F.lit(stores.DAY_MICROS))
        ranked = prefix_scan(new, ["committed_at", "append_id"], day, ["store"], pos="rank", sum_of="n_tokens", start="before")
        ends = held.groupBy("store").agg(F.max("version").alias("last"), F.max("total_tokens").alias("held"))
        start = F.col("before") + F.coalesce("held", F.lit(0))
        (ranked.join(ends, "store", "left").join(files, "attempt", "left")
         .select("store", (F.col("rank") + F.coalesce("last", F.lit(0)) + 1).alias("version"), "append_id", "attempt",
                 start.alias("start"), "n_tokens", (start + F.col("n_tokens")).alias("total_tokens"),
                 F.coalesce("files", F.array().cast("array<string>")).alias("files"))
         .write.parquet(os.path.join(path, folder)))
        if commits.add(number, {"versions": folder}):
            return


def read_version(spark: SparkSession, path: str, store: str, version: int | None = None) -> DataFrame:
    """The tokens of a store as they were at ``version`` (its latest if not given): ``start, ids``."""
    named = versions(spark, path).where(F.col("store") == store)
    if version is not None:
        named = named.where(F.col("version") <= version)
    named = named.select("attempt", F.col("start").alias("base"), F.explode("files").alias("file"))
    return _written(spark, path).join(named, ["attempt", "file"]).select((F.col("base") + F.col("start")).alias("start"), "ids")


def unnamed_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that no version names (``attempt, file``). They may be removed once no attempt is running."""
    named = versions(spark, path).select("attempt", F.explode("files").alias("file"))
    return _written(spark, path).select("attempt", "file").distinct().join(named, ["attempt", "file"], "left_anti")
