"""Token stores built from their append log, and reports over that log."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import stores
from corpusloom.operators.segments import canonical_segments, chunk_stream
from corpusloom.operators.tokenfiles import file_streams
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources.commits import CommitLog

_CLEAN = "(SELECT DISTINCT ON (file_name, start, ids) * FROM token_files WHERE len(ids) > 0)"

# Committed appends (earliest committed row) with their file's clean stream length and largest id.
DECIDED_APPENDS_SQL = f"""
WITH c AS (SELECT append_id, arg_min(store, ("at", store, file_name)) AS store,
                  arg_min(file_name, ("at", store, file_name)) AS file_name, min("at") AS committed_at,
                  arg_min(n_tokens, ("at", store, file_name)) AS logged_tokens
           FROM store_appends WHERE state = 'committed' GROUP BY append_id),
f AS (SELECT file_name, sum(len(ids)) AS file_tokens, max(list_max(ids)) AS max_id FROM {_CLEAN} GROUP BY 1)
SELECT c.*, f.file_tokens, suffix(c.store, '/compact') AND coalesce(f.max_id > 32767, false) AS rejected
FROM c LEFT JOIN f USING (file_name)
"""

APPEND_TOKEN_STORE_SQL = f"""
WITH d AS (SELECT *, coalesce(file_tokens, 0)::BIGINT AS n_tokens FROM ({DECIDED_APPENDS_SQL}) WHERE NOT rejected),
p AS (SELECT *, coalesce(sum(n_tokens) OVER (PARTITION BY store ORDER BY committed_at, append_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM d)
SELECT store, append_id, file_name, committed_at, start::BIGINT AS start, n_tokens, (start + n_tokens)::BIGINT AS "end"
FROM p
"""

UNCOMMITTED_APPENDS_SQL = """
WITH s AS (SELECT * FROM store_appends WHERE state = 'started'
           AND append_id NOT IN (SELECT append_id FROM store_appends WHERE state = 'committed'))
SELECT append_id, arg_min(store, (-epoch_us("at"), file_name, store)) AS store,
       arg_min(file_name, (-epoch_us("at"), file_name, store)) AS file_name,
       count(DISTINCT "at") AS n_starts, max("at") AS last_started
FROM s GROUP BY append_id
"""

STORE_TOKEN_TOTALS_SQL = f"""
WITH d AS ({DECIDED_APPENDS_SQL}),
u AS ({UNCOMMITTED_APPENDS_SQL}),
st AS (SELECT DISTINCT store FROM store_appends)
SELECT st.store,
       (SELECT count(*) FROM d WHERE d.store = st.store AND NOT d.rejected) AS n_applied,
       (SELECT count(*) FROM d WHERE d.store = st.store AND d.rejected) AS n_rejected,
       (SELECT count(*) FROM u WHERE u.store = st.store) AS n_uncommitted,
       (SELECT coalesce(sum(coalesce(file_tokens, 0)), 0) FROM d WHERE d.store = st.store AND NOT d.rejected)::BIGINT
         AS total_tokens,
       (SELECT max(committed_at) FROM d WHERE d.store = st.store AND NOT d.rejected) AS last_commit
FROM st
"""

APPEND_COUNT_AUDIT_SQL = f"""
SELECT append_id, store, file_name, logged_tokens, file_tokens::BIGINT AS file_tokens,
       coalesce(logged_tokens = file_tokens, false) AS matches
FROM ({DECIDED_APPENDS_SQL})
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_appends")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_files")


def uncommitted_appends(spark: SparkSession, root: str) -> DataFrame:
    """Store appends that started but never committed, so they can be rerun safely."""
    return stores.uncommitted(_log(spark, root))


def store_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per token store: tokens held, appends applied, rejected and left uncommitted."""
    return stores.store_totals(_log(spark, root), _files(spark, root))


def append_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """The token count each committed append logged against the count of the file it names."""
    return stores.append_audit(_log(spark, root), _files(spark, root))


PLACED = ("store string, append_id string, file_name string, committed_at timestamp, start bigint, "
          "n_tokens bigint, end bigint")
REFUSED = ("append_id string, store string, file_name string, committed_at timestamp, reason string, max_id int, "
           "n_over bigint")


def _committed(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    """One table of all committed extensions of the stores under ``path``."""
    folders = [os.path.join(path, entry["extension"], part) for entry in CommitLog(os.path.join(path, "commits")).entries()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    """The applied appends of the stores under ``path``, with their places; none if there are no stores."""
    return _committed(spark, path, "placed", PLACED)


def read_rejections(spark: SparkSession, path: str) -> DataFrame:
    """The appends that the stores under ``path`` refused, once each, with the reason."""
    return _committed(spark, path, "rejected", REFUSED)


def extend_stores(log: DataFrame, token_files: DataFrame, path: str) -> DataFrame:
    """Apply the appends of the log that the stores under ``path`` do not hold yet; returns their placements.

    New appends follow a store's current end in commit order. What stores hold
    stays as it is. An extension writes into a folder of its own: ``segments/`` (rows
    ``store, append_id, start, ids`` with offsets in the store), the same with 16-bit ids
    for ``/compact`` stores in ``compact/``, ``placed/`` and ``rejected/``. One entry in ``commits/``
    then makes it visible, last and all at once. So a run that stops anywhere adds
    nothing and can be repeated, and of two runs at the same time the later one
    finds its number taken and starts again from what the other has added.
    """
    spark = log.sparkSession
    commits = CommitLog(os.path.join(path, "commits"))
    facts = fresh_dir(spark, "file-streams")
    file_streams(token_files).write.parquet(facts)
    streams = spark.read.parquet(facts)
    while True:
        number, extension = len(commits.entries()) + 1, f"extensions/{uuid.uuid4().hex}"
        placed = _write_extension(log, token_files, streams, path, os.path.join(path, extension))
        if commits.add(number, {"extension": extension}):
            return placed


def _write_extension(log: DataFrame, token_files: DataFrame, streams: DataFrame, path: str, folder: str) -> DataFrame:
    """Write what the log adds to the stores as they are now; returns its placements."""
    spark = log.sparkSession
    held = read_manifests(spark, path)
    ends = held.groupBy("store").agg(F.max("end").alias("_end"))
    known = held.select("append_id").unionByName(read_rejections(spark, path).select("append_id"))
    new = log.join(known, "append_id", "left_anti")
    placed = stores.placements_from_streams(new, streams).join(ends, "store", "left")
    shift = F.coalesce("_end", F.lit(0))
    placed.select("store", "append_id", "file_name", "committed_at", (F.col("start") + shift).alias("start"), "n_tokens",
                  (F.col("end") + shift).alias("end")).write.parquet(os.path.join(folder, "placed"))
    placed = spark.read.schema(PLACED).parquet(os.path.join(folder, "placed"))
    refused = stores.decided_from_streams(new, streams).where("rejected")
    refused.select("append_id", "store", "file_name", "committed_at", "reason", "max_id",
                   F.col("n_over_int16").alias("n_over")).write.parquet(os.path.join(folder, "rejected"))

    shifted = store_segments(placed, token_files)
    compact = F.col("store").endswith(stores.COMPACT_SUFFIX)
    written = 0
    for part, rows in (("segments", shifted.where(~compact)),
                       ("compact", shifted.where(compact).withColumn("ids", F.col("ids").cast("array<smallint>")))):
        counted = Observation()
        (rows.repartitionByRange("store", "start").observe(counted, F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("tokens"))
         .write.parquet(os.path.join(folder, part)))
        written += counted.get["tokens"]
    planned = placed.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    if written != planned:
        raise ValueError(f"{written} tokens were written where the log adds {planned}")
    return placed


def store_segments(placed: DataFrame, token_files: DataFrame) -> DataFrame:
    """Segments of placed appends' files at their offsets in the store: ``store, append_id, start, ids``."""
    canon = canonical_segments(token_files).select("file_name", F.col("start").alias("_file_start"), "ids")
    return (placed.select("store", "append_id", "file_name", F.col("start").alias("_base")).join(canon, "file_name")
            .select("store", "append_id", (F.col("_base") + F.col("_file_start")).alias("start"), "ids"))


def stored_segments(spark: SparkSession, path: str) -> DataFrame:
    """Segments of all stores under ``path``, with 32-bit ids."""
    schema = "store string, append_id string, start bigint, ids array<{}>"
    narrow = _committed(spark, path, "compact", schema.format("smallint"))
    return _committed(spark, path, "segments", schema.format("int")).unionByName(
        narrow.withColumn("ids", F.col("ids").cast("array<int>")))


def read_stores(spark: SparkSession, path: str, size: int = 65_536) -> DataFrame:
    """The streams of all stores under ``path`` in ranges of ``size`` tokens: ``store, start, ids``."""
    return chunk_stream(stored_segments(spark, path), size, ["store"]).select("store", "start", "ids")


def check_stores(spark: SparkSession, path: str, token_files: DataFrame) -> None:
    """Fail if what the stores under ``path`` hold differs from the streams of their appended files."""
    def told(rows: DataFrame) -> DataFrame:
        return rows.select("store", "append_id", "start", F.size("ids").alias("n"), F.xxhash64("ids").alias("h"))

    held, wanted = told(stored_segments(spark, path)), told(store_segments(read_manifests(spark, path), token_files))
    wrong = held.exceptAll(wanted).unionByName(wanted.exceptAll(held)).first()
    if wrong:
        raise ValueError(f"store {wrong['store']} differs from its files in append {wrong['append_id']} at {wrong['start']}")


def append_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Each token store built from its append log: committed appends placed once, in commit order."""
    return extend_stores(_log(spark, root), _files(spark, root), fresh_dir(spark, "token-stores"))


def read_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Token stores built from the append log, checked against their files and read back in ranges of 65,536 tokens."""
    path = fresh_dir(spark, "token-stores")
    extend_stores(_log(spark, root), _files(spark, root), path)
    check_stores(spark, path, _files(spark, root))
    return read_stores(spark, path)


STORE_REJECTIONS_SQL = f"""
SELECT append_id, store, file_name, committed_at, 'id_over_int16' AS reason, max_id::INTEGER AS max_id, n_over::BIGINT AS n_over
FROM ({DECIDED_APPENDS_SQL})
JOIN (SELECT file_name, sum(len(list_filter(ids, lambda x: x > 32767))) AS n_over FROM {_CLEAN} GROUP BY 1) USING (file_name)
JOIN (SELECT file_name, max(list_max(ids)) AS max_id FROM {_CLEAN} GROUP BY 1) USING (file_name)
WHERE rejected
"""


def store_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Appends that stores refuse, from stores to which the whole append log was applied three times."""
    path = fresh_dir(spark, "token-stores")
    for _ in range(3):
        extend_stores(_log(spark, root), _files(spark, root), path)
    return read_rejections(spark, path)
