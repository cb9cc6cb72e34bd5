"""Reports, chunkings and exports of stored token files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import boundaries, tokenfiles
from corpusloom.operators.segments import canonical_segments, split_at_grid
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources.files import write_files

# Shard size of the binary and NPY exports, in tokens.
EXPORT_SHARD_TOKENS = 1_048_576

# Clean segments: no empty ones, one copy of exact repeats, exact offsets by start.
CLEAN_SEGMENTS_SQL = """
WITH c AS (SELECT DISTINCT ON (file_name, start, ids) * FROM token_files WHERE len(ids) > 0)
SELECT file_name, tokenizer, dtype, ids, len(ids) AS n_ids,
       coalesce(sum(len(ids)) OVER (PARTITION BY file_name ORDER BY start, ids
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
FROM c
"""

CLEAN_TOKEN_SEGMENTS_SQL = f"""
SELECT file_name, tokenizer, off AS start, n_ids, ids FROM ({CLEAN_SEGMENTS_SQL})
"""

TOKEN_COUNTS_SQL = f"""
SELECT c.file_name, min(c.tokenizer) AS tokenizer, count(*) AS n_segments, sum(c.n_ids)::BIGINT AS n_tokens,
       coalesce(sum(len(list_filter(c.ids, lambda x: x = s.eos_id))), 0)::BIGINT AS n_eos
FROM ({CLEAN_SEGMENTS_SQL}) c LEFT JOIN tokenizer_specs s USING (tokenizer)
GROUP BY c.file_name
"""

_TOKENS = f"""
SELECT file_name, tokenizer, off + generate_subscripts(ids, 1) - 1 AS p, unnest(ids) AS id
FROM ({CLEAN_SEGMENTS_SQL})
"""

CHUNK_TOKENS_SQL = f"""
SELECT file_name, p // 2048 AS chunk, (p // 2048) * 2048 AS start, list(id ORDER BY p) AS ids
FROM ({_TOKENS}) GROUP BY file_name, p // 2048
"""

CONCAT_STREAMS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_SEGMENTS_SQL}) WHERE starts_with(string_split(file_name, '/')[-1], 'train')),
f AS (SELECT tokenizer, file_name, sum(n_ids) AS total FROM c GROUP BY ALL),
b AS (SELECT tokenizer, file_name,
             coalesce(sum(total) OVER (PARTITION BY tokenizer ORDER BY file_name
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base FROM f)
SELECT c.tokenizer, c.file_name, (c.off + b.base)::BIGINT AS start, c.ids FROM c JOIN b USING (tokenizer, file_name)
"""

TOKEN_FILE_INTEGRITY_SQL = """
WITH a AS (SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE len(ids) = 0) AS n_empty
           FROM token_files GROUP BY 1),
d AS (SELECT DISTINCT file_name, start, ids FROM token_files WHERE len(ids) > 0),
nd AS (SELECT file_name, count(*) AS n_distinct FROM d GROUP BY 1),
cf AS (SELECT file_name, sum(k - 1) AS n_conflicts FROM (SELECT file_name, start, count(*) AS k FROM d GROUP BY ALL)
       GROUP BY 1),
f AS (SELECT file_name, start, arg_min(len(ids), ids) AS n FROM d GROUP BY ALL),
w AS (SELECT *, coalesce(lag(start + n) OVER (PARTITION BY file_name ORDER BY start), 0) AS expected FROM f),
g AS (SELECT file_name, count(*) FILTER (WHERE start > expected) AS n_gaps,
             count(*) FILTER (WHERE start < expected) AS n_overlaps, arg_max(start + n, start) AS total
      FROM w GROUP BY 1)
SELECT a.file_name, a.n_rows, a.n_empty, (a.n_rows - a.n_empty - coalesce(nd.n_distinct, 0))::BIGINT AS n_repeats,
       coalesce(g.n_gaps, 0)::BIGINT AS n_gaps, coalesce(g.n_overlaps, 0)::BIGINT AS n_overlaps,
       coalesce(cf.n_conflicts, 0)::BIGINT AS n_conflicts, coalesce(g.total, 0)::BIGINT AS total,
       coalesce(g.n_gaps, 0) = 0 AND coalesce(g.n_overlaps, 0) = 0 AND coalesce(cf.n_conflicts, 0) = 0 AS ok
FROM a LEFT JOIN nd USING (file_name) LEFT JOIN cf USING (file_name) LEFT JOIN g USING (file_name)
"""

VALIDATE_TOKEN_IDS_SQL = f"""
WITH c AS (SELECT c.*, s.base_vocab + s.added_tokens AS full_vocab
           FROM ({CLEAN_SEGMENTS_SQL}) c LEFT JOIN tokenizer_specs s USING (tokenizer)),
g AS (SELECT file_name, min(tokenizer) AS tokenizer, max(list_max(ids)) AS max_id,
             sum(len(list_filter(ids, lambda x: x < 0)))::BIGINT AS n_negative,
             sum(len(list_filter(ids, lambda x: x >= full_vocab)))::BIGINT AS n_out_of_vocab,
             sum(len(list_filter(ids, lambda x: x > 32767)))::BIGINT AS n_over_int16,
             sum(len(list_filter(ids, lambda x: x > 65535)))::BIGINT AS n_over_uint16
      FROM c GROUP BY file_name)
SELECT file_name, tokenizer, max_id, n_negative, n_out_of_vocab, n_over_int16,
       n_negative = 0 AND n_over_uint16 = 0 AS fits_uint16, n_over_int16 = 0 AND n_negative = 0 AS fits_int16
FROM g
"""

CAST_TOKENS_SQL = """
WITH f AS (SELECT file_name, min(tokenizer) AS tokenizer, min(dtype) AS stored_dtype,
                  max(list_max(ids)) AS mx, min(list_min(ids)) AS mn FROM token_files GROUP BY 1),
j AS (SELECT f.*, (s.base_vocab + s.added_tokens)::INT AS full_vocab,
             CASE WHEN s.base_vocab + s.added_tokens < 65536 THEN 'uint16' ELSE 'int32' END AS chosen_dtype
      FROM f LEFT JOIN tokenizer_specs s USING (tokenizer))
SELECT file_name, tokenizer, full_vocab, chosen_dtype, stored_dtype, chosen_dtype = stored_dtype AS matches,
       CASE WHEN chosen_dtype = 'uint16' THEN coalesce(mn >= 0 AND mx <= 65535, true) ELSE true END AS fits
FROM j
"""

TOP_TOKEN_IDS_SQL = f"""
WITH n AS (SELECT tokenizer, id, count(*) AS n FROM ({_TOKENS}) GROUP BY ALL),
r AS (SELECT *, n / sum(n) OVER (PARTITION BY tokenizer) AS share,
             row_number() OVER (PARTITION BY tokenizer ORDER BY n DESC, id) AS rank FROM n)
SELECT tokenizer, rank::INT AS rank, id, n, share FROM r WHERE rank <= 20
"""

COMPACT_TOKEN_STORE_SQL = f"""
WITH t AS ({_TOKENS}),
ok AS (SELECT file_name FROM t GROUP BY 1 HAVING max(id) <= 32767 AND min(id) >= -32768)
SELECT file_name, p // 2048 AS chunk, (p // 2048) * 2048 AS start, list(id::SMALLINT ORDER BY p) AS ids
FROM t WHERE file_name IN (SELECT file_name FROM ok) GROUP BY file_name, p // 2048
"""

# Binary shards of 1,048,576 tokens: size and SHA-256 of each shard's little-endian bytes.
WRITE_TOKEN_BIN_SQL = f"""
WITH t AS (SELECT file_name, p, id, min(dtype) OVER (PARTITION BY file_name) AS dtype FROM (
             SELECT file_name, dtype, off + generate_subscripts(ids, 1) - 1 AS p, unnest(ids) AS id
             FROM ({CLEAN_SEGMENTS_SQL}))),
h AS (SELECT file_name, p // 1048576 AS shard, dtype, p,
             CASE WHEN dtype = 'int32'
                  THEN lpad(lower(hex(id & 255)), 2, '0') || lpad(lower(hex((id >> 8) & 255)), 2, '0')
                       || lpad(lower(hex((id >> 16) & 255)), 2, '0') || lpad(lower(hex((id >> 24) & 255)), 2, '0')
                  ELSE lpad(lower(hex(id & 255)), 2, '0') || lpad(lower(hex((id >> 8) & 255)), 2, '0') END AS le
      FROM t)
SELECT file_name, shard, shard * 1048576 AS start, count(*) AS n_tokens,
       (count(*) * CASE WHEN min(dtype) = 'int32' THEN 4 ELSE 2 END)::BIGINT AS n_bytes,
       sha256(unhex(string_agg(le, '' ORDER BY p))) AS sha256
FROM h GROUP BY file_name, shard
"""


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "token_files")


def _specs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tokenizer_specs")


def clean_token_segments(spark: SparkSession, root: str) -> DataFrame:
    """The canonical segment table of each token file: no empty or retried segments, exact offsets."""
    return canonical_segments(_files(spark, root)).select("file_name", "tokenizer", "start", "n_ids", "ids")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, clean segments and end-of-sequence ids per stored token file."""
    return tokenfiles.token_counts(_files(spark, root), _specs(spark, root))


def chunk_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each stored token stream cut into chunks of 2,048 ids, ignoring document boundaries."""
    return tokenfiles.file_chunks(_files(spark, root), 2048)


def concat_streams(spark: SparkSession, root: str) -> DataFrame:
    """Per tokenizer, the train files joined in name order into one stream, offsets shifted."""
    return tokenfiles.train_streams(_files(spark, root))


def token_file_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Whether the stored segments of every token file tile its range."""
    return tokenfiles.integrity(_files(spark, root))


def validate_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token files with ids outside the vocabulary or the narrow stored and compact types."""
    return tokenfiles.validate_ids(_files(spark, root), _specs(spark, root))


def cast_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest id type each token file needs from its tokenizer, against its stored type."""
    return tokenfiles.cast_report(_files(spark, root), _specs(spark, root))


def top_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent ids per tokenizer across its stored files."""
    return tokenfiles.top_ids(_files(spark, root), 20)


def approx_top_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids holding at least about 1% of their tokenizer's tokens, from one pass of partial counts."""
    return tokenfiles.heavy_hitters(_files(spark, root), 0.01)


def write_compact_store(token_files: DataFrame, path: str, chunk: int = 2048) -> DataFrame:
    """Store every file that fits int16 as gzip Parquet chunks of ``chunk`` ids; return the refusals.

    Chunks go to ``path/chunks`` (partitioned by nothing, ordered by file and
    chunk); refused files with their largest and smallest id go to
    ``path/refused``. Both are written before anything reads them.
    """
    chunks = tokenfiles.compact_chunks(token_files, chunk)
    (chunks.repartitionByRange("file_name", "chunk").write.mode("errorifexists")
     .option("compression", "gzip").parquet(os.path.join(path, "chunks")))
    refused = tokenfiles.compact_refusals(token_files)
    refused.write.mode("errorifexists").parquet(os.path.join(path, "refused"))
    return token_files.sparkSession.read.parquet(os.path.join(path, "refused"))


def compact_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Token streams rewritten as 16-bit ids in gzip chunks of 2,048; files that do not fit are refused."""
    path = fresh_dir(spark, "compact-store")
    write_compact_store(_files(spark, root), path, 2048)
    return spark.read.parquet(os.path.join(path, "chunks"))


def _export_pieces(token_files: DataFrame, shard_tokens: int) -> DataFrame:
    """Pieces of each file's clean stream cut at shard borders, with the shard's name, type and size."""
    canon = canonical_segments(token_files)
    totals = canon.groupBy("file_name").agg(F.sum("n_ids").alias("_total"), F.min("dtype").alias("dtype"))
    pieces = split_at_grid(canon, shard_tokens, ["file_name"], chunk_col="shard")
    n_total = F.least(F.lit(shard_tokens).cast("long"),
                      F.col("_total") - F.col("shard") * F.lit(shard_tokens).cast("long"))
    return pieces.join(totals, "file_name").select(
        "file_name", "shard", "at", F.col("piece").alias("data"), "dtype", n_total.alias("n_total"))


def export_tokens(token_files: DataFrame, path: str, header: str = "none",
                  shard_tokens: int = EXPORT_SHARD_TOKENS) -> DataFrame:
    """Write each file's stream as little-endian shards ``<file_name>/<shard>.bin|.npy``.

    Shards joined in order equal one flat array of the file's type; with
    ``header="npy"`` each shard is a standalone NPY file. Returns one row per
    shard: ``file_name, shard, start, n_tokens, n_bytes, data_sha256``.
    """
    ext = "npy" if header == "npy" else "bin"
    pieces = _export_pieces(token_files, shard_tokens)
    named = pieces.withColumn("name", F.format_string(f"%s/%08d.{ext}", F.col("file_name"), F.col("shard")))
    manifest = write_files(named, path, "at", payload="ids", header=header)
    size = F.when(F.col("dtype") == "int32", F.lit(4)).otherwise(F.lit(2))
    shard = F.regexp_extract("name", r"/([0-9]+)\.[a-z]+$", 1).cast("long")
    file_name = F.regexp_extract("name", r"^(.*)/[0-9]+\.[a-z]+$", 1)
    return manifest.select(
        file_name.alias("file_name"), shard.alias("shard"),
        (shard * F.lit(shard_tokens).cast("long")).alias("start"),
        F.col("n_items").alias("n_tokens"),
        (F.col("header_bytes") + F.col("n_items") * size).cast("long").alias("n_bytes"),
        "data_sha256")


def write_token_bin(spark: SparkSession, root: str) -> DataFrame:
    """Each token stream exported as headerless little-endian shards of 1,048,576 tokens."""
    out = export_tokens(_files(spark, root), fresh_dir(spark, "token-bin"), header="none")
    return out.withColumnRenamed("data_sha256", "sha256")


def write_token_npy(spark: SparkSession, root: str) -> DataFrame:
    """Each token stream exported as standard NPY shards of 1,048,576 tokens."""
    return export_tokens(_files(spark, root), fresh_dir(spark, "token-npy"), header="npy")


def recover_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document begins and ends in stored token files, from special ids; files left out are listed beside it."""
    files, specs = _files(spark, root), read_table(spark, root, "tokenizer_specs")
    path = fresh_dir(spark, "recovered-documents")
    boundaries.files_left_out(files, specs).write.parquet(os.path.join(path, "left_out"))
    return boundaries.recover_documents(files, specs, spark.read.parquet(os.path.join(path, "left_out")))
