"""Reports over fetched shard lines: text records, quarantine, checks, profiles, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators import sampling, shards
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources import jsonl, seekable

# Line status in DuckDB's JSON functions (see corpusloom.functions.jsonline).
CLASSIFIED_LINES_SQL = r"""
SELECT shard, line_no, line, l,
       CASE WHEN regexp_matches(l, '^\s*$') THEN 'blank'
            WHEN NOT json_valid(l) THEN 'bad_json'
            WHEN json_type(l) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract(l, '$.text') IS NULL THEN 'missing_text'
            WHEN json_type(l, '$.text') = 'NULL' THEN 'null_text'
            WHEN json_type(l, '$.text') IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'bad_type'
            ELSE 'ok' END AS status
FROM (SELECT shard, line_no, line,
             CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
      FROM shard_lines)
"""

_TEXT = "CASE WHEN status = 'ok' THEN json_extract_string(l, '$.text') END"

KEEP_TEXT_SQL = f"""
SELECT shard, line_no, status, {_TEXT} AS text FROM ({CLASSIFIED_LINES_SQL}) WHERE status <> 'blank'
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT shard, line_no, status AS reason, line FROM ({CLASSIFIED_LINES_SQL})
WHERE status IN ('bad_json', 'not_object', 'missing_text', 'bad_type')
"""

EXTRACT_TEXT_SHARDS_SQL = f"""
SELECT shard, line_no, {_TEXT} AS text FROM ({CLASSIFIED_LINES_SQL}) WHERE status IN ('ok', 'null_text')
"""

VALIDATE_SHARDS_STRICT_SQL = f"""
SELECT shard, count(*) AS n_lines, count(*) FILTER (WHERE status = 'blank') AS n_blank,
       count(*) FILTER (WHERE status IN ('bad_json', 'not_object', 'missing_text', 'bad_type')) AS n_bad,
       count(*) FILTER (WHERE status = 'null_text') AS n_null,
       min(line_no) FILTER (WHERE status IN ('bad_json', 'not_object', 'missing_text', 'bad_type'))
         AS first_bad_line_no,
       count(*) FILTER (WHERE status IN ('bad_json', 'not_object', 'missing_text', 'bad_type')) = 0 AS passes
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY shard
"""

SHARD_LINE_STATS_SQL = f"""
WITH c AS (SELECT *, {_TEXT} AS text FROM ({CLASSIFIED_LINES_SQL})),
g AS (SELECT shard, count(*) AS n_lines, count(*) FILTER (WHERE status = 'ok') AS n_ok,
             sum(strlen(line))::BIGINT AS line_bytes,
             coalesce(sum(length(text)) FILTER (WHERE status = 'ok'), 0)::BIGINT AS text_chars,
             max(length(text)) FILTER (WHERE status = 'ok')::BIGINT AS max_text_chars
      FROM c GROUP BY shard)
SELECT *, n_lines / sum(n_lines) OVER () AS share FROM g
"""

REPEATED_SHARD_LINES_SQL = f"""
SELECT sha256(l) AS line_sha256, count(*) AS n_copies, count(DISTINCT shard) AS n_shards,
       arg_min(shard, (shard, line_no)) AS first_shard, arg_min(line_no, (shard, line_no)) AS first_line_no
FROM ({CLASSIFIED_LINES_SQL}) WHERE status <> 'blank'
GROUP BY l HAVING count(*) >= 2
"""

SAMPLE_EXACT_SQL = """
WITH s AS (SELECT shard, count(*) AS n_lines FROM shard_lines GROUP BY shard),
r AS (SELECT shard, n_lines, row_number() OVER (ORDER BY md5('0:sample:' || shard), shard) - 1 AS pos,
             count(*) OVER () AS n FROM s)
SELECT shard, pos, n_lines FROM r WHERE pos < ceil(n / 20)
"""


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shard_lines")


def keep_text(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank shard line reduced to its text field, with the line's status."""
    return shards.keep_text(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Shard lines that cannot yield a text record, with the reason and the raw line."""
    return shards.quarantine(_lines(spark, root))


def validate_shards_strict(spark: SparkSession, root: str) -> DataFrame:
    """Which shards would stop a fail-fast extraction, and at which line."""
    return shards.validate_strict(_lines(spark, root))


def shard_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-shard profile of fetched lines, showing the skew across shards."""
    return shards.line_stats(_lines(spark, root))


def repeated_shard_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines found at two or more positions across all shards."""
    return shards.repeated_lines(_lines(spark, root))


def approx_distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: usable lines and an estimate of their distinct texts (HyperLogLog++, 1% error)."""
    return shards.approx_distinct_texts(_lines(spark, root))


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of usable text length, for sizing tokenizer batches."""
    return shards.approx_length_quantiles(_lines(spark, root))


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    """An exact, repeatable 1-in-20 sample (seed 0) of the shards that hold lines, in draw order."""
    per_shard = _lines(spark, root).groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"))
    return sampling.sample_exact(per_shard, "shard", one_in=20, seed=0).select("shard", "pos", "n_lines")


WRITE_JSONL_SHARDS_SQL = f"""
SELECT shard, replace(shard, '.jsonl.zst', '.jsonl') AS file_name, count(*) AS n_records,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM ({EXTRACT_TEXT_SHARDS_SQL}) GROUP BY shard
"""


def extract_text_shards(spark: SparkSession, root: str) -> DataFrame:
    """Whole extraction: text-only JSON lines per shard in line order, bad lines quarantined, counts reported.

    Writes ``records/<shard>.jsonl`` (one per shard with kept rows),
    ``quarantine/`` (bad lines with their reason) and ``report/`` (per
    shard kept, blank and quarantined counts) under a fresh folder, and
    returns the kept records.
    """
    lines = _lines(spark, root)
    out = fresh_dir(spark, "extract-text")
    records = jsonl.extract_shards(lines, out)
    return records


def write_jsonl_shards(spark: SparkSession, root: str, compression: str = "none") -> DataFrame:
    """Text records written back as one JSON-lines file per source shard, in line order."""
    records = shards.text_records(_lines(spark, root))
    return jsonl.write_jsonl_shards(records, fresh_dir(spark, "jsonl-shards"), compression=compression)


def write_seekable_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every shard rewritten as independent zstd frames of about a megabyte of text, with an index."""
    return seekable.write_seekable_shards(read_table(spark, root, "shard_lines"), fresh_dir(spark, "seekable-shards"))
