"""JSON-lines shards: text extraction, per-shard writers, and readers that keep file and line.

Readers keep provenance: every row carries its file and its 0-based line
in that file. Spark's scan has no line index, so a row id is captured on
the scan (``monotonically_increasing_id`` grows by one per row within a
task) together with the split's byte offset in its file; a line's number is
its offset from the first row of its split plus the lines of the file's
earlier splits, taken from a table of one row per split. Lines are split at
``\\n`` only, so a raw U+2028 or a lone CR inside a string never cuts a line.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from corpusloom.functions import jsonline
from corpusloom.functions.batches import computed_once
from corpusloom.operators import shards
from corpusloom.sources.files import write_files

SHARD_SUFFIX = ".jsonl.zst"

# Line numbers per piece when a shard's text file is written by several tasks: about 80 MB of web text.
LINES_PER_PIECE = 1 << 15
TEXT_SUFFIX = ".jsonl"


def text_file_name(shard: str | F.Column, compression: str = "none") -> F.Column:
    """Output name of a shard's text file: ``.jsonl.zst`` becomes ``.jsonl`` (plus ``.zst`` if compressed)."""
    shard = F.col(shard) if isinstance(shard, str) else shard
    name = F.regexp_replace(shard, r"\.jsonl\.zst$", TEXT_SUFFIX)
    return F.concat(name, F.lit(".zst")) if compression == "zstd" else name


def text_json(text: str | F.Column) -> F.Column:
    """``{"text": ...}`` as one JSON line; null text is written as JSON null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.to_json(F.struct(text.alias("text")), {"ignoreNullFields": "false"})


def write_jsonl_shards(records: DataFrame, path: str, compression: str = "none",
                       shard_col: str = "shard", piece_lines: int = LINES_PER_PIECE) -> DataFrame:
    """One JSON-lines file per shard, records in ``line_no`` order; shards without records get none.

    A shard's records are written as pieces of ``piece_lines`` line numbers
    by separate tasks (a zstd piece is one frame), each under a temporary
    name, and joined in order into the shard's file, which becomes visible
    only when complete; a shard holding a large share of all lines is not
    written by one task. Returns ``shard, file_name, n_records,
    first_line_no, last_line_no`` computed by Spark from the records.
    """
    rows = records.select(text_file_name(shard_col, compression).alias("name"), text_json("text").alias("data"),
                          "line_no")
    write_files(rows, path, "line_no", payload="text", compression=compression, piece_span=piece_lines)
    return records.groupBy(shard_col).agg(
        F.count(F.lit(1)).alias("n_records"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no")).select(
        shard_col, text_file_name(shard_col, compression).alias("file_name"), "n_records", "first_line_no",
        "last_line_no")


def extract_shards(shard_lines: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Extraction job: text records per shard, quarantine and per-shard counts, under ``path``.

    Every line is parsed once: the classified lines (status, text, and the
    raw line only where it is quarantined) are written to ``classified/``,
    and the records, the quarantine and the report are all read from that
    table, so JSON parsing, the costly step, is not repeated per output.
    Returns the kept records ``shard, line_no, text`` (ok and null text).
    """
    spark = shard_lines.sparkSession
    bad = F.col("status").isin(*jsonline.BAD_STATUSES)
    (shards.classify(shard_lines)
     .select("shard", "line_no", "status", "text", F.when(bad, F.col("line")).alias("line"))
     .write.mode("errorifexists").parquet(os.path.join(path, "classified")))
    classified = spark.read.parquet(os.path.join(path, "classified"))
    kept = classified.where(F.col("status").isin(*jsonline.KEPT_STATUSES)).select("shard", "line_no", "text")
    write_jsonl_shards(kept, os.path.join(path, "records"), compression)
    (classified.where(bad).select("shard", "line_no", F.col("status").alias("reason"), "line")
     .write.mode("errorifexists").parquet(os.path.join(path, "quarantine")))
    shards.report_from_classified(classified).write.mode("errorifexists").parquet(os.path.join(path, "report"))
    return kept


def _decoded(uri: F.Column) -> F.Column:
    """A scanned file URI with its percent escapes decoded; a plus sign stays one."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _numbered_lines(spark: SparkSession, reader) -> DataFrame:
    """Lines with ``_file`` (URI), ``_line`` (0-based in file) and ``value``.

    A file split is read by one task, front to back, and the row id grows
    by one per row within a task, so a line's number is its row id minus
    the first row id of its split, plus the lines of the file's earlier
    splits. Those bases come from one row per split (a small table joined
    back), so numbering needs no shuffle or sort of the lines themselves.
    """
    raw = reader.select(
        F.col("value"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_rid"))
    per_split = raw.groupBy("_file", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_split.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    return (raw.join(bases, ["_file", "_block"])
            .select("value", "_file", "_block", (F.col("_rid") - F.col("_first") + F.col("_base")).alias("_line")))


def read_jsonl_zst(spark: SparkSession, folder: str, glob: str = "*" + SHARD_SUFFIX,
                   lenient: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read a flat folder of zstd JSON-lines files: ``file, line, text`` plus per-file unparsed counts.

    Only files matching ``glob`` directly in ``folder`` are read; other
    files and subfolders are ignored. ``line`` counts blank lines too.
    Lines that are not JSON objects give no row; in strict mode (``lenient
    = False``) any such line fails the job. Returns ``(rows, unparsed)``.
    """
    reader = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "false")
              .option("lineSep", "\n").text(folder))
    lines = _numbered_lines(spark, reader)
    rec = lines.select(_decoded(F.element_at(F.split("_file", "/"), -1)).alias("file"), F.col("_line").alias("line"),
                       computed_once(jsonline.object_text("value")).alias("r"))
    parsed = rec.select("file", "line", F.col("r.kind").alias("kind"), F.col("r.text").alias("text"))
    bad = parsed.where(F.col("kind") == "unparsed")
    if not lenient:
        parsed = parsed.withColumn("text", F.when(F.col("kind") == "unparsed",
                                                  F.raise_error(F.concat(F.lit("bad JSON line in "), F.col("file"),
                                                                         F.lit(" at "), F.col("line")))
                                                  .cast("string")).otherwise(F.col("text")))
    rows = parsed.where(F.col("kind") == "object").select("file", "line", "text")
    unparsed = bad.groupBy("file").agg(F.count(F.lit(1)).alias("n_unparsed"))
    return rows, unparsed


def _path_key(path: str) -> str:
    """A given path as the scan reports it, without a local ``file:`` scheme."""
    if path.startswith("file:"):
        path = path.removeprefix("file:").removeprefix("//")
    if "://" in path:
        return path
    return str(Path(path).resolve())


def read_jsonl(spark: SparkSession, paths: Sequence[str], schema: str = "text string",
               split: str = "train") -> DataFrame:
    """Read given JSON-lines files under ``schema`` into one split, with ``file`` (as given) and ``line``.

    Strings take numbers as written and other values as JSON; other types are
    cast. A line that is not a JSON object fails the job.
    """
    # the scan reports each file as a URI; map it back to the path as given (one row per given path),
    # comparing local files by absolute path and others by their decoded URI
    given = spark.createDataFrame([(_path_key(p), p) for p in paths], "_key string, file string")
    reader = spark.read.option("lineSep", "\n").text(list(paths))
    scanned_key = _decoded(F.regexp_replace(F.col("_file"), r"^file:(//)?", ""))
    lines = _numbered_lines(spark, reader).join(given, scanned_key == F.col("_key"), "left")
    wanted = StructType.fromDDL(schema)
    parsed = lines.select(F.coalesce(F.col("file"), F.col("_file")).alias("file"), F.col("_line").alias("line"),
                          computed_once(jsonline.record_fields("value", wanted.names)).alias("r"))

    def typed(field: StructField) -> F.Column:
        value = F.col("r")[field.name]
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        return (F.from_json(value, field.dataType, {"mode": "FAILFAST"}) if nested else value.cast(field.dataType)).alias(field.name)

    return parsed.select(F.lit(split).alias("split"), "file", "line", *map(typed, wanted.fields))
