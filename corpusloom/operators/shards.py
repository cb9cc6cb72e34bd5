"""Fetched shard lines: text records, quarantine, strict checks and profiles.

Every line is classified once by :func:`corpusloom.functions.jsonline.line_record`;
the reports below are projections and partial aggregates of that one
classification. Per-shard aggregates combine map-side, so the shard that
holds a tenth of all lines costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.functions import jsonline
from corpusloom.functions.batches import computed_once


def classify(shard_lines: DataFrame) -> DataFrame:
    """Add ``status`` and ``text`` to every raw line."""
    return shard_lines.select("*", computed_once(jsonline.line_record("line")).alias("_rec")).select(
        "*", F.col("_rec.status").alias("status"), F.col("_rec.text").alias("text")).drop("_rec")


def keep_text(shard_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its status and text (null unless ok)."""
    c = classify(shard_lines)
    return c.where(F.col("status") != "blank").select("shard", "line_no", "status", "text")


def text_records(shard_lines: DataFrame) -> DataFrame:
    """Lines that yield a record: ok lines with their text, null_text lines with null."""
    c = classify(shard_lines)
    return c.where(F.col("status").isin(*jsonline.KEPT_STATUSES)).select("shard", "line_no", "text")


def quarantine(shard_lines: DataFrame) -> DataFrame:
    """Lines that cannot yield a record, with the reason and the raw line."""
    c = classify(shard_lines)
    return c.where(F.col("status").isin(*jsonline.BAD_STATUSES)).select(
        "shard", "line_no", F.col("status").alias("reason"), "line")


def validate_strict(shard_lines: DataFrame) -> DataFrame:
    """Per shard: would a fail-fast extraction stop, and at which line."""
    c = classify(shard_lines)
    bad = F.col("status").isin(*jsonline.BAD_STATUSES)
    per = c.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(bad).alias("n_bad"),
        F.count_if(F.col("status") == jsonline.NULL_TEXT).alias("n_null"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line_no"))
    return per.withColumn("passes", F.col("n_bad") == 0)


def extraction_report(shard_lines: DataFrame) -> DataFrame:
    """Per shard: lines kept, blank and quarantined by an extraction."""
    return report_from_classified(classify(shard_lines))


def report_from_classified(c: DataFrame) -> DataFrame:
    """:func:`extraction_report` from lines already classified (``shard, status``)."""
    return c.groupBy("shard").agg(
        F.count_if(F.col("status").isin(*jsonline.KEPT_STATUSES)).alias("n_kept"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status").isin(*jsonline.BAD_STATUSES)).alias("n_quarantined"))


def line_stats(shard_lines: DataFrame) -> DataFrame:
    """Per shard: lines, usable lines, bytes, text size and share of all lines."""
    c = classify(shard_lines)
    ok = F.col("status") == jsonline.OK
    per = c.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok).alias("n_ok"),
        F.sum(F.octet_length("line")).cast("long").alias("line_bytes"),
        F.coalesce(F.sum(F.when(ok, F.char_length("text"))), F.lit(0)).cast("long").alias("text_chars"),
        F.max(F.when(ok, F.char_length("text"))).cast("long").alias("max_text_chars"))
    # one row per shard: a window over this small table gives the grand total
    everything = Window.partitionBy()
    return per.withColumn("share", F.col("n_lines") / F.sum("n_lines").over(everything))


def repeated_lines(shard_lines: DataFrame) -> DataFrame:
    """Raw lines found at two or more positions, keyed by their SHA-256.

    Lines are grouped by their digest, not their text, so the shuffle moves
    64 hex characters per line instead of whole documents.
    """
    clean = jsonline.drop_one_cr("line")
    keyed = (shard_lines.where(~jsonline.blank_line("line"))
             .select(F.sha2(clean, 256).alias("line_sha256"), "shard", "line_no"))
    per = keyed.groupBy("line_sha256").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("shard").alias("n_shards"),
        F.min(F.struct("shard", "line_no")).alias("_first"))
    return per.where(F.col("n_copies") >= 2).select(
        "line_sha256", "n_copies", "n_shards", F.col("_first.shard").alias("first_shard"),
        F.col("_first.line_no").alias("first_line_no"))


def approx_distinct_texts(shard_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per shard: exact usable lines and a HyperLogLog++ estimate of distinct texts."""
    c = classify(shard_lines).where(F.col("status") == jsonline.OK)
    return c.groupBy("shard").agg(F.count(F.lit(1)).alias("n_ok"),
                                  F.approx_count_distinct("text", rsd).cast("double").alias("distinct_texts"))


def approx_length_quantiles(shard_lines: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of usable text length in code points, with the exact count."""
    c = classify(shard_lines).where(F.col("status") == jsonline.OK)
    agg = c.agg(F.percentile_approx(F.char_length("text"), list(qs), accuracy).alias("_v"),
                F.count(F.lit(1)).alias("n"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("chars"))
    return agg.select(F.inline(rows), "n").select(
        F.col("q").cast("double"), F.col("chars").cast("long"), F.col("n").cast("long"))
