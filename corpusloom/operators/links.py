"""Shard link lists: uniqueness gates, repeats, local names, manifests, coverage.

Two kinds of list exist: plain ``links_X`` lists of URLs and processed
``processed_links_X`` lists of ``URL DEST`` lines. Every report starts from
:func:`link_rows`, which trims lines, drops blank ones and splits fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.functions import jsonline
from corpusloom.functions.urls import (PLAIN_PREFIX, PROCESSED_PREFIX, dest_name, first_field, grid_coordinates,
                                       is_blank, last_field, last_parts, list_pair, normalize_url, shard_path,
                                       strip_download_suffix)
from corpusloom.operators.fetchlog import attempts_by_normalized_url
from corpusloom.session import fresh_dir


class ManifestError(ValueError):
    """A link list or manifest breaks a rule that must hold before downloading."""


def link_rows(link_lines: DataFrame) -> DataFrame:
    """Non-blank link lines with ``raw_url`` (as written), ``url`` (normalized) and ``dest``.

    ``dest`` is the last field of a processed line and null in a plain list.
    """
    processed = F.col("list_file").startswith(PROCESSED_PREFIX)
    return (link_lines.where(~is_blank("line"))
            .select("list_file", "line_no",
                    first_field("line").alias("raw_url"),
                    normalize_url(first_field("line")).alias("url"),
                    F.when(processed, last_field("line")).alias("dest"),
                    F.when(processed, F.lit("processed"))
                    .when(F.col("list_file").startswith(PLAIN_PREFIX), F.lit("plain")).alias("kind")))


def check_unique(link_lines: DataFrame) -> DataFrame:
    """Per list: non-blank lines, distinct URLs as written, repeats, and the verdict."""
    rows = link_rows(link_lines)
    per = rows.groupBy("list_file").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.count_distinct("raw_url").alias("n_distinct"))
    return per.select("list_file", "n_lines", "n_distinct",
                      (F.col("n_lines") - F.col("n_distinct")).alias("n_repeated"),
                      (F.col("n_lines") == F.col("n_distinct")).alias("is_unique"))


def stop_for(offenders: DataFrame, what: str) -> None:
    """Fail if ``offenders`` has rows: all are written to the shared folder, and the error names it and the first."""
    first = offenders.head(5)
    if first:
        path = fresh_dir(offenders.sparkSession, "rejected-links")
        offenders.write.parquet(path)
        named = "; ".join(" ".join(", ".join(v) if isinstance(v, list) else str(v) for v in r) for r in first)
        raise ManifestError(f"{offenders.sparkSession.read.parquet(path).count()} {what}, listed in {path}: {named}")


def assert_unique(link_lines: DataFrame) -> DataFrame:
    """Gate: fail if any list repeats a URL, with all of them written down; else return the counts."""
    counts = check_unique(link_lines)
    rows = link_rows(link_lines)
    stop_for(rows.groupBy("list_file", "raw_url").agg(F.concat(F.lit("x"), F.count("*")).alias("times"))
             .where("times != 'x1'").orderBy("list_file", "raw_url"), "URLs repeat in a link list")
    return counts


def repeated_links(link_lines: DataFrame) -> DataFrame:
    """URLs (normalized) listed two or more times in one list, with where and how spelled."""
    rows = link_rows(link_lines)
    per = rows.groupBy("list_file", "url").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count_distinct("raw_url").alias("n_spellings"))
    return per.where(F.col("n_lines") >= 2)


def shard_filenames(link_lines: DataFrame) -> DataFrame:
    """Local file name of every plain-list URL, flagging names two different URLs share."""
    rows = (link_rows(link_lines).where(F.col("list_file").startswith(PLAIN_PREFIX))
            .select("list_file", "line_no", F.col("raw_url").alias("url"), dest_name("raw_url").alias("file_name")))
    clash = (rows.groupBy("list_file", "file_name").agg(F.count_distinct("url").alias("_n_urls")))
    return (rows.join(clash, ["list_file", "file_name"])
            .select("list_file", "line_no", "url", "file_name", (F.col("_n_urls") > 1).alias("collides")))


def manifest_lines(link_lines: DataFrame) -> DataFrame:
    """Processed-list lines ``URL DEST`` for every non-blank plain-list line, repeats kept."""
    rows = link_rows(link_lines).where(F.col("list_file").startswith(PLAIN_PREFIX))
    out_file = F.concat(F.lit(PROCESSED_PREFIX), F.substring("list_file", len(PLAIN_PREFIX) + 1, 1 << 30))
    return rows.select("list_file", "line_no", out_file.alias("out_file"),
                       F.concat_ws(" ", "raw_url", dest_name("raw_url")).alias("line"))


def dest_collisions(manifest: DataFrame) -> DataFrame:
    """Destinations that two distinct URLs of one manifest would both write; a download suffix makes no other URL."""
    parts = manifest.select("out_file", F.split("line", " ").alias("_f"))
    pairs = parts.select("out_file", strip_download_suffix(F.col("_f")[0]).alias("url"), F.element_at("_f", -1).alias("dest"))
    # two example URLs (smallest, largest) per clash: bounded however many URLs share a destination
    return (pairs.groupBy("out_file", "dest").agg(F.count_distinct("url").alias("n_urls"),
                                                  F.array(F.min("url"), F.max("url")).alias("urls"))
            .where(F.col("n_urls") > 1))


def decode_link_urls(link_lines: DataFrame) -> DataFrame:
    """Every distinct normalized URL with its grid coordinates and validity."""
    urls = link_rows(link_lines).select("url").distinct()
    g = grid_coordinates("url")
    return urls.select("url", g["global_id"].alias("global_id"), g["local_id"].alias("local_id"),
                       g["file_id"].alias("file_id"), g["shard_id"].alias("shard_id"), g["valid"].alias("valid"))


def listed_shards(link_lines: DataFrame) -> DataFrame:
    """Distinct normalized URLs of all lists with their shard path and how many lists name them."""
    rows = link_rows(link_lines)
    return rows.groupBy("url").agg(F.count_distinct("list_file").alias("n_lists")).withColumn(
        "shard", shard_path("url"))


def links_without_lines(link_lines: DataFrame, shard_lines: DataFrame) -> DataFrame:
    """Listed shards for which no fetched line exists."""
    listed = listed_shards(link_lines)
    present = shard_lines.select("shard").distinct()
    return listed.join(present, "shard", "left_anti").select("url", "shard", "n_lists")


def link_list_mismatch(link_lines: DataFrame) -> DataFrame:
    """URLs in only one list of a pair, or with processed destinations that break the naming rule."""
    rows = (link_rows(link_lines).where(F.col("kind").isNotNull()).withColumn("pair", list_pair("list_file"))
            .where(F.col("pair").isNotNull()))
    expected = F.array_join(last_parts("url", 3), "_")
    per = rows.groupBy("pair", "url").agg(
        F.max(F.col("kind") == "plain").alias("_p"),
        F.max(F.col("kind") == "processed").alias("_q"),
        F.min(F.when(F.col("kind") == "processed", F.col("dest") == expected)).alias("_ok"))
    out = per.select("pair", "url", F.col("_p").alias("in_plain"), F.col("_q").alias("in_processed"),
                     F.when(F.col("_q"), F.col("_ok")).alias("dest_ok"))
    return out.where(~F.col("in_plain") | ~F.col("in_processed") | ~F.coalesce(F.col("dest_ok"), F.lit(True)))


def shard_line_counts(shard_lines: DataFrame) -> DataFrame:
    """Per shard: rows and rows whose text field yields a string."""
    rec = jsonline.line_record("line")
    return shard_lines.groupBy("shard").agg(F.count(F.lit(1)).alias("n_lines"),
                                            F.count_if(rec["status"] == jsonline.OK).alias("n_ok"))


def shard_coverage(link_lines: DataFrame, fetch_log: DataFrame, shard_lines: DataFrame) -> DataFrame:
    """One row per listed shard: listed, fetched, lines present, lines usable, and a state."""
    listed = listed_shards(link_lines).select("url", "shard")
    fetched = attempts_by_normalized_url(fetch_log).select("url", "fetched")
    counts = shard_line_counts(shard_lines)
    j = listed.join(fetched, "url", "left").join(counts, "shard", "left")
    f = F.coalesce(F.col("fetched"), F.lit(False))
    n = F.coalesce(F.col("n_lines"), F.lit(0)).cast("long")
    state = (F.when(~f & (n == 0), F.lit("missing"))
             .when(f & (n == 0), F.lit("fetched_empty"))
             .when(~f & (n > 0), F.lit("unfetched_lines"))
             .otherwise(F.lit("ready")))
    return j.select("url", "shard", f.alias("fetched"), n.alias("n_lines"),
                    F.coalesce(F.col("n_ok"), F.lit(0)).cast("long").alias("n_ok"), state.alias("state"))


def resume_plan(link_lines: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Shards of the processed lists: fetched already, or still to fetch."""
    rows = link_rows(link_lines).where(F.col("list_file").startswith(PROCESSED_PREFIX))
    listed = rows.groupBy("url").agg(F.min("dest").alias("dest_name"), F.count(F.lit(1)).alias("n_listed"))
    tried = attempts_by_normalized_url(fetch_log)
    j = listed.join(tried, "url", "left")
    fetched = F.coalesce(F.col("fetched"), F.lit(False))
    return j.select("url", "dest_name", "n_listed", F.coalesce(F.col("n_attempts"), F.lit(0)).alias("n_attempts"),
                    fetched.alias("fetched"), (~fetched).alias("needs_fetch"))

