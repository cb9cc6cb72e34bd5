"""Selecting and downloading corpus shards: grid, exact draws, link lists, fetch, arrival check."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.functions.urls import DEFAULT_URL_TEMPLATE, GRID_DIMS, decode_shard_id, dest_name, shard_url
from corpusloom.operators import links, sampling
from corpusloom.operators.fetchlog import attempts_by_normalized_url
from corpusloom.plans.link_reports import write_manifests
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources.fetch import fetch_shards


def shard_grid(spark: SparkSession, dims: tuple[int, int, int] = GRID_DIMS,
               template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """Every shard of a grid: ``shard_id, global_id, local_id, file_id, url``."""
    n = dims[0] * dims[1] * dims[2]
    ids = spark.range(n).withColumnRenamed("id", "shard_id")
    coords = decode_shard_id("shard_id", dims)
    out = ids.select("shard_id", coords["global_id"].alias("global_id"), coords["local_id"].alias("local_id"),
                     coords["file_id"].alias("file_id"))
    return out.withColumn("url", shard_url(F.col("global_id"), F.col("local_id"), F.col("file_id"), template))


def sample_links(urls: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """An exact 1-in-``one_in`` sample of distinct URLs in draw order: ``pos, url, dest_name``."""
    sampled = sampling.sample_exact(urls.select("url").distinct(), "url", one_in=one_in, seed=seed)
    return sampled.select("pos", "url", dest_name("url").alias("dest_name"))


def write_link_lists(sample: DataFrame, out_dir: str, name: str = "sample") -> None:
    """Write ``links_<name>.txt`` (URLs) and ``processed_links_<name>.txt`` (``URL DEST``) in draw order.

    Fails before writing if a URL or a destination repeats.
    """
    plain = sample.select(F.lit(f"links_{name}.txt").alias("list_file"), F.col("pos").alias("line_no"),
                          F.col("url").alias("line"))
    links.assert_unique(plain)
    manifest = links.manifest_lines(plain)
    write_manifests(manifest.unionByName(plain.select(F.col("list_file").alias("out_file"), "line_no", "line")
                                         .withColumn("list_file", F.col("out_file"))), out_dir)


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """A draw written once: the checks and writers of link lists read it several times."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _named_shards(link_lines: DataFrame) -> DataFrame:
    """Grid shards that link lists name: ``url, shard_id``.

    Stored before it is filtered: a filter pushed below the URL rules would repeat them many times over.
    """
    decoded = links.decode_link_urls(link_lines).select("url", "shard_id")
    return _stored(decoded, "named-shards").where("shard_id IS NOT NULL")


def grid_manifest(link_lines: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Every grid shard that link lists name, with its place in a seeded draw of one in ``one_in``.

    ``shard_id, global_id, local_id, file_id, url, dest, pos``; of several URLs
    of a shard the smallest counts, and ``pos`` is null for shards not drawn.
    """
    found = _named_shards(link_lines)
    shards = found.groupBy("shard_id").agg(F.min("url").alias("url")).withColumn("_at", decode_shard_id("shard_id"))
    drawn = sampling.sample_exact(shards.select("shard_id"), "shard_id", one_in=one_in, seed=seed)
    return shards.join(drawn, "shard_id", "left").select(
        "shard_id", "_at.global_id", "_at.local_id", "_at.file_id", "url", dest_name("url").alias("dest"), "pos")


def next_round(link_lines: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Draw ``size`` grid shards that no link list names yet, or all that are left if fewer.

    ``shard_id, global_id, local_id, file_id, url, dest, pos`` with ``pos`` in
    draw order. Once the round is in the link lists, the next one has other shards.
    """
    taken = _named_shards(link_lines).select("shard_id").distinct()
    left = shard_grid(link_lines.sparkSession).join(taken, "shard_id", "left_anti")
    drawn = sampling.sample_exact(left, "shard_id", k=size, seed=seed)
    return drawn.select("shard_id", "global_id", "local_id", "file_id", "url", dest_name("url").alias("dest"), "pos")


def fetch_manifest_from_grid(spark: SparkSession, root: str) -> DataFrame:
    """Download manifest of the grid shards that link lists name; the drawn ones are written as link lists."""
    manifest = _stored(grid_manifest(read_table(spark, root, "link_lines")), "grid-manifest")
    write_link_lists(manifest.where("pos IS NOT NULL"), fresh_dir(spark, "grid-links"), "drawn")
    return manifest


def draw_next_shards(spark: SparkSession, root: str) -> DataFrame:
    """The next 1,395 shards to download, one in twenty of the grid, written as a new link list."""
    drawn = _stored(next_round(read_table(spark, root, "link_lines"), size=1395), "next-round")
    write_link_lists(drawn, fresh_dir(spark, "next-shards"), "next")
    return drawn.drop("url")


def download_subset(listed_urls: DataFrame, fetch_log: DataFrame | None, out_dir: str, one_in: int = 20,
                    seed: int = 0, parallelism: int = 8, retries: int = 3, timeout: float = 30.0,
                    source_for=None) -> DataFrame:
    """Whole download job: sample, write both link lists, fetch what is missing, check arrival.

    ``listed_urls`` holds candidate shard URLs. Shards already fetched
    according to ``fetch_log`` are not downloaded again. ``source_for``
    optionally maps the URL column to the address actually fetched (a
    mirror). Returns one row per sampled shard with its fetch status and
    ``arrived``.
    """
    sample = sample_links(listed_urls, one_in, seed)
    write_link_lists(sample, os.path.join(out_dir, "lists"))
    done = (attempts_by_normalized_url(fetch_log).where(F.col("fetched")).select("url").withColumn("_done", F.lit(True))
            if fetch_log is not None else None)
    plan = sample if done is None else sample.join(done, "url", "left")
    plan = plan.withColumn("already_fetched", F.coalesce(F.col("_done") if done is not None else F.lit(False),
                                                        F.lit(False)))
    todo = plan.where(~F.col("already_fetched"))
    fetch_from = todo.select(F.col("url").alias("_listed"), "dest_name",
                             (source_for(F.col("url")) if source_for else F.col("url")).alias("url"))
    results = fetch_shards(fetch_from, os.path.join(out_dir, "shards"), parallelism, retries, timeout)
    results_path = os.path.join(out_dir, "fetch_results")
    results.write.mode("errorifexists").parquet(results_path)
    fetched = plan.sparkSession.read.parquet(results_path).select(
        "dest_name", "status", "n_bytes", "sha256", "attempts")
    out = plan.join(fetched, "dest_name", "left")
    arrived = F.col("already_fetched") | F.coalesce(F.col("status").isin("ok", "exists"), F.lit(False))
    return out.select("pos", "url", "dest_name", "already_fetched", "status", "n_bytes", "sha256",
                      arrived.alias("arrived"))
