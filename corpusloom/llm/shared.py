"""What several operators of this subpackage need: staged tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.session import fresh_dir


def staged(df: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once into the cluster's shared folder and read it back.

    Later jobs read the files instead of computing the rows again, also after
    executors are lost. ``rows_per_file`` limits the rows of a file, if above 0.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from every id that occurs in ``edges``: rows ``(id, component_id)``.

    ``a`` and ``b`` are non-null longs. Each round points every id and its
    larger neighbours at its smallest neighbour, then does the same among the
    smaller neighbours, until the edges are stars around the smallest ids. The
    rounds grow with the logarithm of the longest chain. Neighbours are never
    gathered in one place: a round is aggregates by id and joins on id, so an
    id with very many neighbours is one more row to aggregate per task.
    """
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = staged(edges, "edges")
    before = None
    while True:
        # every id's larger neighbours move to the smallest id around it
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        # every id and its smaller neighbours move to the smallest of these
        large = staged(large.where("u > v").distinct(), "edges")
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = staged(small.where("u > v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long")), F.count_distinct("u")).first()
        # stars: every id has one edge, and no round changes them
        if now == before and now[0] == now[2]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        before = now


# Keys with more than this share of all rows are joined apart from the others.
HEAVY_SHARE = 0.001


def joined_to_unique(rows: DataFrame, others: DataFrame, keys: list[str], matches: str, value: str) -> DataFrame:
    """``rows`` with column ``value`` of the row in ``others`` that has the same keys; all have one.

    ``others`` has each key once, and in ``matches`` how many of ``rows`` have it. A key
    with more than a thousandth of all rows would fill one task of a shuffle.
    There are fewer than a thousand of these, so they are sent to all tasks.
    """
    limit = HEAVY_SHARE * rows.count()
    heavy = F.broadcast(others.where(F.col(matches) > limit).select(*keys, value))
    rest = others.where(F.col(matches) <= limit).select(*keys, value)
    return rows.join(heavy, keys).unionByName(rows.join(heavy, keys, "left_anti").join(rest, keys))
