"""Reports over the cache of prepared corpora and the requests made against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusloom.operators import cache
from corpusloom.session import read_table

_MATCH = " AND ".join(
    f"r.{c} IS NOT DISTINCT FROM e.{c}" if c == "finetune_ratio" else f"r.{c} = e.{c}" for c in cache.CONFIG_COLS)
_CFG = ", ".join(cache.CONFIG_COLS)
_CFG_EQ = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in cache.CONFIG_COLS)

# The full-configuration lookup stated plainly in SQL: every matching (request, entry) pair, best first.
CACHE_HITS_SQL = f"""
WITH cand AS (
  SELECT r.request_id, e.entry_dir,
         row_number() OVER (PARTITION BY r.request_id ORDER BY e.manifest_at DESC, e.entry_dir) AS rn
  FROM build_requests r JOIN cache_entries e
    ON {_MATCH} AND e.manifest_at IS NOT NULL AND e.manifest_at <= r.requested_at)
SELECT r.request_id, c.entry_dir IS NOT NULL AS hit, c.entry_dir
FROM build_requests r LEFT JOIN cand c ON c.request_id = r.request_id AND c.rn = 1
"""

CACHE_LOOKUP_SQL = CACHE_HITS_SQL

STALE_CACHE_HITS_SQL = f"""
WITH full_hits AS ({CACHE_HITS_SQL}),
partial AS (
  SELECT r.request_id, count(e.entry_dir) AS n
  FROM build_requests r LEFT JOIN cache_entries e
    ON r.tokenizer = e.tokenizer AND r.val_ratio = e.val_ratio AND r.seed = e.seed AND r.add_eos = e.add_eos
   AND e.created_at <= r.requested_at
  GROUP BY r.request_id)
SELECT p.request_id, p.n > 0 AS partial_hit, f.hit AS full_hit, p.n > 0 AND NOT f.hit AS stale,
       p.n::BIGINT AS n_partial_entries
FROM partial p JOIN full_hits f USING (request_id)
"""

INCOMPLETE_CACHE_ENTRIES_SQL = f"""
SELECT a.entry_dir, a.created_at,
       coalesce(bool_or(b.manifest_at IS NOT NULL), false) AS has_finished_twin,
       count(b.entry_dir)::BIGINT AS n_twins
FROM cache_entries a LEFT JOIN cache_entries b ON {_CFG_EQ} AND a.entry_dir <> b.entry_dir
WHERE a.manifest_at IS NULL
GROUP BY a.entry_dir, a.created_at
"""

CACHE_CONFIG_GROUPS_SQL = f"""
WITH hits AS ({CACHE_HITS_SQL}),
cfg AS (SELECT {_CFG} FROM cache_entries UNION SELECT {_CFG} FROM build_requests),
ent AS (SELECT {_CFG}, count(*) AS n_entries, count(manifest_at) AS n_finished FROM cache_entries GROUP BY ALL),
req AS (SELECT {", ".join("r." + c for c in cache.CONFIG_COLS)}, count(*) AS n_requests,
               count(*) FILTER (WHERE h.hit) AS n_hits
        FROM build_requests r JOIN hits h USING (request_id) GROUP BY ALL)
SELECT {", ".join("a." + c for c in cache.CONFIG_COLS)},
       coalesce(b.n_entries, 0)::BIGINT AS n_entries, coalesce(b.n_finished, 0)::BIGINT AS n_finished,
       coalesce(c.n_requests, 0)::BIGINT AS n_requests, coalesce(c.n_hits, 0)::BIGINT AS n_hits
FROM cfg a LEFT JOIN ent b ON {_CFG_EQ}
LEFT JOIN req c ON {_CFG_EQ.replace("b.", "c.")}
"""

REBUILD_PLAN_SQL = f"""
WITH hits AS ({CACHE_HITS_SQL}),
missed AS (SELECT {", ".join("r." + c for c in cache.CONFIG_COLS)}, count(*) AS n_missed,
                  min(r.requested_at) AS first_missed_at
           FROM build_requests r JOIN hits h USING (request_id) WHERE NOT h.hit GROUP BY ALL),
open_ AS (SELECT {_CFG}, count(*) AS n_open FROM cache_entries WHERE manifest_at IS NULL GROUP BY ALL)
SELECT {", ".join("a." + c for c in cache.CONFIG_COLS)}, a.n_missed::BIGINT AS n_missed, a.first_missed_at,
       coalesce(b.n_open > 0, false) AS has_unfinished_entry
FROM missed a LEFT JOIN open_ b ON {_CFG_EQ}
"""


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "build_requests"), read_table(spark, root, "cache_entries")


def cache_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For every build request: can a finished cached corpus of its exact configuration serve it, and which."""
    requests, entries = _tables(spark, root)
    return cache.cache_hits(requests, entries)


def stale_cache_hits(spark: SparkSession, root: str) -> DataFrame:
    """Requests that a cache keyed by only (tokenizer, val_ratio, seed, add_eos) would serve wrongly."""
    requests, entries = _tables(spark, root)
    return cache.stale_hits(requests, entries)


def incomplete_cache_entries(spark: SparkSession, root: str) -> DataFrame:
    """Cache directories whose build never finished, and whether a finished twin makes them removable."""
    _, entries = _tables(spark, root)
    return cache.incomplete_entries(entries)


def cache_config_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per configuration: entries built and finished, requests made and served."""
    requests, entries = _tables(spark, root)
    return cache.config_groups(requests, entries)


def rebuild_plan(spark: SparkSession, root: str) -> DataFrame:
    """Configurations that requests need built because no finished entry served them."""
    requests, entries = _tables(spark, root)
    return cache.rebuild_plan(requests, entries)
