"""Reports and manifests over the shard link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusloom.operators import links
from corpusloom.plans.shard_reports import CLASSIFIED_LINES_SQL
from corpusloom.session import fresh_dir, read_table
from corpusloom.sources.files import write_named_text_files

# SQL forms of the link-line rules (see corpusloom.functions.urls), for DuckDB.
_TRIM = r"regexp_replace(line, '^\s+|\s+$', '', 'g')"
_RAW = rf"string_split_regex({_TRIM}, '\s+')[1]"
_STRIP = "(CASE WHEN suffix({u}, '?download=true') THEN left({u}, length({u}) - 14) ELSE {u} END)"
_HEAD = "regexp_extract({u}, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1)"
_LAST3 = "array_to_string(string_split({u}, '/')[-least(len(string_split({u}, '/')), 3):], '{sep}')"


def _norm(u: str) -> str:
    s = _STRIP.format(u=u)
    return f"(lower({_HEAD.format(u=s)}) || substr({s}, length({_HEAD.format(u=s)}) + 1))"


# Non-blank link lines with the URL as written, normalized, and the processed destination.
LINK_ROWS_SQL = rf"""
SELECT list_file, line_no, {_RAW} AS raw_url, {_norm(_RAW)} AS url,
       CASE WHEN starts_with(list_file, 'processed_links')
            THEN string_split_regex({_TRIM}, '\s+')[-1] END AS dest,
       CASE WHEN starts_with(list_file, 'processed_links') THEN 'processed'
            WHEN starts_with(list_file, 'links') THEN 'plain' END AS kind
FROM link_lines WHERE NOT regexp_matches(line, '^\s*$')
"""

CHECK_UNIQUE_SQL = f"""
WITH r AS ({LINK_ROWS_SQL})
SELECT list_file, count(*) AS n_lines, count(DISTINCT raw_url) AS n_distinct,
       count(*) - count(DISTINCT raw_url) AS n_repeated, count(*) = count(DISTINCT raw_url) AS is_unique
FROM r GROUP BY list_file
"""

REPEATED_LINKS_SQL = f"""
WITH r AS ({LINK_ROWS_SQL})
SELECT list_file, url, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       count(DISTINCT raw_url) AS n_spellings
FROM r GROUP BY list_file, url HAVING count(*) >= 2
"""

SHARD_FILENAME_SQL = f"""
WITH r AS (SELECT list_file, line_no, raw_url AS url,
                  {_LAST3.format(u=_STRIP.format(u="raw_url"), sep="_")} AS file_name
           FROM ({LINK_ROWS_SQL}) WHERE starts_with(list_file, 'links')),
c AS (SELECT list_file, file_name, count(DISTINCT url) AS n FROM r GROUP BY ALL)
SELECT r.list_file, r.line_no, r.url, r.file_name, c.n > 1 AS collides
FROM r JOIN c USING (list_file, file_name)
"""

WRITE_MANIFEST_SQL = f"""
SELECT list_file, line_no, 'processed_links' || substr(list_file, 6) AS out_file,
       raw_url || ' ' || {_LAST3.format(u=_STRIP.format(u="raw_url"), sep="_")} AS line
FROM ({LINK_ROWS_SQL}) WHERE starts_with(list_file, 'links')
"""

_G = r"regexp_extract(p[1], '^global-shard_([0-9]+)_of_10$', 1)"
_L = r"regexp_extract(p[2], '^local-shard_([0-9]+)_of_10$', 1)"
_F = r"regexp_extract(p[3], '^shard_([0-9]+)_processed\.jsonl\.zst$', 1)"

DECODE_LINK_URLS_SQL = f"""
WITH u AS (SELECT DISTINCT url FROM ({LINK_ROWS_SQL})),
p AS (SELECT url, string_split(url, '/')[-least(len(string_split(url, '/')), 3):] AS p FROM u),
d AS (SELECT url, len(p) = 3 AS enough,
             TRY_CAST(NULLIF({_G}, '') AS BIGINT) AS g, TRY_CAST(NULLIF({_L}, '') AS BIGINT) AS l,
             TRY_CAST(NULLIF({_F}, '') AS BIGINT) AS f FROM p),
v AS (SELECT *, coalesce(enough AND g BETWEEN 1 AND 10 AND l BETWEEN 0 AND 9 AND f BETWEEN 0 AND 278, false)
             AS valid FROM d)
SELECT url, CASE WHEN valid THEN g::INT END AS global_id, CASE WHEN valid THEN l::INT END AS local_id,
       CASE WHEN valid THEN f::INT END AS file_id,
       CASE WHEN valid THEN (g - 1) * 2790 + l * 279 + f END::BIGINT AS shard_id, valid
FROM v
"""

LINKS_WITHOUT_LINES_SQL = f"""
WITH r AS ({LINK_ROWS_SQL}),
u AS (SELECT url, {_LAST3.format(u="url", sep="/")} AS shard, count(DISTINCT list_file) AS n_lists
      FROM r GROUP BY url)
SELECT url, shard, n_lists FROM u WHERE shard NOT IN (SELECT DISTINCT shard FROM shard_lines)
"""

LINK_LIST_MISMATCH_SQL = f"""
WITH r AS (SELECT *, CASE WHEN starts_with(list_file, 'processed_links_') THEN substr(list_file, 17)
                          WHEN starts_with(list_file, 'links_') THEN substr(list_file, 7) END AS pair
           FROM ({LINK_ROWS_SQL}) WHERE kind IS NOT NULL),
g AS (SELECT pair, url, bool_or(kind = 'plain') AS in_plain, bool_or(kind = 'processed') AS in_processed,
             bool_and(dest = {_LAST3.format(u="url", sep="_")}) FILTER (WHERE kind = 'processed') AS dest_ok
      FROM r WHERE pair IS NOT NULL GROUP BY pair, url)
SELECT pair, url, in_plain, in_processed, dest_ok FROM g
WHERE NOT in_plain OR NOT in_processed OR NOT coalesce(dest_ok, true)
"""

FETCH_RESUME_PLAN_SQL = f"""
WITH r AS (SELECT * FROM ({LINK_ROWS_SQL}) WHERE starts_with(list_file, 'processed_links')),
l AS (SELECT url, min(dest) AS dest_name, count(*) AS n_listed FROM r GROUP BY url),
a AS (SELECT {_norm("url")} AS url, count(*) AS n_attempts, coalesce(bool_or(status = 'ok'), false) AS fetched
      FROM (SELECT DISTINCT * FROM fetch_attempts) GROUP BY 1)
SELECT l.url, l.dest_name, l.n_listed, coalesce(a.n_attempts, 0) AS n_attempts,
       coalesce(a.fetched, false) AS fetched, NOT coalesce(a.fetched, false) AS needs_fetch
FROM l LEFT JOIN a USING (url)
"""

SHARD_COVERAGE_REPORT_SQL = f"""
WITH u AS (SELECT DISTINCT url, {_LAST3.format(u="url", sep="/")} AS shard FROM ({LINK_ROWS_SQL})),
a AS (SELECT {_norm("url")} AS url, bool_or(status = 'ok') AS fetched FROM fetch_attempts GROUP BY 1),
c AS (SELECT shard, count(*) AS n_lines, count(*) FILTER (WHERE status = 'ok') AS n_ok
      FROM ({CLASSIFIED_LINES_SQL}) GROUP BY shard),
j AS (SELECT u.url, u.shard, coalesce(a.fetched, false) AS fetched, coalesce(c.n_lines, 0) AS n_lines,
             coalesce(c.n_ok, 0) AS n_ok
      FROM u LEFT JOIN a USING (url) LEFT JOIN c USING (shard))
SELECT url, shard, fetched, n_lines, n_ok,
       CASE WHEN NOT fetched AND n_lines = 0 THEN 'missing' WHEN fetched AND n_lines = 0 THEN 'fetched_empty'
            WHEN NOT fetched THEN 'unfetched_lines' ELSE 'ready' END AS state
FROM j
"""


def _links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_lines")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Lines and distinct URLs per link list, so a list with a repeated URL is rejected before downloading."""
    return links.check_unique(_links(spark, root))


def repeated_links(spark: SparkSession, root: str) -> DataFrame:
    """The URLs that repeat within a link list, with how often, where and under how many spellings."""
    return links.repeated_links(_links(spark, root))


def shard_filename(spark: SparkSession, root: str) -> DataFrame:
    """Local file name of every linked shard, flagging names that two different URLs would share."""
    return links.shard_filenames(_links(spark, root))


def decode_link_urls(spark: SparkSession, root: str) -> DataFrame:
    """Grid coordinates and shard id of every listed URL, flagging off-grid or malformed ones."""
    return links.decode_link_urls(_links(spark, root))


def links_without_lines(spark: SparkSession, root: str) -> DataFrame:
    """Listed shards without any fetched line: downloads that are missing or empty."""
    return links.links_without_lines(_links(spark, root), read_table(spark, root, "shard_lines"))


def link_list_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Differences between each plain link list and its processed counterpart."""
    return links.link_list_mismatch(_links(spark, root))


def shard_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listed shard: listed, fetched, lines present and lines usable."""
    return links.shard_coverage(_links(spark, root), read_table(spark, root, "fetch_attempts"),
                                read_table(spark, root, "shard_lines"))


def fetch_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """After a stopped download run: which processed-list shards are fetched, which still need fetching."""
    return links.resume_plan(_links(spark, root), read_table(spark, root, "fetch_attempts"))


def write_manifests(manifest: DataFrame, out_dir: str) -> DataFrame:
    """Write each ``out_file`` of a manifest as a text file, lines in ``line_no`` order.

    Fails before writing anything if two distinct URLs of one manifest map
    to the same destination name.
    """
    links.stop_for(links.dest_collisions(manifest), "destination names collide")
    return write_named_text_files(manifest, out_dir, name_col="out_file", order_col="line_no", line_col="line")


def write_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Turn plain link lists into ``URL DEST`` manifests and write one file per processed list."""
    manifest = links.manifest_lines(_links(spark, root))
    write_manifests(manifest, fresh_dir(spark, "manifests"))
    return manifest
