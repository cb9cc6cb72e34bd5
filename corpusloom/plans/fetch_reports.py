"""Reports over the download log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusloom.operators import fetchlog
from corpusloom.session import read_table

# One row per attempt: the promise is that rows with equal attempt_id are copies.
_ATTEMPTS = "(SELECT DISTINCT * FROM fetch_attempts)"

CLEAN_FETCH_LOG_SQL = f"""
SELECT attempt_id, url, dest_name, worker, attempt, started_at, finished_at, status, n_bytes, sha256, logged_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds, status IS NULL AS cut
FROM {_ATTEMPTS}
"""

FETCH_RETRY_STATS_SQL = f"""
SELECT url, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'partial') AS n_partial,
       count(*) FILTER (WHERE status IN ('http_503', 'http_404', 'timeout', 'conn_reset')) AS n_failed,
       count(*) FILTER (WHERE status IS NULL) AS n_cut,
       max(attempt) AS max_attempt,
       coalesce(sum(n_bytes) FILTER (WHERE status = 'ok'), 0)::BIGINT AS ok_bytes,
       arg_max_null(status, (started_at, attempt_id)) AS last_status
FROM {_ATTEMPTS} GROUP BY url
"""

WORKER_DAILY_THROUGHPUT_SQL = f"""
SELECT worker, CAST(timezone('UTC', finished_at) AS DATE) AS day, count(*) AS n_finished,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       coalesce(sum(n_bytes) FILTER (WHERE status = 'ok'), 0)::BIGINT AS ok_bytes,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS mean_seconds
FROM {_ATTEMPTS} WHERE finished_at IS NOT NULL GROUP BY ALL
"""

LATE_FETCH_LOGS_SQL = f"""
SELECT attempt_id, url, status,
       floor((epoch_us(logged_at) - epoch_us(coalesce(finished_at, started_at))) / 1e6)::BIGINT AS delay_seconds
FROM {_ATTEMPTS}
WHERE epoch_us(logged_at) - epoch_us(coalesce(finished_at, started_at)) > 3600000000::BIGINT
"""

FETCH_STATUS_LATEST_SQL = f"""
SELECT url, count(*) AS n_attempts,
       arg_max(attempt_id, (attempt, started_at, attempt_id)) AS last_attempt_id,
       arg_max_null(status, (attempt, started_at, attempt_id)) AS last_status,
       arg_max_null(finished_at, (attempt, started_at, attempt_id)) AS last_finished_at,
       arg_max_null(n_bytes, (attempt, started_at, attempt_id)) FILTER (WHERE status = 'ok') AS ok_bytes,
       arg_max_null(sha256, (attempt, started_at, attempt_id)) FILTER (WHERE status = 'ok') AS ok_sha256,
       min(started_at) AS first_started_at,
       coalesce(bool_or(status = 'ok'), false) AS done
FROM {_ATTEMPTS} GROUP BY url
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_attempts")


def clean_fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """Canonical download log: one row per attempt with its duration and whether it was cut off."""
    return fetchlog.clean_fetch_log(_log(spark, root))


def fetch_retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per shard URL: attempts, how they ended and the last status, to find flaky or dead shards."""
    return fetchlog.retry_stats(_log(spark, root))


def worker_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Daily download throughput per worker."""
    return fetchlog.worker_daily_throughput(_log(spark, root))


def late_fetch_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows that arrived more than an hour after the attempt they describe ended."""
    return fetchlog.late_logs(_log(spark, root), 3600)


def fetch_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current download state of every URL from its latest attempt."""
    return fetchlog.status_latest(_log(spark, root))
