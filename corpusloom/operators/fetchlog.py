"""The download log: one row per attempt, retries, throughput, lateness, latest state.

Log rows can be repeated exactly, arrive out of order and late. Every report
here first keeps one row per ``attempt_id`` (repeats are exact copies), then
aggregates per URL or per worker and day. The aggregates are partial on the
map side, so a URL or worker with a third of all attempts costs one small
row per task before the shuffle. Times are read as microseconds since the
epoch, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.functions.urls import normalize_url

FAILED_STATUSES = ("http_503", "http_404", "timeout", "conn_reset")
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def attempts(log: DataFrame) -> DataFrame:
    """One row per attempt: exact repeated log rows removed."""
    return log.dropDuplicates(["attempt_id"])


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds as a double; null if either is null."""
    return ((F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(float(MICROS_PER_SECOND)))


def utc_date(ts: str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def clean_fetch_log(log: DataFrame) -> DataFrame:
    """Canonical log: one row per attempt, its duration and whether it was cut off."""
    a = attempts(log)
    return a.select(
        "attempt_id", "url", "dest_name", "worker", "attempt", "started_at", "finished_at", "status", "n_bytes",
        "sha256", "logged_at",
        seconds_between("started_at", "finished_at").alias("seconds"),
        F.col("status").isNull().alias("cut"),
    )


def retry_stats(log: DataFrame) -> DataFrame:
    """Per URL: attempts and how they ended, largest try number, good bytes, last status."""
    a = attempts(log)
    st = F.col("status")
    last = F.max(F.struct(F.col("started_at"), F.col("attempt_id"), st.alias("s")))
    return a.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(st == "ok").alias("n_ok"),
        F.count_if(st == "partial").alias("n_partial"),
        F.count_if(st.isin(*FAILED_STATUSES)).alias("n_failed"),
        F.count_if(st.isNull()).alias("n_cut"),
        F.max("attempt").alias("max_attempt"),
        F.coalesce(F.sum(F.when(st == "ok", F.col("n_bytes"))), F.lit(0)).cast("long").alias("ok_bytes"),
        last["s"].alias("last_status"),
    )


def worker_daily_throughput(log: DataFrame) -> DataFrame:
    """Per worker and UTC day of finishing: attempts, good attempts, good bytes, mean duration."""
    a = attempts(log).where(F.col("finished_at").isNotNull())
    st = F.col("status")
    return a.groupBy("worker", utc_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_finished"),
        F.count_if(st == "ok").alias("n_ok"),
        F.coalesce(F.sum(F.when(st == "ok", F.col("n_bytes"))), F.lit(0)).cast("long").alias("ok_bytes"),
        F.avg(seconds_between("started_at", "finished_at")).alias("mean_seconds"),
    )


def late_logs(log: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Attempts logged more than ``max_delay_seconds`` after they ended."""
    a = attempts(log)
    end = F.coalesce(F.col("finished_at"), F.col("started_at"))
    delay = F.unix_micros(F.col("logged_at")) - F.unix_micros(end)
    return (a.where(delay > F.lit(max_delay_seconds * MICROS_PER_SECOND))
            .select("attempt_id", "url", "status",
                    F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("long").alias("delay_seconds")))


def status_latest(log: DataFrame) -> DataFrame:
    """Current state of every URL from its latest attempt (try number, then start, then id)."""
    a = attempts(log)
    order = [F.col("attempt"), F.col("started_at"), F.col("attempt_id")]
    latest = F.max(F.struct(*order, F.col("status").alias("s"), F.col("finished_at").alias("f")))
    ok = F.col("status") == "ok"
    latest_ok = F.max(F.when(ok, F.struct(*order, F.col("n_bytes").alias("b"), F.col("sha256").alias("h"))))
    return a.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        latest["attempt_id"].alias("last_attempt_id"),
        latest["s"].alias("last_status"),
        latest["f"].alias("last_finished_at"),
        latest_ok["b"].alias("ok_bytes"),
        latest_ok["h"].alias("ok_sha256"),
        F.min("started_at").alias("first_started_at"),
        F.coalesce(F.max(ok), F.lit(False)).alias("done"),
    )


def attempts_by_normalized_url(log: DataFrame) -> DataFrame:
    """Per normalized URL: distinct attempts and whether one succeeded."""
    a = attempts(log).withColumn("url", normalize_url("url"))
    return a.groupBy("url").agg(F.count(F.lit(1)).alias("n_attempts"),
                                F.coalesce(F.max(F.col("status") == "ok"), F.lit(False)).alias("fetched"))
