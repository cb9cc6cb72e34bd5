"""Fetching shard files to their destination names, as a Spark job.

The manifest is repartitioned into ``parallelism`` tasks, which bounds how
many downloads run at once across the cluster. Each task copies its URLs
one by one, then tries those that failed again after one wait for all of
them. A body streams to a hidden, attempt-unique file that is
renamed to the destination only when complete, so a retried or duplicated
task never exposes a partial file; a destination that already exists is
kept and reported, which makes a rerun after a stop resume where it left
off. Every URL yields one status row with size and SHA-256.
"""

from __future__ import annotations

import hashlib
import os
import time
import urllib.request
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from corpusloom.session import ship_package

FETCH_SCHEMA = ("url string, dest_name string, path string, status string, n_bytes bigint, sha256 string, "
                "attempts int, error string")

CHUNK_BYTES = 1 << 20


def _digest(path: str) -> tuple[int, str]:
    h = hashlib.sha256()
    n = 0
    with open(path, "rb") as fh:
        for block in iter(lambda: fh.read(CHUNK_BYTES), b""):
            h.update(block)
            n += len(block)
    return n, h.hexdigest()


def _copy(url: str, dest: str, timeout: float) -> dict:
    """Copy ``url`` to ``dest`` (temporary name, then rename); never leaves a partial ``dest``."""
    os.makedirs(os.path.dirname(dest) or ".", exist_ok=True)
    tmp = os.path.join(os.path.dirname(dest), f".{os.path.basename(dest)}.{uuid.uuid4().hex}.part")
    try:
        h = hashlib.sha256()
        n = 0
        with urllib.request.urlopen(url, timeout=timeout) as resp, open(tmp, "wb") as out:
            for block in iter(lambda: resp.read(CHUNK_BYTES), b""):
                out.write(block)
                h.update(block)
                n += len(block)
            # a cut connection ends the body early without an error
            expected = resp.headers.get("Content-Length")
            if expected is not None and n != int(expected):
                raise OSError(f"got {n} of {expected} bytes")
            out.flush()
            os.fsync(out.fileno())
        os.replace(tmp, dest)
        return {"status": "ok", "n_bytes": n, "sha256": h.hexdigest(), "error": None}
    except Exception as exc:  # every failure becomes a status row, never a failed job
        if os.path.exists(tmp):
            os.remove(tmp)
        return {"status": "failed", "n_bytes": None, "sha256": None, "error": f"{type(exc).__name__}: {exc}"}


def fetch_all(sources: Sequence[tuple[str, str]], retries: int = 3, timeout: float = 30.0, backoff: float = 1.0) -> list[dict]:
    """Copy every ``(url, dest)``, and return how each went.

    Those that fail are tried again in rounds, with one wait before each round however
    many there are.
    """
    found: list[dict] = [{"status": "failed", "n_bytes": None, "sha256": None, "attempts": retries, "error": None}] * len(sources)
    waiting = list(range(len(sources)))
    for attempt in range(1, retries + 1):
        for i in waiting:
            url, dest = sources[i]
            if attempt == 1 and os.path.exists(dest):
                n, h = _digest(dest)
                found[i] = {"status": "exists", "n_bytes": n, "sha256": h, "attempts": 0, "error": None}
            else:
                found[i] = {**_copy(url, dest, timeout), "attempts": attempt}
        waiting = [i for i in waiting if found[i]["status"] == "failed"]
        if waiting and attempt < retries:
            time.sleep(backoff * attempt)
    return found


def fetch_one(url: str, dest: str, retries: int = 3, timeout: float = 30.0, backoff: float = 1.0) -> dict:
    """Copy one ``url`` to ``dest``; see :func:`fetch_all`."""
    return fetch_all([(url, dest)], retries, timeout, backoff)[0]


def fetch_shards(manifest: DataFrame, dest_dir: str, parallelism: int = 8, retries: int = 3,
                 timeout: float = 30.0) -> DataFrame:
    """Download every ``url`` of ``manifest`` to ``dest_dir/dest_name``; one status row per URL.

    ``manifest`` holds ``url`` and ``dest_name`` (one row per URL). The
    result is lazy; write or count it to run the downloads.
    """
    ship_package(manifest.sparkSession)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = batch.to_pylist()
            out = {k: [] for k in ("url", "dest_name", "path", "status", "n_bytes", "sha256", "attempts", "error")}
            sources = [(r["url"], os.path.join(dest_dir, r["dest_name"])) for r in rows]
            for r, (_, dest), res in zip(rows, sources, fetch_all(sources, retries, timeout)):
                for k in ("url", "dest_name"):
                    out[k].append(r[k])
                out["path"].append(dest)
                for k in ("status", "n_bytes", "sha256", "attempts", "error"):
                    out[k].append(res[k])
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("url", pa.string()), ("dest_name", pa.string()), ("path", pa.string()), ("status", pa.string()),
                ("n_bytes", pa.int64()), ("sha256", pa.string()), ("attempts", pa.int32()), ("error", pa.string())]))

    return (manifest.select("url", "dest_name").repartition(parallelism, "dest_name")
            .mapInArrow(run, FETCH_SCHEMA))

