"""Session helpers: building a session, reading named tables, shared scratch space."""

from __future__ import annotations

import contextlib
import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC wall clock, adaptive execution (runtime
# broadcast of small shuffle outputs, partition coalescing, skew-join splits).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "corpusloom", **conf: str) -> SparkSession:
    """Create (or get) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def session_conf(spark: SparkSession, **conf: str) -> Iterator[None]:
    """Set SQL settings for the jobs run inside the block, then restore the previous values."""
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# A Python worker holds the batch it works on and the one before it, so their size decides its memory.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a few megabytes at a time, unless the session has a limit of its own."""
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output the cluster names.

    ``spark.checkpoint.dir`` is read as it was set: Spark's own checkpoint path
    has a part that changes with every application, and stored corpora must be
    found again. Only a local run without the setting gets a fresh folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="corpusloom-")
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return "/" + configured.removeprefix("file:").lstrip("/") if configured.startswith("file:") else configured


_SHIPPED: set[int] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Python data sources and Arrow functions defined here are pickled by
    reference; workers import them. The package is zipped into the shared
    folder and added with ``addPyFile``, as ``--py-files`` would do.
    """
    with _SHIP_LOCK:
        _ship_package_locked(spark)


def _ship_package_locked(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_dir(spark, "pyfiles")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "corpusloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the shared folder for one run of ``purpose``."""
    return os.path.join(shared_dir(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
