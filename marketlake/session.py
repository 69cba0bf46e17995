"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(app_name: str = "marketlake", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a local session configured the way the jobs expect.

    Timestamps are UTC instants, so the session zone is pinned to UTC.
    Adaptive execution re-plans joins and shuffle sizes from runtime
    statistics, which is also how small sides get broadcast only after
    their size is known.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC instants; make date parts and casts agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the shuffle files of each job when it ends.

    Otherwise they stay until the driver happens to collect garbage, and a
    series of large writes holds the shuffles of all of them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system folder, set by whoever
    runs the cluster.  Only a local-mode session without one gets a fresh
    temporary folder, so that development runs work out of the box.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="marketlake-checkpoints-")
        sc.setCheckpointDir(current)
    return str(current).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/marketlake/{purpose}/{uuid.uuid4().hex}"
