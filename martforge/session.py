"""Session settings and the shared work folder.

Jobs that write tables put them under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
Each run takes a fresh sub-folder, so concurrent or repeated runs never touch
each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a build expects. The time zone matters for correctness (dates are
# UTC calendar dates); the rest are the adaptive-execution defaults that keep
# shuffles right-sized and split skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date in the warehouse is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a machine-local fallback would break on a
    cluster, where every executor must see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return base.rstrip("/")


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def run_folder(spark: SparkSession, run_id: str | None = None) -> str:
    """A fresh folder for one run's tables, under the shared root."""
    return f"{shared_root(spark)}/martforge/run-{run_id or new_run_id()}"
