"""Spark session settings and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins at run
# time (broadcasting a side only once its measured size is under the
# threshold) and splits skewed shuffle partitions, such as a school code
# holding a large share of all rows.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app: str = "scoreloom", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    local_defaults = {"spark.driver.memory": "8g"} if master.startswith("local") else {}
    for key, value in {**RECOMMENDED_CONF, **local_defaults, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local
    folder is created and registered as the checkpoint folder.  On a cluster
    the setting is required, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="scoreloom-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared scratch root for one run."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
