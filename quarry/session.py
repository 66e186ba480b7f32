"""Session settings and the shared work folder that jobs write to.

Jobs compute in UTC so that date labels, date folders and instants never
depend on the machine's zone. Anything a job writes (tables, exports, stream
checkpoints) goes below the folder that the cluster names in
``spark.checkpoint.dir``: it is visible to every executor and survives the
loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

NEW_YORK = "America/New_York"


def cluster_settings(target_partition_mb: int = 128) -> dict[str, str]:
    """Settings for running the jobs on a cluster; pass them to the session builder.

    Adaptive execution sizes shuffle partitions from run-time statistics,
    splits skewed join partitions and turns joins whose build side proves
    small into broadcast joins; file splits and shuffle partitions aim at
    ``target_partition_mb`` so a task's data fits its share of executor memory.
    """
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.caseSensitive": "false",
    }


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (dates and labels are computed in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting (tests, a laptop) a fresh folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder would not be seen by the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run has used, for one job's writes."""
    return f"{checkpoint_root(spark)}/quarry-runs/{job}-{uuid.uuid4().hex[:12]}"
