"""Session set-up and the shared folder that jobs write to.

Jobs that persist results (cleaned files, table versions, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. The same
folder backs ``DataFrame.checkpoint()``, which cuts lineage so a lost executor
does not force a recomputation from the raw scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a side is never broadcast, whatever its estimated size.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows that one task is given where it has to hold them all in memory.
ROWS_PER_TASK = 500_000


def build_session(master: str = "local[*]", app_name: str = "cardlake", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE with skew handling, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh private folder,
    since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="cardlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "cardlake", name, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1 rows)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the choice to AQE."""
    return F.broadcast(df) if bounded(df, max_rows) else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy input over the cluster's cores when the scan gives fewer partitions than that.

    Small document tables (one Parquet row group) would otherwise parse in a
    single task; large inputs already arrive in enough partitions and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """Deal the rows out by ``key``, at most about ROWS_PER_TASK to a task, so a task's memory stays the same as tables grow.

    The key should have few rows for each value. Inputs that one task can hold are left alone.
    """
    rows = df.count()
    if rows <= ROWS_PER_TASK:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), key)
