"""Session set-up and the shared folder for materialised intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def build_session(
    app: str = "pnlcube", master: str | None = None, shuffle_partitions: int | None = None, conf: dict | None = None
) -> SparkSession:
    """A session with adaptive execution on (partition coalescing, skew-join splitting)."""
    b = SparkSession.builder.appName(app)
    for k, v in (conf or {}).items():
        b = b.config(k, v)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir``; a job never falls back to a
    machine-local folder, because other executors could not read it.
    """
    given, current = spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.getCheckpointDir()
    if not given and not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not current:
        spark.sparkContext.setCheckpointDir(given)
    return (given or current).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/pnlcube/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet`` (a file or a folder of files).

    A table that arrives in fewer scan splits than the cluster has cores (one
    large row group, say) is spread round-robin, so the work after the scan
    uses every core. Tables of many files already scan in parallel and are
    left alone.
    """
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def read_if_present(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the table is
    returned unhinted and the join falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
