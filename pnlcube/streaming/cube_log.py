"""A stored intraday cube kept as per-batch partial cubes, plus a manifest of merged files.

Both the batch upsert and the streaming job keep the cube the same way: each
committed batch writes the partial cube of its own rows into its own folder,
and the current cube is the sum of the committed partial cubes per key. A
group touched by a batch therefore gets its new sum, other groups keep theirs,
and no batch rewrites the whole cube. ``compact`` folds the partial cubes into
one partitioned table when their number grows; the file that names this table and
the batches in it is written last, so readers change over in one step.

Layout under the cube folder::

    parts/batch=<id>/        partial cube of one batch
    pending/batch=<id>/      files a batch is about to merge, with their cube keys
    manifest/batch=<id>/     file paths merged by that batch
    committed/batch=<id>/    one row, written last: with this file the batch counts
    quarantine/batch=<id>/   rows set aside by that batch
    compacted/<id>/          a cube folded from all batches committed before, partitioned
    folding/<id>/            the batches that a compaction folds
    snapshots/snapshot=<n>/  written last: the folder of a folded cube and its batches
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import exact_sum
from pnlcube.operators.cube import (
    FILE_KEYS_SCHEMA,
    INTRADAY_CUBE_SCHEMA,
    INTRADAY_KEYS,
    INTRADAY_PARTITIONS,
    build_cube_of_files,
    file_keys,
    write_cube,
)
from pnlcube.session import read_if_present

_PART_SCHEMA = INTRADAY_CUBE_SCHEMA + ", batch string"
_MANIFEST_SCHEMA = "file_path string, batch string"
_SNAPSHOT_SCHEMA = "batch string, folder string, snapshot int"
_CUBE_KEYS = [*INTRADAY_KEYS, "pl_basis"]


def committed_batches(spark: SparkSession, cube_dir: str) -> DataFrame:
    """The ids (``batch``) of all committed batches."""
    df = read_if_present(spark, "n long, batch string", f"{cube_dir}/committed")
    return df.select("batch") if df is not None else spark.createDataFrame([], "batch string")


def is_committed(spark: SparkSession, cube_dir: str, batch: str) -> bool:
    return not committed_batches(spark, cube_dir).where(F.col("batch") == batch).isEmpty()


def merged_files(spark: SparkSession, cube_dir: str) -> DataFrame:
    """(file_path, batch) of every committed batch; empty before the first commit."""
    df = read_if_present(spark, _MANIFEST_SCHEMA, f"{cube_dir}/manifest")
    if df is None:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return df.join(committed_batches(spark, cube_dir), "batch", "left_semi").select("file_path", "batch")


def latest_snapshot(spark: SparkSession, cube_dir: str) -> tuple[int, DataFrame | None, DataFrame]:
    """Number, cube and folded batches (``batch``) of the latest compaction; 0, None and no batches before the first."""
    found = read_if_present(spark, _SNAPSHOT_SCHEMA, f"{cube_dir}/snapshots")
    last = found.agg(F.max_by("folder", "snapshot"), F.max("snapshot")).first() if found is not None else (None, None)
    if last[1] is None:
        return 0, None, spark.createDataFrame([], "batch string")
    cube = spark.read.schema(INTRADAY_CUBE_SCHEMA).parquet(f"{cube_dir}/compacted/{last[0]}").select(*_CUBE_KEYS, "points")
    return last[1], cube, found.where((F.col("snapshot") == last[1]) & F.col("batch").isNotNull()).select("batch")


def _current(spark: SparkSession, cube_dir: str, batches: DataFrame) -> DataFrame:
    """The latest folded cube plus the partial cubes of those ``batches`` that it lacks (one aggregate, partial sums map-side)."""
    _, cube, folded = latest_snapshot(spark, cube_dir)
    parts = read_if_present(spark, _PART_SCHEMA, f"{cube_dir}/parts")
    if parts is None:
        return cube if cube is not None else spark.createDataFrame([], INTRADAY_CUBE_SCHEMA)
    rows = parts.join(batches.join(folded, "batch", "left_anti"), "batch", "left_semi").select(*_CUBE_KEYS, "points")
    if cube is not None:
        rows = rows.union(cube)
    return rows.groupBy(*_CUBE_KEYS).agg(exact_sum(F.col("points")).alias("points")).select(*_CUBE_KEYS, "points")


def read_cube_log(spark: SparkSession, cube_dir: str) -> DataFrame:
    """The current cube: all committed batches, folded or not, summed per key."""
    return _current(spark, cube_dir, committed_batches(spark, cube_dir))


def write_partial(built_cube: DataFrame, quarantine: DataFrame, cube_dir: str, batch: str) -> None:
    """Write one batch's partial cube and quarantine into that batch's own folders (overwrite: re-runnable)."""
    built_cube.write.mode("overwrite").parquet(f"{cube_dir}/parts/batch={batch}")
    quarantine.write.mode("overwrite").parquet(f"{cube_dir}/quarantine/batch={batch}")


def build_batch(spark: SparkSession, cube_dir: str, rows: DataFrame, files: DataFrame, calendar_raw: DataFrame, batch: str) -> DataFrame:
    """Write the partial cube and quarantine of those ``rows`` that ``files`` (distinct ``file_path``) names.

    Returns the files, as stored, for ``commit``.
    """
    pending = f"{cube_dir}/pending/batch={batch}"
    # A list of files is short in bytes, but their names take time to parse: every core gets some.
    spread = files.repartition(spark.sparkContext.defaultParallelism)
    file_keys(spread, calendar_raw).write.mode("overwrite").parquet(pending)
    stored = spark.read.schema(FILE_KEYS_SCHEMA).parquet(pending)
    built = build_cube_of_files(rows, stored)
    write_partial(built.cube, built.quarantine, cube_dir, batch)
    return stored


def commit(files: DataFrame, cube_dir: str, batch: str) -> None:
    """Record the batch's file paths, then commit by one file; until that is there the batch is ignored."""
    files.select("file_path").distinct().write.mode("overwrite").parquet(f"{cube_dir}/manifest/batch={batch}")
    files.sparkSession.range(1, numPartitions=1).toDF("n").write.mode("overwrite").parquet(f"{cube_dir}/committed/batch={batch}")


def upsert_batch(spark: SparkSession, cube_dir: str, batch_rows: DataFrame, calendar_raw: DataFrame, batch: str | None = None) -> str:
    """Merge a batch of whole result files into the stored cube; files merged before add nothing.

    Steps: list the batch's files not yet in the manifest (an anti-join on the
    file path) into a pending list, build and write the partial cube of those
    files' rows, then commit by writing the pending list into the manifest. A
    stop before the commit leaves an ignored partial cube; delivering the
    batch again redoes it. A batch id that is committed already changes nothing.
    Returns the batch id.
    """
    batch = batch or uuid.uuid4().hex
    if is_committed(spark, cube_dir, batch):
        return batch
    done = merged_files(spark, cube_dir).select("file_path")
    new_files = batch_rows.select("file_path").distinct().join(done, "file_path", "left_anti")
    commit(build_batch(spark, cube_dir, batch_rows, new_files, calendar_raw, batch), cube_dir, batch)
    return batch


def compact(spark: SparkSession, cube_dir: str) -> DataFrame:
    """Fold all batches committed so far into one partitioned table, and return it.

    The set of batches is written down first, so one that commits meanwhile is
    left for the next compaction. After a stop at any point the cube is as before.
    """
    folder = uuid.uuid4().hex
    number = latest_snapshot(spark, cube_dir)[0] + 1
    committed_batches(spark, cube_dir).write.parquet(f"{cube_dir}/folding/{folder}")
    batches = spark.read.schema("batch string").parquet(f"{cube_dir}/folding/{folder}")
    write_cube(_current(spark, cube_dir, batches), f"{cube_dir}/compacted/{folder}", INTRADAY_PARTITIONS)
    # A row without a batch keeps the folder's name where no batch has come yet.
    names = batches.unionByName(spark.createDataFrame([(None,)], "batch string")).withColumn("folder", F.lit(folder))
    names.coalesce(1).write.parquet(f"{cube_dir}/snapshots/snapshot={number}")
    return latest_snapshot(spark, cube_dir)[1]
