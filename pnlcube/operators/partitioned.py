"""Write and read tables partitioned into very many small folders.

On a file system that is mounted as a local folder, Spark's Parquet writer
starts a process to set permissions for every folder and file that it makes.
With a folder for every few dozen rows that takes most of the time, so there
the tasks write their files with Arrow. On other stores Spark's writer is used.
Both give the same layout: ``<key>=<value>/.../part-*.parquet``.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that stand in a folder's name as % and two hexadecimal digits.
_ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
# Folders of the first key that are read as one table.
FOLDERS_PER_READ = 100
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder(keys: list[str], values: list) -> str:
    """The folder of one combination of key values; null and the empty text share one."""
    texts = ["" if v is None else _ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(v)) for v in values]
    return "/".join(f"{k}={t or _NO_VALUE}" for k, t in zip(keys, texts, strict=True))


def _runs(batch: pa.RecordBatch, keys: list[str]) -> list[int]:
    """Where each run of rows with equal keys begins, and the number of rows."""
    new = np.zeros(batch.num_rows, bool)
    new[:1] = True
    for k in keys:
        codes = batch.column(k).dictionary_encode().indices.fill_null(-1).to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return [*np.flatnonzero(new).tolist(), batch.num_rows]


class _File:
    """One Parquet file, which gets its name when it is whole."""

    def __init__(self, folder: str, schema: pa.Schema):
        os.makedirs(folder, exist_ok=True)
        # A task that runs again replaces its files instead of adding to them.
        self.path = f"{folder}/part-{TaskContext.get().partitionId():05d}.parquet"
        self.hidden = f"{folder}/.{uuid.uuid4().hex}"
        self.writer = pa.parquet.ParquetWriter(self.hidden, schema)

    def close(self) -> None:
        self.writer.close()
        os.replace(self.hidden, self.path)


def _write(root: str, keys: list[str]) -> Callable:
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder, file, rows = None, None, 0
        for batch in batches:
            values = batch.drop_columns(keys)
            bounds = _runs(batch, keys)
            for start, end in zip(bounds, bounds[1:]):
                now = _folder(keys, [batch.column(k)[start].as_py() for k in keys])
                if now != folder:
                    if file:
                        file.close()
                    folder, file = now, _File(f"{root}/{now}", values.schema)
                file.writer.write_batch(values.slice(start, end - start))
            rows += batch.num_rows
        if file:
            file.close()
        yield pa.record_batch([pa.array([rows], pa.int64())], names=["rows"])

    return task


def _local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system has it, or None if it is in another kind of store."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = given.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(given).toUri().getPath() if files.getUri().getScheme() == "file" else None


def write_partitioned(df: DataFrame, path: str, keys: list[str]) -> None:
    """Store ``df`` as Parquet below ``path``, which must not exist, with a folder for each combination of ``keys``.

    Keys are texts or whole numbers. Rows are dealt by their keys; adaptive
    execution splits the rows of a frequent combination over several tasks.
    """
    dealt = df.hint("rebalance", *keys)
    local = _local_path(df.sparkSession, path)
    if local is None:
        dealt.write.mode("errorifexists").partitionBy(*keys).parquet(path)
        return
    # Without rows Spark's writer makes just the folder, and at the end the mark of a whole table.
    nothing = df.sparkSession.createDataFrame([], df.schema).write.partitionBy(*keys)
    nothing.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    # An empty text goes where null goes; sorted apart, they would be two files of one name.
    texts = [F.when(F.col(k) != "", F.col(k)).alias(k) if t == "string" else F.col(k) for k, t in df.select(*keys).dtypes]
    others = [c for c in df.columns if c not in keys]
    ordered = df.select(*others, *texts).hint("rebalance", *keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(_write(local, keys), "rows long").agg(F.sum("rows")).collect()
    nothing.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that ``write_partitioned`` stored below ``path``, with the types of ``schema``; filters on keys prune folders.

    The time that Spark takes to tell the keys of a table's folders grows with
    the square of their number, so the table is read in parts and these are joined end to end.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)
    folders = sorted(f"{path}/{f.getPath().getName()}" for f in listed if f.isDirectory() and "=" in f.getPath().getName())
    parts = [folders[i : i + FOLDERS_PER_READ] for i in range(0, len(folders), FOLDERS_PER_READ)]
    reader = spark.read.schema(schema).option("basePath", path)
    return reduce(DataFrame.unionAll, [reader.parquet(*p) for p in parts or [[path]]])
