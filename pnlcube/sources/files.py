"""Read result files and stored cubes straight from folder trees.

Backtest engines write one Parquet file per key combination, with the keys in
the file path. These readers scan a whole tree in one Spark read and add the
path (relative to the tree, as the tables of this library hold it) as
``file_path``, so the ingest and store jobs apply unchanged.

Files written by different tools may give one column different types, which a
single Parquet read refuses. ``read_mixed_parquet`` reads all footers in
parallel first and then reads the files of each set of types by themselves.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Footers that one task reads.
FOOTERS_A_TASK = 200


def relative_path(depth: int, path: F.Column | None = None) -> F.Column:
    """The last ``depth`` segments of the scanned file's path, URL-decoded (``%20`` becomes a space).

    A literal ``+`` is protected before decoding, so it survives as ``+``.
    """
    encoded = F.substring_index(F.col("_metadata.file_path") if path is None else path, "/", -depth)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def read_parquet_tree(spark: SparkSession, root: str, depth: int, schema: str | None = None) -> DataFrame:
    """Every ``*.parquet`` file under ``root`` (recursively) with ``file_path`` as its last ``depth`` segments.

    Filters on ``file_path`` alone are applied to the list of files, so other
    files aren't opened. With a ``schema``, none is opened to find the columns.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
    return df.select(relative_path(depth).alias("file_path"), *[F.col(f"`{c}`") for c in df.columns])


def read_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Intraday or weekly result files laid out as ``<index>/<name>.parquet`` under ``root``."""
    return read_parquet_tree(spark, root, 2)


def read_store_files(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """A cube store laid out as ``<code>/<index>/<name>.parquet`` under ``root``."""
    return read_parquet_tree(spark, root, 3, schema)


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """``path`` and ``length`` of every file under ``root`` whose name matches ``pattern``; no file is opened."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    return listing.load(root).select("path", "length")


def _footer(path: str) -> StructType:
    if path.startswith("file:"):
        files, name = pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        files, name = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/"))
    with files.open_input_file(name) as opened:
        return from_arrow_schema(pyarrow.parquet.read_schema(opened))


def _footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        schemas = [_footer(path).json() for path in batch.column("path").to_pylist()]
        yield pa.record_batch([batch.column("path"), pa.array(schemas, pa.string())], names=["path", "schema"])


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return "".join("\\" + c if c in "*?[]{}\\" else c for c in path)


def read_mixed_parquet(spark: SparkSession, root: str, wanted: Callable[[str], bool]) -> list[DataFrame]:
    """The ``wanted`` columns of all Parquet files under ``root``: one table for each set of columns and types.

    Every table also has ``_file``, the file's path. There are as many tables as
    the files' writers differ, not as there are files.
    """
    paths = list_files(spark, root, "*.parquet").select("path")
    paths = paths.repartition(max(1, paths.count() // FOOTERS_A_TASK))
    found = paths.mapInArrow(_footers, "path string, schema string").toArrow().to_pylist()
    groups: dict[str, list[str]] = {}
    for row in found:
        fields = [f for f in StructType.fromJson(json.loads(row["schema"])).fields if wanted(f.name)]
        groups.setdefault(StructType(sorted(fields, key=lambda f: f.name)).json(), []).append(row["path"])
    out = []
    for schema, files in sorted(groups.items()):
        reader = spark.read.schema(StructType.fromJson(json.loads(schema)))
        df = reader.parquet(*map(_literal, files))
        out.append(df.select("*", F.col("_metadata.file_path").alias("_file")))
    return out
