"""Jobs over a pre-built cube store whose keys live in file paths.

A store holds one folder per strategy code and instrument, and one file per
key combination: ``<code>/<instrument>/<prefix>-<year>-<day>-<dte>-<PL basis>``
(intraday) or ``<code>/<instrument>/<prefix>-<year>-<s>_<e>-<PL basis>``
(weekly). Rows hold the unprefixed parameters and ``Points``.

Selections are first applied to the file table (one row per file, keys only),
so only matching files' rows are read; ``store_migrate`` turns the store into
a partitioned table where the same selections prune directories instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import exact_sum, label_sort_key, label_text, nan_to_null, null_safe_in, round_half_even
from pnlcube.functions.names import store_keys
from pnlcube.operators import matrix as M
from pnlcube.operators.cube import dimension_table
from pnlcube.operators.partitioned import read_partitioned, write_partitioned
from pnlcube.plans.cube_reports import write_report
from pnlcube.session import new_output_dir, read_table
from pnlcube.sources.files import list_files, read_store_files, relative_path

STORE_PARAMS = {"StartTime": "start_time", "EndTime": "end_time", "SL": "sl", "TP_Pct": "tp_pct", "Strategy": "strategy"}
STORE_SCHEMA = ", ".join(f"{name} string" for name in STORE_PARAMS) + ", Points double"
KEY_COLUMNS = ["code", "instrument", "layout", "year", "day", "dte", "dte_range", "pl_basis"]
ROW_COLUMNS = [*KEY_COLUMNS, "start_time", "end_time", "sl", "tp_pct", "strategy", "points"]
MIGRATED_PARTITIONS = ["code", "instrument", "year", "day", "dte_range", "pl_basis"]
MIGRATED_SCHEMA = (
    "layout string, dte double, start_time string, end_time string, sl string, tp_pct string, strategy string, "
    "points double, code string, instrument string, year smallint, day string, dte_range string, pl_basis string"
)
# Selection names that are path keys (compared as written in the path) and row parameters.
KEY_SELECTION = {"instrument": "instrument", "year": "year_text", "day": "day", "dte": "dte_text", "dte_range": "dte_range", "pl_basis": "pl_basis"}
PARAM_SELECTION = ["start_time", "end_time", "sl", "tp_pct"]


def _files(raw: DataFrame) -> DataFrame:
    """One row per distinct store file with its path keys (reads only ``file_path``)."""
    files = raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    return files.select("file_path", "rows", store_keys(F.col("file_path")).alias("k")).select(
        "file_path", "rows", "k.*"
    )


def store_file_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of every stored cube file from its folders and name, with its row count."""
    f = _files(read_table(spark, root, "cube_store"))
    return f.select("file_path", "code", "instrument", "layout", "year", "day", "dte", "dte_range", "pl_basis", "rows")


def _rows_with_keys(raw: DataFrame) -> DataFrame:
    k = raw.select("*", store_keys(F.col("file_path")).alias("k"))
    return k.select(
        "file_path",
        *[F.col(f"k.{c}").alias(c) for c in KEY_COLUMNS],
        F.col("k.year_text").alias("year_text"),
        F.col("k.dte_text").alias("dte_text"),
        *[F.col(src).cast("string").alias(dst) for src, dst in STORE_PARAMS.items()],
        nan_to_null(F.col("Points").cast("double")).alias("points"),
    )


def store_migrate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the path-keyed store as one table partitioned by its keys; rows of invalid files are set aside.

    Returns the migrated table read back with its declared types.
    """
    out_dir = out_dir or new_output_dir(spark, "store_migrate")
    rows = _rows_with_keys(read_table(spark, root, "cube_store"))
    valid = rows.where(F.col("layout") != "Invalid")
    write_partitioned(valid.select(*ROW_COLUMNS), f"{out_dir}/table", MIGRATED_PARTITIONS)
    rows.where(F.col("layout") == "Invalid").select("file_path", F.lit("invalid store file name").alias("reason")).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/quarantine")
    return read_migrated(spark, f"{out_dir}/table")


def read_migrated(spark: SparkSession, path: str, selection: dict | None = None) -> DataFrame:
    """Read a migrated store; selections on key columns become partition filters (directory pruning)."""
    df = read_partitioned(spark, path, MIGRATED_SCHEMA).select(*ROW_COLUMNS)
    for name, values in (selection or {}).items():
        c = F.col(name) if name not in ("year", "dte") else F.col(name).cast("string")
        df = df.where(null_safe_in(c, list(values)))
    return df


def default_store_selection(files: DataFrame) -> dict:
    """Total.PNL and the first instrument (code-point order) among valid files."""
    first = files.where(F.col("layout") != "Invalid").agg(F.min("instrument")).collect()[0][0]
    return {"pl_basis": ["Total.PNL"], "instrument": [first] if first is not None else []}


def _key_condition(selection: dict):
    cond = F.col("layout") != "Invalid"
    for name, values in selection.items():
        if name in KEY_SELECTION:
            cond = cond & null_safe_in(F.col(KEY_SELECTION[name]), list(values))
    return cond


def _with_parameters(rows: DataFrame, selection: dict) -> DataFrame:
    for name in PARAM_SELECTION:
        if name in selection:
            rows = rows.where(null_safe_in(F.col(name), list(selection[name])))
    return rows.select(*ROW_COLUMNS)


class Slice(NamedTuple):
    """Rows that a selection keeps, the selection, and every store file with its keys and whether it was ``kept``."""

    rows: DataFrame
    selection: dict
    files: DataFrame


def _indexed(files: DataFrame, selection: dict | None, out_dir: str) -> tuple[dict, DataFrame]:
    """The selection, and the file index stored with the files that it keeps."""
    files.write.mode("errorifexists").parquet(f"{out_dir}/index")
    index = files.sparkSession.read.schema(files.schema).parquet(f"{out_dir}/index")
    selection = default_store_selection(index) if selection is None else selection
    index.withColumn("kept", _key_condition(selection)).write.mode("errorifexists").parquet(f"{out_dir}/files")
    return selection, files.sparkSession.read.parquet(f"{out_dir}/files")


def select_store(spark: SparkSession, root: str, selection: dict | None = None, out_dir: str | None = None) -> Slice:
    """A slice of the ``cube_store`` table, in which each row names its file.

    The selection is tested once per file on an index of their names; rows of
    other files leave before their parameters are looked at.
    """
    raw = read_table(spark, root, "cube_store")
    selection, files = _indexed(_files(raw), selection, out_dir or new_output_dir(spark, "store_slice"))
    rows = _rows_with_keys(raw.join(files.where("kept").select("file_path"), "file_path", "left_semi"))
    return Slice(_with_parameters(rows, selection), selection, files)


def select_store_files(spark: SparkSession, store_dir: str, selection: dict | None = None, out_dir: str | None = None) -> Slice:
    """A slice of a store laid out as files, of which only those whose path keys can match are opened."""
    listed = list_files(spark, store_dir, "*.parquet").select(relative_path(3, F.col("path")).alias("file_path"))
    files = listed.select("file_path", store_keys(F.col("file_path")).alias("k")).select("file_path", "k.*")
    selection, files = _indexed(files, selection, out_dir or new_output_dir(spark, "store_slice"))
    # Conditions on a file's path are tested before the file is opened.
    rows = _rows_with_keys(read_store_files(spark, store_dir, STORE_SCHEMA)).where(_key_condition(selection))
    return Slice(_with_parameters(rows, selection), selection, files)


def store_slice(spark: SparkSession, root: str, selection: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Rows of the store a selection asks for; ``files`` below ``out_dir`` tells which of all files were kept."""
    return select_store(spark, root, selection, out_dir).rows


def store_report(spark: SparkSession, root: str, selection: dict | None = None, out_dir: str | None = None) -> DataFrame:
    """Per code: start-time by end-time matrix of summed points under a selection, with grand totals, written out."""
    out_dir = out_dir or new_output_dir(spark, "store_report")
    rows, selection, _ = select_store(spark, root, selection, out_dir)
    cells = M.dense_cells(rows, ["code"], "start_time", "end_time", {"value": F.coalesce(exact_sum(F.col("points")), F.lit(0.0))})
    cells = cells.withColumn("value", round_half_even(F.col("value"), 0))
    report = M.with_totals(cells, ["code"]).select("code", "row_value", "col_value", "is_row_total", "is_col_total", "value")
    return write_report(report, dimension_table(rows, list(selection)), out_dir)


CATALOG_KEY_DIMS = {"instrument": "instrument", "year": "year_text", "day": "day", "dte": "dte_text", "dte_range": "dte_range", "pl_basis": "pl_basis"}
CATALOG_PARAM_DIMS = ["StartTime", "EndTime", "SL", "TP_Pct"]


def store_catalog(raw: DataFrame) -> DataFrame:
    """(code, code_type, dimension, value, position) for every dimension of every stored cube.

    Key values come from the file table (as written in paths, for the layouts
    that have them); parameter values from the rows, made distinct per code
    before any ordering.
    """
    files = _files(raw).where(F.col("layout") != "Invalid")
    code_type = files.groupBy("code").agg(
        F.when(F.count_distinct("layout") > 1, F.lit("Mixed")).otherwise(F.first("layout")).alias("code_type")
    )
    parts = [
        files.where(F.col(src).isNotNull()).select("code", F.lit(dim).alias("dimension"), F.col(src).alias("value")).distinct()
        for dim, src in CATALOG_KEY_DIMS.items()
    ]
    rows = raw.select("file_path", *CATALOG_PARAM_DIMS).join(files.select("file_path", "code"), "file_path", "left_semi")
    rows = rows.select(store_keys(F.col("file_path")).getField("code").alias("code"), *CATALOG_PARAM_DIMS)
    parts += [rows.select("code", F.lit(d).alias("dimension"), label_text(F.col(d)).alias("value")).distinct() for d in CATALOG_PARAM_DIMS]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    w = Window.partitionBy("code", "dimension").orderBy(label_sort_key(F.col("value")))
    out = values.withColumn("position", F.row_number().over(w).cast("int")).join(code_type, "code")
    return out.select("code", "code_type", "dimension", "value", "position")


def store_catalog_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the catalog of every stored cube and save it as a table beside the store."""
    out_dir = out_dir or new_output_dir(spark, "store_catalog")
    store_catalog(read_table(spark, root, "cube_store")).write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")
