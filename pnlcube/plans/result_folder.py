"""The PnL cube of a folder of result files about which nothing is known beforehand.

Backtests gain parameters over time, and not every tool writes them with the
same type. Parameters and measures are found by name: a column is a parameter
if its name starts with ``P_`` and a measure if it ends in ``PNL``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import MEASURE_SUFFIX, PARAM_COLUMNS, PARAM_PREFIX, col, dimension_name, nan_to_null
from pnlcube.functions.names import intraday_columns, intraday_reason
from pnlcube.operators import cube as C
from pnlcube.session import new_output_dir
from pnlcube.sources.calendar import read_calendar_csv
from pnlcube.sources.files import read_mixed_parquet, relative_path
from pnlcube.sources.results import with_keys

# Columns that the cube or its build has itself; a parameter of such a name keeps its prefix.
TAKEN = {*C.CALENDAR_KEYS, "pl_basis", "points", "file_path", "file_date", "chunk", "cal_values", "cal_dte"}


class FoundResults(NamedTuple):
    """Rows with ``file_path``, parameters as text and measures as doubles; what each column was found to be."""

    rows: DataFrame
    parameters: list[str]
    measures: list[str]
    columns: DataFrame


def is_parameter(name: str) -> bool:
    return name.startswith(PARAM_PREFIX)


def is_measure(name: str) -> bool:
    return name.endswith(MEASURE_SUFFIX) and not is_parameter(name)


def find_results(spark: SparkSession, results_dir: str) -> FoundResults:
    """All result files under ``results_dir``, whatever parameters, measures and types they have.

    A file's ``file_path`` column names the original file of each row; without one,
    the last two parts of its own path do. ``columns`` has one row per column and
    type: its role, dimension and number of file groups.
    """
    tables = read_mixed_parquet(spark, results_dir, lambda name: is_parameter(name) or is_measure(name) or name == "file_path")
    types = sorted({(name, kind) for t in tables for name, kind in t.dtypes if name not in ("_file", "file_path")})
    found = {name for name, _ in types}
    known = [p for p in PARAM_COLUMNS if p in found]
    given = {p: dimension_name(p, TAKEN) for p in [*known, *sorted(filter(is_parameter, found - set(known)))]}
    measures = sorted(filter(is_measure, found))

    def alike(table: DataFrame) -> DataFrame:
        has = set(table.columns)
        path = F.col("file_path") if "file_path" in has else relative_path(2, F.col("_file"))
        texts = [(col(p).cast("string") if p in has else F.lit(None).cast("string")).alias(d) for p, d in given.items()]
        values = [(nan_to_null(col(m).cast("double")) if m in has else F.lit(None).cast("double")).alias(m.lower()) for m in measures]
        return table.select(path.alias("file_path"), *texts, *values)

    roles = [(name, "parameter" if is_parameter(name) else "measure", given.get(name, C.pl_basis_name(name)), kind) for name, kind in types]
    columns = spark.createDataFrame(roles, "column_name string, role string, dimension string, type string")
    return FoundResults(reduce(DataFrame.unionByName, map(alike, tables)), list(given.values()), measures, columns)


def result_folder_cube(spark: SparkSession, results_dir: str, calendar_csv: str, out_dir: str | None = None) -> DataFrame:
    """Build the intraday cube of ``results_dir`` with every parameter found there as a dimension.

    Writes the cube (partitioned as ``intraday_cube_build`` does), ``columns`` (each
    column's role and types) and ``quarantine`` (malformed names, days without
    exactly one calendar value) below ``out_dir``, and returns the cube read back.
    """
    out_dir = out_dir or new_output_dir(spark, "result_folder_cube")
    found = find_results(spark, results_dir)
    found.columns.write.mode("errorifexists").parquet(f"{out_dir}/columns")
    rows = with_keys(found.rows, intraday_columns(F.col("file_path")))
    malformed = rows.where(~F.col("_valid")).select("file_path", intraday_reason(F.col("_tokens"), F.col("file_date"), F.col("chunk")).alias("reason"))
    built = C.build_intraday_cube(rows.where("_valid"), malformed, read_calendar_csv(spark, calendar_csv), found.parameters, found.measures)
    C.write_cube(built.cube, f"{out_dir}/cube", C.INTRADAY_PARTITIONS)
    built.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(built.cube.schema).parquet(f"{out_dir}/cube").select(built.cube.columns)
