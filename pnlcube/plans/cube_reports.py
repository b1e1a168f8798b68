"""Cube jobs: build and store the PnL cubes, slice them and turn slices into report matrices.

Every job takes a SparkSession and the folder holding the input tables
(``intraday_results``, ``weekly_results``, ``expiry_calendar``), plus options,
and returns a DataFrame. Jobs that write files take an output folder; without
one they write into a fresh folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import INTRADAY_MEASURES, col, exact_sum, label_sort_key, round_half_even
from pnlcube.operators import cube as C
from pnlcube.operators import matrix as M
from pnlcube.operators.quantiles import approx_quartiles, exact_quartiles
from pnlcube.session import new_output_dir, read_table
from pnlcube.sources.results import ingest_intraday, ingest_weekly

GRAND_TOTAL = "Grand Total"
DEFAULT_ROW_AXIS = "start_time"
DEFAULT_COL_AXIS = "end_time"


def intraday_cube(spark: SparkSession, root: str) -> C.Built:
    """The long intraday cube of ``root`` and the rows it had to set aside."""
    ing = ingest_intraday(read_table(spark, root, "intraday_results"))
    return C.build_intraday_cube(ing.rows, ing.quarantine, read_table(spark, root, "expiry_calendar"))


def weekly_cube(spark: SparkSession, root: str) -> C.Built:
    ing = ingest_weekly(read_table(spark, root, "weekly_results"))
    return C.Built(C.build_weekly_cube(ing.rows), ing.quarantine)


def _cube(spark: SparkSession, root: str, cube_path: str | None) -> DataFrame:
    """A stored cube when ``cube_path`` is given (slices then prune partitions), else one built from ``root``."""
    if cube_path:
        return C.read_cube(spark, cube_path)
    return intraday_cube(spark, root).cube


def _stored_cube(spark: SparkSession, root: str, cube_path: str | None) -> DataFrame:
    """As ``_cube``, but a cube built here is stored first, for jobs that read it more than once."""
    if cube_path:
        return C.read_cube(spark, cube_path)
    path = new_output_dir(spark, "cube")
    intraday_cube(spark, root).cube.write.parquet(path)
    return C.read_cube(spark, path)


def intraday_cube_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the intraday cube and store it partitioned by instrument, year, day, dte and PL basis.

    The quarantine (malformed names, days without exactly one calendar value)
    is written beside it. Returns the stored cube read back.
    """
    out_dir = out_dir or new_output_dir(spark, "intraday_cube")
    built = intraday_cube(spark, root)
    C.write_cube(built.cube, f"{out_dir}/cube", C.INTRADAY_PARTITIONS)
    built.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return C.read_cube(spark, f"{out_dir}/cube")


def weekly_cube_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the weekly cube and store it partitioned by instrument, year, DTE range and PL basis."""
    out_dir = out_dir or new_output_dir(spark, "weekly_cube")
    built = weekly_cube(spark, root)
    C.write_cube(built.cube, f"{out_dir}/cube", C.WEEKLY_PARTITIONS)
    built.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return C.read_cube(spark, f"{out_dir}/cube", weekly=True)


def _heatmap(kept: DataFrame, row_axis: str, col_axis: str) -> DataFrame:
    cells = M.sum_matrix(kept, ["code"], row_axis, col_axis, "points")
    return cells.select(
        "code",
        F.col("row_value").cast("string").alias("row_value"),
        F.col("col_value").cast("string").alias("col_value"),
        "value",
        F.col("row_position").cast("int").alias("row_position"),
        F.col("col_position").cast("int").alias("col_position"),
    )


def report_slice(cube: DataFrame, selection: dict | None) -> DataFrame:
    """An explicit selection, or each code's default slice (first sl, tp_pct and PL basis)."""
    if selection is not None:
        return C.slice_cube(cube, selection)
    return C.default_slice(cube)


def pnl_heatmap(
    spark: SparkSession,
    root: str,
    row_axis: str = DEFAULT_ROW_AXIS,
    col_axis: str = DEFAULT_COL_AXIS,
    selection: dict | None = None,
    cube_path: str | None = None,
) -> DataFrame:
    """Start-time by end-time PnL matrix per code under the default (or given) selection.

    Cells are sums of points rounded half to even, 0 where a row and column
    label of the code never meet; positions give the natural label order.
    """
    kept = report_slice(_stored_cube(spark, root, cube_path), selection)
    return _heatmap(kept, row_axis, col_axis)


def weekly_heatmap(spark: SparkSession, root: str, selection: dict | None = None) -> DataFrame:
    """Start-time by end-time matrix of the weekly cube per code under its default slice."""
    kept = report_slice(weekly_cube(spark, root).cube, selection)
    return _heatmap(kept, DEFAULT_ROW_AXIS, DEFAULT_COL_AXIS)


def _totals(heat: DataFrame) -> DataFrame:
    return M.with_totals(heat, ["code"]).select(
        "code", "row_value", "col_value", "is_row_total", "is_col_total", "value"
    )


def heatmap_totals(spark: SparkSession, root: str, selection: dict | None = None, cube_path: str | None = None) -> DataFrame:
    """The PnL matrix of every code plus its Grand Total row, column and corner (sums of rounded cells)."""
    return _totals(pnl_heatmap(spark, root, selection=selection, cube_path=cube_path))


REPORT_SCHEMA = "code string, row_value string, col_value string, is_row_total boolean, is_col_total boolean, value double"


def write_report(report: DataFrame, selection_rows: DataFrame, out_dir: str) -> DataFrame:
    """One matrix file per code (axes in natural order, Grand Total row and column) and one filter table per code.

    Files are CSV, each code's in its own folder. The matrix rows are also kept
    as a table, ``cells``, which is returned.
    """
    spark = report.sparkSession
    report.write.mode("errorifexists").parquet(f"{out_dir}/cells")
    cells = spark.read.schema(REPORT_SCHEMA).parquet(f"{out_dir}/cells")
    M.write_lines(M.matrix_lines(cells, DEFAULT_ROW_AXIS, GRAND_TOTAL), f"{out_dir}/matrix")
    M.write_lines(M.filter_lines(selection_rows), f"{out_dir}/filters")
    return cells


def cube_report_export(spark: SparkSession, root: str, out_dir: str | None = None, cube_path: str | None = None) -> DataFrame:
    """Write the spreadsheet-style report of every code (matrix with totals, filter table); return the matrix rows."""
    out_dir = out_dir or new_output_dir(spark, "cube_report")
    kept = C.default_slice(_stored_cube(spark, root, cube_path))
    report = _totals(_heatmap(kept, DEFAULT_ROW_AXIS, DEFAULT_COL_AXIS))
    return write_report(report, C.dimension_table(kept, ["year", "day", "dte", "sl", "tp_pct", "pl_basis"]), out_dir)


def weekly_report_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly report of every code (matrix with totals, filter table); return the matrix rows."""
    out_dir = out_dir or new_output_dir(spark, "weekly_report")
    kept = C.default_slice(weekly_cube(spark, root).cube)
    report = _totals(_heatmap(kept, DEFAULT_ROW_AXIS, DEFAULT_COL_AXIS))
    return write_report(report, C.dimension_table(kept, ["year", "dte_range", "sl", "tp_pct", "pl_basis"]), out_dir)


def heatmap_wide(spark: SparkSession, root: str, code: str | None = None, cube_path: str | None = None) -> DataFrame:
    """One code's matrix in wide form: a row per start time, a column per end time in natural order.

    Without ``code``, the first code in natural order is shown. The column
    labels are fetched first (a small distinct list) so the pivot is explicit.
    """
    heat = pnl_heatmap(spark, root, cube_path=cube_path)
    if code is None:
        first = heat.select("code").distinct().orderBy(label_sort_key(F.col("code"))).limit(1).collect()
        if not first:
            return heat.select("code", "row_value", "row_position").limit(0)
        code = first[0][0]
    one = heat.where(F.col("code") == code)
    labels = [r[0] for r in one.select("col_value", "col_position").distinct().orderBy("col_position").collect()]
    return M.wide(one, ["code"], labels)


def default_slice(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """Default report selection per code: every year, day and dte; the first sl, tp_pct and PL basis."""
    return C.default_selection(_cube(spark, root, cube_path)).select("code", "dimension", "value")


DEFAULT_SLICE_SELECTION = {"pl_basis": ["Total.PNL"], "dte": ["0", "1"]}


def slice_filter(spark: SparkSession, root: str, selection: dict | None = None, cube_path: str | None = None) -> DataFrame:
    """Cube rows satisfying a selection (dimension -> allowed text values); default Total.PNL at dte 0 or 1."""
    sel = DEFAULT_SLICE_SELECTION if selection is None else selection
    return C.slice_cube(_cube(spark, root, cube_path), sel)


def dimension_values(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """Distinct values of every cube dimension per code, with natural and plain positions."""
    out = C.dimension_values(_cube(spark, root, cube_path))
    return out.select("code", "dimension", "value", F.col("position").cast("int"), F.col("plain_position").cast("int"))


def weekday_dte_heatmap(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """Total PnL per code by weekday and days to expiry, every weekday paired with every dte of the code."""
    kept = C.slice_cube(_cube(spark, root, cube_path), {"pl_basis": ["Total.PNL"]})
    cells = M.dense_cells(kept, ["code"], "day", "dte", {"value": exact_sum(F.col("points"))}, positions=False)
    return cells.select(
        "code",
        F.col("row_value").alias("day"),
        F.col("col_value").alias("dte"),
        round_half_even(F.col("value"), 0).alias("value"),
    )


def instrument_year_heatmap(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """Total PnL over all codes by instrument and year, with the number of contributing codes."""
    kept = C.slice_cube(_cube(spark, root, cube_path), {"pl_basis": ["Total.PNL"]}).withColumn("_all", F.lit(1))
    cells = M.dense_cells(
        kept,
        ["_all"],
        "instrument",
        "year",
        {"value": exact_sum(F.col("points")), "codes": F.count_distinct("code")},
        fill={"value": 0.0, "codes": 0},
        positions=False,
    )
    return cells.select(
        F.col("row_value").alias("instrument"),
        F.col("col_value").alias("year"),
        round_half_even(F.col("value"), 0).alias("value"),
        F.col("codes").cast("bigint").alias("codes"),
    )


def _profile(cube: DataFrame, exact: bool) -> DataFrame:
    stats = cube.groupBy("pl_basis").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("points").isNull()).alias("null_count"),
        F.avg("points").alias("mean"),
        F.stddev_samp("points").alias("std"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
    )
    qs = (exact_quartiles if exact else approx_quartiles)(cube, ["pl_basis"], "points")
    return stats.join(qs, "pl_basis", "left").select(
        "pl_basis", "n", "null_count", "mean", "std", "min_points", "q25", "q50", "q75", "max_points"
    )


def cube_profile(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """Per PL basis: count, nulls, mean, sample deviation, extremes and exact nearest-rank quartiles."""
    return _profile(_cube(spark, root, cube_path), exact=True)


def cube_profile_approx(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """As ``cube_profile``, with quartiles from a mergeable quantile sketch (no global sort)."""
    return _profile(_cube(spark, root, cube_path), exact=False)


def cube_preview(spark: SparkSession, root: str, cube_path: str | None = None) -> DataFrame:
    """The first five cube rows in key order (text by code point, nulls first), with position."""
    keys = [*C.INTRADAY_KEYS, "pl_basis"]
    out = C.preview(_cube(spark, root, cube_path), keys, 5)
    return out.select("position", *keys, "points")


def cube_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument, code and PL basis: raw PnL of the rows the cube keeps against the cube's points."""
    ing = ingest_intraday(read_table(spark, root, "intraday_results"))
    joined = C.attach_calendar(ing.rows, read_table(spark, root, "expiry_calendar"))
    kept = joined.where(F.col("cal_values") == 1)
    measures = INTRADAY_MEASURES
    raw = kept.groupBy("instrument", "code").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        *[F.coalesce(exact_sum(F.col(m.lower())), F.lit(0.0)).alias(f"_s_{m}") for m in measures],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(C.pl_basis_name(m)).alias("pl_basis"), F.col(f"_s_{m}").alias("raw_points")) for m in measures]))
    raw_long = raw.select("instrument", "code", "kept_rows", stacked.alias("_u")).select(
        "instrument", "code", "_u.pl_basis", "_u.raw_points", "kept_rows"
    )
    built = C.build_intraday_cube(ing.rows, ing.quarantine, read_table(spark, root, "expiry_calendar")).cube
    cube_tot = built.groupBy("instrument", "code", "pl_basis").agg(exact_sum(F.col("points")).alias("cube_points"))
    out = raw_long.join(cube_tot, ["instrument", "code", "pl_basis"], "full")
    return out.select(
        "instrument",
        "code",
        "pl_basis",
        F.coalesce("raw_points", F.lit(0.0)).alias("raw_points"),
        F.coalesce("cube_points", F.lit(0.0)).alias("cube_points"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
    ).withColumn(
        "matches",
        F.abs(F.col("raw_points") - F.col("cube_points")) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("raw_points")),
    )
