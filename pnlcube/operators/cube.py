"""The long PnL cube: parameter sets summed by calendar keys, one row per PL basis.

Plan shape at any scale: pruned scan -> name parsing (generated code) ->
broadcast join with the calendar lookup (fixed size, checked) -> partial sum ->
exchange on the group keys -> final sum -> unpivot. Aggregating before the
unpivot keeps the shuffle at one row per group rather than four.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import (
    INTRADAY_MEASURES,
    PARAM_NAMES,
    WEEKLY_MEASURES,
    col,
    exact_sum,
    label_sort_key,
    label_text,
    null_safe_in,
)
from pnlcube.functions.names import intraday_columns, intraday_reason
from pnlcube.session import bounded_broadcast
from pnlcube.sources.calendar import calendar_column_key, calendar_lookup
from pnlcube.sources.results import result_values, with_keys

# Key columns of the intraday and weekly cubes, in output order.
CALENDAR_KEYS = ["instrument", "code", "year", "day", "dte"]
INTRADAY_KEYS = [*CALENDAR_KEYS, *PARAM_NAMES]
WEEKLY_KEYS = ["instrument", "code", "year", "dte_range", *PARAM_NAMES]
INTRADAY_PARTITIONS = ["instrument", "year", "day", "dte", "pl_basis"]
WEEKLY_PARTITIONS = ["instrument", "year", "dte_range", "pl_basis"]

# Dimensions a cube slice may filter on, and how a default report slice treats them.
INTRADAY_DIMENSIONS = ["instrument", "year", "day", "dte", "start_time", "end_time", "sl", "tp_pct", "pl_basis"]
FIRST_VALUE_DIMENSIONS = ["sl", "tp_pct", "pl_basis"]
INTRADAY_CALENDAR_DIMENSIONS = ["year", "day", "dte"]

INTRADAY_CUBE_SCHEMA = (
    "instrument string, code string, year smallint, day string, dte tinyint, strategy string, "
    "start_time string, end_time string, sl string, tp_pct string, pl_basis string, points double"
)
WEEKLY_CUBE_SCHEMA = (
    "instrument string, code string, year smallint, dte_range string, strategy string, "
    "start_time string, end_time string, sl string, tp_pct string, pl_basis string, points double"
)


FILE_KEYS_SCHEMA = (
    "file_path string, kept boolean, instrument string, file_date date, code string, "
    "year smallint, day string, dte tinyint, reason string"
)


class Built(NamedTuple):
    cube: DataFrame
    quarantine: DataFrame


def pl_basis_name(measure_column: str) -> str:
    """``Total_PNL`` -> ``Total.PNL``: the label a report shows for a measure column."""
    return measure_column.replace("_", ".")


def _unpivot_measures(grouped: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    stacked = F.explode(
        F.array(*[F.struct(F.lit(pl_basis_name(m)).alias("pl_basis"), F.col(f"_s_{m}").alias("points")) for m in measures])
    )
    return grouped.select(*keys, stacked.alias("_u")).select(*keys, "_u.pl_basis", "_u.points")


def sum_measures(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Group by ``keys``; per measure column one row with the sum of its non-null values (0 if none)."""
    grouped = rows.groupBy(*keys).agg(*[F.coalesce(exact_sum(F.col(m.lower())), F.lit(0.0)).alias(f"_s_{m}") for m in measures])
    return _unpivot_measures(grouped, keys, measures)


def attach_calendar(rows: DataFrame, calendar_raw: DataFrame) -> DataFrame:
    """Add ``cal_values`` (different calendar values for the row's day and instrument) and ``cal_dte``.

    The calendar lookup has one row per trading day and instrument column, a
    size fixed by the calendar, so it is broadcast after a size check.
    """
    lookup = bounded_broadcast(
        calendar_lookup(calendar_raw).select(
            F.col("trade_date").alias("_cal_date"),
            F.col("column").alias("_cal_col"),
            F.col("n_values").alias("cal_values"),
            F.col("dte").alias("cal_dte"),
        )
    )
    # Keys of well-formed rows are never null; stating that with coalesce keeps
    # the optimizer from adding not-null filters that would re-run the name
    # parsing inside the scan.
    day = F.coalesce(F.col("file_date"), F.to_date(F.lit("0001-01-01")))
    column = F.coalesce(calendar_column_key(F.col("instrument")), F.lit(""))
    cond = (day == F.col("_cal_date")) & (column == F.col("_cal_col"))
    return (
        rows.join(lookup, cond, "left")
        .drop("_cal_date", "_cal_col")
        .withColumn("cal_values", F.coalesce(F.col("cal_values"), F.lit(0)))
    )


def calendar_reason(values: Column) -> Column:
    return F.when(values == 0, F.lit("no calendar value")).when(values > 1, F.lit("conflicting calendar values"))


def build_intraday_cube(
    ingested_rows: DataFrame,
    ingest_quarantine: DataFrame,
    calendar_raw: DataFrame,
    params: list[str] = PARAM_NAMES,
    measures: list[str] = INTRADAY_MEASURES,
) -> Built:
    """Long intraday cube from well-formed result rows and the expiry calendar.

    Rows whose day and instrument have no calendar value, or two different
    ones, go to the quarantine with the malformed-name rows. dte is the
    calendar value truncated toward zero; year and English weekday come from
    the file date. Every row counts, repeats and all chunks included. ``params``
    are the parameter columns of the rows, ``measures`` the names of their PnL columns.
    """
    joined = attach_calendar(ingested_rows, calendar_raw)
    kept = joined.where(F.col("cal_values") == 1).select(
        "instrument",
        "code",
        F.year("file_date").cast("smallint").alias("year"),
        F.date_format("file_date", "EEEE").alias("day"),
        F.col("cal_dte").try_cast("tinyint").alias("dte"),
        *params,
        *[m.lower() for m in measures],
    )
    cube = sum_measures(kept, [*CALENDAR_KEYS, *params], measures)
    dropped = joined.where(F.col("cal_values") != 1).select(
        "file_path", "instrument", "file_date", "code", F.lit(None).cast("string").alias("raw_reason"),
        calendar_reason(F.col("cal_values")).alias("reason"),
    )
    named = ingest_quarantine.select(
        "file_path",
        F.lit(None).cast("string").alias("instrument"),
        F.lit(None).cast("date").alias("file_date"),
        F.lit(None).cast("string").alias("code"),
        F.lit(None).cast("string").alias("raw_reason"),
        F.col("reason"),
    )
    return Built(cube, dropped.unionByName(named).drop("raw_reason"))


def file_keys(files: DataFrame, calendar_raw: DataFrame) -> DataFrame:
    """Cube keys of each ``file_path`` of ``files``; where ``kept`` is false, ``reason`` says why its rows are set aside.

    A result file holds many rows, and its name and the calendar settle these
    keys for all of them, so each name is parsed once.
    """
    k = attach_calendar(with_keys(files.select("file_path"), intraday_columns(F.col("file_path"))), calendar_raw)
    named = [F.when(F.col("_valid"), F.col(c)).alias(c) for c in ("instrument", "file_date", "code")]
    return k.select(
        "file_path",
        (F.col("_valid") & (F.col("cal_values") == 1)).alias("kept"),
        *named,
        F.year("file_date").cast("smallint").alias("year"),
        F.date_format("file_date", "EEEE").alias("day"),
        F.col("cal_dte").try_cast("tinyint").alias("dte"),
        F.when(F.col("_valid"), calendar_reason(F.col("cal_values")))
        .otherwise(intraday_reason(F.col("_tokens"), F.col("file_date"), F.col("chunk")))
        .alias("reason"),
    )


def build_cube_of_files(raw: DataFrame, files: DataFrame) -> Built:
    """What ``build_intraday_cube`` makes of the raw result rows of ``files``, a stored table of ``file_keys``.

    Rows of other files are left out. Rows meet their file's keys in a hash join
    on the file path, which needs no sort and sends no table of files to all tasks.
    """
    keys = files.where("kept").select("file_path", *CALENDAR_KEYS).hint("shuffle_hash")
    cube = sum_measures(raw.select("file_path", *result_values(raw)).join(keys, "file_path"), INTRADAY_KEYS, INTRADAY_MEASURES)
    aside = bounded_broadcast(files.where(~F.col("kept")).select(F.col("file_path").alias("_file"), "instrument", "file_date", "code", "reason"))
    dropped = raw.select("file_path").join(aside, F.col("file_path").eqNullSafe(F.col("_file"))).drop("_file")
    return Built(cube, dropped)


def build_weekly_cube(ingested_rows: DataFrame) -> DataFrame:
    """Long weekly cube: sums per instrument, code, start-date year, DTE range and parameter set."""
    rows = ingested_rows.withColumn("year", F.year("start_date").cast("smallint"))
    return sum_measures(rows, WEEKLY_KEYS, WEEKLY_MEASURES)


def write_cube(cube: DataFrame, path: str, partitions: list[str]) -> None:
    """Store a cube as Parquet partitioned by its calendar keys and PL basis.

    ``rebalance`` lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so one hot code does not make one
    straggling writer, and many small groups do not make many tiny files.
    """
    cube.hint("rebalance", *partitions).write.mode("errorifexists").partitionBy(*partitions).parquet(path)


def read_cube(spark, path: str, weekly: bool = False) -> DataFrame:
    """Read a stored cube with its declared types (partition values are not re-inferred)."""
    schema = WEEKLY_CUBE_SCHEMA if weekly else INTRADAY_CUBE_SCHEMA
    keys = WEEKLY_KEYS if weekly else INTRADAY_KEYS
    df = spark.read.schema(schema).parquet(path)
    return df.select(*keys, "pl_basis", "points")


def slice_cube(cube: DataFrame, selection: dict[str, list]) -> DataFrame:
    """Rows whose value, as text, is in the allowed list of every selected dimension.

    An empty list matches nothing; an unlisted dimension is not filtered; a
    null cell matches only a ``None`` entry. The predicate is plain column
    comparisons, so it reaches the Parquet scan (and partition pruning) of a
    stored cube.
    """
    cond = F.lit(True)
    for dim, values in selection.items():
        c = col(dim)
        text = c if dict(cube.dtypes)[dim] == "string" else c.cast("string")
        cond = cond & null_safe_in(text, list(values))
    return cube.where(cond)


def first_values(cube: DataFrame, group_cols: list[str], dims: list[str], natural: bool = True) -> DataFrame:
    """Per group, the first value of each dimension in label order (null included, as ``None``).

    The distinct value combinations are found first (a hash aggregate), so the
    ordered choice runs over a table bounded by the parameter grid.
    """
    distinct = cube.select(*group_cols, *dims).distinct()
    aggs = [F.min_by(F.struct(col(d).alias("v")), label_sort_key(col(d), natural)).getField("v").alias(d) for d in dims]
    return distinct.groupBy(*group_cols).agg(*aggs)


def default_slice(cube: DataFrame, dims: list[str] = FIRST_VALUE_DIMENSIONS) -> DataFrame:
    """Cube rows under the report's default selection: per code, the first value of each of ``dims``.

    The per-code first values form one row per code; adaptive execution sees
    its measured size and broadcasts it when it is under the broadcast limit.
    """
    firsts = first_values(cube, ["code"], dims).select("code", *[col(d).alias(f"_first_{d}") for d in dims])
    joined = cube.join(firsts, "code")
    cond = F.lit(True)
    for d in dims:
        cond = cond & col(d).eqNullSafe(F.col(f"_first_{d}"))
    return joined.where(cond).drop(*[f"_first_{d}" for d in dims])


def default_selection(cube: DataFrame) -> DataFrame:
    """(code, dimension, value) rows of the default selection of every code.

    Every value of the calendar dimensions (year, day, dte), and the first value
    in natural label order of sl, tp_pct and pl_basis.
    """
    firsts = first_values(cube, ["code"], FIRST_VALUE_DIMENSIONS)
    first_rows = firsts.select(
        "code",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), label_text(col(d)).alias("value")) for d in FIRST_VALUE_DIMENSIONS])).alias("_e"),
    ).select("code", "_e.dimension", "_e.value")
    cal = dimension_table(cube, INTRADAY_CALENDAR_DIMENSIONS)
    return first_rows.unionByName(cal)


def dimension_table(cube: DataFrame, dims: list[str]) -> DataFrame:
    """(code, dimension, value): the distinct values of every dimension, as text (null as ``None``).

    One pass over the cube: each task keeps the values it has met, whose number
    is bounded by the calendar and the parameter grid, and only these are shuffled.
    """
    found = cube.groupBy("code").agg(*[F.collect_set(label_text(col(d))).alias(d) for d in dims])
    per_dim = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), col(d).alias("values")) for d in dims])).alias("_d")
    return found.select("code", per_dim).select("code", "_d.dimension", F.explode("_d.values").alias("value"))


def dimension_values(cube: DataFrame, dims: list[str] = INTRADAY_DIMENSIONS) -> DataFrame:
    """Distinct values of every dimension per code with natural and plain positions."""
    values = dimension_table(cube, dims)
    part = Window.partitionBy("code", "dimension")
    return values.withColumn("position", F.row_number().over(part.orderBy(label_sort_key(F.col("value"), True)))).withColumn(
        "plain_position", F.row_number().over(part.orderBy(label_sort_key(F.col("value"), False)))
    )


def preview(cube: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in key order (text by code point, nulls first), with 1-based position.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps its own
    ``n`` best rows and only those reach the final merge.
    """
    ordered = cube.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return ordered.withColumn("position", F.row_number().over(w).cast("int"))
