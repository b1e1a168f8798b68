"""Ingest and data-quality jobs over the raw result tables and the expiry calendar.

These are the checks a team runs before trusting a cube: what files arrived,
which ones came twice, which days were re-run, where the calendar has gaps or
contradictions, and where a backtest's own days-to-expiry disagrees with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import MEASURE_SUFFIX, PARAM_PREFIX, PORTFOLIO_MEASURE_SUFFIX, PARAM_NAMES
from pnlcube.functions.names import file_stem
from pnlcube.session import new_output_dir, read_table
from pnlcube.sources.calendar import calendar_column_key, calendar_dates, calendar_lookup, ingest_calendar
from pnlcube.sources.results import ingest_intraday, ingest_weekly

RESULT_TABLES = ("intraday_results", "weekly_results", "strategy_series")


def kept_rows(ingested, name: str, quarantine_dir: str | None = None) -> DataFrame:
    """The good rows of an ingest, once those set aside are written with their reasons (default: a new shared folder)."""
    spark = ingested.rows.sparkSession
    ingested.quarantine.write.parquet(quarantine_dir or new_output_dir(spark, f"{name}-quarantine"))
    return ingested.rows


def intraday_ingest(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Intraday result rows with file-name keys as columns (malformed names are written to quarantine)."""
    return kept_rows(ingest_intraday(read_table(spark, root, "intraday_results")), "intraday", quarantine_dir)


def weekly_ingest(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Weekly result rows with the six file-name keys as columns (malformed names are written to quarantine)."""
    return kept_rows(ingest_weekly(read_table(spark, root, "weekly_results")), "weekly", quarantine_dir)


def calendar_ingest(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """The wide expiry calendar as one validated (trade_date, instrument, dte) row per day and instrument."""
    return kept_rows(ingest_calendar(read_table(spark, root, "expiry_calendar")), "calendar", quarantine_dir)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every result file with its table, name token count, layout and row count."""
    parts = []
    for source, table, expect, layout in (("intraday", "intraday_results", 4, "Intraday"), ("weekly", "weekly_results", 6, "Weekly")):
        files = read_table(spark, root, table).groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
        tokens = F.size(F.split(file_stem(F.col("file_path")), " ")).cast("int")
        parts.append(
            files.select(
                F.lit(source).alias("source"),
                "file_path",
                tokens.alias("tokens"),
                F.when(tokens == expect, F.lit(layout)).otherwise(F.lit("Invalid")).alias("layout"),
                "rows",
            )
        )
    return parts[0].unionByName(parts[1])


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per layout and strategy code: instruments, files, chunks, rows and date span."""
    intra = ingest_intraday(read_table(spark, root, "intraday_results")).rows.select(
        F.lit("Intraday").alias("layout"), "code", "instrument", "file_path", "chunk", F.col("file_date").alias("d")
    )
    week = ingest_weekly(read_table(spark, root, "weekly_results")).rows.select(
        F.lit("Weekly").alias("layout"), "code", "instrument", "file_path", "chunk", F.col("start_date").alias("d")
    )
    rows = intra.unionByName(week)
    # Per file first (bounded work per group), then per code: no distinct count over all rows.
    per_file = rows.groupBy("layout", "code", "file_path").agg(
        F.first("instrument").alias("instrument"),
        F.first("chunk").alias("chunk"),
        F.count(F.lit(1)).alias("rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
    return per_file.groupBy("layout", "code").agg(
        F.array_sort(F.collect_set("instrument")).alias("instruments"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("chunk").alias("chunks"),
        F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the result tables as parameter, measure or other, with its dimension name.

    Depends on the schemas only (read from the Parquet footers), not on rows.
    """
    rows = []
    for table in RESULT_TABLES:
        for pos, name in enumerate(read_table(spark, root, table).columns, start=1):
            is_param = name.startswith(PARAM_PREFIX)
            role = "parameter" if is_param else ("measure" if name.endswith(MEASURE_SUFFIX) else "other")
            dim = name[len(PARAM_PREFIX):] if is_param else name
            rows.append((table, name, role, dim, name.endswith(PORTFOLIO_MEASURE_SUFFIX), pos))
    schema = "table_name string, column_name string, role string, dimension string, portfolio_measure boolean, position int"
    return spark.createDataFrame(rows, schema)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Result files holding rows that arrived more than once (all columns equal, nulls and NaN alike).

    Copies are counted per distinct row first, shuffled on the whole row, so
    even a file delivered many times spreads over many tasks; the per-file
    totals then aggregate the (much smaller) distinct rows with map-side
    partial sums.
    """
    raw = read_table(spark, root, "intraday_results")
    cols = raw.columns
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("file_path").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_n").alias("max_copies"),
    )
    return per_file.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows")).where(F.col("extra_rows") > 0).select(
        "file_path", "rows", "distinct_rows", "extra_rows", "max_copies"
    )


def rerun_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parameter sets whose result for one trading day comes from two or more files.

    Grouping first by (key, file) and then by key counts files without a
    distinct-count over all rows.
    """
    rows = ingest_intraday(read_table(spark, root, "intraday_results")).rows
    key = ["instrument", "code", *PARAM_NAMES, "trade_date"]
    per_file = rows.groupBy(*key, "file_path").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("total_pnl").alias("_min"),
        F.max("total_pnl").alias("_max"),
    )
    out = per_file.groupBy(*key).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("_rows").alias("rows"),
        F.min("_min").alias("min_total"),
        F.max("_max").alias("max_total"),
    )
    return out.where(F.col("files") >= 2).withColumn(
        "differs", F.coalesce(F.col("min_total") != F.col("max_total"), F.lit(False))
    )


def _result_days(spark: SparkSession, root: str) -> DataFrame:
    rows = ingest_intraday(read_table(spark, root, "intraday_results")).rows
    return rows.groupBy("instrument", F.col("file_date").alias("trade_date")).agg(F.count(F.lit(1)).alias("rows"))


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Result days whose calendar entry is missing, blank or contradictory, with their row counts.

    Both calendar tables are bounded by the trading calendar.
    """
    cal = read_table(spark, root, "expiry_calendar")
    days = _result_days(spark, root)
    lookup = calendar_lookup(cal).select(
        F.col("trade_date").alias("_d"), F.col("column").alias("_c"), F.col("n_values").alias("_n")
    )
    dates = calendar_dates(cal).select(F.col("trade_date").alias("_dd"), F.lit(True).alias("_has_date"))
    j = days.join(
        lookup, (F.col("trade_date") == F.col("_d")) & (calendar_column_key(F.col("instrument")) == F.col("_c")), "left"
    ).join(dates, F.col("trade_date") == F.col("_dd"), "left")
    reason = (
        F.when(F.col("_has_date").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("blank"))
        .when(F.col("_n") > 1, F.lit("conflict"))
    )
    return j.select("instrument", "trade_date", reason.alias("reason"), "rows").where(F.col("reason").isNotNull())


def dte_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose recorded days to expiry is null or differs from the calendar's, per instrument, code and day."""
    rows = ingest_intraday(read_table(spark, root, "intraday_results")).rows
    lookup = calendar_lookup(read_table(spark, root, "expiry_calendar")).where(F.col("n_values") == 1).select(
        F.col("trade_date").alias("_d"), F.col("column").alias("_c"), F.col("dte").try_cast("tinyint").alias("calendar_dte")
    )
    j = rows.join(lookup, (F.col("file_date") == F.col("_d")) & (calendar_column_key(F.col("instrument")) == F.col("_c")))
    bad = j.where(F.col("dte").isNull() | (F.col("dte") != F.col("calendar_dte")))
    return bad.groupBy("instrument", "code", F.col("file_date").alias("trade_date"), "calendar_dte").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("dte").alias("min_file_dte"),
        F.max("dte").alias("max_file_dte"),
    ).select("instrument", "code", "trade_date", "calendar_dte", "rows", "min_file_dte", "max_file_dte")
