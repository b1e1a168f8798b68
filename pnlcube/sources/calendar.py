"""The expiry calendar: a hand-kept wide sheet, one row per trading day.

``Date`` is day-first text (``dd-mm-yyyy``); every other column is an
instrument (``IDX_M`` stands for ``IDX-M``) holding the days to that
instrument's weekly expiry. The sheet is edited by hand, so a day may be
pasted twice (sometimes with edits), cells may be blank, and values may be
fractional or negative.

The calendar does not grow with the result data (trading days × instruments),
which is what makes broadcasting it to every scan task safe.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import col, nan_to_null

_DAY_FIRST = r"^\d{2}-\d{2}-\d{4}$"


class Calendar(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sheet saved as CSV with a header line; cells that are no numbers are blank."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.col("Date"), *[col(c).try_cast("double").alias(c) for c in instrument_columns(raw)])


def instrument_columns(raw: DataFrame) -> list[str]:
    return [c for c in raw.columns if c != "Date"]


def parse_day_first(text) -> "F.Column":
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, "dd-MM-yyyy"))


def calendar_column_key(instrument) -> "F.Column":
    """Calendar column of an instrument: its name with ``-`` written ``_``."""
    return F.translate(instrument, "-", "_")


def calendar_cells(raw: DataFrame) -> DataFrame:
    """Long form: one row per sheet row and instrument column, nulls kept.

    Columns: date_text, trade_date (null when the text does not parse), column,
    instrument (``_`` read as ``-``), dte (NaN as null).
    """
    cols = instrument_columns(raw)
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(col(c).cast("double")).alias("dte")) for c in cols])
    )
    return raw.select(F.col("Date").cast("string").alias("date_text"), cells.alias("_c")).select(
        "date_text",
        parse_day_first(F.col("date_text")).alias("trade_date"),
        F.col("_c.column").alias("column"),
        F.translate(F.col("_c.column"), "_", "-").alias("instrument"),
        F.col("_c.dte").alias("dte"),
    )


def calendar_lookup(raw: DataFrame) -> DataFrame:
    """Per parseable (trade_date, column): how many different values it holds, and the value when one.

    Identical repeated sheet rows count once; a null neither conflicts with nor
    replaces a value. Columns: trade_date, column, n_values, dte, min_dte, max_dte.
    """
    cells = calendar_cells(raw).where(F.col("trade_date").isNotNull())
    return resolve_values(cells, ["trade_date", "column"]).withColumn(
        "dte", F.when(F.col("n_values") == 1, F.col("min_dte"))
    )


def resolve_values(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: min and max of ``dte`` and ``n_values`` = 0 (no value), 1 (one value) or 2 (different values).

    Comparing the extremes needs one hash aggregate, where counting distinct
    values would need two.
    """
    agg = cells.groupBy(*keys).agg(F.count("dte").alias("_n"), F.min("dte").alias("min_dte"), F.max("dte").alias("max_dte"))
    n_values = F.when(F.col("_n") == 0, F.lit(0)).when(F.col("min_dte") == F.col("max_dte"), F.lit(1)).otherwise(F.lit(2))
    return agg.select(*keys, n_values.alias("n_values"), "min_dte", "max_dte")


def calendar_dates(raw: DataFrame) -> DataFrame:
    """Distinct parseable trade dates present in the sheet."""
    return raw.select(parse_day_first(F.col("Date").cast("string")).alias("trade_date")).where(
        F.col("trade_date").isNotNull()
    ).distinct()


def ingest_calendar(raw: DataFrame) -> Calendar:
    """One validated (trade_date, instrument, dte) row per day and instrument.

    Unparseable dates and days whose instrument carries two different values
    go to the quarantine, with a reason, instead of the output.
    """
    cells = calendar_cells(raw)
    parsed = cells.where(F.col("trade_date").isNotNull() & F.col("dte").isNotNull())
    per_key = resolve_values(parsed, ["trade_date", "instrument"])
    rows = per_key.where(F.col("n_values") == 1).select("trade_date", "instrument", F.col("min_dte").alias("dte"))
    conflicts = per_key.where(F.col("n_values") > 1).select(
        F.col("trade_date").cast("string").alias("date_text"),
        "trade_date",
        "instrument",
        F.array_sort(F.array("min_dte", "max_dte")).alias("values"),
        F.lit("conflicting values").alias("reason"),
    )
    bad_dates = (
        raw.where(parse_day_first(F.col("Date").cast("string")).isNull())
        .select(
            F.col("Date").cast("string").alias("date_text"),
            F.lit(None).cast("date").alias("trade_date"),
            F.lit(None).cast("string").alias("instrument"),
            F.lit(None).cast("array<double>").alias("values"),
            F.lit("unparseable date").alias("reason"),
        )
    )
    return Calendar(rows, conflicts.unionByName(bad_dates))
