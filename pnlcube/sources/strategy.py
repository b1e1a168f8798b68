"""Uploaded strategy result files as one long table of named PnL series.

Each uploaded file (CSV or Parquet) holds daily results of one strategy: a
``Date`` (optionally with a trade time) and PnL columns. A series is one PnL
column of one file, labelled ``<file stem> - <column>``. Only the columns a file
actually fills become series.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlcube.functions.columns import PORTFOLIO_MEASURE_SUFFIX, col, nan_to_null

_TS = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"


class Series(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def pnl_columns(df: DataFrame) -> list[str]:
    """Columns whose names end in ``_PNL`` (``Trades`` and others are not measures)."""
    return [c for c in df.columns if c.endswith(PORTFOLIO_MEASURE_SUFFIX)]


def parse_ts(text: Column) -> Column:
    """``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` as timestamp_ntz; else null.

    Built from the parts, so the result never depends on the session time zone.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, _TS, i)

    def time_part(i: int) -> Column:
        return F.coalesce(F.nullif(part(i), F.lit("")), F.lit("0")).cast("int")

    # A second 60 would roll over to the next minute.
    return F.when(
        text.rlike(_TS) & (time_part(6) < 60),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), time_part(4), time_part(5), time_part(6)
        ),
    )


def series_name(file_name: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def filled_columns(raw: DataFrame) -> DataFrame:
    """(file_name, pnl_column) for every ``_PNL`` column holding a non-null value in that file."""
    cols = pnl_columns(raw)
    counts = raw.groupBy("file_name").agg(*[F.count(nan_to_null(col(c))).alias(c) for c in cols])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("pnl_column"), col(c).alias("n")) for c in cols]))
    return counts.select("file_name", stacked.alias("_s")).where(F.col("_s.n") > 0).select(
        "file_name", F.col("_s.pnl_column").alias("pnl_column")
    )


def ingest_strategy(raw: DataFrame, chosen: dict[str, list[str]] | None = None) -> Series:
    """Lines × filled PnL columns as (file_name, series_name, pnl_column, label, ts, pnl).

    Repeated lines stay; NaN is null. Lines whose Date is empty or does not
    parse go to the quarantine with the file name and are not output.
    ``chosen`` optionally maps a file name to the PnL columns to keep for it
    (every filled column by default, totals and legs alike).
    """
    cols = pnl_columns(raw)
    parsed = raw.withColumn("_ts", parse_ts(F.col("Date").cast("string")))
    good = parsed.where(F.col("_ts").isNotNull())
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("pnl_column"), nan_to_null(col(c).cast("double")).alias("pnl")) for c in cols]))
    long = good.select("file_name", F.col("_ts").alias("ts"), stacked.alias("_s")).select(
        "file_name", "ts", F.col("_s.pnl_column").alias("pnl_column"), F.col("_s.pnl").alias("pnl")
    )
    present = filled_columns(raw)
    if chosen is not None:
        picks = [(f, c) for f, cols_ in chosen.items() for c in cols_]
        present = present.join(
            raw.sparkSession.createDataFrame(picks, "file_name string, pnl_column string"), ["file_name", "pnl_column"], "left_semi"
        )
    rows = long.join(present, ["file_name", "pnl_column"], "left_semi").select(
        "file_name",
        series_name(F.col("file_name")).alias("series_name"),
        "pnl_column",
        F.concat_ws(" - ", series_name(F.col("file_name")), F.col("pnl_column")).alias("label"),
        "ts",
        "pnl",
    )
    bad = parsed.where(F.col("_ts").isNull()).select(*[col(c) for c in raw.columns], F.lit("unparseable date").alias("reason"))
    return Series(rows, bad)


def file_check(raw: DataFrame) -> DataFrame:
    """One validation row per uploaded file, before it joins a portfolio.

    lines, bad_dates, repeated_ts (parseable lines minus distinct timestamps),
    pnl_columns (sorted names of filled ``_PNL`` columns), first_ts, last_ts, valid.
    """
    cols = pnl_columns(raw)
    parsed = raw.select("file_name", parse_ts(F.col("Date").cast("string")).alias("ts"), *[col(c) for c in cols])
    filled = F.array_compact(
        F.array(*[F.when(F.count(nan_to_null(col(c))) > 0, F.lit(c)) for c in cols])
    )
    out = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ts").isNull()).alias("bad_dates"),
        (F.count("ts") - F.count_distinct("ts")).alias("repeated_ts"),
        F.array_sort(filled).alias("pnl_columns"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out.withColumn("valid", (F.col("bad_dates") == 0) & (F.size("pnl_columns") > 0))
