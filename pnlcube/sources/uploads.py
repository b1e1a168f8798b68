"""A folder of uploaded strategy files, CSV and Parquet together, as one long table.

Every file has its own columns. A CSV file's header is its first line, found for
all files in one aggregate; its cells are then named by that line, so files may
have any columns in any order. Parquet files are read by sets of equal types.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import PORTFOLIO_MEASURE_SUFFIX, col, nan_to_null
from pnlcube.sources.files import list_files, read_mixed_parquet, relative_path
from pnlcube.sources.strategy import parse_ts

PREFERRED = "Total_PNL"
LINE = "file_name string, date_text string, values array<struct<pnl_column:string,pnl:double>>"


class Uploads(NamedTuple):
    """Lines × chosen PnL columns (``file_name, pnl_column, ts, pnl``), lines with bad dates, and files of other types."""

    rows: DataFrame
    quarantine: DataFrame
    skipped: DataFrame


def _csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all CSV files with their cells named by their own file's header."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    lines = reader.text(root).select(
        relative_path(1).alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id")).alias("at"),
        F.regexp_replace("value", "^\\ufeff|\\r$", "").alias("line"),
    )
    headers = lines.groupBy("file_name").agg(F.min_by("line", "at").alias("header"))
    width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    cells = ", ".join(f"c{i} string" for i in range(width))

    def split(line: str) -> Column:
        row = F.from_csv(line, F.lit(cells))
        return F.array(*[row[f"c{i}"] for i in range(width)])

    named = lines.join(headers.withColumn("names", split("header")), "file_name").where("line != header and trim(line) != ''")
    pairs = F.arrays_zip(F.col("names").alias("name"), split("line").alias("cell"))
    date = F.try_element_at(F.filter("pairs", lambda p: p["name"] == "Date"), F.lit(1))["cell"]
    pnl = F.filter("pairs", lambda p: p["name"].endswith(PORTFOLIO_MEASURE_SUFFIX))
    values = F.transform(pnl, lambda p: F.struct(p["name"].alias("pnl_column"), p["cell"].try_cast("double").alias("pnl")))
    return named.select("file_name", pairs.alias("pairs")).select("file_name", date.alias("date_text"), values.alias("values"))


def _parquet_lines(spark: SparkSession, root: str) -> list[DataFrame]:
    def lines(table: DataFrame) -> DataFrame:
        values = [F.struct(F.lit(c).alias("pnl_column"), col(c).cast("double").alias("pnl")) for c in table.columns if c.endswith(PORTFOLIO_MEASURE_SUFFIX)]
        date = F.col("Date").cast("string") if "Date" in table.columns else F.lit(None).cast("string")
        none = F.array().cast("array<struct<pnl_column:string,pnl:double>>")
        return table.select(relative_path(1, F.col("_file")).alias("file_name"), date.alias("date_text"), (F.array(*values) if values else none).alias("values"))

    return [lines(t) for t in read_mixed_parquet(spark, root, lambda name: name == "Date" or name.endswith(PORTFOLIO_MEASURE_SUFFIX))]


def _chosen(chosen: dict[str, list[str]] | None) -> Column:
    """The line's values of the chosen columns: those named for its file, else ``Total_PNL``, else all."""
    preferred = F.filter("values", lambda v: v["pnl_column"] == PREFERRED)
    usual = F.when(F.size(preferred) > 0, preferred).otherwise(F.col("values"))
    if not chosen:
        return usual
    wanted = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)).cast("array<string>") for item in chosen.items() for x in item])
    mine = F.try_element_at(wanted, F.col("file_name"))
    return F.when(mine.isNotNull(), F.filter("values", lambda v: F.array_contains(mine, v["pnl_column"]))).otherwise(usual)


def read_uploads(spark: SparkSession, root: str, chosen: dict[str, list[str]] | None = None) -> Uploads:
    """All strategy files under ``root``; ``chosen`` maps file names to the PnL columns to take from them.

    Files whose names end in neither ``.csv`` nor ``.parquet`` are skipped and
    listed. A line whose date isn't valid goes to the quarantine with all its
    values. NaN and cells that are no numbers are null.
    """
    names = list_files(spark, root).select(relative_path(1, F.col("path")).alias("file_name"), "length")
    known = F.col("file_name").endswith(".csv") | F.col("file_name").endswith(".parquet")
    tables = _parquet_lines(spark, root)
    if not names.where(F.col("file_name").endswith(".csv")).isEmpty():
        tables.append(_csv_lines(spark, root))
    lines = reduce(DataFrame.union, tables) if tables else spark.createDataFrame([], LINE)
    dated = lines.withColumn("ts", parse_ts(F.col("date_text")))
    rows = dated.where("ts is not null").select("file_name", "ts", F.explode(_chosen(chosen)).alias("v"))
    return Uploads(
        rows.select("file_name", "v.pnl_column", "ts", nan_to_null(F.col("v.pnl")).alias("pnl")),
        dated.where("ts is null").select("file_name", "date_text", "values", F.lit("unparseable date").alias("reason")),
        names.where(~known).withColumn("reason", F.lit("neither CSV nor Parquet")),
    )
