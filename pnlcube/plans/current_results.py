"""One current table of results from everything that was delivered.

Files come more than once, and a late re-run repeats parameter sets of a day
under a higher chunk number. The current results of a day and parameter set are
those of its highest chunk, each row once. Taking the current rows of a table
that already is current and of a new delivery gives the same rows as taking them
of all deliveries together, so a delivery only needs the days that it touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import PARAM_NAMES
from pnlcube.session import new_output_dir, read_if_present, read_table
from pnlcube.sources.results import ingest_intraday

SET_KEY = ["instrument", "file_date", "code", *PARAM_NAMES]
RESULT_SCHEMA = (
    "file_path string, instrument string, file_date date, code string, chunk int, strategy string, start_time string, end_time string, "
    "sl string, tp_pct string, trade_date date, dte tinyint, ce_pnl double, pe_pnl double, hedge_pnl double, total_pnl double"
)
RESULT_COLUMNS = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]


def current_rows(rows: DataFrame) -> DataFrame:
    """Distinct ``rows`` of the highest chunk of each day's parameter set; rows with a null parameter all stay.

    Rows meet their set in one shuffle, and equal rows are dropped where they lie.
    """
    newest = F.max("chunk").over(Window.partitionBy(*SET_KEY))
    no_set = F.concat(*PARAM_NAMES).isNull()
    return rows.withColumn("_newest", newest).where(no_set | (F.col("chunk") == F.col("_newest"))).drop("_newest").distinct()


def _versions(spark: SparkSession, table_dir: str) -> tuple[int, DataFrame | None]:
    """Number of the latest version of a table, and which folder holds each of its days."""
    found = read_if_present(spark, "file_date date, folder string, version int", f"{table_dir}/versions")
    number = found.agg(F.max("version")).first()[0] if found is not None else None
    return (0, None) if number is None else (number, found.where(F.col("version") == number).select("file_date", "folder"))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest version of a table of current results, or None before the first delivery."""
    _, days = _versions(spark, table_dir)
    if days is None:
        return None
    rows = spark.read.schema(f"{RESULT_SCHEMA}, folder string").parquet(f"{table_dir}/data")
    # One row per day, so the broadcast is bounded by the calendar; it also picks the folders to read.
    return rows.join(F.broadcast(days), ["folder", "file_date"]).select(*RESULT_COLUMNS)


def merge_delivery(spark: SparkSession, table_dir: str, delivery: DataFrame) -> DataFrame:
    """Merge result rows into the table of current results below ``table_dir``, and return the new version.

    Only days that the delivery has are written anew, beside the old ones. The
    list of days and their folders comes last, in one file, so readers see the old
    version or the new one, also after a stop. Delivering rows again, or in another
    order, gives the same table. Rows with malformed file names go to ``quarantine``.
    """
    folder = uuid.uuid4().hex
    rows = ingest_intraday(delivery)
    rows.quarantine.write.parquet(f"{table_dir}/quarantine/folder={folder}")
    number, days = _versions(spark, table_dir)
    new = rows.rows.select(*RESULT_COLUMNS)
    if days is not None:
        touched = F.broadcast(new.select("file_date").distinct())
        new = new.union(read_current(spark, table_dir).join(touched, "file_date", "left_semi").select(*RESULT_COLUMNS))
    written = f"{table_dir}/data/folder={folder}"
    current_rows(new).hint("rebalance", "file_date").write.partitionBy("file_date").parquet(written)
    mine = read_if_present(spark, RESULT_SCHEMA, written).select("file_date").distinct()
    listed = mine.withColumn("folder", F.lit(folder))
    if days is not None:
        listed = listed.union(days.join(F.broadcast(mine), "file_date", "left_anti"))
    listed.coalesce(1).write.parquet(f"{table_dir}/versions/version={number + 1}")
    return read_current(spark, table_dir)


def current_results_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the current rows of ``intraday_results`` as a table of results, and return it."""
    return merge_delivery(spark, out_dir or new_output_dir(spark, "current_results"), read_table(spark, root, "intraday_results"))
