"""Which uploaded strategies caused the deepest drawdown of their portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlcube.functions.columns import exact_sum
from pnlcube.operators.scan import running_curve
from pnlcube.plans.portfolio import portfolio_rows
from pnlcube.session import new_output_dir
from pnlcube.sources.uploads import read_uploads


def _cents(c: Column) -> Column:
    """A value rounded to two decimals, as a whole number, so that equal values compare equal."""
    return F.rint(c * 100).cast("bigint")


def deepest_drawdown(portfolio: DataFrame) -> tuple:
    """(peak, trough) timestamps of the deepest fall of a portfolio's running sum (``ts``, ``pnl``), the earliest of equal ones.

    The running sum is taken month by month, so no task holds the whole history.
    """
    curve = running_curve(portfolio, ["ts"], F.date_trunc("month", "ts"), "pnl")
    curve = curve.select("ts", _cents(F.col("equity")).alias("equity"), _cents(F.col("peak")).alias("peak"))
    depth = F.struct((F.col("equity") - F.col("peak")).alias("depth"), "ts")
    low = curve.agg(F.min_by(F.struct("ts", "peak"), depth).alias("low")).first()["low"]
    if low is None:
        return None, None
    return curve.where(F.col("equity") == low["peak"]).agg(F.min("ts")).first()[0], low["ts"]


def portfolio_drawdown_sources(
    spark: SparkSession, uploads_dir: str, chosen: dict[str, list[str]] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each series' whole PnL and its part in the deepest drawdown of the portfolio of all files in ``uploads_dir``.

    A series is one chosen PnL column of one file. Its ``drawdown_pnl`` is what it
    made after ``peak_ts`` and up to ``trough_ts``; these add up to the portfolio's
    maximum drawdown. Lines with bad dates and files of other types are written
    below ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "drawdown_sources")
    found = read_uploads(spark, uploads_dir, chosen)
    found.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    found.skipped.write.mode("errorifexists").parquet(f"{out_dir}/skipped")
    # The files are read once; what follows works on one sum per series and timestamp.
    sums = found.rows.groupBy("file_name", "pnl_column", "ts").agg(F.coalesce(exact_sum(F.col("pnl")), F.lit(0.0)).alias("pnl"))
    sums.write.mode("errorifexists").parquet(f"{out_dir}/series")
    series = spark.read.schema(sums.schema).parquet(f"{out_dir}/series")
    peak, trough = (F.lit(t).cast("timestamp_ntz") for t in deepest_drawdown(portfolio_rows(series)))
    inside = (F.col("ts") > peak) & (F.col("ts") <= trough)
    return series.groupBy("file_name", "pnl_column").agg(
        exact_sum(F.col("pnl")).alias("total_pnl"),
        F.coalesce(exact_sum(F.when(inside, F.col("pnl"))), F.lit(0.0)).alias("drawdown_pnl"),
        peak.alias("peak_ts"),
        trough.alias("trough_ts"),
    )
