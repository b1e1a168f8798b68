"""Portfolio jobs over uploaded strategy files: per-series curves and summaries,
monthly returns, date alignment, and the unweighted portfolio of all series.

A series is one filled ``_PNL`` column of one file, its lines ordered by
timestamp then PnL (nulls first). The portfolio adds every series (totals and
legs alike) per timestamp; its running curve is scanned month by month
(``operators.scan``), so no task holds the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import col, exact_sum, nan_to_null
from pnlcube.operators import curves as K
from pnlcube.operators.correlation import correlations
from pnlcube.operators.scan import running_curve
from pnlcube.plans.quality import kept_rows
from pnlcube.session import new_output_dir, read_table
from pnlcube.sources.strategy import file_check, ingest_strategy, parse_ts

SERIES_KEY = ["label"]
FILE_KEY = ["file_name", "pnl_column"]
COMBINED_LABEL = "Combined Total"
BLOCK_VALUES = 1000


def strategy_series(spark: SparkSession, root: str):
    """Ingested strategy series (rows and quarantine) of ``strategy_series``."""
    return ingest_strategy(read_table(spark, root, "strategy_series"))


def strategy_ingest(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Uploaded strategy files as one long table of named PnL series (lines with bad dates are written to quarantine)."""
    return kept_rows(strategy_series(spark, root), "strategy", quarantine_dir)


def strategy_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: lines, unparseable dates, repeated timestamps, filled PnL columns, span, validity."""
    return file_check(read_table(spark, root, "strategy_series"))


def _order():
    return [F.col("ts").asc(), F.col("pnl").asc_nulls_first()]


def series_curves(rows: DataFrame, keys: list[str] = SERIES_KEY) -> DataFrame:
    """Per-series equity, peak, drawdowns and streaks, scanned in (series, month) buckets.

    A series is one uploaded file's column; bucketing by month keeps even a
    very large file from being scanned in a single task.
    """
    curve = running_curve(rows, _order(), F.date_trunc("month", "ts"), "pnl", keys=keys)
    return K.with_drawdown_and_streaks(curve)


def strategy_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each series' equity, running peak, drawdown and drawdown % line by line."""
    c = series_curves(strategy_series(spark, root).rows)
    return c.select("label", "position", "ts", "pnl", "equity", "peak", "drawdown", "drawdown_pct")


def streak_curve(spark: SparkSession, root: str) -> DataFrame:
    """Each series' running win and loss streaks, counted with the breaking row and corrected."""
    c = series_curves(strategy_series(spark, root).rows)
    return c.select(
        "label", "position", "ts", "pnl", "is_win", "win_streak", "loss_streak", "win_streak_corrected", "loss_streak_corrected"
    )


def strategy_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per series: trades, average, median, volatility, rates, ratios, streaks, drawdowns."""
    c = series_curves(strategy_series(spark, root).rows)
    out = c.groupBy("label").agg(F.first("file_name").alias("file_name"), F.first("pnl_column").alias("pnl_column"), *K.summary_aggs("pnl"))
    return K.round_doubles(out, K.SUMMARY_DOUBLES)


def strategy_file_key(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """``strategy_summary`` of the ``strategy_uploads`` table with every file's series by themselves.

    A series is one column of one file, extension included, so a CSV file and a
    Parquet file of one name share a ``label`` (``same_label`` counts them) but
    no line. Writes ``curves``, ``monthly`` and ``quarantine`` below ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "strategy_files")
    found = ingest_strategy(read_table(spark, root, "strategy_uploads"))
    found.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    curves = series_curves(found.rows, FILE_KEY)
    curves.write.mode("errorifexists").parquet(f"{out_dir}/curves")
    curves = spark.read.schema(curves.schema).parquet(f"{out_dir}/curves")
    monthly = curves.groupBy(*FILE_KEY, F.date_format("ts", "yyyy-MM").alias("month")).agg(F.coalesce(exact_sum(F.col("pnl")), F.lit(0.0)).alias("pnl"))
    monthly.write.mode("errorifexists").parquet(f"{out_dir}/monthly")
    span = [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    out = K.round_doubles(curves.groupBy(*FILE_KEY).agg(F.first("label").alias("label"), *span, *K.summary_aggs("pnl")), K.SUMMARY_DOUBLES)
    labels = out.groupBy("label").agg(F.count(F.lit(1)).alias("same_label"))
    return out.join(labels, "label").select(*FILE_KEY, "label", "same_label", "first_ts", "last_ts", *K.summary_agg_map())


def monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Each series' PnL per calendar month (``yyyy-MM``), unrounded."""
    rows = strategy_series(spark, root).rows
    return rows.groupBy("label", F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.coalesce(exact_sum(F.col("pnl")), F.lit(0.0)).alias("pnl")
    )


def _align(cells: DataFrame, key: str, across: str) -> DataFrame:
    """Every value of ``key`` with every value of ``across``; ``pnl`` is null where ``cells`` has no such pair.

    The values of ``across`` lie in blocks of about ``BLOCK_VALUES``. Keys are
    paired with blocks before these are taken apart, so any number of values
    fits and only their count reaches the driver.
    """
    values = cells.select(across).distinct()
    n_blocks = values.count() // BLOCK_VALUES + 1
    block = F.pmod(F.xxhash64(across), F.lit(n_blocks)).cast("int")
    blocks = values.groupBy(block.alias("_block")).agg(F.collect_list(across).alias("_values"))
    paired = cells.select(key).distinct().withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    dense = paired.join(blocks, "_block").select(key, F.explode("_values").alias(across))
    return dense.join(cells, [key, across], "left")


def monthly_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Series × month matrix (gaps as 0) plus a ``Combined Total`` row per month; months in order."""
    monthly = monthly_pnl(spark, root)
    dense = _align(monthly, "label", "month").select("label", "month", F.lit(False).alias("is_total"), F.coalesce("pnl", F.lit(0.0)).alias("pnl"))
    total = monthly.groupBy("month").agg(exact_sum(F.col("pnl")).alias("pnl")).select(
        F.lit(COMBINED_LABEL).alias("label"), "month", F.lit(True).alias("is_total"), "pnl"
    )
    position = F.row_number().over(Window.orderBy("month")).alias("position")
    months = monthly.select("month").distinct().select("month", position)  # as many rows as the calendar has months
    return dense.unionByName(total).join(months, "month").select("label", "month", "is_total", "pnl", "position")


def aligned_series(spark: SparkSession, root: str) -> DataFrame:
    """Every series on the union of all timestamps; null where a series has no line (or only nulls)."""
    cells = strategy_series(spark, root).rows.groupBy("ts", "label").agg(exact_sum(F.col("pnl")).alias("pnl"))
    return _align(cells, "ts", "label").select("ts", "label", "pnl")


def dated_results(spark: SparkSession, root: str, pnl_column: str) -> DataFrame:
    """``file_name, day, pnl`` of every uploaded line with a valid date and a value."""
    lines = read_table(spark, root, "strategy_series").select(
        "file_name", F.to_date(parse_ts(F.col("Date"))).alias("day"), nan_to_null(col(pnl_column)).alias("pnl")
    )
    return lines.where("day is not null and pnl is not null")


def daily_results(spark: SparkSession, root: str, pnl_column: str) -> DataFrame:
    """Each uploaded file's results summed per calendar date."""
    return dated_results(spark, root, pnl_column).groupBy("file_name", "day").agg(exact_sum(F.col("pnl")).alias("pnl"))


def strategy_correlation(spark: SparkSession, root: str, pnl_column: str = "Total_PNL") -> DataFrame:
    """Correlation of the daily PnL of every two uploaded files that share a date.

    A file's result is summed per calendar date before files meet, in units of its
    largest value, so its size makes no difference. The correlation is null with
    fewer than two common dates, or if either file's results are all equal on them.
    """
    lines = dated_results(spark, root, pnl_column)
    largest = lines.groupBy("file_name").agg(F.max(F.abs("pnl")).alias("largest"))
    share = F.when(F.col("largest") > 0, F.col("pnl") / F.col("largest")).otherwise(0.0)
    daily = lines.join(largest, "file_name").groupBy("file_name", "day").agg(exact_sum(share).alias("pnl"))
    return correlations(daily, "file_name", "day", "pnl").withColumnsRenamed({"a": "file_a", "b": "file_b"})


def portfolio_rows(rows: DataFrame) -> DataFrame:
    """One row per timestamp: the sum of every series' non-null PnL there (0 if none)."""
    return rows.groupBy("ts").agg(F.coalesce(exact_sum(F.col("pnl")), F.lit(0.0)).alias("pnl"))


def portfolio_curve_of(rows: DataFrame) -> DataFrame:
    """Running equity, peak, drawdown and streaks of the portfolio, scanned month by month."""
    daily = portfolio_rows(rows)
    curve = running_curve(daily, ["ts"], F.date_trunc("month", "ts"), "pnl")
    return K.with_drawdown_and_streaks(curve)


def portfolio_curve(spark: SparkSession, root: str) -> DataFrame:
    """The unweighted portfolio of all series per timestamp: PnL, equity, peak, drawdown, streaks."""
    c = portfolio_curve_of(strategy_series(spark, root).rows)
    return c.select("ts", "position", "pnl", "equity", "peak", "drawdown", "win_streak", "loss_streak")


def _portfolio_summary(curve: DataFrame) -> DataFrame:
    """Combined summary; drawdown % divides the overall worst drawdown by each row's peak (0 peak as 1)."""
    pk = F.when(F.col("peak") == 0, F.lit(1.0)).otherwise(F.col("peak"))
    aggs = K.summary_aggs("pnl", skip=("total_trades", "max_drawdown_pct"))
    out = curve.agg(*aggs, F.max(F.lit(100.0) / pk).alias("_inv_peak"))
    out = out.withColumn("max_drawdown_pct", F.col("max_drawdown") * F.col("_inv_peak")).drop("_inv_peak")
    out = out.select(
        "avg_pnl", "median_pnl", "std_pnl", "win_rate", "loss_rate", "win_loss_ratio", "profit_factor",
        "max_consecutive_wins", "max_consecutive_losses", "max_drawdown", "max_drawdown_pct",
    )
    return K.round_doubles(out, K.SUMMARY_DOUBLES)


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row summarising the portfolio of all series."""
    return _portfolio_summary(portfolio_curve_of(strategy_series(spark, root).rows))


def portfolio_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio streaks as true run lengths and drawdown % against each row's own peak."""
    c = portfolio_curve_of(strategy_series(spark, root).rows)
    out = c.agg(
        F.coalesce(F.max("win_streak_corrected"), F.lit(0)).cast("bigint").alias("max_consecutive_wins"),
        F.coalesce(F.max("loss_streak_corrected"), F.lit(0)).cast("bigint").alias("max_consecutive_losses"),
        F.min("drawdown").alias("max_drawdown"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
    )
    return K.round_doubles(out, ["max_drawdown", "max_drawdown_pct"])


def portfolio_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole portfolio analysis and write its tables; return the combined summary.

    Writes: quarantined lines, per-series curves and summary, the monthly
    matrix with its combined total, the portfolio curve and the combined summary.
    """
    out_dir = out_dir or new_output_dir(spark, "portfolio_report")
    ser = strategy_series(spark, root)
    ser.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    curves = series_curves(ser.rows)
    curves.write.mode("errorifexists").parquet(f"{out_dir}/series_curves")
    summary = curves.groupBy("label").agg(
        F.first("file_name").alias("file_name"), F.first("pnl_column").alias("pnl_column"), *K.summary_aggs("pnl")
    )
    K.round_doubles(summary, K.SUMMARY_DOUBLES).write.mode("errorifexists").parquet(f"{out_dir}/series_summary")
    monthly_matrix(spark, root).write.mode("errorifexists").parquet(f"{out_dir}/monthly_matrix")
    pc = portfolio_curve_of(ser.rows)
    pc.select("ts", "position", "pnl", "equity", "peak", "drawdown", "win_streak", "loss_streak").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/portfolio_curve")
    _portfolio_summary(spark.read.parquet(f"{out_dir}/portfolio_curve")).write.mode("errorifexists").parquet(
        f"{out_dir}/portfolio_summary"
    )
    return spark.read.parquet(f"{out_dir}/portfolio_summary")
