"""Running curves over date-ordered PnL series, and the metrics built from them.

A series is every row of one key (a parameter set, or an uploaded file's PnL
column) in a total order. All curves come from one window specification
``partitionBy(keys).orderBy(order)``, so Spark plans one exchange and one sort
for the whole family; the aggregates that follow group by the same keys and
reuse that partitioning without another shuffle. Parallelism comes from the
number of series; one series is bounded by the trading calendar.

Two families of definitions exist and are both kept, under distinct names:

* sweep metrics: the first row is a high; a row is a high when its running
  sum exceeds every earlier one (equal is not a high); drawdown is positive
  (peak - equity); volatility is the population deviation; the win/loss
  ratio compares counts.
* strategy summaries: drawdown is negative (equity - peak); volatility is the
  sample deviation; the win/loss ratio compares means; streak lengths count
  the row that broke the previous run (``*_corrected`` columns do not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import exact_sum, from_micros, round_half_even, to_micros


def series_window(keys: list[str], order: list[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def high_curve(df: DataFrame, keys: list[str], order: list[Column], p: str = "p") -> DataFrame:
    """Add position, equity, peak, drawdown (>= 0), is_high, dd_rows, run_last and next_is_high.

    ``p`` must be non-null. ``dd_rows`` counts rows since the last high;
    ``run_last`` marks the last row of a run of non-highs (the row before a
    new high, or the series' last row).
    """
    o = series_window(keys, order)
    run = o.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = o.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("position", F.row_number().over(o)).withColumn("_eq", F.sum(to_micros(F.col(p))).over(run))
    df = df.withColumn("_prev_peak", F.max("_eq").over(before))
    df = df.withColumn("is_high", F.coalesce(F.col("_eq") > F.col("_prev_peak"), F.lit(True)))
    df = (
        df.withColumn("_peak", F.greatest("_eq", "_prev_peak"))
        .withColumn("equity", from_micros(F.col("_eq")))
        .withColumn("peak", from_micros(F.col("_peak")))
        .withColumn("drawdown", from_micros(F.col("_peak") - F.col("_eq")))
        .withColumn("_last_high", F.max(F.when(F.col("is_high"), F.col("position"))).over(run))
        .withColumn("_next_high", F.lead("is_high").over(o))
    )
    return (
        df.withColumn("dd_rows", (F.col("position") - F.col("_last_high")).cast("bigint"))
        .withColumn("run_last", ~F.col("is_high") & F.coalesce(F.col("_next_high"), F.lit(True)))
        .withColumn("next_is_high", F.coalesce(F.col("_next_high"), F.lit(False)))
        .withColumn("position", F.col("position").cast("bigint"))
        .drop("_eq", "_peak", "_prev_peak", "_last_high", "_next_high")
    )


def sweep_metric_aggs(p: str = "p") -> list[Column]:
    """The nine parameter-set metrics over a ``high_curve`` table, as aggregate expressions."""
    pc = F.col(p)
    wins = F.count_if(pc > 0)
    losses = F.count_if(pc < 0)
    n = F.count(F.lit(1))
    return [
        n.alias("n"),
        exact_sum(pc).alias("mtm"),
        (exact_sum(pc) / n).alias("avg_pnl"),
        F.stddev_pop(pc).alias("std_dev"),
        (F.lit(100.0) * wins / n).alias("win_rate"),
        F.try_divide(wins.cast("double"), losses.cast("double")).alias("win_loss_ratio"),
        F.when(losses > 0, F.coalesce(F.sum(F.when(pc > 0, pc)), F.lit(0.0)) / F.abs(F.sum(F.when(pc < 0, pc)))).alias("profit_factor"),
        F.coalesce(F.avg(F.when(F.col("run_last") & (F.col("drawdown") > 0), F.col("drawdown"))), F.lit(0.0)).alias("avg_drawdown"),
        F.max("drawdown").alias("max_dd"),
        F.max("dd_rows").cast("bigint").alias("max_dd_days"),
    ]


def episodes(curve: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """One row per maximal run of non-high rows of a ``high_curve`` table.

    The run id is the count of highs so far, so grouping needs no extra
    ordering; the table is already partitioned by the series keys.
    """
    o = series_window(keys, [F.col("position")])
    run = o.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = curve.withColumn("_episode", F.sum(F.col("is_high").cast("int")).over(run))
    under = tagged.where(~F.col("is_high"))
    return under.groupBy(*keys, "_episode").agg(
        F.min("position").alias("start_position"),
        F.max("position").alias("end_position"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by(date_col, "position").alias("start_date"),
        F.max_by(date_col, "position").alias("end_date"),
        F.max_by("drawdown", "position").alias("end_drawdown"),
        F.max("drawdown").alias("trough"),
        F.max_by("next_is_high", "position").alias("recovered"),
    ).drop("_episode")


def strategy_curve(df: DataFrame, keys: list[str], order: list[Column], pnl: str = "pnl") -> DataFrame:
    """Add position, equity, peak, drawdown (<= 0), drawdown_pct, is_win and four streak columns.

    On a null-PnL row the equity, peak and drawdown columns are null and the row
    adds nothing; it still counts as a non-win for streaks.
    """
    o = series_window(keys, order)
    run = o.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    has = F.col(pnl).isNotNull()
    df = (
        df.withColumn("position", F.row_number().over(o).cast("bigint"))
        .withColumn("is_win", F.coalesce(F.col(pnl) > 0, F.lit(False)))
        .withColumn("_eq", F.when(has, F.sum(to_micros(F.col(pnl))).over(run)))
    )
    df = df.withColumn("peak", F.when(has, from_micros(F.max("_eq").over(run)))).withColumn(
        "equity", from_micros(F.col("_eq"))
    ).drop("_eq")
    df = df.withColumn("_last_loss", F.max(F.when(~F.col("is_win"), F.col("position"))).over(run)).withColumn(
        "_last_win", F.max(F.when(F.col("is_win"), F.col("position"))).over(run)
    )
    return with_drawdown_and_streaks(df)


def with_drawdown_and_streaks(df: DataFrame) -> DataFrame:
    """From position, is_win, equity, peak, _last_loss and _last_win, add drawdowns and streaks."""
    pk = F.when(F.col("peak") == 0, F.lit(1.0)).otherwise(F.col("peak"))
    pos = F.col("position")
    return (
        df.withColumn("drawdown", F.col("equity") - F.col("peak"))
        .withColumn("drawdown_pct", (F.col("equity") - F.col("peak")) / pk * F.lit(100.0))
        .withColumn("win_streak", F.when(F.col("is_win"), pos - F.coalesce("_last_loss", F.lit(1)) + 1).otherwise(0).cast("bigint"))
        .withColumn("loss_streak", F.when(~F.col("is_win"), pos - F.coalesce("_last_win", F.lit(1)) + 1).otherwise(0).cast("bigint"))
        .withColumn("win_streak_corrected", F.when(F.col("is_win"), pos - F.coalesce("_last_loss", F.lit(0))).otherwise(0).cast("bigint"))
        .withColumn("loss_streak_corrected", F.when(~F.col("is_win"), pos - F.coalesce("_last_win", F.lit(0))).otherwise(0).cast("bigint"))
        .drop("_last_loss", "_last_win")
    )


def summary_agg_map(pnl: str = "pnl", streaks: str = "") -> dict[str, Column]:
    """Strategy-summary statistics over a ``strategy_curve`` table (doubles unrounded), by output name.

    ``streaks`` selects the streak columns: ``""`` for the counted-with-breaker
    form, ``"_corrected"`` for true run lengths.
    """
    pc = F.col(pnl)
    n = F.count(F.lit(1))
    return {
        "total_trades": n,
        "avg_pnl": F.avg(pc),
        "median_pnl": F.median(pc),
        "std_pnl": F.stddev_samp(pc),
        "win_rate": F.lit(100.0) * F.count_if(pc > 0) / n,
        "loss_rate": F.lit(100.0) * F.count_if(pc < 0) / n,
        "win_loss_ratio": F.try_divide(F.avg(F.when(pc > 0, pc)), F.abs(F.avg(F.when(pc < 0, pc)))),
        "profit_factor": F.when(
            F.count_if(pc < 0) > 0, F.coalesce(F.sum(F.when(pc > 0, pc)), F.lit(0.0)) / F.abs(F.sum(F.when(pc < 0, pc)))
        ),
        "max_consecutive_wins": F.coalesce(F.max(f"win_streak{streaks}"), F.lit(0)).cast("bigint"),
        "max_consecutive_losses": F.coalesce(F.max(f"loss_streak{streaks}"), F.lit(0)).cast("bigint"),
        "max_drawdown": F.min("drawdown"),
        "max_drawdown_pct": F.min("drawdown_pct"),
    }


def summary_aggs(pnl: str = "pnl", streaks: str = "", skip: tuple = ()) -> list[Column]:
    """``summary_agg_map`` as a list of aliased aggregates, leaving out ``skip``."""
    return [c.alias(n) for n, c in summary_agg_map(pnl, streaks).items() if n not in skip]


SUMMARY_DOUBLES = [
    "avg_pnl",
    "median_pnl",
    "std_pnl",
    "win_rate",
    "loss_rate",
    "win_loss_ratio",
    "profit_factor",
    "max_drawdown",
    "max_drawdown_pct",
]


def round_doubles(df: DataFrame, names: list[str], digits: int = 2) -> DataFrame:
    for n in names:
        df = df.withColumn(n, round_half_even(F.col(n), digits))
    return df
