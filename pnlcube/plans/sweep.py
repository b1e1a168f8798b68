"""Parameter-sweep jobs: one date-ordered PnL series per parameter set, and what is measured on it.

A series is every well-formed result row of one (instrument, code, strategy,
start_time, end_time, sl, tp_pct); a null parameter is its own value. Rows are
ordered by trade date, then file path, then PnL, so repeated rows and late
re-runs keep a reproducible order. Windows partition by the series key; the
hot code spreads over its many parameter sets, and one series is bounded by
the trading calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import (
    PARAM_NAMES,
    col,
    exact_sum,
    from_micros,
    measure,
    nan_to_null,
    null_safe_in,
    round_half_even,
    to_micros,
)
from pnlcube.operators import curves as K
from pnlcube.operators.matrix import dense_cells
from pnlcube.operators.scan import running_curve
from pnlcube.session import read_table
from pnlcube.sources.results import ingest_intraday, ingest_weekly

SERIES_KEYS = ["instrument", "code", *PARAM_NAMES]
SWEEP_START = _dt.date(2022, 1, 1)
SWEEP_DTES = (1,)
SWEEP_PNL = ("Total_PNL",)


def sweep_rows(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed intraday result rows (keys from the file name, NaN measures as null)."""
    return ingest_intraday(read_table(spark, root, "intraday_results")).rows


def combined_pnl(columns) -> Column:
    """Sum of the chosen PnL columns, a null or NaN leg counting as 0."""
    cols = list(columns)
    if not cols:
        raise ValueError("choose at least one PnL column")
    total = measure(F.col(cols[0].lower()))
    for c in cols[1:]:
        total = total + measure(F.col(c.lower()))
    return total


def _order(p: str = "p") -> list[Column]:
    """Series order: trade date (a missing date first), file path, PnL."""
    return [F.col("trade_date").asc_nulls_first(), F.col("file_path").asc(), F.col(p).asc_nulls_first()]


def filtered_sweep(
    rows: DataFrame, start=SWEEP_START, end=None, dtes=SWEEP_DTES, pnl_columns=SWEEP_PNL
) -> DataFrame:
    """Rows inside the inclusive date range and DTE list (null DTE never matches), with ``p``."""
    end_c = F.current_date() if end is None else F.lit(end).cast("date")
    kept = rows.where(F.col("trade_date").between(F.lit(start).cast("date"), end_c) & F.col("dte").isin(list(dtes)))
    return kept.withColumn("p", combined_pnl(pnl_columns))


def metrics_of(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    curve = K.high_curve(rows, keys, order, "p")
    return curve.groupBy(*keys).agg(*K.sweep_metric_aggs("p"))


def sweep_metrics(
    spark: SparkSession, root: str, start=SWEEP_START, end=None, dtes=SWEEP_DTES, pnl_columns=SWEEP_PNL
) -> DataFrame:
    """Nine risk and return metrics for every parameter set over a date range and DTE list."""
    rows = filtered_sweep(sweep_rows(spark, root), start, end, dtes, pnl_columns)
    return metrics_of(rows, SERIES_KEYS, _order())


def mean_if_all_defined(name: str) -> Column:
    """Mean of a ratio column, null when any series in the cell has an undefined ratio."""
    c = F.col(name)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def _metric_matrix(series: DataFrame, row_axis: str, col_axis: str) -> DataFrame:
    """Series metrics of each instrument and code as cells of two parameters; a pair without series is 0 everywhere."""
    means = ["avg_pnl", "std_dev", "win_rate", "win_loss_ratio", "profit_factor", "avg_drawdown"]
    ratios = ["win_loss_ratio", "profit_factor"]
    cells = dense_cells(
        series,
        ["instrument", "code"],
        row_axis,
        col_axis,
        {"mtm_sum": exact_sum(F.col("mtm"))}
        | {n: mean_if_all_defined(n) if n in ratios else F.avg(n) for n in means}
        | {"max_dd": F.max("max_dd"), "max_dd_days": F.max("max_dd_days")},
        fill={n: 0.0 for n in ["mtm_sum", *means, "max_dd"]} | {"max_dd_days": 0},
        positions=False,
    )
    return cells.select(
        "instrument",
        "code",
        F.col("row_value").alias(row_axis),
        F.col("col_value").alias(col_axis),
        round_half_even(F.col("mtm_sum"), 0).alias("mtm_sum"),
        *[round_half_even(F.col(n), 2).alias(n) for n in means],
        round_half_even(F.col("max_dd"), 0).alias("max_dd"),
        F.col("max_dd_days").cast("bigint").alias("max_dd_days"),
    )


def _under_first_values(rows: DataFrame, chosen: DataFrame, names: list[str]) -> DataFrame:
    """``chosen`` rows whose parameters equal their code's first non-null values in plain text order over all ``rows``."""
    firsts = rows.groupBy("code").agg(*[F.min(n).alias(f"_first_{n}") for n in names])
    kept = chosen.join(firsts, "code")
    for n in names:
        kept = kept.where(F.col(n) == F.col(f"_first_{n}"))
    return kept.drop(*[f"_first_{n}" for n in names])


def _sliced(rows: DataFrame, chosen: DataFrame, selection: dict[str, list] | None, names: list[str]) -> DataFrame:
    """``chosen`` rows with the selected parameter values; without a selection, those under their code's first values of ``names``."""
    if selection is None:
        return _under_first_values(rows, chosen, names)
    for name, values in selection.items():
        chosen = chosen.where(null_safe_in(F.col(name), list(values)))
    return chosen


def metric_heatmaps(
    spark: SparkSession,
    root: str,
    row_axis: str = "start_time",
    col_axis: str = "end_time",
    selection: dict[str, list] | None = None,
    start=SWEEP_START,
    end=None,
    dtes=SWEEP_DTES,
    pnl_columns=SWEEP_PNL,
) -> DataFrame:
    """The nine metrics aggregated into matrices of two parameters per instrument and code.

    ``selection`` maps parameters to allowed values; by default each code's first
    sl and tp_pct. It is taken from the rows, so only series that the matrices
    show are sorted and measured.
    """
    rows = sweep_rows(spark, root)
    kept = _sliced(rows, filtered_sweep(rows, start, end, dtes, pnl_columns), selection, ["sl", "tp_pct"])
    return _metric_matrix(metrics_of(kept, SERIES_KEYS, _order()), row_axis, col_axis)


def stop_target_metrics(
    spark: SparkSession,
    root: str,
    start=SWEEP_START,
    end=None,
    dtes=SWEEP_DTES,
    pnl_columns=SWEEP_PNL,
    row_axis: str = "sl",
    col_axis: str = "tp_pct",
    selection: dict[str, list] | None = None,
) -> DataFrame:
    """The nine metrics by stop-loss and target per instrument and code, for series with the selected (or the code's first) end time."""
    rows = sweep_rows(spark, root)
    kept = _sliced(rows, filtered_sweep(rows, start, end, dtes, pnl_columns), selection, ["end_time"])
    return _metric_matrix(metrics_of(kept, SERIES_KEYS, _order()), row_axis, col_axis)


REMOVED = ["none", "best", "worst", "both"]


def sweep_robustness(
    spark: SparkSession, root: str, start=SWEEP_START, end=None, dtes=SWEEP_DTES, pnl_columns=SWEEP_PNL
) -> DataFrame:
    """Every parameter set's metrics with all days, and without its best day, its worst day, or both.

    A day's result is rounded to 2 decimals; of equal days the earliest counts.
    A set with no day left has 0 rows and PnL, and null for the rest.
    """
    rows = filtered_sweep(sweep_rows(spark, root), start, end, dtes, pnl_columns)
    series = Window.partitionBy(*SERIES_KEYS)
    same_day = series.orderBy("trade_date").rangeBetween(Window.currentRow, Window.currentRow)
    rows = rows.withColumn("_day", F.round(F.sum(F.col("p").cast("decimal(28,12)")).over(same_day), 2))
    rows = rows.withColumn("best_date", F.min_by("trade_date", F.struct(-F.col("_day"), "trade_date")).over(series))
    rows = rows.withColumn("worst_date", F.min_by("trade_date", F.struct("_day", "trade_date")).over(series))
    best, worst = F.col("trade_date") == F.col("best_date"), F.col("trade_date") == F.col("worst_date")
    stays = F.array(F.lit("none"), F.when(~best, "best"), F.when(~worst, "worst"), F.when(~best & ~worst, "both"))
    keys = [*SERIES_KEYS, "best_date", "worst_date"]
    measured = metrics_of(rows.withColumn("removed", F.explode(F.array_compact(stays))), [*keys, "removed"], _order())

    names = [c for c in measured.columns if c not in keys and c != "removed"]
    found = measured.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("removed", F.struct(*names)))).alias("_found"))
    out = found.select(*keys, "_found", F.explode(F.array(*map(F.lit, REMOVED))).alias("removed"))
    out = out.select(*SERIES_KEYS, "removed", "best_date", "worst_date", F.col("_found")[F.col("removed")].alias("_m"))
    out = out.select(*SERIES_KEYS, "removed", "best_date", "worst_date", "_m.*")
    return out.withColumns({"n": F.coalesce("n", F.lit(0).cast("bigint")), "mtm": F.coalesce("mtm", F.lit(0.0))})


def _all_rows_p(spark: SparkSession, root: str) -> DataFrame:
    return sweep_rows(spark, root).withColumn("p", measure(F.col("total_pnl")))


def sweep_equity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Every parameter set's equity, peak, drawdown, highs and rows under water, row by row."""
    curve = K.high_curve(_all_rows_p(spark, root), SERIES_KEYS, _order(), "p")
    return curve.select(
        *SERIES_KEYS, "position", "trade_date", "file_path", F.col("p").alias("pnl"), "equity", "peak", "drawdown", "is_high", "dd_rows"
    )


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every run of rows below a parameter set's high: span, dates, end depth, trough, recovery."""
    curve = K.high_curve(_all_rows_p(spark, root), SERIES_KEYS, _order(), "p")
    ep = K.episodes(curve, SERIES_KEYS, "trade_date")
    return ep.select(
        *SERIES_KEYS, "start_position", "end_position", F.col("rows").cast("bigint"), "start_date", "end_date", "end_drawdown", "trough", "recovered"
    )


def avg_trough_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Average drawdown per parameter set both where episodes end and at their deepest points.

    Rows are grouped by (series, number of highs so far): each group is one
    high and the run of non-highs after it, so both averages come from two
    aggregates that reuse the window's partitioning, with no join.
    """
    rows = filtered_sweep(sweep_rows(spark, root))
    curve = K.high_curve(rows, SERIES_KEYS, _order(), "p")
    o = Window.partitionBy(*SERIES_KEYS).orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = curve.withColumn("_episode", F.sum(F.col("is_high").cast("int")).over(o))
    under = ~F.col("is_high")
    groups = tagged.groupBy(*SERIES_KEYS, "_episode").agg(
        F.max(F.when(under, F.col("drawdown"))).alias("trough"),
        F.max_by(F.when(under, F.col("drawdown")), "position").alias("end_dd"),
    )
    return groups.groupBy(*SERIES_KEYS).agg(
        F.count_if(F.col("trough") > 0).alias("episodes"),
        F.coalesce(F.avg(F.when(F.col("end_dd") > 0, F.col("end_dd"))), F.lit(0.0)).alias("avg_drawdown_reference"),
        F.coalesce(F.avg(F.when(F.col("trough") > 0, F.col("trough"))), F.lit(0.0)).alias("avg_drawdown_trough"),
    )


def yearly_sweep_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return, win rate and worst drawdown of every parameter set, separately per calendar year."""
    rows = _all_rows_p(spark, root).withColumn("year", F.year("trade_date"))
    keys = [*SERIES_KEYS, "year"]
    curve = K.high_curve(rows, keys, _order(), "p")
    out = curve.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("p")).alias("mtm"),
        (F.lit(100.0) * F.count_if(F.col("p") > 0) / F.count(F.lit(1))).alias("win_rate"),
        F.coalesce(F.max("drawdown"), F.lit(0.0)).alias("max_dd"),
    )
    return out.withColumn("positive", F.col("mtm") > 0).select(
        *SERIES_KEYS, F.col("year").cast("int"), "n", "mtm", "win_rate", "max_dd", "positive"
    )


def _series_totals(spark: SparkSession, root: str) -> DataFrame:
    return _all_rows_p(spark, root).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("p")).alias("mtm"),
        (F.lit(100.0) * F.count_if(F.col("p") > 0) / F.count(F.lit(1))).alias("win_rate"),
    )


def _rank_window() -> Window:
    return Window.partitionBy("instrument", "code").orderBy(
        F.col("mtm").desc(), *[F.col(k).asc_nulls_first() for k in PARAM_NAMES]
    )


def top_parameter_sets(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` parameter sets of each instrument and code with the largest total PnL.

    Ranking a per-series table with ``row_number() <= k`` lets Spark apply the
    limit per task before the shuffle (a grouped top-k).
    """
    ranked = _series_totals(spark, root).withColumn("rank", F.row_number().over(_rank_window()))
    return ranked.where(F.col("rank") <= k).select(*SERIES_KEYS, F.col("rank").cast("int"), "n", "mtm", "win_rate")


def monthly_parameter_returns(spark: SparkSession, root: str) -> DataFrame:
    """PnL and row count of every parameter set per calendar month."""
    rows = sweep_rows(spark, root)
    return rows.groupBy(*SERIES_KEYS, F.date_format("trade_date", "yyyy-MM").alias("month")).agg(
        F.coalesce(exact_sum(F.col("total_pnl")), F.lit(0.0)).alias("pnl"),
        F.count(F.lit(1)).alias("rows"),
    )


def sweep_median_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median daily PnL per parameter set from a mergeable sketch, with exact extremes."""
    return _all_rows_p(spark, root).groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("p", 0.5, accuracy).alias("median_approx"),
        F.min("p").alias("min_pnl"),
        F.max("p").alias("max_pnl"),
    )


def sweep_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """The strategy summary (median, sample volatility, streaks, drawdown %) for every parameter set."""
    rows = sweep_rows(spark, root).withColumn("pnl", nan_to_null(F.col("total_pnl")))
    curve = K.strategy_curve(rows, SERIES_KEYS, _order("pnl"), "pnl")
    out = curve.groupBy(*SERIES_KEYS).agg(*K.summary_aggs("pnl"))
    return K.round_doubles(out, K.SUMMARY_DOUBLES)


def weekly_sweep_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The nine metrics for weekly strategies, one series per parameter set and DTE range, by expiry week."""
    rows = ingest_weekly(read_table(spark, root, "weekly_results")).rows.withColumn("p", measure(F.col("total_pnl")))
    keys = ["instrument", "code", "dte_range", *PARAM_NAMES]
    order = [F.col("start_date").asc(), F.col("end_date").asc(), F.col("file_path").asc(), F.col("p").asc()]
    return metrics_of(rows, keys, order)


def dte_sweep_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return, win rate, profit factor and worst drawdown of every parameter set per days to expiry."""
    rows = _all_rows_p(spark, root).where(F.col("dte").isNotNull())
    keys = [*SERIES_KEYS, "dte"]
    m = metrics_of(rows, keys, _order())
    return m.select(*SERIES_KEYS, "dte", "n", "mtm", "win_rate", "profit_factor", "max_dd")


def _portfolio(daily: DataFrame, extra: list[str]) -> DataFrame:
    """Equity, peak and drawdown of a one-row-per-date table (``trade_date``, ``pnl``)."""
    curve = running_curve(daily, ["trade_date"], F.trunc("trade_date", "month"), "pnl")
    return curve.select(
        "trade_date",
        "position",
        *extra,
        "pnl",
        "equity",
        "peak",
        (F.col("equity") - F.col("peak")).alias("drawdown"),
    )


DEFAULT_PORTFOLIO_SELECTION = {"code": ["CORE01"]}


def parameter_set_portfolio(spark: SparkSession, root: str, selection: dict | None = None) -> DataFrame:
    """Daily PnL, equity and drawdown of the chosen parameter sets added together.

    ``selection`` maps series-key columns to allowed values (default: every
    series of code ``CORE01``). Rows are summed per date before the curve, so
    the running scan sees one row per trading day; rows without a date belong
    to no day and are left out.
    """
    sel = DEFAULT_PORTFOLIO_SELECTION if selection is None else selection
    rows = _all_rows_p(spark, root)
    cond = F.lit(True)
    for k, v in sel.items():
        cond = cond & null_safe_in(col(k), list(v))
    dated = rows.where(cond & F.col("trade_date").isNotNull())
    daily = dated.groupBy("trade_date").agg(exact_sum(F.col("p")).alias("pnl"))
    return _portfolio(daily, [])


def best_sets_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The best parameter set of every instrument and code (largest total PnL) added into one portfolio."""
    totals = _series_totals(spark, root)
    best = totals.withColumn("_r", F.row_number().over(_rank_window())).where(F.col("_r") == 1).select(*SERIES_KEYS)
    rows = _all_rows_p(spark, root).where(F.col("trade_date").isNotNull())
    chosen = rows.join(best, [rows[k].eqNullSafe(best[k]) for k in SERIES_KEYS], "left_semi")
    per_series = chosen.groupBy("trade_date", *SERIES_KEYS).agg(F.sum(to_micros(F.col("p"))).alias("_p"))
    daily = per_series.groupBy("trade_date").agg(
        from_micros(F.sum("_p")).alias("pnl"), F.count(F.lit(1)).alias("series_count")
    )
    return _portfolio(daily, ["series_count"])


def walk_forward_portfolio(spark: SparkSession, root: str, look_back: int = 12) -> DataFrame:
    """A portfolio that trades, each month, every code's best parameter set of the ``look_back`` months before.

    Series are summed per month first; each monthly sum then counts towards the
    months that look back on it, so no row is repeated. Equal sums (to 2
    decimals) go to the first parameters in text order, nulls first.
    """
    daily = _all_rows_p(spark, root).where(F.col("trade_date").isNotNull()).groupBy(*SERIES_KEYS, "trade_date").agg(
        F.sum(F.col("p").cast("decimal(28,12)")).alias("p")
    )
    daily = daily.withColumn("month", F.trunc("trade_date", "month"))
    monthly = daily.groupBy(*SERIES_KEYS, "month").agg(F.sum("p").alias("p"))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(look_back)), lambda k: F.add_months("month", k)))
    past = monthly.select(*SERIES_KEYS, "p", ahead.alias("month")).groupBy(*SERIES_KEYS, "month").agg(F.round(F.sum("p"), 2).alias("mtm"))
    order = [F.col("mtm").desc(), *[F.col(k).asc_nulls_first() for k in PARAM_NAMES]]
    rank = F.row_number().over(Window.partitionBy("instrument", "code", "month").orderBy(*order))
    best = past.withColumn("_rank", rank).where("_rank = 1")
    keys = [*SERIES_KEYS, "month"]
    chosen = daily.alias("d").join(best.alias("b"), [F.col(f"d.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left_semi")
    traded = chosen.groupBy("trade_date").agg(F.sum("p").cast("double").alias("pnl"), F.count(F.lit(1)).alias("series_count"))
    return _portfolio(traded, ["series_count"])


def neighbour_stability(spark: SparkSession, root: str) -> DataFrame:
    """Each parameter set's total PnL beside the sets with the same or adjacent start and end times.

    Times get their rank among the code's times. Every set then adds its total
    to the nine places around its own, where each set reads its neighbourhood:
    one aggregate in place of a join of all pairs.
    """
    clock = r"^([01]?\d|2[0-3]):[0-5]\d$"
    totals = _all_rows_p(spark, root).groupBy(*SERIES_KEYS).agg(exact_sum(F.col("p")).alias("mtm"))
    for name in ("start", "end"):
        text = F.col(f"{name}_time")
        totals = totals.withColumn(f"_{name}", F.when(text.rlike(clock), F.lpad(text, 5, "0")))
        times = totals.where(F.col(f"_{name}").isNotNull()).groupBy("instrument", "code").agg(F.array_sort(F.collect_set(f"_{name}")).alias("_times"))
        totals = totals.join(times, ["instrument", "code"], "left")
        totals = totals.withColumn(f"_{name}", F.array_position("_times", F.col(f"_{name}"))).drop("_times")
    around = F.array(*map(F.lit, (-1, 0, 1)))
    spread = totals.where("_start is not null and _end is not null")
    for name in ("_start", "_end"):
        spread = spread.withColumn("_step", F.explode(around)).withColumn(name, F.col(name) + F.col("_step"))
    place = ["instrument", "code", "strategy", "sl", "tp_pct", "_start", "_end"]
    near = spread.groupBy(*place).agg(
        (F.count(F.lit(1)) - 1).alias("neighbours"),
        F.min("mtm").alias("lowest"),
        F.max("mtm").alias("highest"),
        (exact_sum(F.col("mtm")) / F.count(F.lit(1))).alias("mean_mtm"),
    )
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"n.{k}")) for k in place]
    out = totals.alias("s").join(near.alias("n"), same, "left")
    some = F.col("neighbours") > 0
    return out.select(
        *[f"s.{k}" for k in SERIES_KEYS],
        "s.mtm",
        F.coalesce("neighbours", F.lit(0).cast("bigint")).alias("neighbours"),
        *[F.when(some, F.col(k)).alias(k) for k in ("lowest", "highest", "mean_mtm")],
        F.when(some, F.col("highest") - F.col("lowest")).alias("spread"),
    )
