"""Hand-derived cases: fixed PnL series, a six-row result set, a two-file portfolio, label order."""

import datetime
import math

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from pnlcube.functions.columns import label_sort_key
from pnlcube.operators import curves as K
from pnlcube.operators import matrix as M
from pnlcube.operators.cube import build_intraday_cube, default_slice, slice_cube
from pnlcube.plans import portfolio as P
from pnlcube.sources.results import ingest_intraday

SERIES = {
    "A": [10, -4, -6, 3, 12, 0, -5, 5, 2, -1],
    "B": [2, 98, -50, 10],
    "C": [-5, -3, -2],
    "D": [1, 2, 3],
    "E": [0, -4, 4, 0],
    "F": [7],
    "G": [5, None, -2, 4],
}

# mtm, avg, std (population), win %, win/loss count ratio, profit factor, avg DD, max DD, max DD rows
SWEEP_EXPECTED = {
    "A": (16, 1.6, 5.7827, 50, 1.25, 2, 4, 10, 3),
    "B": (60, 15, 53.1695, 75, 3, 2.2, 40, 50, 2),
    "C": (-10, -3.3333, 1.2472, 0, 0, 0, 5, 5, 2),
    "D": (6, 2, 0.8165, 100, None, None, 0, 0, 0),
    "E": (0, 0, 2.8284, 25, 1, 1, 0, 4, 3),
    "F": (7, 7, 0, 100, None, None, 0, 0, 0),
}

# median, sample std, loss %, mean win/loss ratio, wins, wins corrected, losses, losses corrected,
# max drawdown, drawdown % (own peak), drawdown % (worst over each peak)
SUMMARY_EXPECTED = {
    "A": (1, 6.10, 40, 1.6, 3, 2, 3, 2, -10, -100, -100),
    "B": (6, 61.39, 25, 0.73, 2, 2, 2, 1, -50, -50, -2500),
    "C": (-3, 1.53, 100, None, 0, 0, 3, 3, -5, 0, 100),
    "D": (2, 1, 0, None, 3, 3, 0, 0, 0, 0, 0),
    "E": (0, 3.27, 25, 1, 2, 1, 2, 2, -4, -400, -400),
    "F": (7, None, 0, None, 1, 1, 0, 0, 0, 0, 0),
    "G": (4, 3.79, 25, 2.25, 2, 1, 3, 2, -2, -40, -40),
}


def _series_df(spark, names):
    rows = [(n, i, None if v is None else float(v)) for n in names for i, v in enumerate(SERIES[n])]
    return spark.createDataFrame(rows, "name string, i int, pnl double")


def _approx(a, b, tol=1e-3):
    if b is None:
        return a is None
    return a is not None and math.isclose(a, b, abs_tol=tol)


def test_sweep_metrics_golden(spark):
    df = _series_df(spark, list(SWEEP_EXPECTED)).withColumn("p", F.col("pnl"))
    curve = K.high_curve(df, ["name"], [F.col("i")], "p")
    got = {r["name"]: r for r in curve.groupBy("name").agg(*K.sweep_metric_aggs("p")).collect()}
    cols = ["mtm", "avg_pnl", "std_dev", "win_rate", "win_loss_ratio", "profit_factor", "avg_drawdown", "max_dd", "max_dd_days"]
    for name, want in SWEEP_EXPECTED.items():
        for c, w in zip(cols, want):
            assert _approx(got[name][c], w), (name, c, got[name][c], w)


def test_strategy_summary_golden(spark):
    df = _series_df(spark, list(SUMMARY_EXPECTED))
    curve = K.strategy_curve(df, ["name"], [F.col("i")], "pnl")
    aggs = K.summary_aggs("pnl") + [
        F.max("win_streak_corrected").alias("wc"),
        F.max("loss_streak_corrected").alias("lc"),
    ]
    got = {r["name"]: r for r in K.round_doubles(curve.groupBy("name").agg(*aggs), K.SUMMARY_DOUBLES).collect()}
    for name, want in SUMMARY_EXPECTED.items():
        r = got[name]
        median, std, loss, ratio, wins, wc, losses, lc, mdd, pct, _ = want
        assert _approx(r["median_pnl"], median, 0.01), name
        assert _approx(r["std_pnl"], std, 0.01), name
        assert _approx(r["loss_rate"], loss, 0.01), name
        assert _approx(r["win_loss_ratio"], ratio, 0.01), name
        assert (r["max_consecutive_wins"], r["wc"] or 0) == (wins, wc), name
        assert (r["max_consecutive_losses"], r["lc"] or 0) == (losses, lc), name
        assert _approx(r["max_drawdown"], mdd), name
        assert _approx(r["max_drawdown_pct"], pct), name


def test_portfolio_drawdown_pct_golden(spark):
    """Worst drawdown over each row's peak, as a one-series portfolio of each case."""
    for name, want in SUMMARY_EXPECTED.items():
        if name == "G":
            continue
        rows = [Row(label="x", ts=datetime.datetime(2024, 1, 1) + datetime.timedelta(days=i), pnl=float(v)) for i, v in enumerate(SERIES[name])]
        df = spark.createDataFrame(rows, "label string, ts timestamp_ntz, pnl double")
        out = P._portfolio_summary(P.portfolio_curve_of(df)).collect()[0]
        assert _approx(out["max_drawdown_pct"], want[10]), (name, out["max_drawdown_pct"])


def _golden_results(spark):
    # Made-up result rows for the test.
    rows = [
        ("IDXA/IDXA 2024-01-01 S1 No-1.parquet", "9:20", "15:00", 1.0, 1.25),
        ("IDXA/IDXA 2024-01-01 S1 No-1.parquet", "10:20", "15:00", -2.0, 0.25),
        ("IDXA/IDXA 2024-01-08 S1 No-1.parquet", "9:20", "15:00", 2.0, 1.25),
        ("IDXA/IDXA 2024-01-08 S1 No-1.parquet", "10:20", "15:00", None, 0.25),
        ("IDXA/IDXA 2024-01-02 S1 No-2.parquet", "9:20", "15:15", None, 0.5),
        ("IDXB/IDXB 2024-01-01 S1 No-1.parquet", "10:20", "15:00", 4.0, 3.0),
        ("IDXA/IDXA 2024-01-01 S1.parquet", "9:20", "15:00", 100.0, 100.0),
    ]
    df = spark.createDataFrame(
        [(p, "S", a, b, "1", "2x", None, None, ce, None, None, tot) for p, a, b, ce, tot in rows],
        "file_path string, P_Strategy string, P_StartTime string, P_EndTime string, P_SL string, P_TP_Pct string, "
        "Date date, DTE tinyint, CE_PNL double, PE_PNL double, Hedge_PNL double, Total_PNL double",
    )
    cal = spark.createDataFrame(
        [("01-01-2024", 3.0, 2.0), ("02-01-2024", 2.0, 1.0), ("08-01-2024", 3.0, 2.0)], "Date string, IDXA double, IDXB double"
    )
    return df, cal


def test_golden_cube_and_matrix(spark):
    raw, cal = _golden_results(spark)
    ing = ingest_intraday(raw)
    built = build_intraday_cube(ing.rows, ing.quarantine, cal)
    cube = built.cube
    assert built.quarantine.count() == 1  # the three-token name
    assert cube.select("instrument", "year", "day", "dte", "start_time", "end_time").distinct().count() == 4
    tue = cube.where((F.col("day") == "Tuesday") & (F.col("pl_basis") == "CE.PNL")).collect()
    assert [r["points"] for r in tue] == [0.0]
    assert default_slice(cube).select("pl_basis").distinct().collect()[0][0] == "CE.PNL"
    kept = slice_cube(cube, {"pl_basis": ["Total.PNL"]})
    cells = M.sum_matrix(kept, ["code"], "start_time", "end_time")
    got = {(r["row_value"], r["col_value"]): r["value"] for r in cells.collect()}
    assert got == {("9:20", "15:00"): 2.0, ("9:20", "15:15"): 0.0, ("10:20", "15:00"): 4.0, ("10:20", "15:15"): 0.0}
    pos = {r["row_value"]: r["row_position"] for r in cells.collect()}
    assert pos == {"9:20": 1, "10:20": 2}
    totals = {(r["row_value"], r["col_value"], r["is_row_total"], r["is_col_total"]): r["value"] for r in M.with_totals(cells, ["code"]).collect()}
    assert totals[("9:20", None, False, True)] == 2.0
    assert totals[("10:20", None, False, True)] == 4.0
    assert totals[(None, "15:00", True, False)] == 6.0
    assert totals[(None, "15:15", True, False)] == 0.0
    assert totals[(None, None, True, True)] == 6.0


def test_golden_portfolio(spark):
    # Made-up uploaded strategy files for the test.
    rows = [
        ("a.csv", "2024-01-30", 1, None, None, None, 10.0),
        ("a.csv", "2024-01-31", 1, None, None, None, -4.0),
        ("a.csv", "2024-02-01", 1, None, None, None, 6.0),
        ("b.parquet", "2024-01-31", 1, None, None, None, -8.0),
        ("b.parquet", "2024-03-01", 1, None, None, None, 5.0),
        ("b.parquet", "#N/A", 1, None, None, None, 99.0),
    ]
    raw = spark.createDataFrame(
        rows, "file_name string, Date string, Trades int, CE_PNL double, PE_PNL double, Hedge_PNL double, Total_PNL double"
    )
    ser = P.ingest_strategy(raw)
    assert ser.quarantine.count() == 1
    curve = P.portfolio_curve_of(ser.rows).orderBy("ts").collect()
    assert [r["pnl"] for r in curve] == [10, -12, 6, 5]
    assert [r["equity"] for r in curve] == [10, -2, 4, 9]
    assert [r["drawdown"] for r in curve] == [0, -12, -6, -1]
    s = P._portfolio_summary(P.portfolio_curve_of(ser.rows)).collect()[0]
    assert (s["avg_pnl"], s["median_pnl"], s["std_pnl"], s["win_rate"], s["loss_rate"]) == (2.25, 5.5, 9.74, 75.0, 25.0)
    assert (s["win_loss_ratio"], s["profit_factor"], s["max_consecutive_wins"], s["max_consecutive_losses"]) == (0.58, 1.75, 3, 2)
    assert (s["max_drawdown"], s["max_drawdown_pct"]) == (-12.0, -120.0)
    monthly = ser.rows.groupBy("label", F.date_format("ts", "yyyy-MM").alias("m")).agg(F.sum("pnl").alias("p"))
    got = {(r["label"], r["m"]): r["p"] for r in monthly.collect()}
    assert got == {
        ("a - Total_PNL", "2024-01"): 6.0,
        ("a - Total_PNL", "2024-02"): 6.0,
        ("b - Total_PNL", "2024-01"): -8.0,
        ("b - Total_PNL", "2024-03"): 5.0,
    }


@pytest.mark.parametrize(
    "natural,tail",
    [(True, ["4_0", "9:20", "10:20", "10_0", ".5", "ATM"]), (False, [".5", "10:20", "10_0", "4_0", "9:20", "ATM"])],
)
def test_label_order(spark, natural, tail):
    values = ["ATM", "10_0", "9:20", "2x", "10%", ".5", "-1", "10:20", "1.5x", "4_0", "5%", "2", "0.5", "10"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    w = Window.orderBy(label_sort_key(F.col("v"), natural))
    got = [r["v"] for r in df.withColumn("r", F.row_number().over(w)).orderBy("r").collect()]
    assert got == ["-1", "0.5", "2", "10", "5%", "10%", "1.5x", "2x", *tail]


def test_round_half_even(spark):
    from pnlcube.functions.columns import round_half_even

    df = spark.createDataFrame([(2.5,), (0.5,), (3.5,), (-0.4,), (1.015,)], "x double")
    r0 = [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()]
    assert r0 == [2.0, 0.0, 4.0, 0.0, 1.0]
    assert math.copysign(1, r0[3]) == 1.0
    assert df.select(round_half_even(F.col("x"), 2)).collect()[4][0] == 1.01
