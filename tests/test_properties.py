"""Operators checked against brute-force versions on small made-up inputs."""

import datetime
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pnlcube.functions.columns import exact_sum, label_sort_key
from pnlcube.operators import curves as K
from pnlcube.operators.matrix import sum_matrix
from pnlcube.plans.quality import intraday_ingest
from pnlcube.streaming.cube_log import read_cube_log, upsert_batch

pnl_lists = st.lists(st.integers(min_value=-50, max_value=50).map(lambda x: x / 4), min_size=1, max_size=60)


def _loop_curve(values):
    eq, peak, out = 0.0, None, []
    last_loss = last_win = None
    for i, v in enumerate(values, start=1):
        eq += v
        peak = eq if peak is None else max(peak, eq)
        if v > 0:
            last_win = i
        else:
            last_loss = i
        out.append((eq, peak, last_loss, last_win))
    return out


@settings(max_examples=15, deadline=None)
@given(pnl_lists)
def test_high_curve_equals_loop(spark, values):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "k string, i int, p double")
    got = K.high_curve(df, ["k"], [F.col("i")], "p").orderBy("position").collect()
    eq, best, last_high = 0.0, None, 0
    for pos, (r, v) in enumerate(zip(got, values), start=1):
        eq += v
        high = best is None or eq > best
        best = eq if best is None else max(best, eq)
        last_high = pos if high else last_high
        assert r["is_high"] == high
        assert abs(r["drawdown"] - (best - eq)) < 1e-9
        assert r["dd_rows"] == pos - last_high


def test_streak_lengths_equal_run_lengths(spark):
    values = [1.0, 2.0, -1.0, 0.0, None, 3.0, 4.0, 5.0, -2.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "k string, i int, pnl double")
    c = K.strategy_curve(df, ["k"], [F.col("i")], "pnl").orderBy("position").collect()
    assert [r["win_streak_corrected"] for r in c] == [1, 2, 0, 0, 0, 1, 2, 3, 0]
    assert [r["loss_streak_corrected"] for r in c] == [0, 0, 1, 2, 3, 0, 0, 0, 1]
    assert [r["win_streak"] for r in c] == [1, 2, 0, 0, 0, 2, 3, 4, 0]
    assert [r["loss_streak"] for r in c] == [0, 0, 2, 3, 4, 0, 0, 0, 2]


def test_sums_hold_tiny_and_huge_values(spark):
    df = spark.createDataFrame([(1e-7,), (1e-7,), (5e12,), (5e12,)], "x double")
    tiny, huge = (df.where(c).agg(exact_sum(F.col("x"))).first()[0] for c in ("x < 1", "x > 1"))
    assert (tiny, huge) == (2e-7, 1e13)


def test_long_digit_runs_sort_by_value(spark):
    labels = ["x" + "1" * 25, "x9", "x010", "x2", "x"]
    df = spark.createDataFrame([(x,) for x in labels], "l string")
    assert [r.l for r in df.orderBy(label_sort_key(F.col("l"))).collect()] == ["x", "x2", "x9", "x010", "x" + "1" * 25]


def test_large_matrix_is_complete(spark):
    rows = spark.range(400).selectExpr("'c' g", "cast(id as string) r", "cast(id as string) k", "1.0D points")
    cells = sum_matrix(rows, ["g"], "r", "k")
    assert cells.agg(F.count("*"), F.sum("value")).first()[:] == (160_000, 400.0)


def test_batch_delivered_again_under_its_id_changes_nothing(spark, data_dir, tmp_path):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/intraday_results.parquet")
    calendar = spark.read.parquet(f"{data_dir}/sf0.001/expiry_calendar.parquet")
    cube = f"{tmp_path}/cube"
    upsert_batch(spark, cube, rows, calendar, batch="one")
    before = read_cube_log(spark, cube).agg(F.count("*"), F.sum("points")).first()
    upsert_batch(spark, cube, rows, calendar, batch="one")
    assert before[0] > 0 and read_cube_log(spark, cube).agg(F.count("*"), F.sum("points")).first() == before


def test_quarantine_and_kept_rows_make_up_the_input(spark, data_dir, tmp_path):
    kept = intraday_ingest(spark, f"{data_dir}/odd", f"{tmp_path}/aside").count()
    aside = spark.read.parquet(f"{tmp_path}/aside")
    assert aside.count() > 0
    assert kept + aside.count() == spark.read.parquet(f"{data_dir}/odd/intraday_results.parquet").count()
