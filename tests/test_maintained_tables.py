"""Tables kept current by deliveries: current results and compacted cubes; all result rows are made up for the test."""

import datetime
import itertools
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from pnlcube.operators.cube import FILE_KEYS_SCHEMA, build_cube_of_files, build_intraday_cube, file_keys
from pnlcube.plans.current_results import current_rows, merge_delivery
from pnlcube.plans.drawdown_risk import depth_at, depths
from pnlcube.sources.results import ingest_intraday
from pnlcube.streaming import cube_log

SCHEMA = (
    "file_path string, P_Strategy string, P_StartTime string, P_EndTime string, P_SL string, P_TP_Pct string, "
    "Date date, DTE tinyint, CE_PNL double, PE_PNL double, Hedge_PNL double, Total_PNL double"
)


def results(spark, *files):
    """Files as (day of January, chunk, stop losses, PnL); a null stop loss makes a row without a full parameter set."""
    rows = []
    for day, chunk, stops, pnl in files:
        date = datetime.date(2024, 1, day)
        rows += [(f"IDXA/IDXA {date} S1 No-{chunk}.parquet", "S", "9:20", "15:00", sl, "2x", date, 3, pnl, None, float("nan"), pnl) for sl in stops]
    return spark.createDataFrame(rows, SCHEMA)


def test_deliveries_in_any_order_give_the_same_current_results(spark):
    files = [(1, 1, ["1", "2", None], 1.0), (1, 2, ["2", "3", None], 2.0), (2, 1, ["1", "1"], 3.0), (3, 9, ["1"], 4.0)]
    expected = {(1, 1, "1", 1.0), (1, 1, None, 1.0), (1, 2, "2", 2.0), (1, 2, "3", 2.0), (1, 2, None, 2.0), (2, 1, "1", 3.0), (3, 9, "1", 4.0)}
    for order in ([0, 1, 2, 3], [1, 3, 0, 2, 1]):
        folder = tempfile.mkdtemp(prefix="current-")
        for i in order:
            table = merge_delivery(spark, folder, results(spark, files[i]))
        rows = [(r.file_date.day, r.chunk, r.sl, r.total_pnl) for r in table.collect()]
        assert sorted(rows, key=str) == sorted(expected, key=str)
    whole = current_rows(ingest_intraday(results(spark, *files)).rows)
    assert whole.count() == len(expected)


def test_only_days_of_a_delivery_are_written_again(spark):
    folder = tempfile.mkdtemp(prefix="current-")
    merge_delivery(spark, folder, results(spark, (1, 1, ["1"], 1.0), (2, 1, ["1"], 1.0)))
    table = merge_delivery(spark, folder, results(spark, (2, 2, ["1"], 5.0)))
    assert sorted(r.total_pnl for r in table.collect()) == [1.0, 5.0]
    days = spark.read.parquet(f"{folder}/data").groupBy("folder").agg(F.count_distinct("file_date").alias("n")).collect()
    assert sorted(r.n for r in days) == [1, 2]


def cube(spark, folder):
    return {(r.day, r.sl): r.points for r in cube_log.read_cube_log(spark, folder).where("pl_basis = 'Total.PNL'").collect()}


def test_compactions_at_any_point_keep_the_cube(spark, monkeypatch):
    calendar = spark.createDataFrame([(f"0{i}-01-2024", 3.0) for i in (1, 2, 3)], "Date string, IDXA double")
    files = [(1, 1, ["1", "2"], 1.0), (2, 1, ["1"], 3.0), (8, 1, ["1"], 9.0), (1, 2, ["1"], 10.0)]
    expected = {("Monday", "1"): 11.0, ("Monday", "2"): 1.0, ("Tuesday", "1"): 3.0}
    folder = tempfile.mkdtemp(prefix="cube-")
    assert cube_log.compact(spark, folder).count() == 0
    for i, file in enumerate(files):
        cube_log.upsert_batch(spark, folder, results(spark, file), calendar)
        if i == 1:
            cube_log.compact(spark, folder)
    assert cube(spark, folder) == expected
    with monkeypatch.context() as stop:
        stop.setattr(cube_log, "latest_snapshot", lambda *a, real=cube_log.latest_snapshot, calls=itertools.count(): real(*a) if next(calls) < 1 else 1 / 0)
        try:
            cube_log.compact(spark, folder)
        except ZeroDivisionError:
            pass
    assert cube(spark, folder) == expected
    folded = cube_log.compact(spark, folder)
    cube_log.upsert_batch(spark, folder, results(spark, files[0]), calendar)
    assert cube(spark, folder) == expected == {(r.day, r.sl): r.points for r in folded.where("pl_basis = 'Total.PNL'").collect()}


def test_names_parsed_once_per_file_give_the_same_cube_and_quarantine(spark):
    calendar = spark.createDataFrame([("01-01-2024", 3.0), ("02-01-2024", 1.0), ("02-01-2024", 2.0)], "Date string, IDXA double")
    rows = results(spark, (1, 1, ["1", "1", None], 1.5), (1, 2, ["1"], 2.0), (2, 1, ["1", "2"], 3.0), (3, 1, ["1"], 4.0))
    rows = rows.union(results(spark, (1, 3, ["1", "1"], 5.0)).withColumn("file_path", F.lit("IDXA/IDXA 2024-13-01 S1 No-1.parquet")))
    ing = ingest_intraday(rows)
    expected = build_intraday_cube(ing.rows, ing.quarantine, calendar)
    keys = file_keys(rows.select("file_path").distinct(), calendar)
    assert keys.count() == 5
    built = build_cube_of_files(rows, spark.createDataFrame(keys.collect(), FILE_KEYS_SCHEMA))
    for got, want in zip(built, expected, strict=True):
        assert got.columns == want.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect())) != []


def test_the_depth_covers_the_stated_share_of_random_histories():
    rng = random.Random(3)
    for days in (1, 2, 30, 400):
        results_ = np.array([rng.choice([-300, -100, 50, 120, 400]) for _ in range(days)])
        depth = depth_at(results_, 0.95, 5000, 1)
        other = depths(results_[np.random.default_rng(9).integers(0, days, (20_000, days))])
        assert np.mean(other <= depth) >= 0.93 and np.mean(other < depth) <= 0.97
    assert depths(np.array([[-5, 3, -4, -1, 9], [1, 2, 3, 4, 5]])).tolist() == [5, 0]
