"""Round trips through real folder trees: result files and stored cubes keep their path keys."""

import os
import tempfile

from pyspark.sql import functions as F

from pnlcube.sources.files import read_result_files, read_store_files
from pnlcube.sources.results import ingest_intraday
from pnlcube.sources.strategy import ingest_strategy
from pnlcube.streaming.cube_log import read_cube_log, upsert_batch


def _write(spark, folder, rel, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, rel + ".dir"))
    part = [f for f in os.listdir(os.path.join(folder, rel + ".dir")) if f.endswith(".parquet")][0]
    os.makedirs(os.path.dirname(os.path.join(folder, rel)), exist_ok=True)
    os.rename(os.path.join(folder, rel + ".dir", part), os.path.join(folder, rel))


SCHEMA = "P_Strategy string, P_StartTime string, P_EndTime string, P_SL string, P_TP_Pct string, Date date, DTE tinyint, CE_PNL double, PE_PNL double, Hedge_PNL double, Total_PNL double"


def test_result_tree_round_trip(spark):
    import datetime

    folder = tempfile.mkdtemp(prefix="results-")
    d = datetime.date(2024, 1, 1)
    _write(spark, folder, "IDX-M/IDX-M 2024-01-01 S1 No-1.parquet", [("S", "9:20", "15:00", "1", "2x", d, 3, 1.0, 2.0, None, 3.0)], SCHEMA)
    _write(spark, folder, "IDXA+B/IDXA+B 2024-01-01 S1 No-2.parquet", [("S", "9:20", "15:00", "1", "2x", d, 3, 1.0, 2.0, None, 3.0)], SCHEMA)
    raw = read_result_files(spark, folder)
    paths = sorted(r[0] for r in raw.select("file_path").collect())
    assert paths == ["IDX-M/IDX-M 2024-01-01 S1 No-1.parquet", "IDXA+B/IDXA+B 2024-01-01 S1 No-2.parquet"]
    rows = ingest_intraday(raw).rows.orderBy("instrument").collect()
    assert [(r["instrument"], r["chunk"]) for r in rows] == [("IDX-M", 1), ("IDXA+B", 2)]


def test_store_tree_keeps_keys(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    schema = "StartTime string, EndTime string, SL string, TP_Pct string, Strategy string, Points double"
    _write(spark, folder, "S1/IDXA/S1-2024-Monday--1.0-Total.PNL.parquet", [("9:20", "15:00", "1", "2x", "S", 5.0)], schema)
    raw = read_store_files(spark, folder)
    assert [r[0] for r in raw.select("file_path").collect()] == ["S1/IDXA/S1-2024-Monday--1.0-Total.PNL.parquet"]


def test_chosen_pnl_columns(spark):
    # Made-up uploaded strategy lines for the test.
    raw = spark.createDataFrame(
        [("a.csv", "2024-01-02", 1, 1.0, 2.0, None, 3.0), ("b.csv", "2024-01-02", 1, None, None, None, 4.0)],
        "file_name string, Date string, Trades int, CE_PNL double, PE_PNL double, Hedge_PNL double, Total_PNL double",
    )
    every = sorted(r["label"] for r in ingest_strategy(raw).rows.collect())
    assert every == ["a - CE_PNL", "a - PE_PNL", "a - Total_PNL", "b - Total_PNL"]
    some = sorted(r["label"] for r in ingest_strategy(raw, {"a.csv": ["CE_PNL"], "b.csv": ["Total_PNL"]}).rows.collect())
    assert some == ["a - CE_PNL", "b - Total_PNL"]


def test_upsert_skips_files_already_merged(spark):
    import datetime

    # Made-up result rows and calendar for the test.
    d = datetime.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [("IDXA/IDXA 2024-01-01 S1 No-1.parquet", "S", "9:20", "15:00", "1", "2x", d, 3, 1.0, 2.0, None, 3.0)],
        "file_path string, " + SCHEMA,
    )
    cal = spark.createDataFrame([("01-01-2024", 3.0)], "Date string, IDXA double")
    cube_dir = tempfile.mkdtemp(prefix="cube-")
    upsert_batch(spark, cube_dir, rows, cal)
    upsert_batch(spark, cube_dir, rows, cal)
    total = read_cube_log(spark, cube_dir).where(F.col("pl_basis") == "Total.PNL").collect()
    assert [r["points"] for r in total] == [3.0]
