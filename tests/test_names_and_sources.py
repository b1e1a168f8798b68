"""File-name keys, the calendar and the store paths, including malformed and odd names."""

from pyspark.sql import functions as F

from pnlcube.functions.names import intraday_columns, store_keys, weekly_columns
from pnlcube.sources.calendar import ingest_calendar
from pnlcube.sources.strategy import parse_ts


def _keys(spark, paths, cols):
    df = spark.createDataFrame([(p,) for p in paths], "file_path string")
    return df.select("file_path", *[c.alias(n) for n, c in cols(F.col("file_path")).items()]).collect()


def test_intraday_names(spark):
    rows = _keys(
        spark,
        [
            "IDX-M/IDX-M 2023-01-05 C1 No-12.parquet",
            "IDXA/IDXA 2023-02-30 C1 No-1.parquet",
            "IDXA/IDXA 2023-01-05 C1 v2 No-1.parquet",
            "IDXA/IDXA 2023-01-05 C1.parquet",
            "IDXA/IDXA 2023-01-05 C1 No-x.parquet",
            "IDXA/IDXA  2023-01-05 C1 No-1.parquet",
        ],
        intraday_columns,
    )
    assert [r["_valid"] for r in rows] == [True, False, False, False, False, False]
    assert (rows[0]["instrument"], rows[0]["code"], rows[0]["chunk"]) == ("IDX-M", "C1", 12)


def test_weekly_names(spark):
    rows = _keys(spark, ["IDXA/IDXA 2023-12-29 2024-01-04 4-0 S1 No-1.parquet", "IDXA/IDXA 2023-12-29 4-0 S1 No-1.parquet"], weekly_columns)
    assert [r["_valid"] for r in rows] == [True, False]
    assert rows[0]["dte_range"] == "4_0" and rows[0]["code"] == "S1"


def test_store_keys_keep_negative_dte(spark):
    df = spark.createDataFrame(
        [("S1/IDXA/S1-2024-Monday--1.0-Total.PNL.parquet",), ("S1/IDXA/S1-2024-4_0-CE.PNL.parquet",), ("S1/IDXA/S1-2024.parquet",)],
        "p string",
    )
    rows = df.select(store_keys(F.col("p")).alias("k")).select("k.*").collect()
    assert (rows[0]["layout"], rows[0]["day"], rows[0]["dte"], rows[0]["pl_basis"]) == ("Intraday", "Monday", -1.0, "Total.PNL")
    assert (rows[1]["layout"], rows[1]["dte_range"], rows[1]["pl_basis"]) == ("Weekly", "4_0", "CE.PNL")
    assert rows[2]["layout"] == "Invalid" and rows[2]["code"] is None


def test_calendar_conflicts_and_blanks(spark):
    # A made-up hand-kept calendar: a repeated day, an edited repeat, blanks and a bad date.
    raw = spark.createDataFrame(
        [
            ("01-01-2024", 3.0, None),
            ("01-01-2024", 3.0, None),
            ("02-01-2024", 2.0, 1.0),
            ("02-01-2024", 2.5, None),
            ("3/1/2024", 1.0, 1.0),
        ],
        "Date string, IDXA double, IDX_M double",
    )
    cal = ingest_calendar(raw)
    rows = {(str(r["trade_date"]), r["instrument"]): r["dte"] for r in cal.rows.collect()}
    assert rows == {("2024-01-01", "IDXA"): 3.0, ("2024-01-02", "IDX-M"): 1.0}
    reasons = sorted(r["reason"] for r in cal.quarantine.collect())
    assert reasons == ["conflicting values", "unparseable date"]


def test_timestamp_parsing(spark):
    df = spark.createDataFrame([("2024-01-02",), ("2024-01-02 15:04:05",), ("2024-02-30",), ("#N/A",), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_ts(F.col("d"))).collect()]
    assert [str(g) if g else None for g in got] == ["2024-01-02 00:00:00", "2024-01-02 15:04:05", None, None, None, None]
