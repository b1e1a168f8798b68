"""Report files as a reader finds them, and store files that a slice leaves unopened; rows are made up for the test."""

import csv
import glob
import os
import tempfile

import pandas as pd

from pnlcube.operators.cube import dimension_table
from pnlcube.operators.matrix import sum_matrix, with_totals
from pnlcube.plans.cube_reports import write_report
from pnlcube.plans.store_jobs import select_store_files


def written(folder, code):
    (path,) = glob.glob(f"{folder}/code={code}/part-*")
    with open(path, newline="") as f:
        return list(csv.reader(f))


def test_every_code_has_a_matrix_of_its_own_labels(spark):
    rows = [
        *[("A", " 9:20", "15:00", 1.4), ("A", "10:15", "15:00", 2.0), ("A", " 9:20", "9:45", -7.0), ("A", 'say "x", y', "", 5.0)],
        *[("B", "9:20", None, 1.0), ("B", "9:20", "14:00", 2.5)],
    ]
    cube = spark.createDataFrame(rows, "code string, start_time string, end_time string, points double")
    report = with_totals(sum_matrix(cube, ["code"], "start_time", "end_time"), ["code"])
    out = tempfile.mkdtemp(prefix="report-") + "/new"
    cells = write_report(report.select("code", "row_value", "col_value", "is_row_total", "is_col_total", "value"), dimension_table(cube, ["start_time", "end_time"]), out)
    assert {tuple(r) for r in cells.collect()} == {tuple(r) for r in report.select(cells.columns).collect()}
    assert written(f"{out}/matrix", "A") == [
        ["start_time", "", "9:45", "15:00", "Grand Total"],
        ["10:15", "0", "0", "2", "2"],
        [" 9:20", "0", "-7", "1", "-6"],
        ['say "x", y', "5", "0", "0", "5"],
        ["Grand Total", "5", "-7", "3", "1"],
    ]
    assert written(f"{out}/matrix", "B") == [["start_time", "14:00", "", "Grand Total"], ["9:20", "2", "1", "3"], ["Grand Total", "2", "1", "3"]]
    assert written(f"{out}/filters", "B") == [["end_time", "start_time"], ["14:00", "9:20"], ["None", ""]]


def test_files_outside_a_selection_are_not_opened(spark):
    store = tempfile.mkdtemp(prefix="store-")
    rows = pd.DataFrame({"StartTime": ["9:20", "9:45"], "EndTime": "15:00", "SL": "1", "TP_Pct": "2x", "Strategy": "S", "Points": [1.0, float("nan")]})
    for instrument in ("IDX A", "IDXB"):
        os.makedirs(f"{store}/S1/{instrument}")
        for basis in ("CE.PNL", "Total.PNL"):
            path = f"{store}/S1/{instrument}/S1-2024-Monday--1.0-{basis}.parquet"
            if (instrument, basis) == ("IDX A", "Total.PNL"):
                rows.to_parquet(path, index=False)
            else:
                with open(path, "w") as f:
                    f.write("can't be read")
    found = select_store_files(spark, store)
    assert found.selection == {"pl_basis": ["Total.PNL"], "instrument": ["IDX A"]}
    assert {(r.instrument, r.dte, r.start_time, r.points) for r in found.rows.collect()} == {("IDX A", -1.0, "9:20", 1.0), ("IDX A", -1.0, "9:45", None)}
    assert (found.files.where("kept").count(), found.files.count()) == (1, 4)
    assert select_store_files(spark, store, {"dte": ["-1.0"], "start_time": ["9:45"], "instrument": ["IDX A"], "pl_basis": ["Total.PNL"]}).rows.count() == 1
    assert select_store_files(spark, store, {"dte": ["1.0"]}).rows.count() == 0
