"""Uploaded strategy files of both types; all files are made up for the test."""

import tempfile
from datetime import datetime

import pandas as pd

from pnlcube.plans.drawdown_sources import portfolio_drawdown_sources
from pnlcube.sources.uploads import read_uploads


def uploads():
    folder = tempfile.mkdtemp(prefix="uploads-")
    with open(f"{folder}/a.csv", "w", encoding="utf-8-sig", newline="") as f:
        f.write('Date,Note,Total_PNL,CE_PNL\r\n2024-01-01,"x, y",10,1\r\n2024-01-02,,-4.5,1\r\n\r\n#N/A,,99,1\r\n2024-01-03,,-1,\r\n2024-01-04,,20,1\r\n')
    with open(f"{folder}/b 1.csv", "w") as f:
        f.write("PE_PNL,Date,CE_PNL\n2,2024-01-02 09:30:00,-3\n2,2024-01-02 09:30:00,-3\n1,2024-01-02 09:30:60,1\n")
    pd.DataFrame({"Date": ["2024-01-03", "2024-01-04"], "Total_PNL": [float("nan"), 3]}).to_parquet(f"{folder}/a.parquet")
    pd.DataFrame({"Date": ["2024-01-03"], "Total_PNL": [-2], "CE_PNL": [7.0]}).to_parquet(f"{folder}/c.parquet")
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("2024-01-01")
    return folder


def test_the_sources_of_a_drawdown_add_up(spark):
    folder = uploads()
    rows = portfolio_drawdown_sources(spark, folder).collect()
    got = {(r.file_name, r.pnl_column): (r.total_pnl, r.drawdown_pnl) for r in rows}
    assert got == {
        ("a.csv", "Total_PNL"): (24.5, -5.5),
        ("a.parquet", "Total_PNL"): (3.0, 0.0),
        ("b 1.csv", "PE_PNL"): (4.0, 4.0),
        ("b 1.csv", "CE_PNL"): (-6.0, -6.0),
        ("c.parquet", "Total_PNL"): (-2.0, -2.0),
    }
    assert {(r.peak_ts, r.trough_ts) for r in rows} == {(datetime(2024, 1, 1), datetime(2024, 1, 3))}


def test_columns_are_chosen_by_file_and_the_rest_is_reported(spark):
    found = read_uploads(spark, uploads(), {"a.csv": ["CE_PNL"], "c.parquet": ["CE_PNL", "Total_PNL"], "a.parquet": []})
    series = {(r.file_name, r.pnl_column) for r in found.rows.collect()}
    assert series == {("a.csv", "CE_PNL"), ("c.parquet", "CE_PNL"), ("c.parquet", "Total_PNL"), ("b 1.csv", "PE_PNL"), ("b 1.csv", "CE_PNL")}
    assert sorted(r.date_text for r in found.quarantine.collect()) == ["#N/A", "2024-01-02 09:30:60"]
    assert [r.file_name for r in found.skipped.collect()] == ["notes.txt"]


def test_an_empty_folder_has_no_series(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    assert portfolio_drawdown_sources(spark, folder).collect() == []
