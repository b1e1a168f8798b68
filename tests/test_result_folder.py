"""A cube from files whose parameters and types aren't known beforehand; the rows are made up for the test."""

import os
import tempfile

from pnlcube.plans.result_folder import find_results, result_folder_cube


def test_files_of_different_types_make_one_cube(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    first = "P_SL string, P_Legs int, P_Year int, Total_PNL double, Spot int"
    spark.createDataFrame([("1", 2, 7, 1.5, 9)], first).coalesce(1).write.parquet(f"{folder}/a")
    second = "P_SL double, P_Legs string, Total_PNL int, New_PNL float"
    spark.createDataFrame([(2.5, "3", 4, float("nan")), (2.5, "3", 5, 0.5)], second).coalesce(1).write.parquet(f"{folder}/b")
    for i, name in (("a", "IDXA 2024-01-01 S1 No-1"), ("b", "IDXA 2024-01-02 S[1] No-1"), ("b", "IDXA nothing")):
        part = next(f for f in os.listdir(f"{folder}/{i}") if f.endswith(".parquet"))
        os.makedirs(f"{folder}/results/IDXA", exist_ok=True)
        with open(f"{folder}/{i}/{part}", "rb") as source, open(f"{folder}/results/IDXA/{name}.parquet", "wb") as target:
            target.write(source.read())
    with open(f"{folder}/calendar.csv", "w") as sheet:
        sheet.write("Date,IDXA\n01-01-2024,3\n02-01-2024,2.5\n03-01-2024,x\n")

    found = find_results(spark, f"{folder}/results")
    assert found.parameters == ["sl", "legs", "p_year"] and found.measures == ["New_PNL", "Total_PNL"]
    kinds = {(r.column_name, r.type) for r in found.columns.collect()}
    assert {("P_Legs", "int"), ("P_Legs", "string"), ("Total_PNL", "double"), ("Total_PNL", "int")} <= kinds

    out = f"{folder}/out"
    got = {tuple(r) for r in result_folder_cube(spark, f"{folder}/results", f"{folder}/calendar.csv", out).collect()}
    monday, tuesday = ("IDXA", "S1", 2024, "Monday", 3, "1", "2", "7"), ("IDXA", "S[1]", 2024, "Tuesday", 2, "2.5", "3", None)
    assert got == {(*monday, "Total.PNL", 1.5), (*monday, "New.PNL", 0.0), (*tuesday, "Total.PNL", 9.0), (*tuesday, "New.PNL", 0.5)}
    assert [r.file_path for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["IDXA/IDXA nothing.parquet"] * 2
