"""Tables with a folder for each combination of keys."""

from pnlcube.operators import partitioned
from pnlcube.session import new_output_dir

SCHEMA = "points double, code string, year smallint, day string"


def test_tables_of_many_folders_are_read_in_parts(spark, capsys, monkeypatch):
    monkeypatch.setattr(partitioned, "FOLDERS_PER_READ", 2)
    codes = ["a", "b c", "50%", "x=y", "{d,e}", "[f]*?", None]
    rows = [(float(i), code, year, day) for code in codes for year in (2021, None) for day in ("Monday", None) for i in range(3)]
    path = new_output_dir(spark, "many-folders")
    partitioned.write_partitioned(spark.createDataFrame(rows, SCHEMA), path, ["code", "year", "day"])
    found = partitioned.read_partitioned(spark, path, SCHEMA)
    assert sorted(map(str, map(tuple, found.select("points", "code", "year", "day").collect()))) == sorted(map(str, rows))
    assert found.where("code = '50%'").count() == 12
    assert dict(found.dtypes)["year"] == "smallint"
    capsys.readouterr()
    found.where("day = 'Monday'").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan parquet") == 4 and plan.count("(day") >= 4, plan


def test_a_table_without_rows_is_read(spark):
    path = new_output_dir(spark, "no-folders")
    partitioned.write_partitioned(spark.createDataFrame([], SCHEMA), path, ["code", "year", "day"])
    assert partitioned.read_partitioned(spark, path, SCHEMA).count() == 0
