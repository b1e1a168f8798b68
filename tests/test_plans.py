"""Physical-plan checks: no Python in the hot path, broadcast calendar, one exchange for sweep windows."""

import os

from pnlcube.plans import cube_reports, sweep


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_cube_plan_broadcasts_calendar_and_uses_no_python(spark, data_dir, capsys):
    df = cube_reports.intraday_cube(spark, os.path.join(data_dir, "sf0.001")).cube
    plan = _plan(df, capsys)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_sweep_windows_share_one_exchange(spark, data_dir, capsys):
    df = sweep.sweep_metrics(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df, capsys)
    assert plan.count("hashpartitioning(instrument") == 1, plan
    assert "PythonUDF" not in plan


def test_parquet_scan_reads_only_needed_columns(spark, data_dir, capsys):
    df = sweep.monthly_parameter_returns(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df, capsys)
    assert "Spot_Entry" not in plan and "ExitReason" not in plan


def test_migrated_store_slices_prune_partitions(spark, data_dir, capsys):
    from pnlcube.plans import store_jobs

    root = os.path.join(data_dir, "sf0.001")
    migrated = store_jobs.store_migrate(spark, root)
    table = migrated.inputFiles()[0].rsplit("/code=", 1)[0]
    df = store_jobs.read_migrated(spark, table, {"pl_basis": ["Total.PNL"], "instrument": ["IDXA"]})
    plan = _plan(df, capsys)
    assert "PartitionFilters: [" in plan and "Total.PNL" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    want = migrated.where("pl_basis = 'Total.PNL' AND instrument = 'IDXA'").count()
    assert df.count() == want


def test_store_slice_reads_only_matching_files(spark, data_dir):
    from pnlcube.plans import store_jobs

    root = os.path.join(data_dir, "sf0.001")
    files = store_jobs.select_store(spark, root).files
    kept, total = files.where("kept").count(), files.count()
    assert 0 < kept < total
