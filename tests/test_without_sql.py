"""Jobs with no reference SQL, checked against brute-force versions computed in the test."""

import os
import tempfile

import duckdb

from compare import diff
from pnlcube.plans import portfolio, quality, sweep


def test_column_roles_follow_the_names(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r["table_name"], r["column_name"]): r for r in quality.column_roles(spark, root).collect()}
    con = duckdb.connect()
    for table in ("intraday_results", "weekly_results", "strategy_series"):
        names = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{root}/{table}.parquet')").fetchall()]
        for pos, name in enumerate(names, start=1):
            r = got[(table, name)]
            role = "parameter" if name.startswith("P_") else "measure" if name.endswith("PNL") else "other"
            assert (r["role"], r["position"], r["portfolio_measure"]) == (role, pos, name.endswith("_PNL"))
            assert r["dimension"] == (name[2:] if name.startswith("P_") else name)


def _rank_ok(values, got, q):
    s = sorted(values)
    n = len(s)
    tol = max(1.0, 0.01 * n)
    return any(abs(i - (n - 1) * q) <= tol for i, v in enumerate(s) if v == got)


def test_sweep_robustness_measures_the_days_left(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    keys = ["instrument", "code", "strategy", "start_time", "end_time", "sl", "tp_pct"]
    got = sweep.sweep_robustness(spark, root).toPandas()
    every = sweep.sweep_metrics(spark, root).toPandas()
    whole = got[got["removed"] == "none"].drop(columns=["removed", "best_date", "worst_date"])
    assert not diff(whole, every)
    assert len(got) == 4 * len(every)

    rows = sweep.filtered_sweep(sweep.sweep_rows(spark, root)).select(*keys, "trade_date", "p").toPandas()
    found = {(*r[:7], r[7]): r for r in got.fillna({k: "" for k in keys}).itertuples(index=False, name=None)}
    for key, group in rows.fillna({k: "" for k in keys}).groupby(keys):
        days = group.groupby("trade_date")["p"].sum().round(2).sort_index()
        best, worst = days.idxmax(), days.idxmin()
        for removed, gone in {"best": [best], "worst": [worst], "both": [best, worst]}.items():
            left = group[~group["trade_date"].isin(gone)]
            r = found[(*key, removed)]
            assert r[8:11] == (best, worst, len(left)) and abs(r[11] - left["p"].sum()) < 1e-6


def test_stop_target_metrics_covers_the_series_of_the_first_end_time(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    cells = sweep.stop_target_metrics(spark, root).toPandas()
    series = sweep.sweep_metrics(spark, root).toPandas()
    first = sweep.sweep_rows(spark, root).select("code", "end_time").toPandas().dropna().groupby("code")["end_time"].min()
    series = series[series["end_time"] == series["code"].map(first)]
    expected = {k: g for k, g in series.fillna({"sl": "", "tp_pct": ""}).groupby(["instrument", "code", "sl", "tp_pct"])}
    for r in cells.fillna({"sl": "", "tp_pct": ""}).itertuples():
        group = expected.pop((r.instrument, r.code, r.sl, r.tp_pct), None)
        assert abs(r.mtm_sum - (0 if group is None else group["mtm"].sum())) <= 0.5 + 1e-6
        assert r.max_dd_days == (0 if group is None else group["max_dd_days"].max())
    assert not expected


def test_series_align_in_any_number_and_case(spark, tmp_path):
    lines = "CASE WHEN id % 2 = 0 THEN '2024-01-02' ELSE '2024-01-03' END AS Date"
    name = "concat(CASE WHEN id % 2 = 0 THEN 'Alpha' ELSE 'alpha' END, id div 2, '.csv') AS file_name"
    table = spark.range(12_000).selectExpr(name, lines, "double(id) AS Total_PNL")
    table.write.parquet(str(tmp_path / "strategy_series.parquet"))
    got = portfolio.aligned_series(spark, str(tmp_path))
    assert got.selectExpr("count(*)", "count(distinct label)", "count(pnl)", "sum(pnl)").first() == (24_000, 12_000, 12_000, 71_994_000.0)


def test_strategy_lines_with_bad_dates_are_written(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    portfolio.strategy_ingest(spark, root, str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    expected = sum(r["bad_dates"] for r in portfolio.strategy_file_check(spark, root).collect())
    assert bad.count() == expected > 0
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} == {"unparseable date"}


def test_metric_matrices_take_other_axes_and_selections(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    usual = sweep.stop_target_metrics(spark, root)
    code, end_time = usual.select("code").first()[0], sweep.sweep_rows(spark, root).select("end_time").where("end_time is not null").first()[0]
    turned = sweep.stop_target_metrics(spark, root, row_axis="tp_pct", col_axis="sl")
    assert turned.select(usual.columns).exceptAll(usual).isEmpty() and turned.count() == usual.count()
    chosen = sweep.metric_heatmaps(spark, root, "sl", "start_time", {"end_time": [end_time], "code": [code]})
    assert {r.code for r in chosen.collect()} <= {code}


def test_the_size_of_results_does_not_change_their_correlation(spark):
    # Made-up daily results of three strategies.
    results = [3.0, -1.25, 0.1, 7.5, -2.0]
    correlations = []
    for factor in (1.0, 1e-13, 1e17):
        root = tempfile.mkdtemp(prefix="correlation-")
        lines = [(name, f"2024-01-0{i + 1}", p) for i, x in enumerate(results) for name, p in (("a", x * factor), ("b", x * x), ("c", 0.0))]
        spark.createDataFrame(lines, "file_name string, Date string, Total_PNL double").write.parquet(f"{root}/strategy_series.parquet")
        found = {(r.file_a, r.file_b): r.correlation for r in portfolio.strategy_correlation(spark, root).collect()}
        assert found["a", "c"] is None
        correlations.append(found["a", "b"])
    assert max(correlations) - min(correlations) < 1e-9
