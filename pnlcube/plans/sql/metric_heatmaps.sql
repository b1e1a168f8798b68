WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), s AS (
  SELECT *, coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0) AS p FROM (SELECT *, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct FROM intra) WHERE "Date" BETWEEN DATE '2022-01-01' AND current_date AND DTE IN (1)
), c1 AS (
  SELECT *, row_number() OVER w AS pos, sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eqm
  FROM s WINDOW w AS (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY "Date" NULLS FIRST, file_path, p)
), c2 AS (
  SELECT *, max(eqm) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM c1
), c3 AS (
  SELECT *, coalesce(eqm > prev, true) AS hi, eqm / 1e6 AS eq, greatest(eqm, coalesce(prev, eqm)) / 1e6 AS peak,
         (greatest(eqm, coalesce(prev, eqm)) - eqm) / 1e6 AS dd
  FROM c2
), c4 AS (
  SELECT *, pos - max(CASE WHEN hi THEN pos END) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd_rows,
         NOT hi AND coalesce(lead(hi) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos), true) AS run_last,
         coalesce(lead(hi) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos), false) AS next_hi,
         sum(CASE WHEN hi THEN 1 ELSE 0 END) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM c3
),
m AS (SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, count(*) AS n, (sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) / 1e6) AS mtm, (sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) / 1e6) / count(*) AS avg_pnl, stddev_pop(p) AS std_dev,
       100.0 * count(*) FILTER (WHERE p > 0) / count(*) AS win_rate,
       CASE WHEN count(*) FILTER (WHERE p < 0) > 0 THEN CAST(count(*) FILTER (WHERE p > 0) AS DOUBLE) / count(*) FILTER (WHERE p < 0) END AS win_loss_ratio,
       CASE WHEN count(*) FILTER (WHERE p < 0) > 0 THEN coalesce(sum(p) FILTER (WHERE p > 0), 0) / abs(sum(p) FILTER (WHERE p < 0)) END AS profit_factor,
       coalesce(avg(dd) FILTER (WHERE run_last AND dd > 0), 0) AS avg_drawdown, max(dd) AS max_dd, max(dd_rows) AS max_dd_days FROM c4 GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct),
firsts AS (SELECT code, min(P_SL) AS f_sl, min(P_TP_Pct) AS f_tp FROM intra GROUP BY code),
kept AS (SELECT m.* FROM m JOIN firsts f ON f.code = m.code WHERE m.sl = f.f_sl AND m.tp_pct = f.f_tp),
cells AS (
  SELECT instrument, code, start_time, end_time, 1 AS present, (sum(CAST(round_even((mtm) * 1e6, 0) AS BIGINT)) / 1e6) AS mtm_sum, avg(avg_pnl) AS avg_pnl,
         avg(std_dev) AS std_dev, avg(win_rate) AS win_rate,
         CASE WHEN count(win_loss_ratio) = count(*) THEN avg(win_loss_ratio) END AS win_loss_ratio,
         CASE WHEN count(profit_factor) = count(*) THEN avg(profit_factor) END AS profit_factor,
         avg(avg_drawdown) AS avg_drawdown, max(max_dd) AS max_dd, max(max_dd_days) AS max_dd_days
  FROM kept GROUP BY instrument, code, start_time, end_time
),
rl AS (SELECT DISTINCT instrument, code, start_time FROM cells),
cl AS (SELECT DISTINCT instrument, code, end_time FROM cells)
SELECT rl.instrument, rl.code, rl.start_time, cl.end_time,
       round_even(CASE WHEN c.present IS NULL THEN 0 ELSE c.mtm_sum END, 0) + 0.0 AS mtm_sum,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.avg_pnl END) * 100, 0) / 100 + 0.0 AS avg_pnl,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.std_dev END) * 100, 0) / 100 + 0.0 AS std_dev,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.win_rate END) * 100, 0) / 100 + 0.0 AS win_rate,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.win_loss_ratio END) * 100, 0) / 100 + 0.0 AS win_loss_ratio,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.profit_factor END) * 100, 0) / 100 + 0.0 AS profit_factor,
       round_even((CASE WHEN c.present IS NULL THEN 0 ELSE c.avg_drawdown END) * 100, 0) / 100 + 0.0 AS avg_drawdown,
       round_even(CASE WHEN c.present IS NULL THEN 0 ELSE c.max_dd END, 0) + 0.0 AS max_dd,
       CASE WHEN c.present IS NULL THEN 0 ELSE c.max_dd_days END AS max_dd_days
FROM rl JOIN cl ON rl.instrument IS NOT DISTINCT FROM cl.instrument AND rl.code = cl.code
LEFT JOIN cells c ON c.instrument IS NOT DISTINCT FROM rl.instrument AND c.code = rl.code
     AND c.start_time IS NOT DISTINCT FROM rl.start_time AND c.end_time IS NOT DISTINCT FROM cl.end_time
