WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
),
ser AS (SELECT *, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct, CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END AS pnl FROM intra),
sc AS (
  SELECT *, row_number() OVER w AS position, coalesce(pnl > 0, false) AS is_win,
         CASE WHEN pnl IS NOT NULL THEN sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 END AS equity
  FROM ser WINDOW w AS (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY "Date" NULLS FIRST, file_path, pnl NULLS FIRST)
), sc2 AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN max(equity) OVER w END AS peak,
         max(CASE WHEN NOT is_win THEN position END) OVER w AS last_loss,
         max(CASE WHEN is_win THEN position END) OVER w AS last_win
  FROM sc WINDOW w AS (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), sc3 AS (
  SELECT *, equity - peak AS drawdown, (equity - peak) / CASE WHEN peak = 0 THEN 1 ELSE peak END * 100 AS drawdown_pct,
         CASE WHEN is_win THEN position - coalesce(last_loss, 1) + 1 ELSE 0 END AS win_streak,
         CASE WHEN NOT is_win THEN position - coalesce(last_win, 1) + 1 ELSE 0 END AS loss_streak
  FROM sc2
)
SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, count(*) AS total_trades, round_even(avg(pnl) * 100, 0) / 100 + 0.0 AS avg_pnl, round_even(median(pnl) * 100, 0) / 100 + 0.0 AS median_pnl,
       round_even(stddev_samp(pnl) * 100, 0) / 100 + 0.0 AS std_pnl, round_even(100.0 * count(*) FILTER (WHERE pnl > 0) / count(*) * 100, 0) / 100 + 0.0 AS win_rate,
       round_even(100.0 * count(*) FILTER (WHERE pnl < 0) / count(*) * 100, 0) / 100 + 0.0 AS loss_rate,
       round_even(avg(pnl) FILTER (WHERE pnl > 0) / abs(avg(pnl) FILTER (WHERE pnl < 0)) * 100, 0) / 100 + 0.0 AS win_loss_ratio,
       round_even(CASE WHEN count(*) FILTER (WHERE pnl < 0) > 0 THEN coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0) / abs(sum(pnl) FILTER (WHERE pnl < 0)) END * 100, 0) / 100 + 0.0 AS profit_factor,
       coalesce(max(win_streak), 0) AS max_consecutive_wins, coalesce(max(loss_streak), 0) AS max_consecutive_losses,
       round_even(min(drawdown) * 100, 0) / 100 + 0.0 AS max_drawdown, round_even(min(drawdown_pct) * 100, 0) / 100 + 0.0 AS max_drawdown_pct FROM sc3 GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct
