WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce("Date", ''), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 THEN TRY_CAST("Date" AS TIMESTAMP) END AS ts
  FROM strategy_series
), filled AS (
  SELECT file_name, col AS pnl_column FROM (
    SELECT file_name, count(CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END) AS CE_PNL,
           count(CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END) AS PE_PNL,
           count(CASE WHEN isnan(Hedge_PNL) THEN NULL ELSE Hedge_PNL END) AS Hedge_PNL,
           count(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END) AS Total_PNL
    FROM strategy_series GROUP BY file_name
  ) UNPIVOT (n FOR col IN (CE_PNL, PE_PNL, Hedge_PNL, Total_PNL)) WHERE n > 0
), long AS (
  SELECT file_name, ts, 'CE_PNL' AS pnl_column, CE_PNL AS v FROM parsed WHERE ts IS NOT NULL
  UNION ALL SELECT file_name, ts, 'PE_PNL', PE_PNL FROM parsed WHERE ts IS NOT NULL
  UNION ALL SELECT file_name, ts, 'Hedge_PNL', Hedge_PNL FROM parsed WHERE ts IS NOT NULL
  UNION ALL SELECT file_name, ts, 'Total_PNL', Total_PNL FROM parsed WHERE ts IS NOT NULL
), ser AS (
  SELECT l.file_name, regexp_replace(l.file_name, '\.[^.]*$', '') AS series_name, l.pnl_column,
         regexp_replace(l.file_name, '\.[^.]*$', '') || ' - ' || l.pnl_column AS label, l.ts,
         CASE WHEN isnan(l.v) THEN NULL ELSE l.v END AS pnl
  FROM long l SEMI JOIN filled f ON f.file_name = l.file_name AND f.pnl_column = l.pnl_column
), daily AS (SELECT ts, coalesce((sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS pnl FROM ser GROUP BY ts),
pc AS (
  SELECT ts, row_number() OVER (ORDER BY ts) AS position, pnl, pnl > 0 AS is_win,
         sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 AS equity
  FROM daily
), pc2 AS (
  SELECT *, max(equity) OVER w AS peak, max(CASE WHEN NOT is_win THEN position END) OVER w AS last_loss,
         max(CASE WHEN is_win THEN position END) OVER w AS last_win
  FROM pc WINDOW w AS (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pc3 AS (
  SELECT *, equity - peak AS drawdown, CASE WHEN peak = 0 THEN 1 ELSE peak END AS pk,
         CASE WHEN is_win THEN position - coalesce(last_loss, 1) + 1 ELSE 0 END AS win_streak,
         CASE WHEN NOT is_win THEN position - coalesce(last_win, 1) + 1 ELSE 0 END AS loss_streak,
         CASE WHEN is_win THEN position - coalesce(last_loss, 0) ELSE 0 END AS win_streak_corrected,
         CASE WHEN NOT is_win THEN position - coalesce(last_win, 0) ELSE 0 END AS loss_streak_corrected
  FROM pc2
)
SELECT round_even(avg(pnl) * 100, 0) / 100 + 0.0 AS avg_pnl, round_even(median(pnl) * 100, 0) / 100 + 0.0 AS median_pnl, round_even(stddev_samp(pnl) * 100, 0) / 100 + 0.0 AS std_pnl,
       round_even(100.0 * count(*) FILTER (WHERE pnl > 0) / count(*) * 100, 0) / 100 + 0.0 AS win_rate,
       round_even(100.0 * count(*) FILTER (WHERE pnl < 0) / count(*) * 100, 0) / 100 + 0.0 AS loss_rate,
       round_even(avg(pnl) FILTER (WHERE pnl > 0) / abs(avg(pnl) FILTER (WHERE pnl < 0)) * 100, 0) / 100 + 0.0 AS win_loss_ratio,
       round_even(CASE WHEN count(*) FILTER (WHERE pnl < 0) > 0 THEN coalesce(sum(pnl) FILTER (WHERE pnl > 0), 0) / abs(sum(pnl) FILTER (WHERE pnl < 0)) END * 100, 0) / 100 + 0.0 AS profit_factor,
       coalesce(max(win_streak), 0) AS max_consecutive_wins, coalesce(max(loss_streak), 0) AS max_consecutive_losses,
       round_even(min(drawdown) * 100, 0) / 100 + 0.0 AS max_drawdown, round_even(min(drawdown) * max(100.0 / pk) * 100, 0) / 100 + 0.0 AS max_drawdown_pct FROM pc3
