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
), sc AS (
  SELECT *, row_number() OVER w AS position, coalesce(pnl > 0, false) AS is_win,
         CASE WHEN pnl IS NOT NULL THEN sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 END AS equity
  FROM ser WINDOW w AS (PARTITION BY label ORDER BY ts, pnl NULLS FIRST)
), sc2 AS (
  SELECT *, CASE WHEN pnl IS NOT NULL THEN max(equity) OVER w END AS peak,
         max(CASE WHEN NOT is_win THEN position END) OVER w AS last_loss,
         max(CASE WHEN is_win THEN position END) OVER w AS last_win
  FROM sc WINDOW w AS (PARTITION BY label ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), sc3 AS (
  SELECT *, equity - peak AS drawdown,
         (equity - peak) / CASE WHEN peak = 0 THEN 1 ELSE peak END * 100 AS drawdown_pct,
         CASE WHEN is_win THEN position - coalesce(last_loss, 1) + 1 ELSE 0 END AS win_streak,
         CASE WHEN NOT is_win THEN position - coalesce(last_win, 1) + 1 ELSE 0 END AS loss_streak,
         CASE WHEN is_win THEN position - coalesce(last_loss, 0) ELSE 0 END AS win_streak_corrected,
         CASE WHEN NOT is_win THEN position - coalesce(last_win, 0) ELSE 0 END AS loss_streak_corrected
  FROM sc2
)
SELECT label, position, ts, pnl, equity, peak, drawdown, drawdown_pct FROM sc3
