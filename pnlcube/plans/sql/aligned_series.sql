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
),
c AS (SELECT ts, label, (sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) / 1e6) AS pnl FROM ser GROUP BY ALL),
t AS (SELECT DISTINCT ts FROM ser), l AS (SELECT DISTINCT label FROM ser)
SELECT t.ts, l.label, c.pnl FROM t CROSS JOIN l LEFT JOIN c ON c.ts = t.ts AND c.label = l.label
