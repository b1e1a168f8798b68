WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce("Date", ''), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
                 THEN TRY_CAST("Date" AS TIMESTAMP) END AS ts
  FROM strategy_series
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
       count(ts) - count(DISTINCT ts) AS repeated_ts,
       list_sort(list_filter([CASE WHEN count(CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END) > 0 THEN 'CE_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END) > 0 THEN 'PE_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(Hedge_PNL) THEN NULL ELSE Hedge_PNL END) > 0 THEN 'Hedge_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END) > 0 THEN 'Total_PNL' END],
                             lambda x: x IS NOT NULL)) AS pnl_columns,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE ts IS NULL) = 0 AND len(list_filter([CASE WHEN count(CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END) > 0 THEN 'CE_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END) > 0 THEN 'PE_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(Hedge_PNL) THEN NULL ELSE Hedge_PNL END) > 0 THEN 'Hedge_PNL' END,
                              CASE WHEN count(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END) > 0 THEN 'Total_PNL' END],
                             lambda x: x IS NOT NULL)) > 0 AS valid
FROM p GROUP BY file_name
