WITH c AS (
  SELECT file_path, count(*) AS n FROM intraday_results GROUP BY ALL
), d AS (
  SELECT file_path, count(*) AS n FROM intraday_results
  GROUP BY file_path, P_Strategy, P_StartTime, P_EndTime, P_SL, P_TP_Pct, "Date", DTE, CE_PNL, PE_PNL, Hedge_PNL,
           Total_PNL, Spot_Entry, Spot_Exit, CE_Strike, PE_Strike, CE_Premium, PE_Premium, ExitReason
)
SELECT file_path, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_rows, max(n) AS max_copies
FROM d GROUP BY file_path HAVING sum(n) - count(*) > 0
