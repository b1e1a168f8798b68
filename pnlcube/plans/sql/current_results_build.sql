WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
)
SELECT DISTINCT file_path, instrument, file_date, code, chunk, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct, "Date" AS trade_date, DTE AS dte,
       CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END AS ce_pnl, CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END AS pe_pnl, CASE WHEN isnan(Hedge_PNL) THEN NULL ELSE Hedge_PNL END AS hedge_pnl, CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END AS total_pnl
FROM (SELECT *, max(chunk) OVER (PARTITION BY instrument, file_date, code, P_Strategy, P_StartTime, P_EndTime, P_SL, P_TP_Pct) AS newest FROM intra)
WHERE chunk = newest OR P_Strategy IS NULL OR P_StartTime IS NULL OR P_EndTime IS NULL OR P_SL IS NULL OR P_TP_Pct IS NULL
