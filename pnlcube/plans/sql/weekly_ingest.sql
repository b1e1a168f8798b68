WITH week AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS start_date, TRY_CAST(toks[3] AS DATE) AS end_date,
         replace(toks[4], '-', '_') AS dte_range, toks[5] AS code,
         TRY_CAST(regexp_extract(toks[6], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM weekly_results) r
  WHERE len(toks) = 6 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_full_match(toks[3], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[3] AS DATE) IS NOT NULL
    AND regexp_matches(toks[6], '-\d+$')
)
SELECT file_path, instrument, start_date, end_date, dte_range, code, chunk, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct,
       CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END AS ce_pnl, CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END AS pe_pnl, CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END AS total_pnl
FROM week
