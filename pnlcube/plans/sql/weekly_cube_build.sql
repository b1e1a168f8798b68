WITH week AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS start_date, TRY_CAST(toks[3] AS DATE) AS end_date,
         replace(toks[4], '-', '_') AS dte_range, toks[5] AS code,
         TRY_CAST(regexp_extract(toks[6], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM weekly_results) r
  WHERE len(toks) = 6 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_full_match(toks[3], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[3] AS DATE) IS NOT NULL
    AND regexp_matches(toks[6], '-\d+$')
),
wg AS (
  SELECT instrument, code, CAST(year(start_date) AS SMALLINT) AS year, dte_range, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct,
         coalesce((sum(CAST(round_even((CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS ce, coalesce((sum(CAST(round_even((CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS pe,
         coalesce((sum(CAST(round_even((CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS total
  FROM week GROUP BY ALL
), wcube AS (
  SELECT instrument, code, year, dte_range, strategy, start_time, end_time, sl, tp_pct, 'CE.PNL' AS pl_basis, ce AS points FROM wg
  UNION ALL SELECT instrument, code, year, dte_range, strategy, start_time, end_time, sl, tp_pct, 'PE.PNL', pe FROM wg
  UNION ALL SELECT instrument, code, year, dte_range, strategy, start_time, end_time, sl, tp_pct, 'Total.PNL', total FROM wg
)
SELECT * FROM wcube
