WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), tot AS (
  SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, count(*) AS n, (sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) / 1e6) AS mtm, 100.0 * count(*) FILTER (WHERE p > 0) / count(*) AS win_rate
  FROM (SELECT *, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct, coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0) AS p FROM intra) GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY instrument, code ORDER BY mtm DESC, strategy NULLS FIRST,
         start_time NULLS FIRST, end_time NULLS FIRST, sl NULLS FIRST, tp_pct NULLS FIRST) AS rank FROM tot
)
SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, CAST(rank AS INTEGER) AS rank, n, mtm, win_rate FROM rk WHERE rank <= 10
