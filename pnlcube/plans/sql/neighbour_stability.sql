WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), p AS (
  SELECT instrument, code, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct,
         "Date" AS trade_date, CAST(coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0) AS DECIMAL(28, 12)) AS p
  FROM intra
), series AS (
  SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, CAST(sum(p) AS DOUBLE) AS mtm, row_number() OVER () AS id,
         CASE WHEN regexp_full_match(start_time, '([01]?\d|2[0-3]):[0-5]\d') THEN lpad(start_time, 5, '0') END AS s,
         CASE WHEN regexp_full_match(end_time, '([01]?\d|2[0-3]):[0-5]\d') THEN lpad(end_time, 5, '0') END AS e
  FROM p GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct
), placed AS (
  SELECT *, CASE WHEN s IS NOT NULL THEN dense_rank() OVER (PARTITION BY instrument, code ORDER BY s NULLS LAST) END AS sr,
         CASE WHEN e IS NOT NULL THEN dense_rank() OVER (PARTITION BY instrument, code ORDER BY e NULLS LAST) END AS er
  FROM series
), near AS (
  SELECT a.id, count(*) AS neighbours, min(b.mtm) AS low, max(b.mtm) AS high, sum(b.mtm) AS total
  FROM placed a JOIN placed b ON a.instrument IS NOT DISTINCT FROM b.instrument AND a.code IS NOT DISTINCT FROM b.code AND a.strategy IS NOT DISTINCT FROM b.strategy AND a.sl IS NOT DISTINCT FROM b.sl AND a.tp_pct IS NOT DISTINCT FROM b.tp_pct
    AND a.id <> b.id AND abs(a.sr - b.sr) <= 1 AND abs(a.er - b.er) <= 1
  GROUP BY a.id
)
SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, mtm, coalesce(neighbours, 0) AS neighbours,
       CASE WHEN neighbours > 0 THEN least(low, mtm) END AS lowest, CASE WHEN neighbours > 0 THEN greatest(high, mtm) END AS highest,
       (total + mtm) / (neighbours + 1) AS mean_mtm,
       CASE WHEN neighbours > 0 THEN greatest(high, mtm) - least(low, mtm) END AS spread
FROM placed LEFT JOIN near USING (id)
