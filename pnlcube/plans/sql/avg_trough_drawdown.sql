WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), s AS (
  SELECT *, coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0) AS p FROM (SELECT *, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct FROM intra) WHERE "Date" BETWEEN DATE '2022-01-01' AND current_date AND DTE IN (1)
), c1 AS (
  SELECT *, row_number() OVER w AS pos, sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eqm
  FROM s WINDOW w AS (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY "Date" NULLS FIRST, file_path, p)
), c2 AS (
  SELECT *, max(eqm) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM c1
), c3 AS (
  SELECT *, coalesce(eqm > prev, true) AS hi, eqm / 1e6 AS eq, greatest(eqm, coalesce(prev, eqm)) / 1e6 AS peak,
         (greatest(eqm, coalesce(prev, eqm)) - eqm) / 1e6 AS dd
  FROM c2
), c4 AS (
  SELECT *, pos - max(CASE WHEN hi THEN pos END) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd_rows,
         NOT hi AND coalesce(lead(hi) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos), true) AS run_last,
         coalesce(lead(hi) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos), false) AS next_hi,
         sum(CASE WHEN hi THEN 1 ELSE 0 END) OVER (PARTITION BY instrument, code, strategy, start_time, end_time, sl, tp_pct ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM c3
),
e AS (
  SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, ep, max(dd) FILTER (WHERE NOT hi) AS trough, arg_max(CASE WHEN NOT hi THEN dd END, pos) AS end_dd
  FROM c4 GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct, ep
)
SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, count(*) FILTER (WHERE trough > 0) AS episodes,
       coalesce(avg(end_dd) FILTER (WHERE end_dd > 0), 0) AS avg_drawdown_reference,
       coalesce(avg(trough) FILTER (WHERE trough > 0), 0) AS avg_drawdown_trough
FROM e GROUP BY instrument, code, strategy, start_time, end_time, sl, tp_pct
