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
),
best AS (SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct FROM rk WHERE rank = 1),
rows_b AS (
  SELECT i.*, coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0) AS p FROM (SELECT *, P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct FROM intra WHERE "Date" IS NOT NULL) i
  SEMI JOIN best b ON i.instrument IS NOT DISTINCT FROM b.instrument AND i.code IS NOT DISTINCT FROM b.code
    AND i.strategy IS NOT DISTINCT FROM b.strategy AND i.start_time IS NOT DISTINCT FROM b.start_time
    AND i.end_time IS NOT DISTINCT FROM b.end_time AND i.sl IS NOT DISTINCT FROM b.sl AND i.tp_pct IS NOT DISTINCT FROM b.tp_pct
),
per AS (SELECT "Date" AS trade_date, instrument, code, strategy, start_time, end_time, sl, tp_pct, sum(CAST(round_even((p) * 1e6, 0) AS BIGINT)) AS pm FROM rows_b GROUP BY ALL),
daily AS (SELECT trade_date, sum(pm) / 1e6 AS pnl, count(*) AS series_count FROM per GROUP BY trade_date),
pc AS (
  SELECT *, row_number() OVER (ORDER BY trade_date) AS position,
         sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 AS equity
  FROM daily
), pk AS (
  SELECT *, max(equity) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM pc
)
SELECT trade_date, position, series_count, pnl, equity, peak, equity - peak AS drawdown FROM pk
