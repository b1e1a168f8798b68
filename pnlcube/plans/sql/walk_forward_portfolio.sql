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
), months AS (
  SELECT DISTINCT instrument, code, date_trunc('month', trade_date) AS month FROM p WHERE trade_date IS NOT NULL
), past AS (
  SELECT p.*  EXCLUDE (trade_date, p), m.month, round(sum(p.p), 2) AS mtm
  FROM months m JOIN p ON p.instrument = m.instrument AND p.code = m.code
    AND p.trade_date < m.month AND p.trade_date >= m.month - INTERVAL 12 MONTH
  GROUP BY ALL
), best AS (
  SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY instrument, code, month ORDER BY mtm DESC, strategy NULLS FIRST,
    start_time NULLS FIRST, end_time NULLS FIRST, sl NULLS FIRST, tp_pct NULLS FIRST) = 1
), per AS (
  SELECT instrument, code, strategy, start_time, end_time, sl, tp_pct, trade_date, sum(p) AS p FROM p WHERE trade_date IS NOT NULL GROUP BY ALL
), daily AS (
  SELECT trade_date, CAST(sum(p) AS DOUBLE) AS pnl, count(*) AS series_count FROM per SEMI JOIN best
    ON date_trunc('month', per.trade_date) = best.month AND per.instrument IS NOT DISTINCT FROM best.instrument AND per.code IS NOT DISTINCT FROM best.code AND per.strategy IS NOT DISTINCT FROM best.strategy AND per.start_time IS NOT DISTINCT FROM best.start_time AND per.end_time IS NOT DISTINCT FROM best.end_time AND per.sl IS NOT DISTINCT FROM best.sl AND per.tp_pct IS NOT DISTINCT FROM best.tp_pct
  GROUP BY trade_date
),
pc AS (
  SELECT *, row_number() OVER (ORDER BY trade_date) AS position,
         sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 AS equity
  FROM daily
), pk AS (
  SELECT *, max(equity) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM pc
)
SELECT trade_date, position, series_count, pnl, equity, peak, equity - peak AS drawdown FROM pk
