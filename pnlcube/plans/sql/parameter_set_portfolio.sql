WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
),
daily AS (SELECT "Date" AS trade_date, (sum(CAST(round_even((coalesce(CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END, 0)) * 1e6, 0) AS BIGINT)) / 1e6) AS pnl FROM intra WHERE code = 'CORE01' AND "Date" IS NOT NULL GROUP BY 1),
pc AS (
  SELECT *, row_number() OVER (ORDER BY trade_date) AS position,
         sum(CAST(round_even((pnl) * 1e6, 0) AS BIGINT)) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1e6 AS equity
  FROM daily
), pk AS (
  SELECT *, max(equity) OVER (ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM pc
)
SELECT trade_date, position, pnl, equity, peak, equity - peak AS drawdown FROM pk
