WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), calcells AS (
  SELECT CASE WHEN regexp_full_match("Date", '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime("Date", '%d-%m-%Y') AS DATE) END AS d,
         col, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (UNPIVOT expiry_calendar ON COLUMNS(* EXCLUDE ("Date")) INTO NAME col VALUE v)
), cal AS (
  SELECT d, col, count(DISTINCT v) AS n, min(v) AS v FROM calcells WHERE d IS NOT NULL GROUP BY d, col
),
days AS (SELECT instrument, file_date AS trade_date, count(*) AS rows FROM intra GROUP BY ALL),
dates AS (SELECT DISTINCT d FROM calcells WHERE d IS NOT NULL),
r AS (
  SELECT days.*, CASE WHEN dates.d IS NULL THEN 'missing' WHEN coalesce(cal.n, 0) = 0 THEN 'blank'
                      WHEN cal.n > 1 THEN 'conflict' END AS reason
  FROM days LEFT JOIN dates ON dates.d = days.trade_date
  LEFT JOIN cal ON cal.d = days.trade_date AND cal.col = replace(days.instrument, '-', '_')
)
SELECT instrument, trade_date, reason, rows FROM r WHERE reason IS NOT NULL
