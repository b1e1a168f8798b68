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
j AS (
  SELECT i.instrument, i.code, i.file_date AS trade_date, CAST(trunc(c.v) AS TINYINT) AS calendar_dte, i.DTE AS dte
  FROM intra i JOIN cal c ON c.d = i.file_date AND c.col = replace(i.instrument, '-', '_') WHERE c.n = 1
)
SELECT instrument, code, trade_date, calendar_dte, count(*) AS rows, min(dte) AS min_file_dte, max(dte) AS max_file_dte
FROM j WHERE dte IS NULL OR dte <> calendar_dte GROUP BY ALL
