WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
), week AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS start_date, TRY_CAST(toks[3] AS DATE) AS end_date,
         replace(toks[4], '-', '_') AS dte_range, toks[5] AS code,
         TRY_CAST(regexp_extract(toks[6], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM weekly_results) r
  WHERE len(toks) = 6 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_full_match(toks[3], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[3] AS DATE) IS NOT NULL
    AND regexp_matches(toks[6], '-\d+$')
),
u AS (
  SELECT 'Intraday' AS layout, code, instrument, file_path, chunk, file_date AS d FROM intra
  UNION ALL SELECT 'Weekly', code, instrument, file_path, chunk, start_date FROM week
)
SELECT layout, code, list_sort(list_distinct(list(instrument))) AS instruments, count(DISTINCT file_path) AS files,
       count(DISTINCT chunk) AS chunks, count(*) AS rows, min(d) AS first_date, max(d) AS last_date
FROM u GROUP BY layout, code
