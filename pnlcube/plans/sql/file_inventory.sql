SELECT 'intraday' AS source, file_path,
       CAST(len(string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ')) AS INTEGER) AS tokens,
       CASE WHEN len(string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ')) = 4
            THEN 'Intraday' ELSE 'Invalid' END AS layout,
       count(*) AS rows
FROM intraday_results GROUP BY file_path
UNION ALL
SELECT 'weekly', file_path,
       CAST(len(string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ')) AS INTEGER),
       CASE WHEN len(string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ')) = 6
            THEN 'Weekly' ELSE 'Invalid' END,
       count(*)
FROM weekly_results GROUP BY file_path
