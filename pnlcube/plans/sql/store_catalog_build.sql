WITH sf AS (
  SELECT file_path, string_split(file_path, '/') AS segs,
         string_split(regexp_replace(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), '--', '-' || chr(2)), '-') AS f0
  FROM (SELECT DISTINCT file_path FROM cube_store)
), sk AS (
  SELECT file_path, list_transform(f0, lambda x: replace(x, chr(2), '-')) AS f, segs FROM sf
), keys AS (
  SELECT file_path,
         CASE WHEN len(f) IN (4, 5) THEN segs[1] END AS code,
         CASE WHEN len(f) IN (4, 5) THEN segs[2] END AS instrument,
         CASE len(f) WHEN 5 THEN 'Intraday' WHEN 4 THEN 'Weekly' ELSE 'Invalid' END AS layout,
         CASE WHEN len(f) IN (4, 5) THEN TRY_CAST(f[2] AS SMALLINT) END AS year,
         CASE WHEN len(f) IN (4, 5) THEN f[2] END AS year_text,
         CASE WHEN len(f) = 5 THEN f[3] END AS day,
         CASE WHEN len(f) = 5 THEN TRY_CAST(f[4] AS DOUBLE) END AS dte,
         CASE WHEN len(f) = 5 THEN f[4] END AS dte_text,
         CASE WHEN len(f) = 4 THEN f[3] END AS dte_range,
         CASE WHEN len(f) IN (4, 5) THEN f[len(f)] END AS pl_basis
  FROM sk
),
files AS (SELECT * FROM keys WHERE layout <> 'Invalid'),
ct AS (SELECT code, CASE WHEN count(DISTINCT layout) > 1 THEN 'Mixed' ELSE any_value(layout) END AS code_type FROM files GROUP BY code),
kv AS (
  SELECT DISTINCT code, 'instrument' AS dimension, instrument AS value FROM files WHERE instrument IS NOT NULL
  UNION SELECT DISTINCT code, 'year' AS dimension, year_text AS value FROM files WHERE year_text IS NOT NULL
  UNION SELECT DISTINCT code, 'day' AS dimension, day AS value FROM files WHERE day IS NOT NULL
  UNION SELECT DISTINCT code, 'dte' AS dimension, dte_text AS value FROM files WHERE dte_text IS NOT NULL
  UNION SELECT DISTINCT code, 'dte_range' AS dimension, dte_range AS value FROM files WHERE dte_range IS NOT NULL
  UNION SELECT DISTINCT code, 'pl_basis' AS dimension, pl_basis AS value FROM files WHERE pl_basis IS NOT NULL
  UNION SELECT DISTINCT k.code, 'StartTime', coalesce(CAST(s.StartTime AS VARCHAR), 'None') FROM cube_store s JOIN files k USING (file_path)
  UNION SELECT DISTINCT k.code, 'EndTime', coalesce(CAST(s.EndTime AS VARCHAR), 'None') FROM cube_store s JOIN files k USING (file_path)
  UNION SELECT DISTINCT k.code, 'SL', coalesce(CAST(s.SL AS VARCHAR), 'None') FROM cube_store s JOIN files k USING (file_path)
  UNION SELECT DISTINCT k.code, 'TP_Pct', coalesce(CAST(s.TP_Pct AS VARCHAR), 'None') FROM cube_store s JOIN files k USING (file_path)
)
SELECT kv.code, ct.code_type, kv.dimension, kv.value,
       CAST(row_number() OVER (PARTITION BY kv.code, kv.dimension ORDER BY CASE WHEN NOT regexp_full_match(coalesce(kv.value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(kv.value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(kv.value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(kv.value, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(kv.value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(kv.value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(kv.value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(kv.value, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(kv.value, 'None')) AS INTEGER) AS position
FROM kv JOIN ct USING (code)
