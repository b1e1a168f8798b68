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
n AS (SELECT file_path, count(*) AS rows FROM cube_store GROUP BY file_path)
SELECT k.file_path, code, instrument, layout, year, day, dte, dte_range, pl_basis, rows
FROM keys k JOIN n USING (file_path)
