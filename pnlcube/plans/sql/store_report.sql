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
), rows_k AS (
  SELECT k.code, k.instrument, k.layout, k.year, k.day, k.dte, k.dte_range, k.pl_basis,
         s.StartTime AS start_time, s.EndTime AS end_time, s.SL AS sl, s.TP_Pct AS tp_pct, s.Strategy AS strategy,
         CASE WHEN isnan(s.Points) THEN NULL ELSE s.Points END AS points, k.year_text, k.dte_text
  FROM cube_store s JOIN keys k USING (file_path)
  WHERE k.layout <> 'Invalid'
),
sel AS (SELECT * FROM rows_k WHERE pl_basis = 'Total.PNL'
        AND instrument = (SELECT min(instrument) FROM keys WHERE layout <> 'Invalid')),
cells AS (SELECT code, start_time AS row_value, end_time AS col_value, coalesce((sum(CAST(round_even((points) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS v FROM sel GROUP BY ALL),
rl AS (SELECT DISTINCT code, row_value FROM cells), cl AS (SELECT DISTINCT code, col_value FROM cells),
heat AS (
  SELECT rl.code, rl.row_value, cl.col_value, round_even(coalesce(c.v, 0), 0) + 0.0 AS value
  FROM rl JOIN cl ON rl.code = cl.code
  LEFT JOIN cells c ON c.code = rl.code AND c.row_value IS NOT DISTINCT FROM rl.row_value
                   AND c.col_value IS NOT DISTINCT FROM cl.col_value
)

SELECT code, row_value, col_value, false AS is_row_total, false AS is_col_total, value FROM heat
UNION ALL SELECT code, row_value, NULL, false, true, sum(value) + 0.0 FROM heat GROUP BY code, row_value
UNION ALL SELECT code, NULL, col_value, true, false, sum(value) + 0.0 FROM heat GROUP BY code, col_value
UNION ALL SELECT code, NULL, NULL, true, true, sum(value) + 0.0 FROM heat GROUP BY code
