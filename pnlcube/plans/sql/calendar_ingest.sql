WITH calcells AS (
  SELECT CASE WHEN regexp_full_match("Date", '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime("Date", '%d-%m-%Y') AS DATE) END AS d,
         col, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (UNPIVOT expiry_calendar ON COLUMNS(* EXCLUDE ("Date")) INTO NAME col VALUE v)
), cal AS (
  SELECT d, col, count(DISTINCT v) AS n, min(v) AS v FROM calcells WHERE d IS NOT NULL GROUP BY d, col
),
k AS (SELECT d AS trade_date, replace(col, '_', '-') AS instrument, count(DISTINCT v) AS n, min(v) AS v
      FROM calcells WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY ALL)
SELECT trade_date, instrument, v AS dte FROM k WHERE n = 1
