WITH intra AS (
  SELECT r.*, toks[1] AS instrument, TRY_CAST(toks[2] AS DATE) AS file_date, toks[3] AS code,
         TRY_CAST(regexp_extract(toks[4], '-(\d+)$', 1) AS INTEGER) AS chunk
  FROM (SELECT *, string_split(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.parquet$', ''), ' ') AS toks
        FROM intraday_results) r
  WHERE len(toks) = 4 AND regexp_full_match(toks[2], '\d{4}-\d{2}-\d{2}') AND TRY_CAST(toks[2] AS DATE) IS NOT NULL
    AND regexp_matches(toks[4], '-\d+$')
),
calcells AS (
  SELECT CASE WHEN regexp_full_match("Date", '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime("Date", '%d-%m-%Y') AS DATE) END AS d,
         col, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
  FROM (UNPIVOT expiry_calendar ON COLUMNS(* EXCLUDE ("Date")) INTO NAME col VALUE v)
), cal AS (
  SELECT d, col, count(DISTINCT v) AS n, min(v) AS v FROM calcells WHERE d IS NOT NULL GROUP BY d, col
),
kept AS (
  SELECT i.*, CAST(trunc(c.v) AS TINYINT) AS cal_dte
  FROM intra i JOIN cal c ON c.d = i.file_date AND c.col = replace(i.instrument, '-', '_')
  WHERE c.n = 1
), g AS (
  SELECT instrument, code, CAST(year(file_date) AS SMALLINT) AS year, dayname(file_date) AS day, cal_dte AS dte,
         P_Strategy AS strategy, P_StartTime AS start_time, P_EndTime AS end_time, P_SL AS sl, P_TP_Pct AS tp_pct,
         coalesce((sum(CAST(round_even((CASE WHEN isnan(CE_PNL) THEN NULL ELSE CE_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS ce, coalesce((sum(CAST(round_even((CASE WHEN isnan(PE_PNL) THEN NULL ELSE PE_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS pe,
         coalesce((sum(CAST(round_even((CASE WHEN isnan(Hedge_PNL) THEN NULL ELSE Hedge_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS hedge, coalesce((sum(CAST(round_even((CASE WHEN isnan(Total_PNL) THEN NULL ELSE Total_PNL END) * 1e6, 0) AS BIGINT)) / 1e6), 0) AS total
  FROM kept GROUP BY ALL
), cube AS (
  SELECT instrument, code, year, day, dte, strategy, start_time, end_time, sl, tp_pct, 'CE.PNL' AS pl_basis, ce AS points FROM g
  UNION ALL SELECT instrument, code, year, day, dte, strategy, start_time, end_time, sl, tp_pct, 'PE.PNL', pe FROM g
  UNION ALL SELECT instrument, code, year, day, dte, strategy, start_time, end_time, sl, tp_pct, 'Hedge.PNL', hedge FROM g
  UNION ALL SELECT instrument, code, year, day, dte, strategy, start_time, end_time, sl, tp_pct, 'Total.PNL', total FROM g
),
firsts AS (
  SELECT a.code, a.v AS f_sl, b.v AS f_tp, c.v AS f_pl
  FROM (SELECT code, v FROM (
    SELECT code, v, row_number() OVER (PARTITION BY code ORDER BY CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(v, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(v, 'None')) AS rn
    FROM (SELECT DISTINCT code, CAST(sl AS VARCHAR) AS v FROM cube)) WHERE rn = 1) a
  JOIN (SELECT code, v FROM (
    SELECT code, v, row_number() OVER (PARTITION BY code ORDER BY CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(v, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(v, 'None')) AS rn
    FROM (SELECT DISTINCT code, CAST(tp_pct AS VARCHAR) AS v FROM cube)) WHERE rn = 1) b ON a.code = b.code
  JOIN (SELECT code, v FROM (
    SELECT code, v, row_number() OVER (PARTITION BY code ORDER BY CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(v, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(v, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(v, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(v, 'None')) AS rn
    FROM (SELECT DISTINCT code, CAST(pl_basis AS VARCHAR) AS v FROM cube)) WHERE rn = 1) c ON a.code = c.code
), sel AS (
  SELECT s.* FROM cube s JOIN firsts f ON f.code = s.code
  WHERE s.sl IS NOT DISTINCT FROM f.f_sl AND s.tp_pct IS NOT DISTINCT FROM f.f_tp AND s.pl_basis IS NOT DISTINCT FROM f.f_pl
), cells AS (
  SELECT code, start_time AS row_value, end_time AS col_value, (sum(CAST(round_even((points) * 1e6, 0) AS BIGINT)) / 1e6) AS v FROM sel GROUP BY ALL
), rl AS (
  SELECT code, row_value, row_number() OVER (PARTITION BY code ORDER BY CASE WHEN NOT regexp_full_match(coalesce(row_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(row_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(row_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(row_value, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(row_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(row_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(row_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(row_value, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(row_value, 'None')) AS row_position
  FROM (SELECT DISTINCT code, row_value FROM cells)
), cl AS (
  SELECT code, col_value, row_number() OVER (PARTITION BY code ORDER BY CASE WHEN NOT regexp_full_match(coalesce(col_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN 2 WHEN regexp_extract(coalesce(col_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN 0 ELSE 1 END, CASE WHEN NOT regexp_full_match(coalesce(col_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN array_to_string(list_transform(regexp_extract_all(coalesce(col_value, 'None'), '\d+|\D+'), lambda x: CASE WHEN regexp_full_match(x, '\d+') THEN chr(1) || lpad(x, 20, '0') ELSE x END), '') WHEN regexp_extract(coalesce(col_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) = '' THEN '' ELSE regexp_extract(coalesce(col_value, 'None'), '^(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)$', 2) END, CASE WHEN regexp_full_match(coalesce(col_value, 'None'), '(-?\d+\.\d+|-?\d+)([.a-zA-Z%]*)') THEN CAST(regexp_extract(coalesce(col_value, 'None'), '^(-?\d+\.\d+|-?\d+)', 1) AS DOUBLE) END, coalesce(col_value, 'None')) AS col_position
  FROM (SELECT DISTINCT code, col_value FROM cells)
), heat AS (
  SELECT rl.code, rl.row_value, cl.col_value, round_even(coalesce(c.v, 0), 0) + 0.0 AS value,
         CAST(rl.row_position AS INTEGER) AS row_position, CAST(cl.col_position AS INTEGER) AS col_position
  FROM rl JOIN cl ON rl.code = cl.code
  LEFT JOIN cells c ON c.code = rl.code AND c.row_value IS NOT DISTINCT FROM rl.row_value
                   AND c.col_value IS NOT DISTINCT FROM cl.col_value
)

SELECT code, row_value, col_value, false AS is_row_total, false AS is_col_total, value FROM heat
UNION ALL SELECT code, row_value, NULL, false, true, sum(value) + 0.0 FROM heat GROUP BY code, row_value
UNION ALL SELECT code, NULL, col_value, true, false, sum(value) + 0.0 FROM heat GROUP BY code, col_value
UNION ALL SELECT code, NULL, NULL, true, true, sum(value) + 0.0 FROM heat GROUP BY code
