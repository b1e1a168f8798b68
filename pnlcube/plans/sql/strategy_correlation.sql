WITH daily AS (
  SELECT file_name, CAST(TRY_CAST("Date" AS TIMESTAMP) AS DATE) AS day, CAST(sum(CAST(Total_PNL AS DECIMAL(28, 12))) AS DOUBLE) AS pnl
  FROM strategy_series
  WHERE regexp_full_match("Date", '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') AND TRY_CAST("Date" AS TIMESTAMP) IS NOT NULL
    AND Total_PNL IS NOT NULL AND NOT isnan(Total_PNL)
  GROUP BY ALL
)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS common_days,
       CASE WHEN min(a.pnl) < max(a.pnl) AND min(b.pnl) < max(b.pnl) THEN corr(a.pnl, b.pnl) END AS correlation
FROM daily a JOIN daily b ON a.day = b.day AND a.file_name < b.file_name
GROUP BY ALL
