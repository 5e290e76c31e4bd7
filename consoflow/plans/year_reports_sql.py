"""DuckDB SQL stating what the reports over accounting years return."""

from consoflow.plans import consolidation_sql as c

YEAR_TO_DATE_RESULTS_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', dataPeriod) AS DATE) AS month, LevelName, codeAcc, LC_Amount
  FROM ({c._CONSOLIDATED_UNION}) u WHERE FlowAccount IS NULL AND dataPeriod IS NOT NULL
), years AS (SELECT year(month) AS y, max(month) AS last FROM r GROUP BY y),
pairs AS (SELECT year(month) AS y, LevelName, codeAcc, min(month) AS first FROM r GROUP BY ALL),
shown AS (
  SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month, LevelName, codeAcc
  FROM pairs JOIN years USING (y)
)
SELECT s.month, s.LevelName, s.codeAcc,
       CAST(coalesce(sum(LC_Amount) FILTER (r.month = s.month), 0) AS DECIMAL(38,4)) AS month_total,
       CAST(coalesce(sum(LC_Amount), 0) AS DECIMAL(38,4)) AS year_to_date
FROM shown s JOIN r ON r.LevelName IS NOT DISTINCT FROM s.LevelName AND r.codeAcc IS NOT DISTINCT FROM s.codeAcc
                   AND year(r.month) = year(s.month) AND r.month <= s.month
GROUP BY s.month, s.LevelName, s.codeAcc
"""

POSTED_OPENING_DIFFERENCES_SQL = f"""
WITH p AS (
  SELECT CAST(date_trunc('month', dataPeriod) AS DATE) AS month, LevelName, codeAcc, LC_Amount
  FROM ({c._CONSOLIDATED_UNION}) u WHERE FlowAccount = 'F00' AND dataPeriod IS NOT NULL
), f AS (
  SELECT CAST(date_trunc('month', dataPeriod + INTERVAL 365 DAY) AS DATE) AS month, LevelName, codeAcc, LC_Amount
  FROM ({c.CARRY_FORWARD_BASE_SQL}) b WHERE dataPeriod IS NOT NULL
), s AS (
  SELECT month, LevelName, codeAcc,
         CAST(coalesce(sum(LC_Amount) FILTER (side = 'p'), 0) AS DECIMAL(38,4)) AS posted,
         CAST(coalesce(sum(LC_Amount) FILTER (side = 'f'), 0) AS DECIMAL(38,4)) AS rolled
  FROM (SELECT *, 'p' AS side FROM p UNION ALL SELECT *, 'f' FROM f)
  WHERE month IN (SELECT month FROM p) AND month IN (SELECT month FROM f)
  GROUP BY month, LevelName, codeAcc
)
SELECT *, CAST(posted - rolled AS DECIMAL(38,4)) AS difference FROM s WHERE posted <> rolled
"""
