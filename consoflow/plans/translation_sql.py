"""DuckDB SQL stating what the translated totals contain."""

from consoflow.plans import consolidation_sql as c
from consoflow.plans.flags_sql import ENTITY_MASTER_HEADER_SQL
from consoflow.plans.variants_sql import ENTITY_ANCESTRY_SQL

# The consolidated layers with the currency of the posting that each row comes from.
_WITH_CURRENCY = c._CONSOLIDATED_UNION.replace("LevelName, AccountCode, CostCentre,", "LevelName, Currency, Partner AS posting_partner, AccountCode, CostCentre,")

_RATED = f"""
rates AS (
  SELECT currency, date_trunc('month', month) AS month, closing_rate, average_rate FROM fx_rates
  WHERE currency IS NOT NULL AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY currency, date_trunc('month', month) ORDER BY rate_id DESC) = 1
), rated AS (
  SELECT u.*, CASE WHEN u.Currency = 'EUR' THEN 1 WHEN FlowAccount IS NULL THEN average_rate ELSE closing_rate END AS rate
  FROM ({_WITH_CURRENCY}) u LEFT JOIN rates r ON r.currency = u.Currency AND r.month = date_trunc('month', u.dataPeriod)
)
"""

_SUMS = """count(*) AS rows, count(*) FILTER (rate IS NULL) AS untranslated,
       CAST(round(coalesce(sum(LC_Amount * CAST(rate AS DECIMAL(14,8))), 0), 4) AS DECIMAL(38,4)) AS total"""

TRANSLATED_TRIAL_BALANCE_SQL = f"""
WITH {_RATED}
SELECT dataPeriod, LevelName, AccountCode, Partner, {_SUMS}
FROM rated GROUP BY dataPeriod, LevelName, AccountCode, Partner
"""

SUBGROUP_TRIAL_BALANCE_SQL = f"""
WITH {_RATED}, chains AS ({ENTITY_ANCESTRY_SQL}), master AS ({ENTITY_MASTER_HEADER_SQL}),
members AS (
  SELECT entity, ancestor AS head FROM chains WHERE ancestor IN (SELECT ancestor FROM chains WHERE depth > 0)
), codes AS (
  SELECT DISTINCT head, Code FROM members JOIN master m ON m.Name = entity
  WHERE Code IS NOT NULL AND sheet_row = (SELECT min(sheet_row) FROM master o WHERE o.Name = m.Name)
)
SELECT dataPeriod, head, codeAcc, {_SUMS}
FROM rated JOIN members ON entity = LevelName
WHERE D_AU NOT IN ('2ELI10', '1IFRS002')
   OR EXISTS (SELECT 1 FROM codes WHERE codes.head = members.head AND codes.Code = posting_partner)
GROUP BY dataPeriod, head, codeAcc
"""

OPENING_TRANSLATION_DIFFERENCE_SQL = f"""
WITH {_RATED}, december AS (
  SELECT *, CAST(date_trunc('month', dataPeriod) AS DATE) AS closed FROM rated
  WHERE FlowAccount IS NOT NULL AND month(dataPeriod) = 12 AND year(dataPeriod) <> 2025
), valued AS (
  SELECT CAST(closed + to_months(m) AS DATE) AS month, LevelName, codeAcc, LC_Amount, CAST(d.rate AS DECIMAL(14,8)) AS first,
         CAST(CASE WHEN d.Currency = 'EUR' THEN 1 ELSE r.closing_rate END AS DECIMAL(14,8)) AS now
  FROM december d CROSS JOIN (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS m)
  LEFT JOIN rates r ON r.currency = d.Currency AND r.month = closed + to_months(m)
), sums AS (
  SELECT month, LevelName, codeAcc, count(*) AS rows, count(*) FILTER (first IS NULL OR now IS NULL) AS untranslated,
         CAST(round(coalesce(sum(LC_Amount * first) FILTER (now IS NOT NULL), 0), 4) AS DECIMAL(38,4)) AS opening,
         CAST(round(coalesce(sum(LC_Amount * now) FILTER (first IS NOT NULL), 0), 4) AS DECIMAL(38,4)) AS current
  FROM valued GROUP BY month, LevelName, codeAcc
)
SELECT *, CAST(current - opening AS DECIMAL(38,4)) AS difference FROM sums
"""
