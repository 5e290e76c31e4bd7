"""DuckDB SQL stating what the posting reports return (views named like the inputs)."""

from consoflow.plans import consolidation_sql as c
from consoflow.plans.flags_sql import ENTITY_MASTER_HEADER_SQL
from consoflow.schemas import EXPORT_COLUMNS

_TOTAL = "CAST(coalesce(sum({x}), 0) AS DECIMAL(38,4))"
_LC = _TOTAL.format(x="LC_Amount")

# Usable entity / partner flag rows (exactly 0 or 1).
_ENTITY_USABLE = "SELECT Period_Level AS k FROM entity_flag_sheet WHERE ConsoFlagFinal IN (0, 1)"
_PARTNER_USABLE = "SELECT Period_Partner AS k FROM partner_flag_sheet WHERE ConsoFlag IN (0, 1)"

UNFLAGGED_POSTINGS_SQL = f"""
SELECT Period_Level, count(*) AS rows, {_LC} AS total
FROM ({c.LEDGER_BASE_LAYER_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM ({_ENTITY_USABLE}) e WHERE e.k IS NOT DISTINCT FROM b.Period_Level)
GROUP BY Period_Level
"""

SCOPE_RECONCILIATION_SQL = f"""
WITH base AS (SELECT Period_Level, {_LC} AS base_total FROM ({c.LEDGER_BASE_LAYER_SQL}) GROUP BY 1),
kept AS (SELECT Period_Level, {_LC} AS kept_total FROM ({c.LEDGER_IN_SCOPE_LAYER_SQL}) GROUP BY 1),
rev AS (SELECT Period_Level, {_LC} AS reversed_total FROM ({c.LEDGER_OUT_OF_SCOPE_REVERSAL_SQL}) GROUP BY 1),
unf AS (SELECT Period_Level, total AS unflagged_total FROM ({UNFLAGGED_POSTINGS_SQL}))
SELECT base.Period_Level, base_total,
       coalesce(kept_total, 0)::DECIMAL(38,4) AS kept_total,
       coalesce(reversed_total, 0)::DECIMAL(38,4) AS reversed_total,
       coalesce(unflagged_total, 0)::DECIMAL(38,4) AS unflagged_total
FROM base
LEFT JOIN kept ON base.Period_Level IS NOT DISTINCT FROM kept.Period_Level
LEFT JOIN rev ON base.Period_Level IS NOT DISTINCT FROM rev.Period_Level
LEFT JOIN unf ON base.Period_Level IS NOT DISTINCT FROM unf.Period_Level
"""

ELIMINATION_NET_CHECK_SQL = f"""
SELECT D_AU, Period_Level, Period_Partner, count(*) AS rows, {_LC} AS net,
       {_TOTAL.format(x="abs(LC_Amount)")} AS gross
FROM (SELECT * FROM ({c.LEDGER_INTERCOMPANY_ELIMINATION_SQL}) UNION ALL
      SELECT * FROM ({c.JOURNAL_INTERCOMPANY_ELIMINATION_SQL})) e
GROUP BY D_AU, Period_Level, Period_Partner
"""

CARRY_FORWARD_RECONCILIATION_SQL = f"""
WITH b AS (SELECT D_AU, count(*) AS base_rows, {_LC} AS base_total FROM ({c.CARRY_FORWARD_BASE_SQL}) GROUP BY D_AU),
o AS (SELECT D_AU, count(*) AS opening_rows, {_LC} AS opening_total FROM ({c.OPENING_BALANCES_SQL}) GROUP BY D_AU)
SELECT b.D_AU, base_rows, base_total, coalesce(opening_rows, 0) AS opening_rows,
       coalesce(opening_total, 0)::DECIMAL(38,4) AS opening_total
FROM b LEFT JOIN o ON b.D_AU IS NOT DISTINCT FROM o.D_AU
"""

JOURNAL_DOUBLE_TREATMENT_SQL = f"""
SELECT Period_Level, Period_Partner, count(*) AS rows, {_LC} AS total
FROM ({c.JOURNAL_BASE_LAYER_SQL}) b
WHERE EXISTS (SELECT 1 FROM entity_flag_sheet e WHERE e.Period_Level IS NOT DISTINCT FROM b.Period_Level AND e.ConsoFlagFinal = 0)
  AND EXISTS (SELECT 1 FROM partner_flag_sheet p WHERE p.Period_Partner IS NOT DISTINCT FROM b.Period_Partner AND p.ConsoFlag = 1)
GROUP BY Period_Level, Period_Partner
"""

PARTNER_ELIMINATION_SUMMARY_SQL = f"""
WITH rows AS (
  SELECT '2ELI10' AS D_AU, Period_Partner, LC_Amount FROM ({c.LEDGER_IN_SCOPE_LAYER_SQL})
  UNION ALL
  SELECT '1IFRS002', Period_Partner, LC_Amount FROM ({c.JOURNAL_BASE_LAYER_SQL})
)
SELECT r.D_AU, r.Period_Partner, count(*) AS postings, {_TOTAL.format(x="r.LC_Amount")} AS eliminated
FROM rows r JOIN partner_flag_sheet p ON r.Period_Partner IS NOT DISTINCT FROM p.Period_Partner AND p.ConsoFlag = 1
GROUP BY r.D_AU, r.Period_Partner
"""

# Eliminated amounts per layer, month, entity, partner, account and offset account.
ELIMINATION_BY_ACCOUNT_PAIR_SQL = f"""
WITH rows AS (
  SELECT '2ELI10' AS D_AU, dataPeriod, LevelName, Partner, AccountCode, FlowAccount, Period_Partner, LC_Amount
  FROM ({c.LEDGER_IN_SCOPE_LAYER_SQL})
  UNION ALL
  SELECT '1IFRS002', dataPeriod, LevelName, Partner, AccountCode, FlowAccount, Period_Partner, LC_Amount
  FROM ({c.JOURNAL_BASE_LAYER_SQL})
)
SELECT r.D_AU, r.dataPeriod, r.LevelName, r.Partner, r.AccountCode,
       CASE WHEN r.FlowAccount IS NULL THEN 'R680L' ELSE 'P606E' END AS offset_account,
       count(*) AS postings, {_TOTAL.format(x="r.LC_Amount")} AS eliminated
FROM rows r JOIN partner_flag_sheet p ON r.Period_Partner IS NOT DISTINCT FROM p.Period_Partner AND p.ConsoFlag = 1
GROUP BY ALL
"""

JOURNAL_UNSCOPED_CARRIED_SQL = f"""
SELECT Period_Level, count(*) AS rows, {_LC} AS total
FROM ({c.JOURNAL_BASE_LAYER_SQL}) b
WHERE FlowAccount IS NOT NULL AND year(dataPeriod) IS DISTINCT FROM 2025
  AND NOT EXISTS (SELECT 1 FROM ({_ENTITY_USABLE}) e WHERE e.k IS NOT DISTINCT FROM b.Period_Level)
GROUP BY Period_Level
"""

_REQUIRED = ", ".join(f"('{name}')" for name in EXPORT_COLUMNS)

INPUT_SCHEMA_CHECK_SQL = f"""
SELECT t.input, r.missing_column
FROM (VALUES ('ledger_postings'), ('journal_entries')) t(input), (VALUES {_REQUIRED}) r(missing_column)
WHERE NOT EXISTS (
  SELECT 1 FROM information_schema.columns i
  WHERE i.table_name = t.input AND i.column_name = r.missing_column
)
"""

CONSOLIDATED_TOTALS_SQL = f"""
SELECT dataPeriod, LevelName, AccountCode, Partner, count(*) AS rows, {_LC} AS total
FROM ({c._CONSOLIDATED_UNION}) u
GROUP BY dataPeriod, LevelName, AccountCode, Partner
"""

CONSOLIDATED_YEAR_COMPARISON_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', dataPeriod) AS DATE) AS month, LevelName, codeAcc, LC_Amount
  FROM ({c._CONSOLIDATED_UNION}) u WHERE dataPeriod IS NOT NULL
), compared AS (
  SELECT DISTINCT month FROM r WHERE CAST(month - INTERVAL 12 MONTH AS DATE) IN (SELECT month FROM r)
), sums AS (
  SELECT m.month, LevelName, codeAcc,
         {_TOTAL.format(x="CASE WHEN r.month = m.month THEN LC_Amount END")} AS total,
         {_TOTAL.format(x="CASE WHEN r.month < m.month THEN LC_Amount END")} AS prior_total
  FROM compared m JOIN r ON r.month IN (m.month, CAST(m.month - INTERVAL 12 MONTH AS DATE))
  GROUP BY ALL
)
SELECT *, CAST(total - prior_total AS DECIMAL(38,4)) AS change FROM sums
"""

DROPPED_ROWS_AUDIT_SQL = f"""
WITH r AS (
  SELECT 'ledger_postings' AS input, dataPeriod, LevelName, Amount FROM ledger_postings
  UNION ALL
  SELECT 'journal_entries', dataPeriod, LevelName, Amount FROM journal_entries
), tagged AS (
  SELECT input, CASE WHEN dataPeriod < DATE '2020-04-01' THEN 'before cutoff'
                     WHEN LevelName = 'Excluded Co' THEN 'excluded entity' END AS reason, Amount
  FROM r
)
SELECT input, reason, count(*) AS rows, {_TOTAL.format(x="Amount")} AS total
FROM tagged WHERE reason IS NOT NULL GROUP BY input, reason
"""

UNKNOWN_LEDGER_ENTITIES_SQL = f"""
WITH r AS (
  SELECT 'ledger' AS source, LevelName, Amount, dataPeriod FROM ledger_postings
  UNION ALL
  SELECT 'journal', LevelName, Amount, dataPeriod FROM journal_entries
)
SELECT source, LevelName, count(*) AS rows, {_TOTAL.format(x="Amount")} AS total,
       min(dataPeriod) AS first_period, max(dataPeriod) AS last_period
FROM r
WHERE LevelName IS NOT NULL
  AND LevelName NOT IN (SELECT Name FROM ({ENTITY_MASTER_HEADER_SQL}) WHERE Name IS NOT NULL)
GROUP BY source, LevelName
"""

_ALL_COLUMNS = ", ".join(EXPORT_COLUMNS)

REPEATED_POSTINGS_SQL = f"""
WITH r AS (
  SELECT 'ledger' AS source, {_ALL_COLUMNS} FROM ledger_postings
  UNION ALL
  SELECT 'journal', {_ALL_COLUMNS} FROM journal_entries
), g AS (
  SELECT source, LevelName, Amount, count(*) AS k FROM r GROUP BY source, {_ALL_COLUMNS} HAVING count(*) >= 2
)
SELECT source, LevelName, count(*) AS groups, sum(k - 1)::BIGINT AS extra_rows,
       {_TOTAL.format(x="Amount * (k - 1)")} AS extra_amount
FROM g GROUP BY source, LevelName
"""

_CHECKS = [
    ("null_date", "dataPeriod IS NULL"),
    ("mid_month_date", "day(dataPeriod) <> 1"),
    ("null_entity", "LevelName IS NULL"),
    ("padded_entity", "LevelName <> trim(LevelName)"),
    ("null_amount", "Amount IS NULL"),
    ("zero_amount", "Amount = 0"),
    ("null_partner", "Partner IS NULL"),
    ("null_flow", "FlowAccount IS NULL"),
]

POSTING_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{source}' AS source, '{name}' AS \"check\", count(*) FILTER (WHERE {cond}) AS rows FROM {table}"
    for table, source in (("ledger_postings", "ledger"), ("journal_entries", "journal"))
    for name, cond in _CHECKS
)

INTERCOMPANY_MISMATCH_SQL = f"""
WITH h AS ({ENTITY_MASTER_HEADER_SQL}),
codes AS (
  SELECT Name, Code FROM h
  WHERE Name IS NOT NULL AND Code IS NOT NULL
    AND sheet_row = (SELECT min(sheet_row) FROM h h2 WHERE h2.Name = h.Name)
),
r AS (
  SELECT date_trunc('month', l.dataPeriod)::DATE AS month, codes.Code AS code, l.Partner AS partner, l.LC_Amount
  FROM ({c.LEDGER_IN_SCOPE_LAYER_SQL}) l JOIN codes ON l.LevelName = codes.Name
  WHERE l.intercoAccount = 'I' AND l.Partner IS NOT NULL AND codes.Code <> l.Partner
), p AS (
  SELECT month, least(code, partner) AS code_a, greatest(code, partner) AS code_b,
         {_TOTAL.format(x="CASE WHEN code < partner THEN LC_Amount END")} AS amount_ab,
         {_TOTAL.format(x="CASE WHEN code > partner THEN LC_Amount END")} AS amount_ba
  FROM r GROUP BY ALL
)
SELECT month, code_a, code_b, amount_ab, amount_ba, (amount_ab + amount_ba)::DECIMAL(38,4) AS difference
FROM p WHERE amount_ab + amount_ba <> 0
"""

UNFLAGGED_PARTNER_POSTINGS_SQL = f"""
WITH r AS (
  SELECT 'ledger' AS source, Period_Partner, Partner, LC_Amount FROM ({c.LEDGER_IN_SCOPE_LAYER_SQL})
  UNION ALL
  SELECT 'journal', Period_Partner, Partner, LC_Amount FROM ({c.JOURNAL_BASE_LAYER_SQL})
)
SELECT source, Period_Partner, count(*) AS rows, {_LC} AS total
FROM r
WHERE Partner IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_PARTNER_USABLE}) p WHERE p.k IS NOT DISTINCT FROM r.Period_Partner)
GROUP BY source, Period_Partner
"""

_LABELLED = " UNION ALL ".join(
    f"SELECT '{label}' AS layer, * FROM ({q})"
    for label, q in (
        ("ledger_base_layer", c.LEDGER_BASE_LAYER_SQL),
        ("ledger_out_of_scope_reversal", c.LEDGER_OUT_OF_SCOPE_REVERSAL_SQL),
        ("ledger_in_scope_layer", c.LEDGER_IN_SCOPE_LAYER_SQL),
        ("ledger_intercompany_elimination", c.LEDGER_INTERCOMPANY_ELIMINATION_SQL),
        ("journal_base_layer", c.JOURNAL_BASE_LAYER_SQL),
        ("journal_out_of_scope_reversal", c.JOURNAL_OUT_OF_SCOPE_REVERSAL_SQL),
        ("journal_intercompany_elimination", c.JOURNAL_INTERCOMPANY_ELIMINATION_SQL),
    )
)

LAYER_TOTALS_BY_MONTH_SQL = f"""
SELECT layer, date_trunc('month', dataPeriod)::DATE AS month, count(*) AS rows, {_LC} AS total
FROM ({_LABELLED}) l GROUP BY ALL
"""

OPENING_BALANCES_BY_ENTITY_SQL = f"""
SELECT LevelName, dataPeriod, D_AU, count(*) AS lines, {_LC} AS total
FROM ({c.OPENING_BALANCES_SQL}) o GROUP BY LevelName, dataPeriod, D_AU
"""

MONTH_LAYER_ROWS_SQL = f"""
SELECT * FROM ({_LABELLED}) l
WHERE dataPeriod >= DATE '2024-12-01' AND dataPeriod < DATE '2025-01-01'
"""

LABELLED_LAYERS_SQL = _LABELLED
