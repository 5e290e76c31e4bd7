"""DuckDB SQL stating what the consolidation outputs contain.

Each constant is a stand-alone query over views named like the input tables
(``ledger_postings``, ``journal_entries``, ``entity_flag_sheet``,
``partner_flag_sheet``). They restate what the layers contain in plain
SQL so that tests can compare the Spark jobs with an independent engine.
Keys are built with ``||`` so a null part gives a null key; joins use
``IS NOT DISTINCT FROM`` so a null key matches a null key.
"""

_BASE = """
SELECT dataPeriod, LevelName, AccountCode, CostCentre, Partner, codeAcc, intercoAccount,
       FlowAccount, AccountName, CAST(Amount AS DECIMAL(20,4)) AS LC_Amount,
       'FC20 (3+9)' AS D_SC, '{layer}' AS D_AU,
       LevelName || '_' || strftime(dataPeriod, '%Y_%m') AS Period_Level,
       Partner || '_' || strftime(dataPeriod, '%Y_%m') AS Period_Partner
FROM {table}
WHERE NOT coalesce(dataPeriod < DATE '2020-04-01', false)
  AND NOT coalesce(LevelName = 'Excluded Co', false)
"""

_LEDGER_BASE = _BASE.format(table="ledger_postings", layer="0LIA01")
_JOURNAL_BASE = _BASE.format(table="journal_entries", layer="1IFRS000")

_ENTITY_FLAG_ROWS = "SELECT Period_Level AS k, ConsoFlagFinal AS f FROM entity_flag_sheet"
_PARTNER_FLAG_ROWS = "SELECT Period_Partner AS k, ConsoFlag AS f FROM partner_flag_sheet"

_REVERSAL = """
SELECT b.* REPLACE (-b.LC_Amount AS LC_Amount, '{layer}' AS D_AU)
FROM ({base}) b JOIN ({flags}) e ON b.Period_Level IS NOT DISTINCT FROM e.k AND e.f = 0
"""

_IN_SCOPE = """
SELECT b.* FROM ({base}) b JOIN ({flags}) e ON b.Period_Level IS NOT DISTINCT FROM e.k AND e.f = 1
"""

_ELIMINATION = """
WITH m AS (
  SELECT b.* FROM ({source}) b JOIN ({flags}) p ON b.Period_Partner IS NOT DISTINCT FROM p.k AND p.f = 1
)
SELECT m.* REPLACE (-LC_Amount AS LC_Amount, '{layer}' AS D_AU) FROM m
UNION ALL
SELECT m.* REPLACE (
  CASE WHEN FlowAccount IS NULL THEN 'R680L' ELSE 'P606E' END AS AccountCode,
  '#' AS Partner,
  CASE WHEN FlowAccount IS NULL THEN 'R680L' ELSE 'P606E' END AS codeAcc,
  CASE WHEN FlowAccount IS NULL THEN 'R680L' ELSE 'P606E' END AS AccountName,
  '{layer}' AS D_AU)
FROM m
"""

LEDGER_BASE_LAYER_SQL = _LEDGER_BASE
JOURNAL_BASE_LAYER_SQL = _JOURNAL_BASE
LEDGER_OUT_OF_SCOPE_REVERSAL_SQL = _REVERSAL.format(base=_LEDGER_BASE, flags=_ENTITY_FLAG_ROWS, layer="1LIA05")
JOURNAL_OUT_OF_SCOPE_REVERSAL_SQL = _REVERSAL.format(base=_JOURNAL_BASE, flags=_ENTITY_FLAG_ROWS, layer="1IFRS001")
LEDGER_IN_SCOPE_LAYER_SQL = _IN_SCOPE.format(base=_LEDGER_BASE, flags=_ENTITY_FLAG_ROWS)
LEDGER_INTERCOMPANY_ELIMINATION_SQL = _ELIMINATION.format(
    source=LEDGER_IN_SCOPE_LAYER_SQL, flags=_PARTNER_FLAG_ROWS, layer="2ELI10"
)
JOURNAL_INTERCOMPANY_ELIMINATION_SQL = _ELIMINATION.format(
    source=_JOURNAL_BASE, flags=_PARTNER_FLAG_ROWS, layer="1IFRS002"
)

_CONSOLIDATED_UNION = " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in (
        LEDGER_IN_SCOPE_LAYER_SQL,
        LEDGER_INTERCOMPANY_ELIMINATION_SQL,
        JOURNAL_BASE_LAYER_SQL,
        JOURNAL_OUT_OF_SCOPE_REVERSAL_SQL,
        JOURNAL_INTERCOMPANY_ELIMINATION_SQL,
    )
)

CARRY_FORWARD_BASE_SQL = f"""
SELECT * FROM ({_CONSOLIDATED_UNION}) u
WHERE FlowAccount IS NOT NULL AND year(dataPeriod) IS DISTINCT FROM 2025
"""

_OPENING = """
SELECT {date_text} AS dataPeriod,
       coalesce(LevelName, 'nan') AS LevelName,
       coalesce(codeAcc, 'nan') || '_F00_CH' AS AccountCode,
       coalesce(CostCentre, 'nan') AS CostCentre,
       coalesce(Partner, 'nan') AS Partner,
       coalesce(codeAcc, 'nan') AS codeAcc,
       'C' AS intercoAccount,
       'F00' AS FlowAccount,
       coalesce(codeAcc, 'nan') || '_F00_CH' AS AccountName,
       coalesce(D_SC, 'nan') AS D_SC,
       coalesce(D_AU, 'nan') AS D_AU,
       coalesce(Period_Level, 'nan') AS Period_Level,
       coalesce(Period_Partner, 'nan') AS Period_Partner,
       LC_Amount
FROM ({base}) c
"""

_OPENING_SUM = """
SELECT dataPeriod, LevelName, AccountCode, CostCentre, Partner, codeAcc, intercoAccount,
       FlowAccount, AccountName, D_SC, D_AU, Period_Level, Period_Partner,
       CAST(coalesce(sum(LC_Amount), 0) AS DECIMAL(38,4)) AS LC_Amount
FROM ({rows}) r
GROUP BY ALL
"""

OPENING_BALANCES_SQL = _OPENING_SUM.format(
    rows=_OPENING.format(
        date_text="coalesce(strftime(dataPeriod + INTERVAL 365 DAY, '%Y-%m-%d'), 'NaT')",
        base=CARRY_FORWARD_BASE_SQL,
    )
)

OPENING_BALANCES_CALENDAR_SHIFT_SQL = _OPENING_SUM.format(
    rows=_OPENING.format(
        date_text="coalesce(strftime(dataPeriod + INTERVAL 12 MONTH, '%Y-%m-%d'), 'NaT')",
        base=CARRY_FORWARD_BASE_SQL,
    )
)

OPENING_BALANCES_YEAR_END_SQL = _OPENING_SUM.format(
    rows=_OPENING.format(
        date_text="strftime(make_date(year(dataPeriod) + 1, 1, 1), '%Y-%m-%d')",
        base=f"SELECT * FROM ({CARRY_FORWARD_BASE_SQL}) WHERE month(dataPeriod) = 12",
    )
)

OPENING_BALANCES_NULL_DIMENSIONS_SQL = f"""
SELECT CAST(dataPeriod + INTERVAL 365 DAY AS DATE) AS dataPeriod, LevelName,
       codeAcc || '_F00_CH' AS AccountCode, CostCentre, Partner, codeAcc,
       'C' AS intercoAccount, 'F00' AS FlowAccount, codeAcc || '_F00_CH' AS AccountName,
       D_SC, D_AU, Period_Level, Period_Partner,
       CAST(coalesce(sum(LC_Amount), 0) AS DECIMAL(38,4)) AS LC_Amount
FROM ({CARRY_FORWARD_BASE_SQL}) c
GROUP BY ALL
"""

_OUTPUTS = [
    ("BP2025_0LIA01", LEDGER_BASE_LAYER_SQL),
    ("BP2025_1LIA05", LEDGER_OUT_OF_SCOPE_REVERSAL_SQL),
    ("BP2025_0LIA01_1LIA05", LEDGER_IN_SCOPE_LAYER_SQL),
    ("BP2025_2ELI10", LEDGER_INTERCOMPANY_ELIMINATION_SQL),
    ("BP2025_1IFRS000", JOURNAL_BASE_LAYER_SQL),
    ("BP2025_1IFRS001", JOURNAL_OUT_OF_SCOPE_REVERSAL_SQL),
    ("BP2025_1IFRS002", JOURNAL_INTERCOMPANY_ELIMINATION_SQL),
    ("BP2025_F00_fromFxx_prev", CARRY_FORWARD_BASE_SQL),
    ("BP2025_F00_fromFxx", OPENING_BALANCES_SQL),
]

CONSOLIDATION_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS output, count(*)::BIGINT AS rows, "
    f"CAST(coalesce(sum(LC_Amount), 0) AS DECIMAL(38,4)) AS total FROM ({q})"
    for name, q in _OUTPUTS
)
