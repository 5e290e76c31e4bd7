"""DuckDB SQL stating what the scope and flag jobs return.

Views are named like the input tables. The entity master header is promoted
by position: its row 1 holds Code, Name, Level Type and Parent.
"""

ENTITY_MASTER_HEADER_SQL = """
SELECT sheet_row, col_a AS Code, col_b AS Name, col_c AS "Level Type", col_d AS Parent
FROM entity_master WHERE sheet_row > 1
"""

_CALENDAR = """
SELECT CAST(m AS DATE) AS month
FROM unnest(generate_series(TIMESTAMP '2019-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) t(m)
"""

ENTITY_MONTH_GRID_SQL = f"""
SELECT h.Name AS Level, strftime(c.month, '%d/%m/%Y') AS Period, CAST(0 AS DOUBLE) AS ConsoFlag
FROM ({ENTITY_MASTER_HEADER_SQL}) h, ({_CALENDAR}) c
"""

ENTITY_FLAG_BUILD_SQL = f"""
WITH rows AS (
  SELECT Level, ConsoFlag AS ConsoFlagFinal, Period FROM ({ENTITY_MONTH_GRID_SQL})
  UNION ALL
  SELECT Level, CAST(Amount AS DOUBLE), strftime(Period, '%d/%m/%Y') FROM scope_report
)
SELECT Level, ConsoFlagFinal, Period,
       Level || '_' || strftime(strptime(Period, '%d/%m/%Y'), '%Y_%m') AS Period_Level
FROM rows
"""

ENTITY_FLAG_RESOLVE_SQL = f"""
SELECT Period, Level, max(ConsoFlagFinal) AS ConsoFlagFinal,
       Level || '_' || strftime(strptime(Period, '%d/%m/%Y'), '%Y_%m') AS Period_Level
FROM ({ENTITY_FLAG_BUILD_SQL}) b
GROUP BY Period, Level
"""

PARTNER_FLAG_BUILD_SQL = """
SELECT Period, Company_Code AS Partner, CAST(Amount AS DOUBLE) AS ConsoFlag,
       Company_Code || '_' || strftime(Period, '%Y_%m') AS Period_Partner
FROM scope_report
WHERE NOT coalesce(Level = 'Excluded Co', false) AND Company_Code IS NOT NULL
"""

SCOPE_PERIOD_TEXT_SQL = """
SELECT DISTINCT Period, strftime(Period, '%d/%m/%Y') AS period_text, Period AS reparsed
FROM scope_report WHERE Period IS NOT NULL
"""

SCOPE_REPORT_CONFLICTS_SQL = """
SELECT Period, Level, count(*) AS rows, count(DISTINCT Amount) AS flags,
       min(Amount) AS min_flag, max(Amount) AS max_flag
FROM scope_report GROUP BY Period, Level HAVING count(*) >= 2
"""

DUPLICATE_ENTITY_FLAGS_SQL = """
SELECT Period_Level, count(*) AS rows, count(DISTINCT ConsoFlagFinal) AS distinct_flags
FROM entity_flag_sheet GROUP BY Period_Level HAVING count(*) >= 2
"""

DUPLICATE_PARTNER_FLAGS_SQL = """
SELECT Period_Partner, count(*) AS rows, count(DISTINCT ConsoFlag) AS distinct_flags
FROM partner_flag_sheet GROUP BY Period_Partner HAVING count(*) >= 2
"""

INVALID_FLAG_ROWS_SQL = """
SELECT 'entity' AS sheet, Period_Level AS flag_key, ConsoFlagFinal AS flag FROM entity_flag_sheet
WHERE Period_Level IS NULL OR NOT coalesce(ConsoFlagFinal IN (0, 1), false)
UNION ALL
SELECT 'partner', Period_Partner, ConsoFlag FROM partner_flag_sheet
WHERE Period_Partner IS NULL OR NOT coalesce(ConsoFlag IN (0, 1), false)
"""

SHARED_COMPANY_CODES_SQL = """
SELECT Company_Code AS company_code, count(DISTINCT Level) AS entities,
       list_sort(list(DISTINCT Level)) AS names, count(*) AS rows
FROM scope_report WHERE Company_Code IS NOT NULL AND Level IS NOT NULL
GROUP BY Company_Code HAVING count(DISTINCT Level) >= 2
"""

_DIFFERENCES = """
WITH s AS (SELECT {key} AS k, max({sheet_flag}) AS f FROM {sheet} GROUP BY {key}),
     b AS (SELECT {key} AS k, max({built_flag}) AS f FROM ({built}) GROUP BY {key})
SELECT coalesce(s.k, b.k) AS {key}, s.f AS sheet_flag, b.f AS built_flag
FROM s FULL OUTER JOIN b ON s.k IS NOT DISTINCT FROM b.k
WHERE s.f IS DISTINCT FROM b.f
"""

ENTITY_FLAG_DIFFERENCES_SQL = _DIFFERENCES.format(
    key="Period_Level", sheet_flag="ConsoFlagFinal", sheet="entity_flag_sheet",
    built_flag="ConsoFlagFinal", built=ENTITY_FLAG_RESOLVE_SQL,
)

PARTNER_FLAG_DIFFERENCES_SQL = _DIFFERENCES.format(
    key="Period_Partner", sheet_flag="ConsoFlag", sheet="partner_flag_sheet",
    built_flag="ConsoFlag", built=PARTNER_FLAG_BUILD_SQL,
)

ENTITY_SCOPE_CHANGES_SQL = """
WITH k AS (
  SELECT Period_Level,
         min(CASE WHEN ConsoFlagFinal IN (0, 1) THEN ConsoFlagFinal END) AS lo,
         max(CASE WHEN ConsoFlagFinal IN (0, 1) THEN ConsoFlagFinal END) AS hi
  FROM entity_flag_sheet WHERE Period_Level IS NOT NULL GROUP BY Period_Level
), f AS (
  SELECT regexp_extract(Period_Level, '^(.*)_([0-9]{4})_([0-9]{2})$', 1) AS Level,
         CAST(try_strptime(regexp_extract(Period_Level, '^(.*)_([0-9]{4})_([0-9]{2})$', 2) || '-' ||
              regexp_extract(Period_Level, '^(.*)_([0-9]{4})_([0-9]{2})$', 3) || '-01', '%Y-%m-%d') AS DATE) AS month,
         lo AS flag
  FROM k WHERE lo IS NOT NULL AND lo = hi AND regexp_matches(Period_Level, '^(.*)_([0-9]{4})_([0-9]{2})$')
)
SELECT c.Level, c.month, p.flag AS from_flag, c.flag AS to_flag
FROM f c JOIN f p ON c.Level = p.Level AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
WHERE c.month IS NOT NULL AND c.flag <> p.flag
"""

_CODES = f"""
SELECT Name, Code FROM ({ENTITY_MASTER_HEADER_SQL}) h
WHERE Name IS NOT NULL AND Code IS NOT NULL
  AND sheet_row = (SELECT min(sheet_row) FROM ({ENTITY_MASTER_HEADER_SQL}) h2 WHERE h2.Name = h.Name)
"""

PARTNER_SCOPE_CONFLICTS_SQL = f"""
WITH acting AS (
  SELECT DISTINCT Period_Partner,
         regexp_extract(Period_Partner, '^(.*)_([0-9]{{4}})_([0-9]{{2}})$', 1) AS Code,
         right(Period_Partner, 8) AS suffix
  FROM partner_flag_sheet
  WHERE ConsoFlag = 1 AND regexp_matches(Period_Partner, '^(.*)_([0-9]{{4}})_([0-9]{{2}})$')
)
SELECT DISTINCT a.Period_Partner, c.Name AS LevelName, c.Name || a.suffix AS Period_Level
FROM acting a JOIN ({_CODES}) c ON a.Code = c.Code
JOIN entity_flag_sheet e ON e.Period_Level = c.Name || a.suffix AND e.ConsoFlagFinal = 0
"""

ENTITY_MASTER_ISSUES_SQL = f"""
WITH h AS ({ENTITY_MASTER_HEADER_SQL})
SELECT sheet_row, 'blank' AS issue, Name FROM h
WHERE coalesce(Code, '') = '' AND coalesce(Name, '') = '' AND coalesce("Level Type", '') = '' AND coalesce(Parent, '') = ''
UNION ALL
SELECT sheet_row, 'repeated_name', Name FROM h
WHERE Name IN (SELECT Name FROM h WHERE Name IS NOT NULL GROUP BY Name HAVING count(*) >= 2)
UNION ALL
SELECT sheet_row, 'padded_name', Name FROM h WHERE Name <> trim(Name)
UNION ALL
SELECT sheet_row, 'unknown_parent', Name FROM h
WHERE Parent IS NOT NULL AND Parent <> '' AND Parent NOT IN (SELECT Name FROM h WHERE Name IS NOT NULL)
"""
