"""DuckDB SQL stating what the flag-source variants, stored tables and entity-tree jobs return.

Views are named like the input tables. The flag-source variants are the
consolidation SQL with the two flag-sheet row sets replaced by the built
flag tables.
"""

from consoflow.plans import consolidation_sql as c
from consoflow.plans import reports_sql as r
from consoflow.plans.flags_sql import ENTITY_FLAG_RESOLVE_SQL, ENTITY_MASTER_HEADER_SQL, PARTNER_FLAG_BUILD_SQL

_BUILT_ENTITY_ROWS = f"SELECT Period_Level AS k, ConsoFlagFinal AS f FROM ({ENTITY_FLAG_RESOLVE_SQL})"
_BUILT_PARTNER_ROWS = f"SELECT Period_Partner AS k, ConsoFlag AS f FROM ({PARTNER_FLAG_BUILD_SQL})"


def with_built_flags(sql: str) -> str:
    """``sql`` with entity flags from the resolved built flags and partner flags from the scope report."""
    return sql.replace(c._ENTITY_FLAG_ROWS, _BUILT_ENTITY_ROWS).replace(c._PARTNER_FLAG_ROWS, _BUILT_PARTNER_ROWS)


CONSOLIDATION_FROM_BUILT_FLAGS_SQL = with_built_flags(c.CONSOLIDATION_RUN_SQL)

FLAG_SOURCE_IMPACT_SQL = f"""
WITH s AS (SELECT dataPeriod, LevelName, CAST(sum(total) AS DECIMAL(38,4)) AS t
           FROM ({r.CONSOLIDATED_TOTALS_SQL}) GROUP BY ALL),
     b AS (SELECT dataPeriod, LevelName, CAST(sum(total) AS DECIMAL(38,4)) AS t
           FROM ({with_built_flags(r.CONSOLIDATED_TOTALS_SQL)}) GROUP BY ALL),
     j AS (
       SELECT CASE WHEN s.t IS NOT NULL THEN s.dataPeriod ELSE b.dataPeriod END AS dataPeriod,
              CASE WHEN s.t IS NOT NULL THEN s.LevelName ELSE b.LevelName END AS LevelName,
              coalesce(s.t, 0)::DECIMAL(38,4) AS sheet_total,
              coalesce(b.t, 0)::DECIMAL(38,4) AS built_total
       FROM s FULL OUTER JOIN b
         ON s.dataPeriod IS NOT DISTINCT FROM b.dataPeriod AND s.LevelName IS NOT DISTINCT FROM b.LevelName)
SELECT dataPeriod, LevelName, sheet_total, built_total,
       CAST(built_total - sheet_total AS DECIMAL(38,4)) AS difference
FROM j WHERE sheet_total <> built_total
"""

_OUTPUT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS output, dataPeriod::VARCHAR AS d, LC_Amount FROM ({q})" for name, q in c._OUTPUTS
)

CONSOLIDATION_LAYER_TABLES_SQL = f"""
SELECT output, date_trunc('month', TRY_CAST(d AS DATE))::DATE AS month, count(*)::BIGINT AS rows,
       CAST(coalesce(sum(LC_Amount), 0) AS DECIMAL(38,4)) AS total
FROM ({_OUTPUT_ROWS}) o
GROUP BY ALL
"""

LAYER_CSV_ROUND_TRIP_SQL = c.LEDGER_BASE_LAYER_SQL

_TREE = f"""
SELECT Name, Parent FROM ({ENTITY_MASTER_HEADER_SQL}) h
WHERE Name IS NOT NULL
  AND sheet_row = (SELECT min(sheet_row) FROM ({ENTITY_MASTER_HEADER_SQL}) h2 WHERE h2.Name = h.Name)
"""

ENTITY_ANCESTRY_SQL = f"""
WITH RECURSIVE tree AS ({_TREE}),
chain(entity, ancestor, depth, path, nxt) AS (
  SELECT Name, Name, 0, [Name], Parent FROM tree
  UNION ALL
  SELECT ch.entity, t.Name, ch.depth + 1, list_append(ch.path, t.Name), t.Parent
  FROM chain ch JOIN tree t ON t.Name = ch.nxt
  WHERE NOT list_contains(ch.path, ch.nxt)
)
SELECT entity, ancestor, depth::BIGINT AS depth,
       arg_max(ancestor, depth) OVER (PARTITION BY entity) AS root
FROM chain
"""

ENTITY_HIERARCHY_ROLLUP_SQL = f"""
WITH a AS ({ENTITY_ANCESTRY_SQL}),
     t AS ({r.CONSOLIDATED_TOTALS_SQL})
SELECT t.dataPeriod, a.ancestor AS node, count(DISTINCT t.LevelName)::BIGINT AS entities,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(38,4)) AS total
FROM t JOIN a ON a.entity = t.LevelName
GROUP BY t.dataPeriod, a.ancestor
"""
