"""consoflow: group financial consolidation as Spark DataFrame transforms.

The package turns a planning ledger and a manual journal into the posting
layers of a monthly group consolidation: the prepared base layers, reversals
of out-of-scope entities, the in-scope layer, two-legged intercompany
eliminations, the carry-forward base and next year's opening balances.

Layout:

* ``functions``  column expressions (period keys, date texts, offset accounts)
* ``operators``  DataFrame -> DataFrame transforms (filters, flag lookups,
  layer generation, roll-forward, aggregations, hierarchy)
* ``sources``    readers and writers (table folders, raw CSV export lines,
  spreadsheet workbooks, layer CSV files)
* ``plans``      whole jobs over a folder of input tables, plus reports
* ``streaming``  Structured Streaming versions of the ingest and layer jobs
"""

from consoflow.config import ConsolidationConfig, DEFAULT_CONFIG

__all__ = ["ConsolidationConfig", "DEFAULT_CONFIG"]
