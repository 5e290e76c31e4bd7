"""Whole jobs over a folder of input tables, and the reports built on them.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet dataset per input table (``ledger_postings``,
``journal_entries``, ``entity_flag_sheet``, ``partner_flag_sheet``,
``scope_report``, ``entity_master``, ``export_lines``, ``workbook_files``,
``converted_files``).
"""
