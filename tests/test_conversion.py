"""Conversion of workbooks to CSV files, and restarts after inputs change (all values made up)."""

import os

import pytest

from consoflow.plans.consolidation import base_layer
from consoflow.plans.incremental import consolidation_resume
from tests.tables import write_tables


def _files(spark, files):
    return spark.createDataFrame([(path, bytearray(content)) for path, content in files.items()], "path string, content binary")


def test_a_restart_notices_changed_inputs(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    before = {row[0]: row[1] for row in consolidation_resume(spark, tables).collect()}
    ledger = spark.read.parquet(f"{tables}/ledger_postings.parquet").collect()
    schema = spark.read.parquet(f"{tables}/ledger_postings.parquet").schema
    spark.createDataFrame(ledger, schema).write.mode("append").parquet(f"{tables}/ledger_postings.parquet")
    after = {row[0]: row[1] for row in consolidation_resume(spark, tables).collect()}
    assert after["BP2025_0LIA01"] == 2 * before["BP2025_0LIA01"] > 0


def test_base_layers_read_one_table(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    plan = base_layer(spark, tables, "ledger_postings", "0LIA01")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1
