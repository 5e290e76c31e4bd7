"""Stored outputs: batch folding and resume end as one uninterrupted run."""

import glob
import os
from datetime import date

from pyspark.sql import functions as F

from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, run_consolidation
from consoflow.plans.incremental import IncrementalConsolidation, refresh_month, store_posting_layers, stored_month
from tests.tables import write_tables


def _summary(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_batches_equal_one_run(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    inputs = ConsolidationInputs.from_tables(spark, tables)
    whole = _summary(run_consolidation(spark, inputs, f"{scratch}/whole"))
    job = IncrementalConsolidation(spark, f"{scratch}/inc", inputs.entity_flags, inputs.partner_flags)
    first = F.col("LevelName").isin("Alpha")
    job.fold(inputs.ledger.where(first), inputs.journal.where(first), "b1")
    job.fold(inputs.ledger.where(~first | F.col("LevelName").isNull()), inputs.journal.where(~first | F.col("LevelName").isNull()), "b2")
    assert job.fold(inputs.ledger.limit(0), inputs.journal.limit(0), "b2") is False
    job.fold(inputs.ledger.limit(0), inputs.journal.limit(0), "empty")
    assert _summary(job.summary()) == whole


def test_resume_replaces_partial_output(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    inputs = ConsolidationInputs.from_tables(spark, tables)
    whole = _summary(run_consolidation(spark, inputs, f"{scratch}/whole"))
    stopped = f"{scratch}/stopped"
    # A stopped run: one output committed, one left half written (no commit marker).
    run_consolidation(spark, inputs, f"{scratch}/first")
    spark.read.text(f"{scratch}/first/BP2025_0LIA01").write.text(f"{stopped}/BP2025_0LIA01")
    spark.createDataFrame([("partial",)], "value string").write.text(f"{stopped}/BP2025_1LIA05")
    os.remove(f"{stopped}/BP2025_1LIA05/_SUCCESS")
    assert _summary(run_consolidation(spark, inputs, stopped, resume=True)) == whole


def test_refresh_replaces_one_month_and_reads_only_that(spark, sf_dir, scratch):
    inputs = ConsolidationInputs.from_tables(spark, sf_dir)
    store_posting_layers(Consolidation.build(inputs), scratch)
    files = lambda: {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/*/month=*/*.parquet")}
    before, month = files(), date(2024, 12, 1)
    splits = {os.path.dirname(path) for path in before}
    assert len(before) <= 2 * len(splits)
    want = _summary(stored_month(spark, scratch, month).groupBy("layer").agg(F.count("*"), F.sum("LC_Amount")))
    assert want
    refresh_month(spark, inputs, scratch, month)
    stored = stored_month(spark, scratch, month)
    assert _summary(stored.groupBy("layer").agg(F.count("*"), F.sum("LC_Amount"))) == want
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(month#") == plan.count("FileScan") == 7
    other = lambda found: {path: at for path, at in found.items() if "month=2024-12-01" not in path}
    assert other(files()) == other(before)
