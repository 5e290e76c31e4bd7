"""Physical plan of the roll-forward: built-in expressions, one shuffle of postings, filters at the scan."""

import re
from datetime import date
from decimal import Decimal

import pytest

from consoflow.plans import reports
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.plans.flag_updates import StoredOutputs
from consoflow.plans.storage import write_month_table
from tests.tables import posting, write_tables


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_opening_balances_plan(spark, sf_dir):
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, sf_dir))
    plan = _plan(cons.opening_balances())
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Postings are shuffled once, for the final aggregation; the flag lookups are broadcast.
    assert plan.count("Exchange hashpartitioning(dataPeriod") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(dataPeriod,2020-04-01)" in plan
    assert "IsNotNull(FlowAccount)" in plan


@pytest.mark.parametrize("by_month", [False, True])
def test_opening_balances_shuffle_postings_before_they_multiply(spark, sf_dir, by_month):
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, sf_dir))
    for earlier in (None, cons.opening_balances()):
        plan = _plan(cons.opening_balances(by_month=by_month, earlier=earlier))
        dealt = plan.index(f"Exchange hashpartitioning({'_month' if by_month else 'dataPeriod'}")
        assert "Exchange" not in plan[:dealt] and "Generate inline" in plan[:dealt]


def test_layer_plan_has_no_shuffle_of_postings(spark, sf_dir):
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, sf_dir))
    plan = _plan(cons.ledger_elimination())
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert all("Period_Level#" in s or "Period_Partner#" in s for s in shuffles), shuffles


@pytest.mark.parametrize("job", [Consolidation.opening_balances, lambda cons: cons.consolidated_rows(weighted=True), reports.labelled_layers])
def test_each_export_is_read_once(spark, sf_dir, job):
    plan = _plan(job(Consolidation.build(ConsolidationInputs.from_tables(spark, sf_dir))))
    assert [len(re.findall(f"FileScan parquet.*{table}.parquet", plan)) for table in ("ledger_postings", "journal_entries")] == [1, 1]


def test_tables_split_by_month_shuffle_postings_once(spark, sf_dir):
    inputs = ConsolidationInputs.from_tables(spark, sf_dir).by_month()
    plan = _plan(Consolidation.build(inputs).ledger)
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(_month" in line]
    assert len(dealt) == 1 and "GreaterThanOrEqual(dataPeriod,2020-04-01)" in plan and "OM_Service" not in plan
    opening = _plan(Consolidation.build(ConsolidationInputs.from_tables(spark, sf_dir)).opening_balances(by_month=True))
    assert opening.count("Exchange hashpartitioning(_month") == 1 and "Exchange hashpartitioning(dataPeriod" not in opening


def test_tables_split_by_month_are_written_without_a_sort(spark, scratch, monkeypatch):
    spark.sql(f"create table split_rows (id bigint, month string) using parquet partitioned by (month) location '{scratch}/split_rows'")
    sorts = lambda: "Sort" in spark.sql("explain insert into split_rows select id, string(id % 3) from range(9)").first()[0]
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, f"{scratch}/tables"))
    base, found = Consolidation.build(inputs).ledger_base(), {}
    writer = type(base.write)
    write = writer.parquet

    def observed(self, path, *args, **kwargs):
        found[path] = sorts()
        write(self, path, *args, **kwargs)

    try:
        assert sorts()
        monkeypatch.setattr(writer, "parquet", observed)
        write_month_table(base, f"{scratch}/outputs/base")
        StoredOutputs(spark, scratch).store(inputs)
        assert [found[path] for path in found if "/outputs/" in path] == [False] * 10
        assert sorts()  # other writes of the session are as before
    finally:
        spark.sql("drop table split_rows")


def test_repeated_rows_are_found_by_digest(spark, scratch):
    row = posting(date(2024, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="5")
    swap = lambda a, b: tuple(row[:3]) + (a, b) + tuple(row[5:])  # texts that are alike only when joined
    ledger = [row, row, row, swap("ab", "c"), swap("a", "bc"), swap(None, "-1"), swap("-1", None), swap(None, ""), swap("", None)]
    found = reports.repeated_postings(spark, write_tables(spark, f"{scratch}/tables", ledger=ledger, journal=ledger[3:]))
    assert [tuple(r) for r in found.collect()] == [("ledger", "Alpha", 1, 2, Decimal("10.0000"))]
    shuffles = [line for line in _plan(found).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("OM_Service" in line for line in shuffles)
