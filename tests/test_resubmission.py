"""Corrected ledger months, against a full run over the corrected ledger. All postings are made up."""

from datetime import date

from consoflow.plans.consolidation import ConsolidationInputs, output_names
from consoflow.plans.flag_updates import StoredOutputs
from consoflow.plans.resubmission import take_in
from consoflow.schemas import EXPORT_COLUMNS, USED_COLUMNS
from tests.oracle import normalized
from tests.tables import EXPORT_SCHEMA, LEDGER, posting, write_tables

CORRECTED = [
    posting(date(2024, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="51"),
    posting(date(2024, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="51"),
    posting(date(2024, 3, 31), "Delta", "R500", amount="2"),
    posting(None, "Alpha", "P100", flow="F10", amount="8"),
    posting(date(2023, 5, 1), "New", "A200", flow="F20", amount="4"),
]


def _lines(spark, rows):
    text = lambda row: ";".join("" if value is None else str(value) for value in row)
    lines = [";".join(EXPORT_COLUMNS), *map(text, rows), "not;a;posting"]
    return spark.createDataFrame([("a.csv", i, bytearray(line.encode("cp1252"))) for i, line in enumerate(lines)], "file_name string, line_no bigint, raw binary")


def test_equals_a_full_run_and_repeats_change_nothing(spark, scratch):
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, f"{scratch}/tables"))
    outputs = StoredOutputs(spark, f"{scratch}/stored")
    outputs.store(inputs)
    corrected = take_in(spark, outputs, inputs, _lines(spark, CORRECTED), f"{scratch}/first")

    replaced = {("Alpha", 1), ("Delta", 3), ("Alpha", None)}
    key = lambda row: (row[EXPORT_COLUMNS.index("LevelName")], row[0].month if row[0] else None)
    assert EXPORT_COLUMNS[0] == "dataPeriod"
    # January 2024 is the only one with postings of Alpha; March 2020 stays.
    ledger = [row for row in LEDGER if key(row) not in replaced] + CORRECTED
    expected_ledger = spark.createDataFrame(ledger, EXPORT_SCHEMA)
    rows = lambda df: normalized(map(tuple, df.collect()))
    assert rows(corrected.ledger.select(*USED_COLUMNS)) == rows(expected_ledger.select(*USED_COLUMNS))

    full = StoredOutputs(spark, f"{scratch}/full")
    full.store(ConsolidationInputs(expected_ledger, inputs.journal, inputs.entity_flags, inputs.partner_flags))
    expected = {name: rows(full.output(name)) for name in output_names()}
    assert {name: rows(outputs.output(name)) for name in output_names()} == expected
    take_in(spark, outputs, corrected, _lines(spark, CORRECTED), f"{scratch}/second")
    assert outputs.totals() == full.totals()
