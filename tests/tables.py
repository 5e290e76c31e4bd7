"""Small input tables built by the tests, written as a table folder.

The names, codes and amounts are made up for the tests.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from consoflow.schemas import EXPORT_COLUMNS

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DateType() if c == "dataPeriod" else T.DecimalType(20, 4) if c == "Amount" else T.StringType())
        for c in EXPORT_COLUMNS
    ]
)


def posting(period, entity, account, partner=None, flow=None, amount="100", cost_centre="CC1", interco="I", name=None):
    """One export row; the eleven unused columns get placeholder text."""
    code = account if flow is None else f"{account}_{flow}"
    values = {
        "dataPeriod": period,
        "LevelName": entity,
        "AccountCode": code,
        "CostCentre": cost_centre,
        "Partner": partner,
        "codeAcc": account,
        "intercoAccount": interco,
        "FlowAccount": flow,
        "AccountName": name if name is not None else f"Account {account}",
        "Amount": None if amount is None else Decimal(amount),
    }
    return tuple(values.get(c, "NA") for c in EXPORT_COLUMNS)


D = date

# Postings covering the odd cases: a row before the cutoff, the excluded
# entity, null dates, entities and partners, a repeated row, balance-sheet
# and income-statement rows, a null amount, and text with commas and quotes.
LEDGER = [
    posting(D(2024, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="50"),
    posting(D(2024, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="50"),
    posting(D(2024, 1, 1), "Alpha", "R500", partner="300", amount="-20.5"),
    posting(D(2024, 1, 1), "Beta", "A200", partner=None, flow="F20", amount="75.25"),
    posting(D(2024, 2, 1), "Beta", "R600", partner="100", amount="10", name='Sales, "export"'),
    posting(D(2024, 2, 1), "Gamma", "P300", partner="100", flow="F00", amount="5"),
    posting(D(2020, 3, 1), "Alpha", "P100", partner="200", flow="F10", amount="999"),
    posting(D(2024, 1, 1), "Excluded Co", "P100", partner="200", flow="F10", amount="999"),
    posting(None, "Alpha", "P100", partner=None, flow="F10", amount="7"),
    posting(D(2024, 1, 1), None, "A200", partner="200", flow="F30", amount="3"),
    posting(D(2025, 6, 1), "Alpha", "A200", partner="200", flow="F30", amount="11"),
    posting(D(2024, 3, 1), "Alpha", "A200", partner="200", flow="F30", amount=None),
    posting(D(2024, 3, 15), "Delta", "P100", partner="200", flow="F10", amount="1.5", cost_centre=None),
]

JOURNAL = [
    posting(D(2024, 1, 1), "Beta", "P100", partner="200", flow="F10", amount="40"),
    posting(D(2024, 2, 1), "Gamma", "R500", partner="100", amount="-8"),
    posting(D(2027, 1, 1), "Alpha", "P100", partner="200", flow="F10", amount="1"),
    posting(None, None, "R500", partner=None, amount="2"),
]

# Entity flags: Alpha in scope in January, out in February; Beta out in
# January; Gamma flagged 0.5 (never acts); Delta's March key twice with
# opposite flags; one null key.
ENTITY_FLAGS = [
    ("Alpha_2024_01", 1.0),
    ("Alpha_2024_02", 0.0),
    ("Alpha_2024_03", 1.0),
    ("Beta_2024_01", 0.0),
    ("Beta_2024_02", 1.0),
    ("Gamma_2024_02", 0.5),
    ("Delta_2024_03", 1.0),
    ("Delta_2024_03", 0.0),
    (None, 1.0),
    ("Alpha_2025_06", 1.0),
]

# Partner flags: code 200 eliminated in January and March, twice in March
# (a code shared by two entities); code 100 kept; one null key.
PARTNER_FLAGS = [
    ("200_2024_01", 1.0),
    ("200_2024_03", 1.0),
    ("200_2024_03", 1.0),
    ("100_2024_02", 0.0),
    ("300_2024_01", 2.0),
    (None, 1.0),
    ("200_2025_06", 1.0),
]


def write_tables(spark: SparkSession, folder: str, ledger=LEDGER, journal=JOURNAL, entity=ENTITY_FLAGS, partner=PARTNER_FLAGS) -> str:
    """Write the four consolidation inputs as a table folder and return it."""
    spark.createDataFrame(ledger, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/ledger_postings.parquet")
    spark.createDataFrame(journal, EXPORT_SCHEMA).coalesce(1).write.parquet(f"{folder}/journal_entries.parquet")
    spark.createDataFrame(entity, "Period_Level string, ConsoFlagFinal double").coalesce(1).write.parquet(
        f"{folder}/entity_flag_sheet.parquet"
    )
    spark.createDataFrame(partner, "Period_Partner string, ConsoFlag double").coalesce(1).write.parquet(
        f"{folder}/partner_flag_sheet.parquet"
    )
    return folder
