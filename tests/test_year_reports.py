"""Reports over accounting years, against DuckDB SQL. All postings and rates are made up."""

from datetime import date
from decimal import Decimal

import pytest

from consoflow.plans.translation import opening_translation_difference
from consoflow.plans.translation_sql import OPENING_TRANSLATION_DIFFERENCE_SQL
from consoflow.plans.year_reports import posted_opening_differences, year_to_date_results
from consoflow.plans.year_reports_sql import POSTED_OPENING_DIFFERENCES_SQL, YEAR_TO_DATE_RESULTS_SQL
from consoflow.schemas import EXPORT_COLUMNS
from tests.oracle import assert_same_rows
from tests.tables import JOURNAL, LEDGER, posting, write_tables

# The journal counts without flags and partner 900 has none, so these amounts arrive as they are.
POSTINGS = [
    posting(date(2022, 12, 15), "Own", "A1", flow="F10", partner="900", amount="100"),
    posting(date(2022, 12, 31), "Own", "A1", flow="F10", partner="900", amount="0"),
    posting(date(2023, 12, 1), "Own", "A1", flow="F00", partner="900", amount="100"),
    posting(date(2023, 12, 1), "Own", "A2", flow="F00", partner="900", amount="7"),
    posting(date(2022, 12, 1), "Other", None, flow="F20", partner="900", amount="3.3333"),
    posting(date(2023, 2, 1), "Own", "R1", partner="900", amount="10"),
    posting(date(2023, 5, 9), "Own", "R1", partner="900", amount="-4"),
    posting(date(2023, 7, 1), None, "R2", partner="900", amount=None),
]
RATES = [
    (1, date(2022, 12, 1), "USD", "0.90000000"),
    (2, date(2023, 1, 1), "USD", "0.95000001"),
    (3, date(2023, 3, 1), "USD", None),
    (4, date(2023, 1, 1), "GBP", "1.10000000"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    at = EXPORT_COLUMNS.index("Currency")
    journal = [(*row[:at], currency, *row[at + 1 :]) for row in JOURNAL + POSTINGS for currency in ("EUR", "USD", "GBP", None)]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("years")), ledger=LEDGER, journal=journal)
    rates = [(i, month, currency, rate and Decimal(rate), None) for i, month, currency, rate in RATES]
    schema = "rate_id long, month date, currency string, closing_rate decimal(14,8), average_rate decimal(14,8)"
    spark.createDataFrame(rates, schema).write.parquet(f"{folder}/fx_rates.parquet")
    return folder


@pytest.mark.parametrize(
    "report,sql",
    [
        (year_to_date_results, YEAR_TO_DATE_RESULTS_SQL),
        (posted_opening_differences, POSTED_OPENING_DIFFERENCES_SQL),
        (opening_translation_difference, OPENING_TRANSLATION_DIFFERENCE_SQL),
    ],
)
def test_matches_sql(spark, tables, sf_dir, report, sql):
    assert assert_same_rows(report(spark, tables), sql, tables)
    assert assert_same_rows(report(spark, sf_dir), sql, sf_dir)


def test_months_without_postings_carry_the_year(spark, tables):
    own = year_to_date_results(spark, tables).where("LevelName = 'Own'").orderBy("month").collect()
    assert [(row["month"].month, int(row["month_total"]), int(row["year_to_date"])) for row in own] == [
        (2, 40, 40), (3, 0, 40), (4, 0, 40), (5, -16, 24), (6, 0, 24), (7, 0, 24)
    ]


def test_only_differing_openings_are_listed(spark, tables):
    found = posted_opening_differences(spark, tables).where("LevelName = 'Own'").collect()
    assert [(row["codeAcc"], int(row["posted"]), int(row["rolled"])) for row in found] == [("A2", 28, 0)]


def test_rates_move_the_opening_balances(spark, tables):
    rows = {row["month"].month: row for row in opening_translation_difference(spark, tables).where("codeAcc = 'A1' and year(month) = 2023").collect()}
    assert len(rows) == 12
    assert (rows[1]["rows"], rows[1]["untranslated"], rows[1]["opening"], rows[1]["current"]) == (8, 4, Decimal("190.0000"), Decimal("195.0000"))
    assert (rows[3]["untranslated"], rows[3]["difference"]) == (6, Decimal(0))
