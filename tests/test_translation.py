"""Translated totals on hand-made rates, against DuckDB SQL. All postings and rates are made up."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from consoflow.plans.translation import month_rates, translated_trial_balance
from consoflow.plans.translation_sql import TRANSLATED_TRIAL_BALANCE_SQL
from consoflow.schemas import EXPORT_COLUMNS
from tests.oracle import assert_same_rows
from tests.tables import JOURNAL, LEDGER, posting, write_tables

RATES = [
    (1, date(2024, 1, 1), "USD", "0.90000000", "0.91234567"),
    (2, date(2024, 1, 1), "USD", "0.92000001", "0.93333333"),  # a correction
    (3, date(2024, 2, 1), "USD", "0.95000000", None),
    (4, date(2024, 3, 20), "GBP", "1.17171717", "1.16000000"),
    (5, date(2024, 1, 1), "GBP", None, None),  # withdrawn
    (6, None, "USD", "5.00000000", "5.00000000"),
    (7, date(2024, 1, 1), None, "7.00000000", "7.00000000"),
    (8, date(2024, 1, 1), "EUR", "3.00000000", "3.00000000"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    at = EXPORT_COLUMNS.index("Currency")
    more = [posting(date(2024, 1, 1), "Alpha", "R500", amount="0.0005"), posting(date(2024, 1, 1), "Beta", "R500", amount="-12345678901.1111")]
    # Every posting once in each currency; the exact match counts, so "usd" has no rate.
    in_all = lambda rows: [(*row[:at], currency, *row[at + 1 :]) for row in rows for currency in ("USD", "GBP", "EUR", None, "usd")]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("translation")), ledger=in_all(LEDGER + more), journal=in_all(JOURNAL))
    rates = [(i, month, currency, *[None if rate is None else Decimal(rate) for rate in both]) for i, month, currency, *both in RATES]
    schema = "rate_id long, month date, currency string, closing_rate decimal(14,8), average_rate decimal(14,8)"
    spark.createDataFrame(rates, schema).write.parquet(f"{folder}/fx_rates.parquet")
    return folder


def test_matches_sql(spark, tables, sf_dir):
    assert assert_same_rows(translated_trial_balance(spark, tables), TRANSLATED_TRIAL_BALANCE_SQL, tables)
    assert assert_same_rows(translated_trial_balance(spark, sf_dir), TRANSLATED_TRIAL_BALANCE_SQL, sf_dir)


def test_latest_rate_counts_and_amounts_are_rounded_once(spark, tables):
    rates = {(r["Currency"], r["rate_month"]): (r["closing_rate"], r["average_rate"]) for r in month_rates(spark.read.parquet(f"{tables}/fx_rates.parquet")).collect()}
    assert rates["USD", date(2024, 1, 1)] == (Decimal("0.92000001"), Decimal("0.93333333"))
    assert rates["GBP", date(2024, 1, 1)] == (None, None) and rates["GBP", date(2024, 3, 1)][0] == Decimal("1.17171717")
    row = translated_trial_balance(spark, tables).where((F.col("LevelName") == "Alpha") & (F.col("Partner") == "300")).first()
    # -20.5 in five currencies: USD and EUR have rates, three do not; -39.633333265 in all.
    assert (row["rows"], row["untranslated"], row["total"]) == (5, 3, Decimal("-39.6333"))
