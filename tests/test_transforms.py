"""Single-step transforms on a few made-up postings."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from consoflow.operators import transforms as t
from consoflow.schemas import MissingColumnsError

ROWS = [
    (date(2024, 1, 1), "Alpha", "P100", "P100_F10", "F10", "200", Decimal("5.0000"), "Alpha_2024_01", "200_2024_01"),
    (None, None, "R500", "R500", None, None, Decimal("-2.0000"), None, None),
    (date(2025, 3, 1), "Beta", "A200", "A200_F20", "F20", "300", Decimal("1.0000"), "Beta_2025_03", "300_2025_03"),
]
SCHEMA = (
    "dataPeriod date, LevelName string, codeAcc string, AccountCode string, FlowAccount string, Partner string, "
    "LC_Amount decimal(20,4), Period_Level string, Period_Partner string"
)


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("AccountName", F.lit("n")).withColumn("intercoAccount", F.lit("I"))


def test_filters_keep_nulls(postings):
    assert postings.transform(lambda d: t.exclude_year(d, 2025)).count() == 2
    assert postings.transform(lambda d: t.require_value(d, "FlowAccount")).count() == 2


def test_keys_text_and_shift(postings):
    rows = {r["LevelName"]: r for r in postings.transform(lambda d: t.add_period_key(d, "LevelName", "dataPeriod", "k")).collect()}
    assert rows["Alpha"]["k"] == "Alpha_2024_01" and rows[None]["k"] is None
    texts = [r["dataPeriod"] for r in t.stringify_dimensions(postings, ["dataPeriod", "LevelName"]).collect()]
    assert sorted(texts) == ["2024-01-01", "2025-03-01", "NaT"]
    shifted = t.shift_period(postings).where("LevelName = 'Alpha'").first()["dataPeriod"]
    assert shifted == date(2024, 12, 31)
    text = t.convert_period_text(postings, "dataPeriod", "text").where("LevelName = 'Alpha'").first()["dataPeriod"]
    assert text == "01/01/2024"


def test_reversal_and_reclassification(postings):
    rows = {r["LevelName"]: r for r in t.reclassify_accounts(t.reverse_amounts(postings)).collect()}
    assert rows["Alpha"]["LC_Amount"] == Decimal("-5") and rows["Alpha"]["codeAcc"] == "P606E"
    assert rows[None]["AccountCode"] == "R680L" and rows[None]["Partner"] == "#"
    opening = {r["LevelName"]: r for r in t.label_opening_flow(postings).collect()}
    assert opening["Alpha"]["AccountCode"] == "P100_F00_CH" and opening["Alpha"]["FlowAccount"] == "F00"


def test_attach_flag_null_keys_and_repeats(spark, postings):
    flags = spark.createDataFrame([("Alpha_2024_01", 1.0), ("Alpha_2024_01", 0.0), (None, 1.0)], "Period_Level string, ConsoFlagFinal double")
    joined = t.attach_entity_flag(postings, flags)
    assert joined.count() == 4
    assert joined.where("LevelName IS NULL").first()["ConsoFlagFinal"] == 1.0


def test_conform_columns_is_strict(postings):
    assert t.conform_columns(postings, keep=["LevelName"], rename={"codeAcc": "base"}).columns == ["LevelName"]
    with pytest.raises(MissingColumnsError):
        t.conform_columns(postings, drop=["levelname"])


def test_serial_dates(spark):
    df = spark.createDataFrame([(43922.75,), (43922.999999,), (61.0,)], "d double")
    assert [r["d"] for r in t.normalize_serial_dates(df, "d").collect()] == ["01/04/2020", "02/04/2020", "01/03/1900"]
