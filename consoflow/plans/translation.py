"""Consolidated amounts in one group currency.

The exports hold local currencies, so totals across entities mean nothing until
they are translated. Each posting keeps its currency through the layers. Amounts
are summed per currency first; each sum is then multiplied by its month's rate,
which is exact, and only the final total is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.operators.layers import COPIES
from consoflow.operators.lookups import bounded_broadcast
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.schemas import TOTAL_TYPE
from consoflow.sources.tables import read_table

GROUP_CURRENCY = "EUR"

#: Amounts and rates whose product keeps all digits: 19 before the point and 4 after it, and 6 and 8.
_EXACT_AMOUNT, _RATE = "decimal(23,4)", "decimal(14,8)"


def month_rates(rates: DataFrame) -> DataFrame:
    """One row per ``Currency`` and ``rate_month``: the rates published last (largest ``rate_id``), null ones included."""
    latest = F.max_by(F.struct("closing_rate", "average_rate"), "rate_id").alias("rate")
    known = rates.where(F.col("currency").isNotNull() & F.col("month").isNotNull())
    months = known.groupBy(F.col("currency").alias("Currency"), F.trunc("month", "month").alias("rate_month")).agg(latest)
    return months.select("Currency", "rate_month", *[F.col(f"rate.{name}").cast(_RATE).alias(name) for name in ("closing_rate", "average_rate")])


def translated_totals(
    rows: DataFrame, keys: list[str], rates: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG, group_currency: str = GROUP_CURRENCY
) -> DataFrame:
    """Totals of weighted layer rows per ``keys`` in ``group_currency``: ``rows``, ``untranslated`` and ``total``.

    ``rows`` carry ``Currency``. Those without a flow (income statement) take the
    month's average rate, others its closing rate. Rows of the group currency
    count as they are; other rows without a rate are only counted, as
    ``untranslated``. ``total`` has four decimals, rounded half away from zero.
    """
    income = F.col("FlowAccount").isNull()
    month = F.trunc("dataPeriod", "month")
    amount = (F.col("LC_Amount") * F.col(COPIES)).cast(TOTAL_TYPE)
    by_currency = rows.groupBy(*keys, "Currency", month.alias("rate_month"), income.alias("income")).agg(
        F.sum(COPIES).alias("n"), F.sum(amount).cast(_EXACT_AMOUNT).alias("amount")
    )
    known = bounded_broadcast(month_rates(rates), config.broadcast_row_limit)
    found: Column = F.when(F.col("income"), F.col("average_rate")).otherwise(F.col("closing_rate"))
    rate = F.when(F.col("Currency") == group_currency, F.lit(1).cast(_RATE)).otherwise(found)
    rated = by_currency.join(known, ["Currency", "rate_month"], "left").withColumn("rate", rate)
    total = F.round(F.coalesce(F.sum(F.col("amount") * F.col("rate")), F.lit(0).cast("decimal(38,12)")), 4)
    return rated.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("untranslated"),
        total.cast(TOTAL_TYPE).alias("total"),
    )


def translated_trial_balance(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The consolidated trial balance in euros, per month, entity, account and partner."""
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config, keep=("Currency",))
    keys = ["dataPeriod", "LevelName", "AccountCode", "Partner"]
    return translated_totals(cons.consolidated_rows(weighted=True), keys, read_table(spark, tables_dir, "fx_rates"), config)


def opening_translation_difference(
    spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG, group_currency: str = GROUP_CURRENCY
) -> DataFrame:
    """What exchange rates have changed in the opening balances since the year-end close, for each month of the new year.

    ``opening`` values the December balances at December's closing rates, ``current``
    at those of the month. Rows without one of the two rates are only counted, as
    ``untranslated``.
    """
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config, keep=("Currency",))
    december = cons.consolidated_rows(carry_only=True, weighted=True).where(F.month("dataPeriod") == 12)
    keys, closed = ["LevelName", "codeAcc"], F.trunc("dataPeriod", "month")
    amount = (F.col("LC_Amount") * F.col(COPIES)).cast(TOTAL_TYPE)
    sums = december.groupBy(*keys, "Currency", closed.alias("closed")).agg(F.sum(COPIES).alias("n"), F.sum(amount).cast(_EXACT_AMOUNT).alias("amount"))

    rates = month_rates(read_table(spark, tables_dir, "fx_rates")).select("Currency", "rate_month", "closing_rate")
    months = sums.select("*", F.explode(F.sequence(F.add_months("closed", 1), F.add_months("closed", 12), F.expr("interval 1 month"))).alias("month"))
    for day, name in (("closed", "then"), ("month", "now")):
        known = bounded_broadcast(rates.select("Currency", F.col("rate_month").alias(day), F.col("closing_rate").alias(name)), config.broadcast_row_limit)
        own = F.when(F.col("Currency") == group_currency, F.lit(1).cast(_RATE)).otherwise(F.col(name))
        months = months.join(known, ["Currency", day], "left").withColumn(name, own)
    rated = F.col("then").isNotNull() & F.col("now").isNotNull()
    value = lambda rate: F.round(F.coalesce(F.sum(F.when(rated, F.col("amount") * F.col(rate))), F.lit(0).cast("decimal(38,12)")), 4).cast(TOTAL_TYPE)
    valued = months.groupBy("month", *keys).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~rated, F.col("n"))), F.lit(0)).cast("bigint").alias("untranslated"),
        value("then").alias("opening"),
        value("now").alias("current"),
    )
    return valued.withColumn("difference", (F.col("current") - F.col("opening")).cast(TOTAL_TYPE))
