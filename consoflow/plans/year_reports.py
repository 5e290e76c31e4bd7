"""Reports over accounting years: results to date, and opening balances against the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total, null_safe_not_in_year, shift_days
from consoflow.operators.layers import COPIES
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.schemas import TOTAL_TYPE
from consoflow.sources.tables import new_run_dir

_PAIR = ("LevelName", "codeAcc")


def _consolidated_rows(spark: SparkSession, tables_dir: str, config: ConsolidationConfig) -> DataFrame:
    rows = Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config).consolidated_rows(weighted=True)
    return rows.where(F.col("dataPeriod").isNotNull()).withColumn("amount", F.col("LC_Amount") * F.col(COPIES))


def _stored(spark: SparkSession, sums: DataFrame, job: str) -> DataFrame:
    """Sums as stored, so that the postings are read once however often the sums are used."""
    path = new_run_dir(spark, job)
    sums.write.parquet(path)
    return spark.read.parquet(path)


def year_to_date_results(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Income statement per month, entity and account, with the total since the start of the year.

    An account appears from its first month of a year to the last month of that year
    with any result, months without postings included.
    """
    income = _consolidated_rows(spark, tables_dir, config).where(F.col("FlowAccount").isNull())
    sums = income.groupBy(F.trunc("dataPeriod", "month").alias("month"), *_PAIR).agg(exact_total("amount").alias("sum"))
    sums = _stored(spark, sums, "year_to_date_results").withColumn("year", F.year("month"))
    last = F.broadcast(sums.groupBy("year").agg(F.max("month").alias("last")))  # a row a year
    in_year = Window.partitionBy("year", *_PAIR).orderBy("month")
    to_date = F.sum("sum").over(in_year.rowsBetween(Window.unboundedPreceding, 0)).cast(TOTAL_TYPE)
    known = sums.join(last, "year").select("*", to_date.alias("year_to_date"), F.lead("month").over(in_year).alias("next"))
    # Each month with postings also stands for the months up to the next one.
    until = F.coalesce(F.add_months("next", -1), "last")
    months = known.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("shown"))
    month_total = F.when(F.col("shown") == F.col("month"), F.col("sum")).otherwise(F.lit(0)).cast(TOTAL_TYPE)
    return months.select(F.col("shown").alias("month"), *_PAIR, month_total.alias("month_total"), "year_to_date")


def posted_opening_differences(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Opening balances as posted that differ from those rolled forward from the year before.

    Only months are compared in which opening balances are posted and others arrive
    from the year before.
    """
    rows = _consolidated_rows(spark, tables_dir, config).where(F.col("FlowAccount").isNotNull())
    side = lambda applies, date, posted: F.when(applies, F.struct(F.trunc(date, "month").alias("month"), F.lit(posted).alias("is_posted")))
    sides = F.array_compact(
        F.array(
            side(F.col("FlowAccount") == config.opening_flow, F.col("dataPeriod"), True),
            side(null_safe_not_in_year("dataPeriod", config.final_year), shift_days("dataPeriod", config.carry_forward_days), False),
        )
    )
    counted = rows.select(*_PAIR, "amount", F.inline(sides))
    total = lambda posted: exact_total(F.when(F.col("is_posted") == posted, F.col("amount")))
    sums = counted.groupBy("month", *_PAIR).agg(
        total(True).alias("posted"), total(False).alias("rolled"), F.max("is_posted").alias("any_posted"), F.min("is_posted").alias("all_posted")
    )
    sums = _stored(spark, sums, "posted_opening_differences")
    both = sums.groupBy("month").agg(F.max("any_posted").alias("posted"), F.min("all_posted").alias("only_posted")).where("posted and not only_posted")
    compared = sums.where(F.col("posted") != F.col("rolled")).join(both.select("month"), "month", "left_semi")
    return compared.select("month", *_PAIR, "posted", "rolled", (F.col("posted") - F.col("rolled")).cast(TOTAL_TYPE).alias("difference"))
