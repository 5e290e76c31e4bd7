"""Scope inputs: the entity master sheet, the flag calendar and the flag builders.

The entity flag table is a default flag 0 for every master entity and month
of the flag calendar, plus every row of the scope report as reported. The
partner flag table keys the scope report by company code and month.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import format_period_text, not_matching, parse_period_text, period_key


def promote_header(df: DataFrame, row_col: str = "sheet_row", header_row: int = 1) -> DataFrame:
    """Name the cell columns after the sheet row ``header_row`` and keep the rows below it.

    The header is chosen by its row number, never by arrival order, so the
    result does not depend on partitioning. Only that one row is fetched.
    """
    cells = [c for c in df.columns if c != row_col]
    header = df.where(F.col(row_col) == header_row).select(*cells).first()
    if header is None:
        raise ValueError(f"sheet has no header row {header_row}")
    names = [str(v) if v is not None else c for v, c in zip(header, cells)]
    return df.where(F.col(row_col) > header_row).select(
        F.col(row_col), *[F.col(c).alias(n) for c, n in zip(cells, names)]
    )


def master_entities(header_rows: DataFrame) -> DataFrame:
    """Tree rows of the entity master: a non-null Name, its first row when repeated."""
    named = header_rows.where(F.col("Name").isNotNull())
    first = named.groupBy("Name").agg(F.min("sheet_row").alias("sheet_row"))
    return named.join(first, ["Name", "sheet_row"], "left_semi")


def month_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per month start from ``start`` to ``end``, both included; empty if start > end."""
    if start > end:
        return spark.createDataFrame([], "month date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def entity_month_grid(names: DataFrame, start: date, end: date, name_col: str = "Name") -> DataFrame:
    """Every master row paired with every calendar month: Level, Period text, flag 0.

    The calendar is generated per entity row (a fixed-length sequence), so no
    join is needed and the work is linear in the number of entities.
    """
    if start > end:
        months = F.array().cast("array<date>")
    else:
        months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    return names.select(F.col(name_col).alias("Level"), F.explode(months).alias("_month")).select(
        "Level", format_period_text("_month").alias("Period"), F.lit(0.0).alias("ConsoFlag")
    )


def _period_level(level_col: str, period_text_col: str):
    return period_key(level_col, parse_period_text(period_text_col))


def build_entity_flags(
    header_rows: DataFrame, scope_report: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Default flag 0 per master entity and month plus every scope-report row.

    Nothing is deduplicated and no entity is excluded, so an entity-month can
    hold both 0 and 1; follow with :func:`resolve_flags` for one flag per key.
    """
    grid = entity_month_grid(header_rows, config.flag_calendar_start, config.flag_calendar_end).select(
        "Level", F.col("ConsoFlag").alias("ConsoFlagFinal"), "Period"
    )
    reported = scope_report.select(
        F.col("Level"),
        F.col("Amount").cast("double").alias("ConsoFlagFinal"),
        format_period_text("Period").alias("Period"),
    )
    rows = grid.unionByName(reported)
    return rows.withColumn("Period_Level", _period_level("Level", "Period"))


def resolve_flags(built: DataFrame) -> DataFrame:
    """One flag per (Period, Level): the largest non-null flag, so a reported 1 beats the default 0."""
    return (
        built.groupBy("Period", "Level")
        .agg(F.max("ConsoFlagFinal").alias("ConsoFlagFinal"))
        .withColumn("Period_Level", _period_level("Level", "Period"))
    )


def build_partner_flags(scope_report: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Partner flags keyed by company code and month; no deduplication.

    The excluded entity and rows without a company code are removed. Two
    entities sharing a code give the same key twice.
    """
    rows = scope_report.where(not_matching(F.col("Level").isin(list(config.excluded_entities))))
    rows = rows.where(F.col("Company_Code").isNotNull())
    return rows.select(
        F.col("Period"),
        F.col("Company_Code").alias("Partner"),
        F.col("Amount").cast("double").alias("ConsoFlag"),
        period_key("Company_Code", "Period").alias("Period_Partner"),
    )
