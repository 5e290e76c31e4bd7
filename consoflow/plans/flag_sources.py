"""The consolidation run with flags from other sources than the two flag sheets.

The delivered flag sheets can be replaced by flags built from the entity
master and the scope report, or by the sheets of the flag workbook as
delivered. Built flag tables are written once and read back: that cuts
their lineage (the master's header promotion, the calendar grid and the
resolution) out of every output's plan, and the stored tables are small
lookups whose size is checked before they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.operators.scope import build_entity_flags, build_partner_flags
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, run_consolidation
from consoflow.plans.flags import entity_flag_resolve, entity_master_header, partner_flag_build
from consoflow.plans.reports import consolidated_entity_totals
from consoflow.plans.workbooks import scan_data_reports, workbook_files
from consoflow.sources.tables import new_run_dir, read_table
from consoflow.sources.workbooks import entity_flag_sheet, partner_flag_sheet


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and continue from the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def built_flag_tables(spark: SparkSession, tables_dir: str, folder: str, config: ConsolidationConfig = DEFAULT_CONFIG):
    """Entity flags resolved from master and scope report, and partner flags
    built from the scope report, both stored under ``folder``."""
    entity = store(entity_flag_resolve(spark, tables_dir, config), f"{folder}/entity_flags")
    partner = store(partner_flag_build(spark, tables_dir, config), f"{folder}/partner_flags")
    return entity, partner


def inputs_with_built_flags(spark, tables_dir, folder, config: ConsolidationConfig = DEFAULT_CONFIG):
    entity, partner = built_flag_tables(spark, tables_dir, folder, config)
    return ConsolidationInputs(
        ledger=read_table(spark, tables_dir, "ledger_postings"),
        journal=read_table(spark, tables_dir, "journal_entries"),
        entity_flags=entity,
        partner_flags=partner,
    )


def consolidation_from_built_flags(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole run with flags built from entity master and scope report: rows and total per output."""
    run = new_run_dir(spark, "consolidation_from_built_flags")
    inputs = inputs_with_built_flags(spark, tables_dir, f"{run}/_flags", config)
    return run_consolidation(spark, inputs, run, config)


def workbook_flag_inputs(spark, tables_dir, folder) -> ConsolidationInputs:
    """Ledger and journal with both flag tables read from the flag workbook's named sheets."""
    files = workbook_files(spark, tables_dir)
    return ConsolidationInputs(
        ledger=read_table(spark, tables_dir, "ledger_postings"),
        journal=read_table(spark, tables_dir, "journal_entries"),
        entity_flags=store(entity_flag_sheet(files), f"{folder}/entity_flags"),
        partner_flags=store(partner_flag_sheet(files), f"{folder}/partner_flags"),
    )


def consolidation_from_flag_workbook(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole run with flags from sheets Sheet2 (entities) and Sheet1 (partners) of the flag workbook."""
    run = new_run_dir(spark, "consolidation_from_flag_workbook")
    return run_consolidation(spark, workbook_flag_inputs(spark, tables_dir, f"{run}/_flags"), run, config)


def flags_from_report_workbooks(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entity and partner flag tables built from the data-report workbooks and the entity master.

    The first sheet of every data report becomes the scope report; the flag
    builders then run on it unchanged, repeats kept. Both tables are written
    and returned stacked as (kind, key, flag).
    """
    run = new_run_dir(spark, "flags_from_report_workbooks")
    report = store(
        scan_data_reports(workbook_files(spark, tables_dir), skipped_path=f"{run}/skipped_files").select(
            "Period", "Level", F.col("CompanyCode").alias("Company_Code"), "Amount"
        ),
        f"{run}/scope_report",
    )
    entity = store(build_entity_flags(entity_master_header(spark, tables_dir), report, config), f"{run}/entity_flags")
    partner = store(build_partner_flags(report, config), f"{run}/partner_flags")
    return entity.select(
        F.lit("entity").alias("kind"), F.col("Period_Level").alias("key"), F.col("ConsoFlagFinal").alias("flag")
    ).unionByName(
        partner.select(
            F.lit("partner").alias("kind"), F.col("Period_Partner").alias("key"), F.col("ConsoFlag").alias("flag")
        )
    )


def flag_source_impact(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per month and entity, consolidated totals under sheet flags and under built flags, where they differ."""
    run = new_run_dir(spark, "flag_source_impact")
    sources = {"sheet_total": ConsolidationInputs.from_tables(spark, tables_dir), "built_total": inputs_with_built_flags(spark, tables_dir, f"{run}/_flags", config)}
    a, b = (
        consolidated_entity_totals(Consolidation.build(inputs, config)).withColumnRenamed("total", out).withColumn("present", F.lit(True)).alias(name)
        for name, (out, inputs) in zip("ab", sources.items(), strict=True)
    )
    on = F.col("a.dataPeriod").eqNullSafe(F.col("b.dataPeriod")) & F.col("a.LevelName").eqNullSafe(F.col("b.LevelName"))
    zero = F.lit(0).cast("decimal(38,4)")
    joined = a.join(b, on, "full_outer").select(
        F.when(F.col("a.present"), F.col("a.dataPeriod")).otherwise(F.col("b.dataPeriod")).alias("dataPeriod"),
        F.when(F.col("a.present"), F.col("a.LevelName")).otherwise(F.col("b.LevelName")).alias("LevelName"),
        F.coalesce("a.sheet_total", zero).alias("sheet_total"),
        F.coalesce("b.built_total", zero).alias("built_total"),
    )
    return joined.where(F.col("sheet_total") != F.col("built_total")).withColumn(
        "difference", (F.col("built_total") - F.col("sheet_total")).cast("decimal(38,4)")
    )
