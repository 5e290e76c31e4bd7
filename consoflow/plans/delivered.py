"""The whole consolidation from files as delivered: export files and the flag workbook in, nine outputs out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.plans.consolidation import ConsolidationInputs, run_consolidation
from consoflow.plans.exports import scan_export_files
from consoflow.plans.flag_sources import store
from consoflow.schemas import USED_COLUMNS
from consoflow.sources.workbooks import entity_flag_sheet, list_workbook_files, partner_flag_sheet


def consolidate_files(
    spark: SparkSession,
    ledger_path: str,
    journal_path: str,
    workbook_folder: str,
    output_dir: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the nine outputs under ``output_dir`` and return their sizes and totals.

    ``ledger_path`` and ``journal_path`` hold ``;``-separated export files with a
    header each; columns are found by name. The flag workbook in
    ``workbook_folder`` has the entity flags in ``Sheet2`` and the partner flags in
    ``Sheet1``. Lines that can't be parsed take no part and stay under
    ``output_dir/_ingest/<export>/ingest/status=rejected``. An export file without a
    header or one of the 21 columns, and a missing or damaged flag workbook or sheet, stop the run.
    """
    # The flags come first: they are small, and a run without them is void.
    workbooks = list_workbook_files(spark, workbook_folder)
    entity_flags = store(entity_flag_sheet(workbooks), f"{output_dir}/_flags/entity")
    partner_flags = store(partner_flag_sheet(workbooks), f"{output_dir}/_flags/partner")
    ledger, journal = (
        scan_export_files(spark, path, f"{output_dir}/_ingest/{name}", config)[0].select(*USED_COLUMNS)
        for name, path in (("ledger", ledger_path), ("journal", journal_path))
    )
    inputs = ConsolidationInputs(ledger, journal, entity_flags, partner_flags)
    return run_consolidation(spark, inputs, output_dir, config, required=USED_COLUMNS)
