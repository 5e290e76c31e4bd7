"""Ledger months that entities submit again: corrected postings in, stored outputs up to date.

A corrected export holds whole entity-months. Its rows replace all ledger postings of
the same entity and month, so taking in a file again changes nothing. Stored outputs
are split by month: only the splits of the months submitted are written anew.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.operators.lookups import bounded_broadcast
from consoflow.plans.consolidation import ConsolidationInputs
from consoflow.plans.exports import ingest_exports
from consoflow.plans.flag_updates import StoredOutputs, before_and_after, month_split
from consoflow.schemas import USED_COLUMNS
from consoflow.sources.tables import new_run_dir, read_table


def replace_entity_months(ledger: DataFrame, corrected: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """``ledger`` with the rows of ``corrected`` in place of all its rows of the same entities and months.

    Null counts as an entity and as a month. Columns that ``corrected`` lacks are null in its rows.
    """
    keys = corrected.select(F.col("LevelName").alias("_entity"), month_split("dataPeriod").alias("_month")).distinct()
    keys = bounded_broadcast(keys, config.broadcast_row_limit)
    same = ledger["LevelName"].eqNullSafe(keys["_entity"]) & (month_split(ledger["dataPeriod"]) == keys["_month"])
    return ledger.join(keys, same, "left_anti").unionByName(corrected, allowMissingColumns=True)


def take_in(
    spark: SparkSession, outputs: StoredOutputs, inputs: ConsolidationInputs, lines: DataFrame, folder: str, config: ConsolidationConfig = DEFAULT_CONFIG
) -> ConsolidationInputs:
    """Bring stored outputs up to date with corrected export ``lines``; returns the inputs with the corrected ledger.

    The ledger is stored in ``folder``/ledger, lines that can't be parsed in ``folder``/ingest.
    """
    accepted, _ = ingest_exports(spark, lines, f"{folder}/ingest", config)
    accepted = accepted.select(*USED_COLUMNS)
    replace_entity_months(inputs.ledger, accepted, config).write.parquet(f"{folder}/ledger")
    inputs = replace(inputs, ledger=spark.read.parquet(f"{folder}/ledger"))
    months = {row["month"] for row in accepted.select(month_split("dataPeriod").alias("month")).distinct().collect()}
    outputs.replace_months(inputs, months)
    return inputs


def ledger_resubmission(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the consolidation, then take in the export lines as corrections: size and total of each output before and after."""
    inputs, folder = ConsolidationInputs.from_tables(spark, tables_dir), new_run_dir(spark, "ledger_resubmission")
    outputs = StoredOutputs(spark, f"{folder}/stored", config)
    outputs.store(inputs)
    before = outputs.totals()
    take_in(spark, outputs, inputs, read_table(spark, tables_dir, "export_lines"), f"{folder}/corrected", config)
    return before_and_after(spark, before, outputs.totals())
