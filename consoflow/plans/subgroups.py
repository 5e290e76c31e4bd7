"""Each subgroup of the entity tree consolidated on its own, in group currency.

A subgroup is an entity with others below it. Its accounts hold the postings of
its members; of the intercompany eliminations, only those between its own
companies count, as the others are not internal to it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.operators.lookups import bounded_broadcast
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.plans.flags import entity_codes, entity_master_header
from consoflow.plans.hierarchy import entity_ancestry
from consoflow.plans.translation import translated_totals
from consoflow.sources.tables import new_run_dir, read_table


def subgroup_rows(rows: DataFrame, chains: DataFrame, codes: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated rows once for each subgroup (``head``) that counts them.

    ``rows`` carry ``posting_partner``, the partner of the posting they come from.
    ``chains`` has ``entity``, ``ancestor`` and ``depth`` (0: itself), ``codes`` the
    company code (``Code``) of each ``Name``.
    """
    heads = chains.where(F.col("depth") > 0).select("ancestor").distinct()
    members = chains.join(heads, "ancestor").select(F.col("entity").alias("LevelName"), F.col("ancestor").alias("head"))
    own = members.join(codes.withColumnRenamed("Name", "LevelName"), "LevelName")
    own = own.select("head", F.col("Code").alias("posting_partner"), F.lit(True).alias("internal")).distinct()
    credited = rows.join(bounded_broadcast(members, config.broadcast_row_limit), "LevelName")
    known = credited.join(bounded_broadcast(own, config.broadcast_row_limit), ["head", "posting_partner"], "left")
    elimination = F.col("D_AU").isin(config.layers.ledger_elimination, config.layers.journal_elimination)
    return known.where(~elimination | F.col("internal").isNotNull())


def subgroup_trial_balance(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Translated totals per month, subgroup and base account."""
    inputs = ConsolidationInputs.from_tables(spark, tables_dir)
    with_partner = lambda postings: postings.withColumn("posting_partner", F.col("Partner"))
    inputs = replace(inputs, ledger=with_partner(inputs.ledger), journal=with_partner(inputs.journal))
    rows = Consolidation.build(inputs, config, keep=("Currency", "posting_partner")).consolidated_rows(weighted=True)
    folder = new_run_dir(spark, "subgroup_trial_balance")
    entity_ancestry(spark, tables_dir, config).write.parquet(f"{folder}/chains")
    codes = entity_codes(entity_master_header(spark, tables_dir))
    counted = subgroup_rows(rows, spark.read.parquet(f"{folder}/chains"), codes, config)
    return translated_totals(counted, ["dataPeriod", "head", "codeAcc"], read_table(spark, tables_dir, "fx_rates"), config)
