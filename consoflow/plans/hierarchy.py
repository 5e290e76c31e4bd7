"""The entity tree of the entity master: ancestor chains and roll-ups.

Each tree entity names its parent; following parents gives the entity's
chain of ancestors. The chains are resolved level by level with joins:
every step joins the open chain ends with the tree and stores the new
level, so the number of Spark jobs grows with the depth of the tree, not
with the number of entities, and each level's lineage is cut by the
stored table. A chain stops at a missing parent, a parent that names no
entity, or a name already on the chain (a cycle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.operators.lookups import bounded_broadcast
from consoflow.operators.scope import master_entities
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.plans.flags import entity_master_header
from consoflow.plans.reports import consolidated_entity_totals
from consoflow.sources.tables import new_run_dir


def ancestry(tree: DataFrame, folder: str, broadcast_row_limit: int = 2_000_000) -> DataFrame:
    """(entity, ancestor, depth, root) for every tree entity and name on its parent chain.

    ``tree`` has one row per entity name with columns Name and Parent.
    Depth 0 is the entity itself; ``root`` is the last name of the chain.
    Levels are stored under ``folder``.
    """
    spark = tree.sparkSession
    parents = bounded_broadcast(tree.select(F.col("Name").alias("_name"), F.col("Parent").alias("_parent")), broadcast_row_limit)
    level = tree.select(
        F.col("Name").alias("entity"),
        F.col("Name").alias("ancestor"),
        F.lit(0).cast("bigint").alias("depth"),
        F.array(F.col("Name")).alias("path"),
        F.col("Parent").alias("next"),
    )
    depth = 0
    while True:
        path = f"{folder}/depth={depth}"
        level.drop("depth").write.mode("overwrite").parquet(path)
        level = spark.read.parquet(path).withColumn("depth", F.lit(depth).cast("bigint"))
        frontier = level.where(F.col("next").isNotNull() & ~F.array_contains("path", F.col("next")))
        step = frontier.join(parents, frontier["next"] == parents["_name"], "inner").select(
            "entity",
            F.col("_name").alias("ancestor"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("path", F.col("_name")).alias("path"),
            F.col("_parent").alias("next"),
        )
        if step.isEmpty():
            break
        level = step
        depth += 1
    chains = spark.read.parquet(folder).select("entity", "ancestor", F.col("depth").cast("bigint"))
    roots = chains.groupBy("entity").agg(F.max_by("ancestor", "depth").alias("root"))
    return chains.join(roots, "entity")


def entity_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree rows of the entity master: Name and Parent, a repeated name taken from its first row."""
    return master_entities(entity_master_header(spark, tables_dir)).select("Name", "Parent")


def entity_ancestry(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every entity's chain of parents with depth and the top entity reached."""
    folder = f"{new_run_dir(spark, 'entity_ancestry')}/levels"
    return ancestry(entity_tree(spark, tables_dir), folder, config.broadcast_row_limit)


def rollup(totals: DataFrame, chains: DataFrame, broadcast_row_limit: int = 2_000_000) -> DataFrame:
    """Totals per month and tree node including all descendants.

    ``totals`` has one row per dataPeriod and LevelName with its total; rows of
    entities outside the tree are left out. Each row is credited to its entity
    and every ancestor, so one join with the (small) chain table and one
    aggregation do the roll-up.
    """
    links = bounded_broadcast(chains.select(F.col("entity").alias("LevelName"), F.col("ancestor").alias("node")), broadcast_row_limit)
    credited = totals.join(links, "LevelName")
    return credited.groupBy("dataPeriod", "node").agg(
        F.count("*").alias("entities"), exact_total("total").alias("total")
    )


def entity_hierarchy_rollup(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated monthly totals rolled up the entity tree: each node with all its descendants."""
    chains = entity_ancestry(spark, tables_dir, config)
    totals = consolidated_entity_totals(Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config))
    return rollup(totals, chains, config.broadcast_row_limit)
