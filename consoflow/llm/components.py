"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consoflow.sources.tables import work_root


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder and read from there."""
    work_root(rows.sparkSession)  # a local session without a checkpoint folder gets one
    return rows.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``, bigint).

    ``component`` is one of the component's nodes. Each round merges every node
    into the neighbour (or itself) that comes first in that round's random
    order, which leaves a fraction of the nodes, so rounds grow with the
    logarithm of the longest chain. A graph without edges gives no rows; edges
    with a null end or from a node to itself add nothing.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    links, merged = checkpointed(tidy(edges)), None
    turn = 0
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
        both = links.union(links.select("b", "a"))
        into = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("component"))
        into = checkpointed(into)
        if merged is None:
            merged = into
        else:
            later = into.select(F.col("node").alias("component"), F.col("component").alias("later"))
            merged = merged.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
        ends = [into.select(F.col("node").alias(end), F.col("component").alias(f"to_{end}")) for end in "ab"]
        links = checkpointed(tidy(links.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))))
        turn += 1
    return merged if merged is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component")).where("false")
