"""Flag joins beyond the broadcast bound. The postings are made up for the test."""

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from tests.oracle import normalized
from tests.tables import JOURNAL, LEDGER, posting, write_tables


def test_join_in_parts_equals_broadcast(spark, scratch):
    """Most postings have no partner or one and the same entity."""
    many = [posting(date(2024, 1, 1), "Alpha", "P100", flow="F10", amount=str(i)) for i in range(3000)]
    many += [posting(None, None, "P100", flow="F10", amount=str(i)) for i in range(3000)]
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, scratch, ledger=LEDGER + many, journal=JOURNAL))
    expected = Consolidation.build(inputs).ledger
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = Consolidation.build(inputs, replace(DEFAULT_CONFIG, broadcast_row_limit=1)).ledger
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
        shares = [row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()]
        got = normalized(map(tuple, joined.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous[1])
    assert got == normalized(map(tuple, expected.collect()))
    assert max(shares) < len(got) / 4  # all of them have the null partner key
