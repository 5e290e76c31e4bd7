"""Subgroup accounts against DuckDB SQL, and their eliminations, which cancel."""

from dataclasses import replace

from pyspark.sql import functions as F

from consoflow.operators.layers import COPIES
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.plans.subgroups import subgroup_rows, subgroup_trial_balance
from consoflow.plans.translation_sql import SUBGROUP_TRIAL_BALANCE_SQL
from tests.oracle import assert_same_rows
from tests.tables import write_tables


def test_matches_sql(spark, sf_dir):
    assert assert_same_rows(subgroup_trial_balance(spark, sf_dir), SUBGROUP_TRIAL_BALANCE_SQL, sf_dir)


def test_only_eliminations_between_members_count(spark, scratch):
    # A made-up tree: Group over Alpha (code 100) and Sub, Sub over Delta (code 200).
    chains = [("Group", "Group", 0), ("Alpha", "Alpha", 0), ("Alpha", "Group", 1), ("Sub", "Sub", 0), ("Sub", "Group", 1), ("Delta", "Delta", 0), ("Delta", "Sub", 1), ("Delta", "Group", 2)]
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, scratch))
    inputs = replace(inputs, **{name: getattr(inputs, name).withColumn("posting_partner", F.col("Partner")) for name in ("ledger", "journal")})
    rows = Consolidation.build(inputs, keep=("posting_partner",)).consolidated_rows(weighted=True)
    codes = spark.createDataFrame([("Alpha", "100"), ("Delta", "200")], "Name string, Code string")
    counted = subgroup_rows(rows, spark.createDataFrame(chains, "entity string, ancestor string, depth long"), codes)
    sums = counted.where("D_AU = '2ELI10'").groupBy("head").agg(F.sum(F.col("LC_Amount") * F.col(COPIES)).alias("sum"), F.collect_set("posting_partner").alias("partners"))
    found = {row["head"]: (row["sum"], row["partners"]) for row in sums.collect()}
    assert set(found) == {"Group", "Sub"} and all(total == 0 and partners == ["200"] for total, partners in found.values())
