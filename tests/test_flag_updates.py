"""Stored outputs after changed flags equal a full run with these flags. All flags are made up."""

import os
from dataclasses import replace

from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, output_names
from consoflow.plans.flag_updates import StoredOutputs, merge_flags
from tests.oracle import normalized
from tests.tables import write_tables

ENTITY, PARTNER = "Period_Level string, ConsoFlagFinal double", "Period_Partner string, ConsoFlag double"


def same_as_full_run(stored, inputs):
    full = Consolidation.build(inputs).outputs()
    for name in output_names():
        assert normalized(map(tuple, stored.output(name).collect())) == normalized(map(tuple, full[name].select(*stored.output(name).columns).collect())), name


def files_of(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(f"{folder}/outputs") for name in names if name.startswith("part-")}


def test_only_touched_months_are_replaced(spark, scratch):
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, f"{scratch}/tables"))
    stored = StoredOutputs(spark, f"{scratch}/stored")
    stored.store(inputs)
    same_as_full_run(stored, inputs)
    before = files_of(f"{scratch}/stored")

    # March: Delta leaves the scope, so the month's opening balances shrink. Twice the same row counts twice.
    entity = [("Delta_2024_03", 0.0), ("Delta_2024_03", 0.0), ("Alpha_2024_03", 0.0), ("Alpha_2024_01", 1.0), ("no month", 1.0)]
    newer = replace(inputs, entity_flags=spark.createDataFrame(entity, ENTITY), partner_flags=spark.createDataFrame([("200_2024_03", 0.0)], PARTNER))
    merged = replace(
        inputs,
        entity_flags=merge_flags(inputs.entity_flags, newer.entity_flags, "Period_Level"),
        partner_flags=merge_flags(inputs.partner_flags, newer.partner_flags, "Period_Partner"),
    )
    assert merged.entity_flags.where("Period_Level = 'Delta_2024_03'").count() == 2
    assert stored.update(newer) == {"2024_03"}
    same_as_full_run(stored, merged)
    after = files_of(f"{scratch}/stored")
    assert {path for path in before if "month=2024_03" not in path} == {path for path in after if "month=2024_03" not in path}

    assert stored.update(newer) == set()  # the same workbook again
    assert files_of(f"{scratch}/stored") == after


def test_flags_of_the_null_key_touch_all_months(spark, scratch):
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, f"{scratch}/tables"))
    stored = StoredOutputs(spark, f"{scratch}/stored")
    stored.store(inputs)
    newer = replace(inputs, entity_flags=spark.createDataFrame([(None, 0.0)], ENTITY), partner_flags=spark.createDataFrame([], PARTNER))
    assert stored.update(newer) is None
    same_as_full_run(stored, replace(inputs, entity_flags=merge_flags(inputs.entity_flags, newer.entity_flags, "Period_Level")))
