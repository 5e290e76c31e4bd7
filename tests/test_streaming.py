"""Streaming jobs stopped and restarted end equal to the batch jobs."""

from pyspark.sql import functions as F

from consoflow.plans.consolidation import Consolidation, ConsolidationInputs
from consoflow.plans.reports import labelled_layers
from consoflow.streaming import jobs
from consoflow.streaming.runner import arrivals, committed_batches
from tests.oracle import normalized
from tests.tables import EXPORT_SCHEMA, write_tables


def _land(df, folder, batch_no):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{batch_no:03d}")


def test_layers_and_opening_balances_after_restart(spark, scratch):
    tables = write_tables(spark, f"{scratch}/tables")
    inputs = ConsolidationInputs.from_tables(spark, tables)
    batch = Consolidation.build(inputs)
    first = F.col("LevelName") == "Alpha"
    for batch_no, cond in enumerate([first, ~first | F.col("LevelName").isNull()]):
        _land(inputs.ledger.where(cond), f"{scratch}/ledger", batch_no)
        _land(inputs.journal.where(cond), f"{scratch}/journal", batch_no)
        ledger = arrivals(spark, f"{scratch}/ledger/*", EXPORT_SCHEMA)
        journal = arrivals(spark, f"{scratch}/journal/*", EXPORT_SCHEMA)
        jobs.posting_layers_stream(ledger, journal, inputs.entity_flags, inputs.partner_flags, f"{scratch}/layers", f"{scratch}/cp_layers")
        jobs.opening_balances_stream(ledger, journal, inputs.entity_flags, inputs.partner_flags, f"{scratch}/opening", f"{scratch}/cp_opening")

    streamed = jobs.stored_posting_layers(spark, f"{scratch}/layers")
    assert normalized(map(tuple, streamed.collect())) == normalized(map(tuple, labelled_layers(batch).collect()))
    opening = jobs.current_opening_balances(spark, f"{scratch}/opening")
    assert normalized(map(tuple, opening.collect())) == normalized(map(tuple, batch.opening_balances().collect()))


def test_small_files_share_a_batch(spark, scratch):
    inputs = ConsolidationInputs.from_tables(spark, write_tables(spark, f"{scratch}/tables"))
    for name in ("ledger", "journal"):
        getattr(inputs, name).repartition(4).write.parquet(f"{scratch}/{name}")
    streams = [arrivals(spark, f"{scratch}/{name}", EXPORT_SCHEMA) for name in ("ledger", "journal")]
    jobs.opening_balances_stream(*streams, inputs.entity_flags, inputs.partner_flags, f"{scratch}/opening", f"{scratch}/checkpoint")
    assert committed_batches(spark, f"{scratch}/opening") == [0]
