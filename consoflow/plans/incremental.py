"""Consolidation outputs kept in storage: resume, one-month refresh, batch folding.

Stored outputs live in folders named after a fingerprint of the inputs and
the run parameters, so a restart or refresh only ever continues the run
that has the same inputs.

* Resume: every output becomes visible only when its write commits (the
  ``_SUCCESS`` marker); a restart keeps committed outputs and redoes the
  rest, so it ends exactly as an uninterrupted run.
* Monthly refresh: the posting layers are stored as month-split tables;
  one month is recomputed from the inputs of that month only (the month
  filter reaches the Parquet scan) and written over that month's split.
* Batch folding: each batch of new ledger and journal rows yields its own
  layer rows (flags are fixed, and every layer row depends on its source
  row only), appended as the batch's own split; the opening balances are
  a sum, so the stored sums are merged with the batch's sums. Earlier
  batches' rows are never read again. A batch is committed by one record
  in the batch log, written last, so a batch stopped half-way is redone
  and a committed one is skipped.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.plans.consolidation import (
    SUMMARY_SCHEMA,
    Consolidation,
    ConsolidationInputs,
    output_names,
    run_consolidation,
)
from consoflow.plans.reports import LAYER_QUERY_NAMES
from consoflow.plans.storage import write_month_table
from consoflow.schemas import LAYER_COLUMNS
from consoflow.sources.files import file_states, is_complete_output, path_exists
from consoflow.sources.tables import new_run_dir, table_path, work_root


def fingerprint(*parts) -> str:
    """Short stable digest of the inputs and parameters of a run."""
    return hashlib.sha1("\x1f".join(repr(p) for p in parts).encode()).hexdigest()[:16]


# --- resume --------------------------------------------------------------


def consolidation_resume(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run or restart the consolidation of a table folder, keeping outputs a stopped run committed.

    Outputs belong to the input files as they are: once a file is replaced or
    added, the next run starts anew.
    """
    tables = ("ledger_postings", "journal_entries", "entity_flag_sheet", "partner_flag_sheet")
    states = [file_states(spark, table_path(tables_dir, name)) for name in tables]
    folder = f"{work_root(spark)}/consolidation-{fingerprint(states, config)}"
    inputs = ConsolidationInputs.from_tables(spark, tables_dir)
    return run_consolidation(spark, inputs, folder, config, resume=True)


# --- one-month refresh ----------------------------------------------------


def _month_bounds(month: date) -> tuple[date, date]:
    if month.day != 1:
        raise ValueError(f"month must be a month start, got {month}")
    nxt = date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return month, nxt


def _in_month(df: DataFrame, month: date) -> DataFrame:
    start, end = _month_bounds(month)
    return df.where((F.col("dataPeriod") >= F.lit(start)) & (F.col("dataPeriod") < F.lit(end)))


def _posting_layers(cons: Consolidation) -> dict[str, DataFrame]:
    return {label: getattr(cons, method)() for label, method in LAYER_QUERY_NAMES}


def store_posting_layers(cons: Consolidation, folder: str) -> None:
    """Write the seven posting layers as month-split tables (``month=`` folders) under ``folder``."""
    spark = cons.ledger.sparkSession
    cons = cons.staged(spark, new_run_dir(spark, "posting_layers"))
    for label, df in _posting_layers(cons).items():
        write_month_table(df, f"{folder}/{label}")


def refresh_month(spark: SparkSession, inputs: ConsolidationInputs, folder: str, month: date, config=DEFAULT_CONFIG):
    """Recompute ``month`` of the stored posting layers and replace that split only.

    The layers of one month come from that month's input rows alone, so
    the inputs are filtered before the flag joins. Each layer's split
    ``month=<yyyy-MM-dd>`` is overwritten, also when the month has no rows
    any more (the split is then empty); other splits are not touched.
    """
    month_inputs = ConsolidationInputs(
        ledger=_in_month(inputs.ledger, month),
        journal=_in_month(inputs.journal, month),
        entity_flags=inputs.entity_flags,
        partner_flags=inputs.partner_flags,
    )
    cons = Consolidation.build(month_inputs, config)
    for label, df in _posting_layers(cons).items():
        df.hint("rebalance").write.mode("overwrite").parquet(f"{folder}/{label}/month={month.isoformat()}")


def stored_month(spark: SparkSession, folder: str, month: date) -> DataFrame:
    """One month of the stored posting layers, stacked and labelled by layer; reads that month's files only."""
    parts = [
        spark.read.parquet(f"{folder}/{label}").where(F.col("month") == F.lit(month)).select(F.lit(label).alias("layer"), *LAYER_COLUMNS)
        for label, _ in LAYER_QUERY_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_layer_refresh(
    spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Refresh one month of the stored posting layers and return that month's rows, labelled by layer.

    The layers are stored on first use; later calls replace only ``month``.
    """
    folder = f"{work_root(spark)}/posting_layers-{fingerprint(tables_dir, config)}"
    inputs = ConsolidationInputs.from_tables(spark, tables_dir)
    if not all(is_complete_output(spark, f"{folder}/{label}") for label, _ in LAYER_QUERY_NAMES):
        store_posting_layers(Consolidation.build(inputs.by_month(), config), folder)
    refresh_month(spark, inputs, folder, month, config)
    return stored_month(spark, folder, month)


# --- batch folding ----------------------------------------------------------

BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", SUMMARY_SCHEMA["total"].dataType),
    ]
)


class IncrementalConsolidation:
    """Stored consolidation outputs that grow batch by batch.

    Layout under ``folder``: ``layers/<output>/batch=<id>`` for the seven
    posting layers and the carry-forward base, ``opening/after=<id>`` for
    the opening balances after each batch, and ``_batches``, the log of
    committed batches with each output's rows and total for that batch.
    """

    def __init__(self, spark: SparkSession, folder: str, entity_flags, partner_flags, config=DEFAULT_CONFIG):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.entity_flags = entity_flags
        self.partner_flags = partner_flags
        self.config = config
        self.names = output_names(config)
        self.opening_name = self.names[-1]

    @property
    def _log_path(self) -> str:
        return f"{self.folder}/_batches"

    def log(self) -> DataFrame:
        if path_exists(self.spark, self._log_path):
            return self.spark.read.parquet(self._log_path)
        return self.spark.createDataFrame([], BATCH_LOG_SCHEMA)

    def _committed(self) -> list[tuple[int, str]]:
        """(seq, batch_id) of committed batches; one row per batch, so the result is small."""
        rows = self.log().select("seq", "batch_id").distinct().orderBy("seq").collect()
        return [(r["seq"], r["batch_id"]) for r in rows]

    def opening(self) -> DataFrame | None:
        committed = self._committed()
        if not committed:
            return None
        return self.spark.read.parquet(f"{self.folder}/opening/after={committed[-1][1]}")

    def fold(self, ledger: DataFrame, journal: DataFrame, batch_id: str) -> bool:
        """Fold one batch in; returns False when that batch was already committed."""
        committed = self._committed()
        if any(b == batch_id for _, b in committed):
            return False
        seq = committed[-1][0] + 1 if committed else 0
        cons = Consolidation.build(
            ConsolidationInputs(ledger, journal, self.entity_flags, self.partner_flags), self.config
        ).staged(self.spark, f"{self.folder}/_staging/batch={batch_id}")
        outputs = cons.outputs()
        records = []
        for name in self.names[:-1]:
            path = f"{self.folder}/layers/{name}/batch={batch_id}"
            outputs[name].write.mode("overwrite").parquet(path, compression="zstd")
            records.append(self._record(self.spark.read.parquet(path), seq, batch_id, name))
        merged = cons.opening_balances(earlier=self.opening())
        opening_path = f"{self.folder}/opening/after={batch_id}"
        merged.write.mode("overwrite").parquet(opening_path, compression="zstd")
        records.append(self._record(self.spark.read.parquet(opening_path), seq, batch_id, self.opening_name))
        log = records[0]
        for r in records[1:]:
            log = log.unionByName(r)
        log.coalesce(1).write.mode("append").parquet(self._log_path)
        return True

    @staticmethod
    def _record(stored: DataFrame, seq: int, batch_id: str, name: str) -> DataFrame:
        return stored.agg(F.count(F.lit(1)).alias("rows"), exact_total().alias("total")).select(
            F.lit(seq).cast("bigint").alias("seq"),
            F.lit(batch_id).alias("batch_id"),
            F.lit(name).alias("output"),
            "rows",
            "total",
        )

    def summary(self) -> DataFrame:
        """Rows and total of each of the nine outputs as stored now.

        Appended outputs add up their batches' figures; the opening balances
        are the figures of the latest merged state.
        """
        log = self.log()
        last = log.agg(F.max("seq").alias("seq"))
        appended = (
            log.where(F.col("output") != self.opening_name)
            .groupBy("output")
            .agg(F.sum("rows").cast("bigint").alias("rows"), exact_total("total").alias("total"))
        )
        opening = log.where(F.col("output") == self.opening_name).join(last, "seq").select("output", "rows", "total")
        names = self.spark.createDataFrame([(n,) for n in self.names], "output string")
        both = appended.unionByName(opening)
        return names.join(both, "output", "left").select(
            "output",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("total", F.lit(0)).cast(SUMMARY_SCHEMA["total"].dataType).alias("total"),
        )
