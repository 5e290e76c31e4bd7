"""The monthly consolidation: nine outputs from ledger, journal and flags.

Wiring of the outputs (``D_AU`` in brackets):

=====================  ===============================================
``0LIA01``             ledger base layer                      [0LIA01]
``1LIA05``             reversal of ledger postings flagged 0  [1LIA05]
``0LIA01_1LIA05``      ledger postings flagged 1              [0LIA01]
``2ELI10``             eliminations of the in-scope ledger    [2ELI10]
``1IFRS000``           journal base layer                     [1IFRS000]
``1IFRS001``           reversal of journal postings flagged 0 [1IFRS001]
``1IFRS002``           eliminations of the whole journal      [1IFRS002]
``F00_fromFxx_prev``   carry-forward base (five layers)       [kept]
``F00_fromFxx``        opening balances                       [kept]
=====================  ===============================================

The journal is eliminated without an entity-scope filter, so an
out-of-scope journal posting can be both reversed and eliminated.

Execution: the two flag sheets are reduced to per-key counts and broadcast
(after a size check); each export is read once, filtered, keyed and joined
with both lookups into an annotated base. A full run writes the annotated
bases once as Parquet staging, which cuts the lineage and lets every output
be a narrow scan of the staging; the opening balances are the one shuffle.
Row counts and totals are observed while each output is written, so no
output is read twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.operators.layers import (
    COPIES,
    LayerRow,
    annotated_base,
    eliminate_intercompany,
    elimination_rows,
    keep_consolidated,
    layer_only,
    layer_rows,
    prepare_ledger,
    reverse_unconsolidated,
)
from consoflow.operators.lookups import FlagLookups
from consoflow.operators.rollforward import carry_forward_filter, opening_balances
from consoflow.schemas import EXPORT_COLUMNS, LAYER_COLUMNS, LAYER_SCHEMA, OPENING_SCHEMA, TOTAL_TYPE
from consoflow.sources.files import is_complete_output
from consoflow.sources.layer_csv import read_layer_csv, write_layer_csv
from consoflow.sources.tables import new_run_dir, read_table

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", TOTAL_TYPE),
    ]
)


@dataclass(frozen=True)
class ConsolidationInputs:
    """The four inputs of a run. Flag tables carry ``Period_Level``/``ConsoFlagFinal``
    and ``Period_Partner``/``ConsoFlag``."""

    ledger: DataFrame
    journal: DataFrame
    entity_flags: DataFrame
    partner_flags: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "ConsolidationInputs":
        return cls(
            ledger=read_table(spark, tables_dir, "ledger_postings"),
            journal=read_table(spark, tables_dir, "journal_entries"),
            entity_flags=read_table(spark, tables_dir, "entity_flag_sheet"),
            partner_flags=read_table(spark, tables_dir, "partner_flag_sheet"),
        )

    def by_month(self) -> "ConsolidationInputs":
        """The same inputs with the postings of each month together.

        Staged in this order, every posting layer split by month is written
        without a shuffle of its rows.
        """
        month = F.trunc("dataPeriod", "month")
        together = lambda postings: postings.withColumn("_month", month).hint("rebalance", "_month").drop("_month")
        return replace(self, ledger=together(self.ledger), journal=together(self.journal))


@dataclass(frozen=True)
class Consolidation:
    """Lazy outputs of one run, derived from the two annotated base layers."""

    ledger: DataFrame  # ledger base layer + scope_out, scope_in, eliminate
    journal: DataFrame  # journal base layer + the same counts
    config: ConsolidationConfig = DEFAULT_CONFIG
    keep: tuple[str, ...] = ()  # further export columns that the consolidated rows carry

    @classmethod
    def build(
        cls,
        inputs: ConsolidationInputs,
        config: ConsolidationConfig = DEFAULT_CONFIG,
        keep: tuple[str, ...] = (),
        required=EXPORT_COLUMNS,
    ) -> "Consolidation":
        lookups = FlagLookups.from_sheets(inputs.entity_flags, inputs.partner_flags, config)
        codes = config.layers
        return cls(
            ledger=annotated_base(inputs.ledger, codes.ledger_base, lookups, config, keep, required),
            journal=annotated_base(inputs.journal, codes.journal_base, lookups, config, keep, required),
            config=config,
            keep=keep,
        )

    def staged(self, spark: SparkSession, stage_dir: str, reuse: bool = False) -> "Consolidation":
        """Write both annotated bases as Parquet and continue from the files."""
        frames = {}
        for name, df in (("ledger", self.ledger), ("journal", self.journal)):
            path = f"{stage_dir}/{name}"
            if not (reuse and is_complete_output(spark, path)):
                df.write.mode("overwrite").parquet(path, compression="zstd")
            frames[name] = spark.read.parquet(path)
        return replace(self, ledger=frames["ledger"], journal=frames["journal"])

    # --- the seven posting layers -------------------------------------
    # With ``weighted`` a layer holds each generated row once, with its
    # number of copies in ``copies`` (see ``consolidated_rows``).
    def ledger_base(self, weighted: bool = False) -> DataFrame:
        return _once(layer_only(self.ledger), weighted)

    def ledger_reversal(self, weighted: bool = False) -> DataFrame:
        return reverse_unconsolidated(self.ledger, self.config.layers.ledger_reversal, weighted=weighted)

    def ledger_in_scope(self, annotated: DataFrame | None = None, weighted: bool = False) -> DataFrame:
        return keep_consolidated(self.ledger if annotated is None else annotated, weighted=weighted)

    def ledger_elimination(self, annotated: DataFrame | None = None, weighted: bool = False) -> DataFrame:
        src = self.ledger if annotated is None else annotated
        return eliminate_intercompany(
            src, self.config.layers.ledger_elimination, self.config, in_scope_only=True, weighted=weighted
        )

    def journal_base(self, annotated: DataFrame | None = None, weighted: bool = False) -> DataFrame:
        return _once(layer_only(self.journal if annotated is None else annotated), weighted)

    def journal_reversal(self, annotated: DataFrame | None = None, weighted: bool = False) -> DataFrame:
        src = self.journal if annotated is None else annotated
        return reverse_unconsolidated(src, self.config.layers.journal_reversal, weighted=weighted)

    def journal_elimination(self, annotated: DataFrame | None = None, weighted: bool = False) -> DataFrame:
        src = self.journal if annotated is None else annotated
        return eliminate_intercompany(src, self.config.layers.journal_elimination, self.config, weighted=weighted)

    def posting_layers(self) -> dict[str, DataFrame]:
        """The seven posting layers keyed by their output layer code."""
        c = self.config.layers
        return {
            c.ledger_base: self.ledger_base(),
            c.ledger_reversal: self.ledger_reversal(),
            c.ledger_in_scope: self.ledger_in_scope(),
            c.ledger_elimination: self.ledger_elimination(),
            c.journal_base: self.journal_base(),
            c.journal_reversal: self.journal_reversal(),
            c.journal_elimination: self.journal_elimination(),
        }

    def consolidated_rows(self, carry_only: bool = False, weighted: bool = False) -> DataFrame:
        """The rows of the five consolidated layers; each export is read once.

        With ``weighted`` each generated row appears once, with its number of
        ``copies``: repeated flag keys make a layer hold identical rows, and
        totals and counts then cost as much as the input, not the output.

        With ``carry_only`` the annotated bases are filtered to rows that roll
        forward before the layers are generated: every generated row keeps
        its source's flow and date, so this equals filtering afterwards.
        """
        return self._rows_of(self._consolidated_postings(carry_only), self.keep, weighted)

    def _consolidated_postings(self, carry_only: bool) -> DataFrame:
        """The postings behind the consolidated layers, with how often each is kept, reversed and eliminated, and in which layer."""
        ledger, journal = self._sources(carry_only)
        c = self.config.layers
        out, kept, eliminate = F.col("scope_out"), F.col("scope_in"), F.col("eliminate")

        def counted(postings, kept, reversed_, eliminated, elimination):
            counts = {"_kept": kept, "_reversed": reversed_, "_eliminated": eliminated}
            counts = [times.cast("bigint").alias(name) for name, times in counts.items()]
            return postings.select(*self.keep, *LAYER_COLUMNS, *counts, F.lit(elimination).alias("_elimination"))

        return counted(ledger.where(kept > 0), kept, F.lit(0), kept * eliminate, c.ledger_elimination).unionByName(
            counted(journal, F.lit(1), out, eliminate, c.journal_elimination)
        )

    def _rows_of(self, postings: DataFrame, keep: tuple[str, ...], weighted: bool) -> DataFrame:
        """The consolidated rows that counted postings make; a row without counts stands for itself."""
        rows = [
            LayerRow(F.coalesce("_kept", F.lit(1))),
            LayerRow(F.col("_reversed"), self.config.layers.journal_reversal, negated=True),
            *elimination_rows(F.col("_elimination"), F.col("_eliminated")),
        ]
        return layer_rows(postings, rows, self.config, keep, weighted)

    def _sources(self, carry_only: bool) -> tuple[DataFrame, DataFrame]:
        if not carry_only:
            return self.ledger, self.journal
        return carry_forward_filter(self.ledger, self.config), carry_forward_filter(self.journal, self.config)

    def carry_forward_base(self) -> DataFrame:
        return self.consolidated_rows(carry_only=True).select(*LAYER_COLUMNS)

    def weighted_carry_forward_base(self) -> DataFrame:
        """The carry-forward base, each row once with its number of ``copies``."""
        return self.consolidated_rows(carry_only=True, weighted=True).select(COPIES, *LAYER_COLUMNS)

    def opening_balances(self, **kwargs) -> DataFrame:
        """Opening balances: the sums of the carry-forward base.

        Postings are shuffled, not the several rows that each adds to the base.
        """
        rows_of = lambda postings, keep: self._rows_of(postings, keep, weighted=True)
        return opening_balances(self._consolidated_postings(carry_only=True), self.config, weight=COPIES, expand=rows_of, **kwargs)

    def outputs(self, by_month: bool = False) -> dict[str, DataFrame]:
        """All nine outputs keyed by output name (``BP2025_<layer>``).

        ``by_month`` sums the opening balances for a table split by month.
        """
        c = self.config
        named = {c.output_name(k): v for k, v in self.posting_layers().items()}
        named[c.output_name(c.layers.carry_forward_base)] = self.carry_forward_base()
        named[c.output_name(c.layers.opening_balances)] = self.opening_balances(by_month=by_month)
        return named


def _once(layer: DataFrame, weighted: bool) -> DataFrame:
    """A layer whose rows each appear once, in weighted form when asked."""
    return layer.select(F.lit(1).alias(COPIES), *LAYER_COLUMNS) if weighted else layer


def output_schema(name: str, config: ConsolidationConfig = DEFAULT_CONFIG):
    return OPENING_SCHEMA if name == config.output_name(config.layers.opening_balances) else LAYER_SCHEMA


def summarize(df: DataFrame, output: str) -> DataFrame:
    """Row count and exact total of one output."""
    return df.agg(F.count(F.lit(1)).alias("rows"), exact_total().alias("total")).select(
        F.lit(output).alias("output"), "rows", "total"
    )


def write_observed(df: DataFrame, path: str) -> tuple[int, object]:
    """Write ``df`` as layer CSV and return its row count and total, observed in the same pass."""
    obs = Observation(f"out_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), exact_total().alias("total"))
    write_layer_csv(observed, path)
    metrics = obs.get
    return int(metrics["rows"]), metrics["total"]


def run_consolidation(
    spark: SparkSession,
    inputs: ConsolidationInputs,
    output_dir: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    resume: bool = False,
    stage: bool = True,
    required=EXPORT_COLUMNS,
) -> DataFrame:
    """Write the nine outputs under ``output_dir`` and return their sizes and totals.

    Outputs of the same names are replaced. Each output becomes visible only
    when its write commits; with ``resume`` the outputs that already
    committed are kept and the missing or partly written ones are redone,
    so a restarted run ends exactly as an uninterrupted one.
    """
    cons = Consolidation.build(inputs, config, required=required)
    if stage:
        cons = cons.staged(spark, f"{output_dir}/_staging", reuse=resume)

    def produce(item):
        name, df = item
        path = f"{output_dir}/{name}"
        if resume and is_complete_output(spark, path):
            done = summarize(read_layer_csv(spark, path, output_schema(name, config)), name).first()
            return name, done["rows"], done["total"]
        n, total = write_observed(df, path)
        return name, n, total

    # The outputs are independent jobs; running a few at once keeps the
    # executors busy while a small output finishes.
    with ThreadPoolExecutor(max_workers=max(1, config.concurrent_outputs)) as pool:
        rows = list(pool.map(produce, cons.outputs().items()))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def read_outputs(spark: SparkSession, output_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> dict:
    """The committed outputs of a run, read back with their declared types."""
    return {n: read_layer_csv(spark, f"{output_dir}/{n}", output_schema(n, config)) for n in output_names(config)}


def output_names(config: ConsolidationConfig = DEFAULT_CONFIG) -> list[str]:
    c = config.layers
    codes = [
        c.ledger_base,
        c.ledger_reversal,
        c.ledger_in_scope,
        c.ledger_elimination,
        c.journal_base,
        c.journal_reversal,
        c.journal_elimination,
        c.carry_forward_base,
        c.opening_balances,
    ]
    return [config.output_name(x) for x in codes]


# --- jobs over a table folder --------------------------------------------


def _publish(spark: SparkSession, df: DataFrame, job: str, layer: str, config: ConsolidationConfig) -> DataFrame:
    """Write one output under a fresh run folder and return it as stored."""
    name = config.output_name(layer)
    path = write_layer_csv(df, f"{new_run_dir(spark, job)}/{name}")
    return read_layer_csv(spark, path, output_schema(name, config))


def _consolidation(spark, tables_dir, config) -> Consolidation:
    return Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir), config)


def base_layer(spark: SparkSession, tables_dir: str, table: str, layer: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The base layer of one export; no flag or other table is read."""
    return layer_only(prepare_ledger(read_table(spark, tables_dir, table), layer, config))


def ledger_base_layer(spark: SparkSession, tables_dir: str, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Posting layer 0LIA01: the ledger after cutoff and exclusion, stamped and keyed."""
    base = base_layer(spark, tables_dir, "ledger_postings", config.layers.ledger_base, config)
    return _publish(spark, base, "ledger_base_layer", config.layers.ledger_base, config)


def ledger_out_of_scope_reversal(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 1LIA05: negated ledger postings of entities out of scope that month."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(spark, cons.ledger_reversal(), "ledger_out_of_scope_reversal", config.layers.ledger_reversal, config)


def ledger_in_scope_layer(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 0LIA01_1LIA05: ledger postings of entities in scope that month, unchanged."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(spark, cons.ledger_in_scope(), "ledger_in_scope_layer", config.layers.ledger_in_scope, config)


def ledger_intercompany_elimination(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 2ELI10: two elimination legs per in-scope posting and partner flag 1."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(
        spark, cons.ledger_elimination(), "ledger_intercompany_elimination", config.layers.ledger_elimination, config
    )


def journal_base_layer(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Posting layer 1IFRS000: the manual journal after cutoff and exclusion."""
    base = base_layer(spark, tables_dir, "journal_entries", config.layers.journal_base, config)
    return _publish(spark, base, "journal_base_layer", config.layers.journal_base, config)


def journal_out_of_scope_reversal(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 1IFRS001: negated journal postings of entities out of scope that month."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(
        spark, cons.journal_reversal(), "journal_out_of_scope_reversal", config.layers.journal_reversal, config
    )


def journal_intercompany_elimination(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 1IFRS002: elimination legs for every journal posting with a partner flag 1."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(
        spark, cons.journal_elimination(), "journal_intercompany_elimination", config.layers.journal_elimination, config
    )


def carry_forward_base(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Output F00_fromFxx_prev: balance-sheet rows of the five consolidated layers."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(spark, cons.carry_forward_base(), "carry_forward_base", config.layers.carry_forward_base, config)


def opening_balances_job(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Output F00_fromFxx: the carry-forward base rolled one year forward and summed."""
    cons = _consolidation(spark, tables_dir, config)
    return _publish(spark, cons.opening_balances(), "opening_balances", config.layers.opening_balances, config)


def consolidation_run(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The whole job: nine written outputs, one summary row (rows, total) each."""
    inputs = ConsolidationInputs.from_tables(spark, tables_dir)
    return run_consolidation(spark, inputs, new_run_dir(spark, "consolidation_run"), config)
