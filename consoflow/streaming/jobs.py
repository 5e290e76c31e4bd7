"""Streaming jobs: posting layers, opening balances, export lines and data-report workbooks.

Each job takes streaming DataFrames (for instance from
:func:`consoflow.streaming.runner.arrivals`), an output folder and a
checkpoint folder, both on shared storage. Flag sheets are fixed for a
run: their lookups are prepared once, checked for size and broadcast to
every micro-batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.operators.layers import annotated_base
from consoflow.operators.lookups import FlagLookups
from consoflow.plans.consolidation import Consolidation
from consoflow.plans.reports import LAYER_QUERY_NAMES
from consoflow.schemas import (
    AMOUNT_TYPE,
    EXPORT_COLUMNS,
    LAYER_COLUMNS,
    LAYER_SCHEMA,
    OPENING_SCHEMA,
    USED_COLUMNS,
    require_columns,
)
from consoflow.sources.export_csv import decoded_lines, export_headers, parse_export_lines, write_ingest
from consoflow.sources.workbooks import data_report_files, scope_report_rows, sheet_rows, unreadable_files
from consoflow.streaming.runner import (
    batch_path,
    committed_batches,
    latest_version,
    read_appended,
    read_latest,
    run_batches,
    write_batch,
)

_SOURCE = "_source"

# Stored header rows: file name, header names, 1-based position of each export column.
HEADER_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("header", T.ArrayType(T.StringType()))]
    + [T.StructField(f"_pos_{c}", T.IntegerType()) for c in EXPORT_COLUMNS]
)


def _tagged_postings(ledger: DataFrame, journal: DataFrame) -> DataFrame:
    """Both posting streams as one stream, each row tagged with its source."""
    for postings in (ledger, journal):
        require_columns(postings, EXPORT_COLUMNS, "posting export")
    cols = list(USED_COLUMNS)
    return ledger.select(F.lit("ledger").alias(_SOURCE), *cols).unionByName(
        journal.select(F.lit("journal").alias(_SOURCE), *cols)
    )


def _batch_consolidation(batch: DataFrame, lookups: FlagLookups, config: ConsolidationConfig) -> Consolidation:
    codes = config.layers
    ledger = batch.where(F.col(_SOURCE) == "ledger").drop(_SOURCE)
    journal = batch.where(F.col(_SOURCE) == "journal").drop(_SOURCE)
    return Consolidation(
        ledger=annotated_base(ledger, codes.ledger_base, lookups, config, required=USED_COLUMNS),
        journal=annotated_base(journal, codes.journal_base, lookups, config, required=USED_COLUMNS),
        config=config,
    )


def posting_layers_stream(
    ledger: DataFrame,
    journal: DataFrame,
    entity_flags: DataFrame,
    partner_flags: DataFrame,
    output_dir: str,
    checkpoint: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Keep the seven posting layers as appended tables ``output_dir/<layer>`` while postings arrive.

    Every layer row depends only on its source row and the fixed flags, so
    each micro-batch's layers are final when written. A layer reads the few
    columns it needs of its own export, which costs less than keeping the
    whole batch; a few layers are written at once.
    """
    lookups = FlagLookups.from_sheets(entity_flags, partner_flags, config)

    def process(batch: DataFrame, batch_id: int) -> None:
        cons = _batch_consolidation(batch, lookups, config)

        def store(layer: tuple[str, str]) -> None:
            label, method = layer
            write_batch(getattr(cons, method)(), f"{output_dir}/{label}", batch_id)

        with ThreadPoolExecutor(max_workers=max(1, config.concurrent_outputs)) as pool:
            list(pool.map(store, LAYER_QUERY_NAMES))

    return run_batches(_tagged_postings(ledger, journal), process, checkpoint, available_now, "posting_layers")


def stored_posting_layers(spark, output_dir: str) -> DataFrame:
    """The stored layers stacked and labelled by layer name."""
    parts = [
        read_appended(spark, f"{output_dir}/{label}", LAYER_SCHEMA).select(F.lit(label).alias("layer"), *LAYER_COLUMNS)
        for label, _ in LAYER_QUERY_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def opening_balances_stream(
    ledger: DataFrame,
    journal: DataFrame,
    entity_flags: DataFrame,
    partner_flags: DataFrame,
    output_dir: str,
    checkpoint: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Keep the opening balances current in ``output_dir`` while postings arrive.

    The stored table is versioned by batch: version ``b`` is the newest
    earlier version with batch ``b``'s sums merged in, so the running totals
    survive a restart and a replayed batch rebuilds the same version.
    Readers take the newest complete version (:func:`read_latest`).
    """
    lookups = FlagLookups.from_sheets(entity_flags, partner_flags, config)
    spark = ledger.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        previous = latest_version(spark, output_dir, before=batch_id)
        stored = None if previous is None else spark.read.schema(OPENING_SCHEMA).parquet(batch_path(output_dir, previous))
        write_batch(_batch_consolidation(batch, lookups, config).opening_balances(earlier=stored), output_dir, batch_id)

    return run_batches(_tagged_postings(ledger, journal), process, checkpoint, available_now, "opening_balances")


def current_opening_balances(spark, output_dir: str) -> DataFrame:
    return read_latest(spark, output_dir, OPENING_SCHEMA)


def export_stream_ingest(
    lines: DataFrame,
    output_dir: str,
    checkpoint: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    available_now: bool = True,
):
    """Parse export lines as they arrive into ``output_dir/rows`` (split by status).

    Lines of a file may arrive before the file's header; they wait in
    ``output_dir/pending`` (versioned by batch) until it has arrived. Known
    headers are kept in ``output_dir/headers``, one row per file, and are
    broadcast to every batch after a size check.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "line_no", "raw").persist()
        write_batch(export_headers(decoded_lines(batch.where(F.col("line_no") == 0))), f"{output_dir}/headers", batch_id)
        headers = read_appended(spark, f"{output_dir}/headers", HEADER_SCHEMA)
        previous = latest_version(spark, f"{output_dir}/pending", before=batch_id)
        candidates = batch.where(F.col("line_no") != 0)
        if previous is not None:
            candidates = candidates.unionByName(spark.read.parquet(batch_path(f"{output_dir}/pending", previous)))
        known = headers.select("file_name")
        ready = candidates.join(known, "file_name", "left_semi")
        waiting = candidates.join(known, "file_name", "left_anti")
        parsed = parse_export_lines(ready, headers=headers, broadcast_limit=config.broadcast_row_limit)
        write_ingest(parsed, batch_path(f"{output_dir}/rows", batch_id))
        write_batch(waiting, f"{output_dir}/pending", batch_id)
        batch.unpersist()

    return run_batches(lines, process, checkpoint, available_now, "export_lines")


def ingested_rows(spark, output_dir: str) -> DataFrame:
    """Accepted rows of all complete batches: file_name, line_no and the ten used columns."""
    ids = committed_batches(spark, f"{output_dir}/rows")
    if not ids:
        return spark.createDataFrame([], _accepted_schema())
    stored = spark.read.option("basePath", f"{output_dir}/rows").parquet(*[batch_path(f"{output_dir}/rows", i) for i in ids])
    return stored.where(F.col("status") == "accepted").select("file_name", "line_no", *USED_COLUMNS)


def _accepted_schema() -> T.StructType:
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    for c in USED_COLUMNS:
        t = T.DateType() if c == "dataPeriod" else AMOUNT_TYPE if c == "Amount" else T.StringType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)


def report_workbook_stream(
    files: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append the scope-report rows of arriving data-report workbooks to ``output_dir/rows``.

    A path is taken once: repeated arrivals of a path are dropped with
    streaming deduplication (its state holds one key per path). Files that
    do not open as workbooks are listed in ``output_dir/skipped``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = sheet_rows(data_report_files(batch)).persist()
        write_batch(scope_report_rows(rows), f"{output_dir}/rows", batch_id)
        write_batch(unreadable_files(rows), f"{output_dir}/skipped", batch_id)
        rows.unpersist()

    return run_batches(files.dropDuplicates(["path"]), process, checkpoint, available_now, "report_workbooks")


def ingested_reports(spark, output_dir: str) -> DataFrame:
    """Scope-report rows of all complete batches."""
    schema = T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("sheet_row", T.LongType()),
            T.StructField("Period", T.DateType()),
            T.StructField("Level", T.StringType()),
            T.StructField("CompanyCode", T.StringType()),
            T.StructField("Amount", T.DoubleType()),
        ]
    )
    return read_appended(spark, f"{output_dir}/rows", schema)

