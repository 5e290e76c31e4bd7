"""Jobs on raw ledger export lines: typed ingest, quarantine, base layer, file summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.operators.layers import prepare_ledger
from consoflow.schemas import TOTAL_TYPE, USED_COLUMNS
from consoflow.sources.export_csv import (
    accepted_rows,
    decoded_lines,
    export_headers,
    parse_export_lines,
    rejected_lines,
    write_ingest,
)
from consoflow.sources.export_files import read_export_files
from consoflow.sources.export_records import read_export_records
from consoflow.sources.tables import new_run_dir, read_table


def ingest_exports(spark: SparkSession, lines: DataFrame, path: str, config: ConsolidationConfig = DEFAULT_CONFIG):
    """Parse export lines and store accepted rows and quarantined lines under ``path``.

    Returns (accepted rows, quarantined lines) as read from the stored table.
    """
    write_ingest(parse_export_lines(lines, broadcast_limit=config.broadcast_row_limit), path)
    stored = spark.read.parquet(path)
    accepted = stored.where(F.col("status") == "accepted").select("file_name", "line_no", *USED_COLUMNS)
    rejected = stored.where(F.col("status") == "rejected").select("file_name", "line_no", "text")
    return accepted, rejected


def export_csv_ingest(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed posting rows of every accepted export line; rejected lines go to the quarantine."""
    lines = read_table(spark, tables_dir, "export_lines")
    accepted, _ = ingest_exports(spark, lines, new_run_dir(spark, "export_csv_ingest"), config)
    return accepted


def export_csv_rejects(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The quarantine: export lines that cannot be parsed, with their decoded text."""
    lines = read_table(spark, tables_dir, "export_lines")
    return rejected_lines(parse_export_lines(lines, broadcast_limit=config.broadcast_row_limit))


def export_base_layer(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Posting layer 0LIA01 straight from the raw export text, traced to file and line."""
    lines = read_table(spark, tables_dir, "export_lines")
    accepted, _ = ingest_exports(spark, lines, new_run_dir(spark, "export_base_layer"), config)
    keep = ("file_name", "line_no")
    return prepare_ledger(accepted, config.layers.ledger_base, config, keep=keep, required=keep + USED_COLUMNS)


def export_file_summary(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per export file: header order, data lines accepted and rejected, accepted amount total."""
    lines = read_table(spark, tables_dir, "export_lines")
    headers = export_headers(decoded_lines(lines))
    parsed = parse_export_lines(lines, headers=headers, broadcast_limit=config.broadcast_row_limit)
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        exact_total(F.when(F.col("accepted"), F.col("Amount"))).alias("amount_total"),
    )
    summary = headers.select("file_name", "header").join(counts, "file_name", "left")
    return summary.select(
        "file_name",
        "header",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("amount_total", F.lit(0).cast(TOTAL_TYPE)).alias("amount_total"),
    )


def scan_export_files(
    spark: SparkSession, path: str, staging: str, config: ConsolidationConfig = DEFAULT_CONFIG, file_col: str = "_file_path"
) -> tuple[DataFrame, DataFrame]:
    """Typed posting rows and quarantined lines of the export files under ``path``.

    Lines are numbered per file and bound to columns by each file's header
    name, exactly as for export lines held in a table.
    """
    lines = read_export_files(spark, path, f"{staging}/lines", file_col=file_col, broadcast_limit=config.broadcast_row_limit)
    return ingest_exports(spark, lines, f"{staging}/ingest", config)


def scan_export_records(
    spark: SparkSession, path: str, staging: str, config: ConsolidationConfig = DEFAULT_CONFIG, file_col: str = "_file_path"
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`scan_export_files`, for exports whose quoted fields hold line breaks.

    ``record_no`` takes the place of ``line_no``: the header is record 0.
    """
    records = read_export_records(spark, path, f"{staging}/lines", file_col=file_col, broadcast_limit=config.broadcast_row_limit)
    accepted, rejected = ingest_exports(spark, records, f"{staging}/ingest", config)
    return accepted.withColumnRenamed("line_no", "record_no"), rejected.withColumnRenamed("line_no", "record_no")
