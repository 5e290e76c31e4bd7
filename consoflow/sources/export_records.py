"""Export files whose quoted fields hold line breaks, as numbered records.

A line break ends a record only outside quotes, and whether a place in a file lies
inside quotes depends on all quotes before it. Files are still read in blocks by
many tasks: a first pass counts the quotes of each block, so the small table of
blocks tells in which state each one begins and where its first record starts.
Lines before that belong to the block in which their record began; they are sent
there, and each block then joins its lines to records by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.operators.lookups import bounded_broadcast
from consoflow.sources.export_files import stage_lines

_BLOCK = ["_file_path", "_block"]


def _blocks(lines: DataFrame, longest_record: int) -> DataFrame:
    """Per file block: the block and number of the record that it begins in (``_before``), and its first record's line and number.

    ``_before`` is null where the block begins with a record of its own.
    """
    so_far = Window.partitionBy(*_BLOCK).orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    turned = lines.select(*_BLOCK, "_id", "_odd", F.octet_length("raw").alias("_bytes")).withColumn(
        "_turned", F.coalesce(F.sum("_odd").over(so_far), F.lit(0)) % 2
    )
    # Both cases are counted, as the state at the block's begin is not known yet.
    starts = [F.struct(F.count(F.when(F.col("_turned") == state, 1)).alias("n"), F.min(F.when(F.col("_turned") == state, F.col("_id"))).alias("first")) for state in (0, 1)]
    blocks = turned.groupBy(*_BLOCK).agg(F.sum("_odd").alias("_odd"), F.sum("_bytes").alias("_bytes"), F.array(*starts).alias("_starts"))

    in_file = Window.partitionBy("_file_path").orderBy("_block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_state", (F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2).cast("int"))
    blocks = blocks.withColumn("_starts", F.get("_starts", F.col("_state")))
    blocks = blocks.withColumn("_begun", F.when(F.col("_starts.n") > 0, F.col("_block")))
    blocks = blocks.select(
        *_BLOCK, F.col("_starts.first").alias("_first"), "_bytes", "_begun",
        F.last("_begun", ignorenulls=True).over(earlier).alias("_before"),
        F.last("_begun", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, 0)).alias("_home"),
        F.coalesce(F.sum("_starts.n").over(earlier), F.lit(0)).alias("_offset"),
    )
    inside = F.sum(F.when(F.col("_begun").isNull(), F.col("_bytes"))).over(Window.partitionBy("_file_path", "_home"))
    unclosed = F.raise_error(F.concat(F.lit("a quote does not close in export file "), F.col("_file_path")))
    offset = F.when(inside > longest_record, unclosed.cast("long")).otherwise(F.col("_offset"))
    return blocks.select(*_BLOCK, "_first", "_before", offset.alias("_offset"))


def read_export_records(
    spark: SparkSession,
    path: str,
    staging: str,
    file_col: str = "_file_path",
    longest_record: int = 1 << 26,
    broadcast_limit: int = 2_000_000,
) -> DataFrame:
    """(file_name, line_no, raw) for every record of the text files under ``path``; ``line_no`` counts records.

    Records end at ``\\n`` or ``\\r\\n`` outside double quotes; breaks inside quotes stay
    as they are. A quote that never closes makes the lines up to the next quote one
    record, which the parser rejects; where such a record fills whole file blocks of
    more than ``longest_record`` bytes, the job fails. ``file_col`` is as in
    :func:`consoflow.sources.export_files.read_export_files`.
    """
    stored = stage_lines(spark, path, staging, file_col, line_sep="\n")
    text = F.col("raw").cast("string")
    quotes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))
    lines = stored.withColumn("_odd", (quotes % 2).cast("long"))
    blocks = _blocks(lines, longest_record)
    offsets = blocks.select("_file_path", F.col("_block").alias("_home"), F.col("_offset"))

    known = lines.join(bounded_broadcast(blocks.drop("_offset"), broadcast_limit), _BLOCK)
    own = F.col("_id") >= F.col("_first")  # null: no record starts in this block
    homed = known.withColumn("_home", F.when(own, F.col("_block")).otherwise(F.col("_before")))
    homed = homed.join(bounded_broadcast(offsets, broadcast_limit), ["_file_path", "_home"])

    order = Window.partitionBy("_file_path", "_home").orderBy("_block", "_id")
    inside = F.coalesce(F.sum("_odd").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    begun = F.sum(1 - F.col("_inside")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = homed.withColumn("_inside", inside).withColumn("line_no", (F.col("_offset") + begun - 1).cast("bigint"))
    # Grouped within the blocks' partitions, without another shuffle.
    parts = F.array_sort(F.collect_list(F.struct("_block", "_id", text.alias("text"))))
    records = numbered.groupBy("_file_path", "_home", "line_no").agg(F.first("file_name").alias("file_name"), parts.alias("parts"))
    raw = F.array_join(F.col("parts.text"), "\n").cast("binary")
    records = records.select("file_name", "line_no", raw.alias("raw"))
    ends_in_return = F.endswith("raw", F.lit(b"\r"))
    return records.withColumn("raw", F.when(ends_in_return, F.substring("raw", F.lit(1), F.octet_length("raw") - 1)).otherwise(F.col("raw")))
