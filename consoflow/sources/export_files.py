"""Export files on storage as numbered raw lines.

Ledger exports are ``;``-separated Windows-1252 text files with the header
on line 0. Spark's text source splits large files between tasks and keeps
each line's bytes unchanged (the value is cast to binary without
decoding); the line endings ``\\n``, ``\\r\\n`` and ``\\r`` are removed.

Line numbers are not known inside a task that reads the middle of a file,
so they are derived: the lines are written once to staging with an id that
is consecutive within each file block, and a small table of blocks gives
each block's first line number (the lines of all earlier blocks of the same
file). The result has the shape of the ``export_lines`` table and feeds
:func:`consoflow.sources.export_csv.parse_export_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consoflow.operators.lookups import bounded_broadcast


def stage_lines(spark: SparkSession, path: str, staging: str, file_col: str, line_sep: str | None = None) -> DataFrame:
    """The lines under ``path`` as stored in ``staging``: file_name, _file_path, _block, _id and raw.

    ``_id`` is consecutive within each file block.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    lines = reader.text(path).select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    lines.select(
        F.col(file_col).alias("file_name"), "_file_path", "_block", "_id", F.col("value").cast("binary").alias("raw")
    ).write.mode("overwrite").parquet(staging)
    return spark.read.parquet(staging)


def read_export_files(
    spark: SparkSession,
    path: str,
    staging: str,
    file_col: str = "_file_path",
    broadcast_limit: int = 2_000_000,
) -> DataFrame:
    """(file_name, line_no, raw) for every line of the text files under ``path``.

    ``file_col`` names what identifies a file in ``file_name``: the full
    path (default), ``_file_name`` for the bare name, or a partition column
    of the folder layout. Lines are staged as Parquet under ``staging``.
    """
    stored = stage_lines(spark, path, staging, file_col)
    earlier = Window.partitionBy("_file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        stored.groupBy("_file_path", "_block")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first_id"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    blocks = bounded_broadcast(blocks.select("_file_path", "_block", "_first_id", "_offset"), broadcast_limit)
    numbered = stored.join(blocks, ["_file_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_id") - F.col("_first_id")).cast("bigint").alias("line_no"),
        "raw",
    )
