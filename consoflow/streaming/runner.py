"""Running a streaming job and reading the tables it keeps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.sources.files import list_names, path_exists


def arrivals(spark: SparkSession, folder: str, schema: T.StructType, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, about ``bytes_per_batch`` of new files per micro-batch.

    A micro-batch has a fixed cost, so their number follows the size of what
    arrived and not the number of files.

    The file source remembers every file it has taken by path in its
    checkpoint, so a file is taken once whatever its modification time.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(folder)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
):
    """Run ``process(batch, batch_id)`` on every micro-batch of ``stream``.

    With ``available_now`` the query takes everything present, in several
    micro-batches, and stops; otherwise it keeps running and the query
    handle is returned.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the split ``batch=<id>`` of ``table``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    """Ids of the complete ``batch=`` splits of ``table``, ascending."""
    ids = []
    for name in list_names(spark, table):
        if name.startswith("batch=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All complete splits of an appended table, without the split column."""
    ids = committed_batches(spark, table)
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [batch_path(table, i) for i in ids]
    return spark.read.schema(schema).parquet(*paths)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Id of the newest complete split of a versioned table (older than ``before`` when given)."""
    ids = [i for i in committed_batches(spark, table) if before is None or i < before]
    return ids[-1] if ids else None


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current state of a versioned table: its newest complete split."""
    v = latest_version(spark, table)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(table, v))


def with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("_batch", F.lit(batch_id).cast("bigint"))
