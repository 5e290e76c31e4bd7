"""Input tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a table folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for written outputs, staging and streaming checkpoints.

    ``consoflow.work.dir`` if set, else a ``consoflow`` folder inside the
    session's ``spark.checkpoint.dir``. On a cluster this must be shared
    storage that every executor and the Spark driver can reach.
    """
    explicit = spark.conf.get("consoflow.work.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        try:
            checkpoint = spark.sparkContext.getCheckpointDir()
        except Exception:  # no SparkContext behind a remote session
            checkpoint = None
    if not checkpoint:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir (or consoflow.work.dir) to a shared folder")
        # A local session without a checkpoint folder gets a fresh scratch
        # folder of its own; on a cluster the setting is required.
        checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(checkpoint)
        spark.conf.set("consoflow.work.dir", f"{checkpoint}/consoflow")
    return f"{checkpoint.rstrip('/')}/consoflow"


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:  # no SparkContext behind a remote session
        return False


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
