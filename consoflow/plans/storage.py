"""Storing consolidation outputs: month-split Parquet tables and layer CSV.

The nine outputs are stored as one Parquet table each, split by accounting
month into ``month=`` folders (null dates in the default split), so that
readers prune to the months they need and a month can be replaced on its
own. A run overwrites each table whole, so no split of an earlier run
survives. Row counts and totals per month are computed from the stored
tables, i.e. from exactly what a reader gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, ledger_base_layer
from consoflow.schemas import TOTAL_TYPE
from consoflow.sources.files import unsorted_splits
from consoflow.sources.tables import new_run_dir, work_root

MONTH_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("total", TOTAL_TYPE),
    ]
)


def month_of(output_df: DataFrame) -> F.Column:
    """Accounting month of a layer row (a date) or an opening-balance row (date text, 'NaT' when missing)."""
    period = output_df.schema["dataPeriod"].dataType
    d = F.col("dataPeriod") if isinstance(period, T.DateType) else F.try_to_date(F.col("dataPeriod"), "yyyy-MM-dd")
    return F.trunc(d, "month")


def write_month_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` split by month; returns the stored table.

    Every task writes a file for each of its months, so the rows of a month
    should come in few tasks (see ``ConsolidationInputs.by_month``).
    """
    with unsorted_splits(df.sparkSession):
        df.withColumn("month", month_of(df)).write.mode("overwrite").partitionBy("month").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def month_totals(stored: DataFrame, output: str) -> DataFrame:
    """Rows and exact LC_Amount total per month split of a stored table."""
    return stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), exact_total().alias("total")).select(
        F.lit(output).alias("output"), "month", "rows", "total"
    )


def store_layer_tables(cons: Consolidation, folder: str) -> DataFrame:
    """Write the nine outputs of ``cons`` as month-split tables under ``folder``; month totals of each."""
    parts = []
    for name, df in cons.outputs(by_month=True).items():
        stored = write_month_table(df, f"{folder}/{name}")
        parts.append(month_totals(stored, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def consolidation_layer_tables(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The nine outputs stored as month-split tables, replacing the previous run; rows and totals per month.

    The tables live in a fixed folder under the work root, so each run
    replaces the previous run's tables. Both annotated bases are staged
    once, ordered by month, so the ledger is read, dealt by month and joined
    once for all nine tables.
    """
    folder = f"{work_root(spark)}/consolidation_layer_tables"
    cons = Consolidation.build(ConsolidationInputs.from_tables(spark, tables_dir).by_month(), config)
    cons = cons.staged(spark, f"{new_run_dir(spark, 'consolidation_layer_tables')}/_staging")
    return store_layer_tables(cons, folder)


def layer_csv_round_trip(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Layer 0LIA01 written as comma-separated text with a header and read back by name with its types."""
    return ledger_base_layer(spark, tables_dir, config)
