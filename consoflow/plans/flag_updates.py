"""Stored consolidation outputs that follow changed scope flags.

A flag's key ends in its month, so a changed flag can only touch postings of
that month. The nine outputs are stored split by the month of the postings they
come from; an update recomputes the months whose flags changed from the
exports and replaces just these. Only flags of the null key act in every month.

The flag tables are stored in numbered versions. A new version is written last:
an update that was stopped is found again by the next one and redone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import exact_total
from consoflow.operators.lookups import flag_counts
from consoflow.plans.consolidation import Consolidation, ConsolidationInputs, output_names, output_schema
from consoflow.plans.workbooks import workbook_files
from consoflow.schemas import TOTAL_TYPE
from consoflow.sources.files import is_complete_output, list_names, unsorted_splits
from consoflow.sources.tables import new_run_dir
from consoflow.sources.workbooks import entity_flag_sheet, partner_flag_sheet

# Key and flag column of each flag table.
_FLAGS = {"entity_flags": ("Period_Level", "ConsoFlagFinal"), "partner_flags": ("Period_Partner", "ConsoFlag")}

#: Split of postings without a date.
_NO_MONTH = "none"


def merge_flags(stored: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Rows of ``newer`` (repeats included) in place of all stored rows with the same key; null counts as a key."""
    keys = newer.select(F.col(key).alias("_key")).distinct()
    return stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_anti").unionByName(newer.select(stored.columns))


def changed_months(before: DataFrame, after: DataFrame, key: str, flag: str) -> set[str] | None:
    """Months (``yyyy_MM``) of the keys whose usable flags differ; None if the null key's do, which acts in all months."""
    usable = [F.coalesce(F.col(f"{side}.{name}"), F.lit(0)) for name in ("n_zero", "n_one") for side in "ab"]
    a, b = (flag_counts(flags, key, flag).alias(side) for side, flags in (("a", before), ("b", after)))
    both = a.join(b, F.col("a.flag_key").eqNullSafe(F.col("b.flag_key")), "full_outer")
    differ = both.where((usable[0] != usable[1]) | (usable[2] != usable[3])).select(F.coalesce("a.flag_key", "b.flag_key").alias("key"))
    # A key that doesn't end in a month matches no posting. There are as many rows as months.
    month = F.when(F.col("key").isNotNull(), F.regexp_extract("key", r"(?s)_([0-9]{4}_[0-9]{2})$", 1))
    found = {row["month"] for row in differ.select(month.alias("month")).distinct().collect()} - {""}
    return None if None in found else found


def _in_months(postings: DataFrame, months: set[str]) -> DataFrame:
    """Postings of some months (``none``: without a date); the range around them reaches the scan."""
    day, dated = F.col("dataPeriod"), sorted(months - {_NO_MONTH})
    found = day.isNull() if _NO_MONTH in months else F.lit(False)
    if dated:
        first, last = (F.to_date(F.lit(month), "yyyy_MM") for month in (dated[0], dated[-1]))
        found = found | (day >= first) & (day < F.add_months(last, 1)) & F.date_format(day, "yyyy_MM").isin(dated)
    return postings.where(found)


def month_split(day: str | Column) -> Column:
    """The split of the stored outputs that a posting's date belongs to."""
    return F.coalesce(F.date_format(day, "yyyy_MM"), F.lit(_NO_MONTH))


class StoredOutputs:
    """The nine outputs and both flag tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, config: ConsolidationConfig = DEFAULT_CONFIG):
        self.spark, self.folder, self.config = spark, folder.rstrip("/"), config

    def store(self, inputs: ConsolidationInputs) -> None:
        """Write all outputs and the flags they come from."""
        self._write(inputs, None)
        self._write_flags({name: getattr(inputs, name) for name in _FLAGS})

    def update(self, inputs: ConsolidationInputs) -> set[str] | None:
        """Bring the outputs up to date with newer flags, which replace the stored ones key by key.

        ``inputs`` has the exports that the outputs were made from, and the newer
        flags. Returns the months that were replaced (None: all).
        """
        stored = self.flags()
        merged = {name: merge_flags(stored[name], getattr(inputs, name), key) for name, (key, _) in _FLAGS.items()}
        changes = [changed_months(stored[name], merged[name], *_FLAGS[name]) for name in _FLAGS]
        months = None if None in changes else set().union(*changes)
        if months != set():
            self._write(replace(inputs, **merged), months)
        self._write_flags(merged)
        return months

    def replace_months(self, inputs: ConsolidationInputs, months: set[str]) -> None:
        """Recompute the rows of some months (see :func:`month_split`) after their postings changed; the stored flags stay."""
        if months:
            self._write(replace(inputs, **self.flags()), months)

    def flags(self) -> dict[str, DataFrame]:
        """The flag tables as last stored."""
        return {name: self.spark.read.parquet(f"{self.folder}/flags/{self._versions()[-1]}/{name}") for name in _FLAGS}

    def output(self, name: str) -> DataFrame:
        """One output, read from all its months."""
        schema = output_schema(name, self.config)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/outputs/{name}").select(*schema.names)

    def totals(self) -> dict[str, tuple]:
        """Row count and exact total of each output."""
        sums = lambda name: self.output(name).agg(F.count("*"), exact_total()).first()
        return {name: tuple(sums(name)) for name in output_names(self.config)}

    def _versions(self) -> list[str]:
        folder = f"{self.folder}/flags"
        whole = lambda version: all(is_complete_output(self.spark, f"{folder}/{version}/{name}") for name in _FLAGS)
        return sorted(version for version in list_names(self.spark, folder) if whole(version))

    def _write_flags(self, flags: dict[str, DataFrame]) -> None:
        version = f"{len(self._versions()):06d}"
        for name, rows in flags.items():
            rows.select(*_FLAGS[name]).write.mode("overwrite").parquet(f"{self.folder}/flags/{version}/{name}")

    def _source_month(self, name: str) -> Column:
        """Month of the posting that a row comes from; opening balances are dated later."""
        if name == self.config.output_name(self.config.layers.opening_balances):
            day = F.date_sub(F.try_to_date("dataPeriod", "yyyy-MM-dd"), self.config.carry_forward_days)
        else:
            day = F.col("dataPeriod")
        return month_split(day)

    def _write(self, inputs: ConsolidationInputs, months: set[str] | None) -> None:
        if months is not None:
            inputs = replace(inputs, ledger=_in_months(inputs.ledger, months), journal=_in_months(inputs.journal, months))
        cons = Consolidation.build(inputs.by_month(), self.config).staged(self.spark, new_run_dir(self.spark, "flag-update"))
        opening = self.config.output_name(self.config.layers.opening_balances)
        for name, rows in cons.outputs(by_month=True).items():
            path = f"{self.folder}/outputs/{name}"
            split = rows.withColumn("month", self._source_month(name))
            writer = split.write.mode("overwrite").partitionBy("month")
            with unsorted_splits(self.spark):
                writer.option("partitionOverwriteMode", "static" if months is None else "dynamic").parquet(path, compression="zstd")
            if months is None:
                continue
            # A month without rows any more is not part of what was written.
            sources = cons.weighted_carry_forward_base().select(month_split("dataPeriod").alias("month")) if name == opening else split
            left = {row["month"] for row in sources.select("month").distinct().collect()}
            stored = {entry.removeprefix("month=") for entry in list_names(self.spark, path)}
            for month in sorted((months & stored) - left):
                rows.limit(0).write.mode("overwrite").parquet(f"{path}/month={month}")


def before_and_after(spark: SparkSession, before: dict[str, tuple], after: dict[str, tuple]) -> DataFrame:
    """Size and total of each output before and after a change."""
    total = TOTAL_TYPE.simpleString()
    schema = f"output string, rows_before bigint, total_before {total}, rows bigint, total {total}"
    return spark.createDataFrame([(name, *before[name], *after[name]) for name in before], schema)


def consolidation_flag_update(spark, tables_dir, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store the consolidation with the flag sheets, then apply the flag workbook: size and total of each output before and after."""
    inputs = ConsolidationInputs.from_tables(spark, tables_dir)
    outputs = StoredOutputs(spark, new_run_dir(spark, "consolidation_flag_update"), config)
    outputs.store(inputs)
    before = outputs.totals()
    files = workbook_files(spark, tables_dir)
    outputs.update(replace(inputs, entity_flags=entity_flag_sheet(files), partner_flags=partner_flag_sheet(files)))
    return before_and_after(spark, before, outputs.totals())
