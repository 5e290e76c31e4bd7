"""Posting layers of the consolidation.

Every adjustment is a set of new signed rows under its own audit layer
(``D_AU``); nothing is updated in place. The layers are:

* base layer: the export after cutoff and entity exclusion, stamped and keyed
* in-scope layer: base postings of entities flagged 1 for the month
* reversal layer: negated copies of base postings of entities flagged 0
* elimination layer: for each partner flagged for elimination, a negated copy
  and a same-sign copy on the offset account with partner '#'

A posting matching k flag rows yields k rows; postings with no usable flag
(no flag, null, 0.5, 2.0) are neither kept nor reversed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import offset_account, period_key, reverse_amount
from consoflow.operators.lookups import FlagLookups, annotate_flags
from consoflow.schemas import AMOUNT_TYPE, EXPORT_COLUMNS, LAYER_COLUMNS, POSTING_DIMENSIONS, require_columns

# Column of a weighted layer: how many copies of the row the layer holds.
COPIES = "copies"

# Most copies of a row made from one index array.
_STEP = 1 << 20


def filter_from_period(df: DataFrame, cutoff, date_col: str = "dataPeriod") -> DataFrame:
    """Remove rows dated before ``cutoff``; null dates are kept.

    Written as ``date IS NULL OR date >= cutoff`` (the same rows as not
    matching ``date < cutoff``) so that Parquet scans can skip row groups
    by their date statistics.
    """
    d = F.col(date_col)
    return df.where(d.isNull() | (d >= F.lit(cutoff)))


def exclude_entities(df: DataFrame, names, col: str = "LevelName") -> DataFrame:
    """Remove rows whose entity equals one of ``names`` exactly; null names are kept.

    ``name IS NULL OR NOT name IN (...)`` keeps the same rows as not
    matching the list and can be pushed to the scan.
    """
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(list(names)))


def stamp_dimensions(df: DataFrame, **values) -> DataFrame:
    """Set constant columns (scenario, audit layer, default flag)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def prepare_ledger(
    df: DataFrame,
    layer: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
    required=EXPORT_COLUMNS,
) -> DataFrame:
    """Base posting layer of a ledger or journal export.

    Applies the cutoff and the entity exclusion, renames ``Amount`` to
    ``LC_Amount``, stamps scenario and layer, and adds the entity-month and
    partner-month keys. The eleven unused export columns are dropped; extra
    ``keep`` columns (such as a source line reference) lead the output.
    """
    require_columns(df, required, "posting export")
    rows = exclude_entities(filter_from_period(df, config.cutoff), config.excluded_entities)
    return rows.select(
        *[F.col(c) for c in keep],
        *[F.col(c) for c in POSTING_DIMENSIONS],
        F.col("Amount").cast(AMOUNT_TYPE).alias("LC_Amount"),
        F.lit(config.scenario).alias("D_SC"),
        F.lit(layer).alias("D_AU"),
        period_key("LevelName", "dataPeriod").alias("Period_Level"),
        period_key("Partner", "dataPeriod").alias("Period_Partner"),
    )


def _layer_struct(overrides: dict[str, Column], keep: tuple[str, ...]) -> Column:
    cols = [c for c in keep] + list(LAYER_COLUMNS)
    return F.struct(*[overrides.get(c, F.col(c)).alias(c) for c in cols])


def _repeated(df: DataFrame, times: Column) -> DataFrame:
    """Every row ``times`` times, out of an exploded index.

    The index is made in steps of ``_STEP`` copies: a posting matched by many
    flag rows (null keys match every null key) never holds all its copies,
    or an index of all of them, in memory at once.
    """
    steps = df.select("*", times.cast("bigint").alias("_times")).select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_times") - 1) / _STEP))).alias("_step"))
    left = F.least(F.lit(_STEP), F.col("_times") - F.col("_step") * _STEP)
    return steps.select("*", F.explode(F.sequence(F.lit(1), left)).alias("_copy")).drop("_times", "_step", "_copy")


def _replicate(df: DataFrame, times: Column, rows: list[Column]) -> DataFrame:
    """Emit ``rows`` (structs of one row) ``times`` times each."""
    return _repeated(df, times).select(F.inline(F.array(*rows)))


def _weighted(df: DataFrame, times: Column, rows: list[Column]) -> DataFrame:
    """Emit ``rows`` once each, with ``copies``: how many times the layer holds them.

    Totals and counts of a layer follow from this form without generating
    the copies: a row's amount counts ``copies`` times. Work then grows
    with the input, however many flag rows a key repeats.
    """
    return df.select(times.alias(COPIES), F.inline(F.array(*rows)))


def _generate(df: DataFrame, times: Column, rows: list[Column], weighted: bool) -> DataFrame:
    return _weighted(df, times, rows) if weighted else _replicate(df, times, rows)


def keep_consolidated(annotated: DataFrame, keep: tuple[str, ...] = (), weighted: bool = False) -> DataFrame:
    """Postings of entities flagged 1 for the month, unchanged, once per flag row."""
    rows = annotated.where(F.col("scope_in") > 0)
    return _generate(rows, F.col("scope_in"), [_layer_struct({}, keep)], weighted)


def reverse_unconsolidated(
    annotated: DataFrame, layer: str, keep: tuple[str, ...] = (), weighted: bool = False
) -> DataFrame:
    """Negated copies, under ``layer``, of postings of entities flagged 0."""
    row = _layer_struct({"LC_Amount": reverse_amount(), "D_AU": F.lit(layer)}, keep)
    return _generate(annotated.where(F.col("scope_out") > 0), F.col("scope_out"), [row], weighted)


def elimination_legs(layer: str, config: ConsolidationConfig, keep: tuple[str, ...] = ()) -> list[Column]:
    """The two legs of an intercompany elimination of one posting.

    (a) the posting negated; (b) the posting with the same sign on the offset
    account, partner '#'. Both keep the old partner-month key.
    """
    offset = offset_account("FlowAccount", config.offset_account_no_flow, config.offset_account_with_flow)
    reversal = _layer_struct({"LC_Amount": reverse_amount(), "D_AU": F.lit(layer)}, keep)
    offset_leg = _layer_struct(
        {
            "AccountCode": offset,
            "codeAcc": offset,
            "AccountName": offset,
            "Partner": F.lit(config.offset_partner),
            "D_AU": F.lit(layer),
        },
        keep,
    )
    return [reversal, offset_leg]


def eliminate_intercompany(
    annotated: DataFrame,
    layer: str,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    in_scope_only: bool = False,
    keep: tuple[str, ...] = (),
    weighted: bool = False,
) -> DataFrame:
    """Two elimination legs per (posting, partner flag 1) match.

    With ``in_scope_only`` the postings are first limited to the in-scope
    layer, so each in-scope copy is eliminated (the ledger wiring); without
    it every base posting is eligible (the journal wiring). ``weighted``
    gives each posting's legs once with their number of copies.
    """
    times = F.col("eliminate")
    rows = annotated.where(times > 0)
    if in_scope_only:
        rows = rows.where(F.col("scope_in") > 0)
        times = times * F.col("scope_in")
    return _generate(rows, times, elimination_legs(layer, config, keep), weighted)


@dataclass(frozen=True)
class LayerRow:
    """A row that a posting adds to a layer: how often, and what changes in it."""

    times: Column
    layer: str | Column | None = None  # audit layer; None keeps the posting's own
    negated: bool = False
    offset: bool = False  # on the offset account, with the offset partner
    label: str | None = None


def elimination_rows(layer: str | Column, times: Column, label: str | None = None) -> list[LayerRow]:
    """Both legs of an intercompany elimination (see :func:`elimination_legs`)."""
    return [LayerRow(times, layer, negated=True, label=label), LayerRow(times, layer, offset=True, label=label)]


def layer_rows(
    annotated: DataFrame,
    rows: list[LayerRow],
    config: ConsolidationConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
    weighted: bool = False,
    label: str | None = None,
) -> DataFrame:
    """The rows of several layers out of one pass over the postings.

    Only how the generated rows differ is exploded; their columns follow from
    the posting. With ``weighted`` each row appears once, with its number of
    copies in ``copies``. ``label`` names a column for the rows' labels.
    """
    differences = F.array(
        *[
            F.struct(
                row.times.cast("bigint").alias(COPIES), F.lit(row.layer).cast("string").alias("_layer"), F.lit(row.negated).alias("_negated"),
                F.lit(row.offset).alias("_offset"), F.lit(row.label).cast("string").alias("_label"),
            )
            for row in rows
        ]
    )
    found = annotated.select("*", F.inline(differences)).where(F.col(COPIES) > 0)
    if not weighted:
        found = _repeated(found, F.col(COPIES))
    offset = offset_account("FlowAccount", config.offset_account_no_flow, config.offset_account_with_flow)
    on_offset = lambda name, value: F.when(F.col("_offset"), value).otherwise(F.col(name))
    changed = {name: on_offset(name, offset) for name in ("AccountCode", "codeAcc", "AccountName")}
    changed["Partner"] = on_offset("Partner", F.lit(config.offset_partner))
    changed["LC_Amount"] = F.when(F.col("_negated"), reverse_amount()).otherwise(F.col("LC_Amount"))
    changed["D_AU"] = F.coalesce("_layer", "D_AU")
    return found.select(
        *([F.col("_label").alias(label)] if label else []), *([COPIES] if weighted else []), *keep,
        *[changed.get(c, F.col(c)).alias(c) for c in LAYER_COLUMNS],
    )


def annotated_base(
    export: DataFrame,
    layer: str,
    lookups: FlagLookups,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
    required=EXPORT_COLUMNS,
) -> DataFrame:
    """Base layer with its entity and partner flag counts attached."""
    return annotate_flags(prepare_ledger(export, layer, config, keep, required), lookups)


def layer_only(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project an annotated frame back to the layer columns."""
    return df.select(*keep, *LAYER_COLUMNS)
