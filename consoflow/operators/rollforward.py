"""Carry-forward of balance-sheet flows into next year's opening balances."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import (
    as_date_text,
    as_text,
    exact_total,
    null_safe_not_in_year,
    opening_account,
    shift_days,
    shift_months,
)
from consoflow.schemas import LAYER_COLUMNS, OPENING_DIMENSIONS

#: Partitions over which the opening balances of one month are dealt when they are summed by month.
_MONTH_PARTS = 8

#: Dimensions that every row made from a posting shares with it.
_SHARED = ("dataPeriod", "LevelName", "CostCentre")


def union_layers(*layers: DataFrame) -> DataFrame:
    """Append layers by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)


def carry_forward_filter(df: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Balance-sheet rows (flow not null) outside the final year; null dates pass."""
    return df.where(F.col("FlowAccount").isNotNull() & null_safe_not_in_year("dataPeriod", config.final_year))


def carry_forward_base(layers: list[DataFrame], config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The union of the consolidated layers, limited to rows that roll forward."""
    return carry_forward_filter(union_layers(*layers), config).select(*LAYER_COLUMNS)


def sum_by_dimensions(df: DataFrame, keys, amount: str = "LC_Amount", out: str = "LC_Amount") -> DataFrame:
    """Exact amount total per distinct key combination; zero totals are kept."""
    return df.groupBy(*keys).agg(exact_total(amount).alias(out))


def opening_balances(
    base: DataFrame,
    config: ConsolidationConfig = DEFAULT_CONFIG,
    *,
    shift: str = "days",
    as_text_dimensions: bool = True,
    weight: str | None = None,
    earlier: DataFrame | None = None,
    by_month: bool = False,
    expand: Callable[[DataFrame, tuple[str, ...]], DataFrame] | None = None,
) -> DataFrame:
    """Roll the carry-forward base one year forward as opening flow F00.

    ``shift='days'`` adds ``config.carry_forward_days`` (365: a month start in
    a leap span lands a day early); ``shift='months'`` adds twelve calendar
    months; ``shift='year'`` goes to 1 January of the next year. With ``as_text_dimensions`` every dimension becomes text first
    (null date 'NaT', other nulls 'nan'), so missing values form groups of
    their own; otherwise the columns keep their types and nulls.

    With ``weight``, each base row stands for that many identical rows (see
    ``weighted`` layers), and its amount counts that many times. ``earlier``
    opening balances, made with the same settings, are added in the same sum.
    With ``by_month`` the sums of a month come out in few partitions, so that a
    table split by month is written without another shuffle.

    With ``expand``, ``base`` holds postings. They are shuffled as they are, and
    ``expand`` makes the rows to sum afterwards, out of the postings and the names
    of further columns to keep. These rows have the date, entity and cost centre of
    their posting. ``earlier`` balances pass it too, with nulls in all columns
    that they lack.
    """
    if shift == "days":
        moved = shift_days("dataPeriod", config.carry_forward_days)
    elif shift == "months":
        moved = shift_months("dataPeriod", 12)
    elif shift == "year":
        moved = F.make_date(F.year("dataPeriod") + 1, F.lit(1), F.lit(1))
    else:
        raise ValueError(f"unknown shift {shift!r}")

    if as_text_dimensions:
        dims = {c: as_text(c) for c in OPENING_DIMENSIONS}
        dims["dataPeriod"] = as_date_text(moved)
    else:
        dims = {c: F.col(c) for c in OPENING_DIMENSIONS}
        dims["dataPeriod"] = moved
    # These follow from the other dimensions, so they are added to the sums and not shuffled with the rows.
    account = opening_account(F.col("codeAcc"), config.opening_account_suffix)
    labels = {
        "FlowAccount": F.lit(config.opening_flow),
        "intercoAccount": F.lit(config.opening_interco),
        "AccountCode": account,
        "AccountName": account,
    }
    keys = [c for c in OPENING_DIMENSIONS if c not in labels]
    rows, deal = base.withColumns({c: dims[c] for c in _SHARED}), {}
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*keys, "LC_Amount"), allowMissingColumns=True)
    if by_month:
        # Both follow from the dimensions: grouping by them as well needs no second shuffle and gives the same sums.
        deal = {"_month": F.substring(F.col("dataPeriod").cast("string"), 1, 7), "_part": F.pmod(F.xxhash64(*_SHARED), F.lit(_MONTH_PARTS))}
        rows = rows.withColumns(deal).repartition(*deal)
    elif expand is not None:
        rows = rows.repartition(*_SHARED)
    if expand is not None:
        rows = expand(rows, tuple(deal))
    amount = F.col("LC_Amount") if weight is None else F.col("LC_Amount") * F.coalesce(F.col(weight), F.lit(1))
    rows = rows.select(*deal, *[c if c in _SHARED else dims[c].alias(c) for c in keys], amount.alias("LC_Amount"))
    return sum_by_dimensions(rows, [*deal, *keys]).select(*[labels.get(c, F.col(c)).alias(c) for c in OPENING_DIMENSIONS], "LC_Amount")
