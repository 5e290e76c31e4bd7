"""Flag lookups: how many usable flags of each value match a posting.

The flag sheets are joined to postings with left equi-joins in which a null
key matches a null key, and every matching flag row produces its own output
row. Instead of joining the raw flag rows (which multiplies postings inside
the join), each sheet is first reduced to one row per key holding the number
of rows flagged 0 and 1. The join is then many-to-one, and the layers
replicate a posting as many times as the count says. Flags that are neither
exactly 0 nor 1 never act, so they are dropped before counting.

A lookup too large to broadcast is joined in parts: each key is held once per
part, and the postings of a key are dealt over its parts. The null key, which
any number of postings may share, has the most parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig


#: Parts over which the postings of one key are dealt in a shuffled join, and those of the null key.
_PARTS, _NULL_PARTS = 16, 1024


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the table
    is returned as is and Spark plans a shuffled join, where adaptive query
    execution splits skewed keys (such as the null key) across tasks.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def flag_counts(flags: DataFrame, key: str, flag: str, out_key: str = "flag_key") -> DataFrame:
    """One row per flag key: ``n_zero`` and ``n_one``, rows flagged exactly 0 and 1."""
    f = F.col(flag)
    usable = flags.where(f.isin(0.0, 1.0))
    return usable.groupBy(F.col(key).alias(out_key)).agg(
        F.sum(F.when(f == 0.0, 1).otherwise(0)).cast("bigint").alias("n_zero"),
        F.sum(F.when(f == 1.0, 1).otherwise(0)).cast("bigint").alias("n_one"),
    )


def _parts(key) -> Column:
    return F.when(key.isNull(), F.lit(_NULL_PARTS)).otherwise(F.lit(_PARTS))


def sized_lookup(counts: DataFrame, max_rows: int) -> DataFrame:
    """``counts`` to broadcast if they have at most ``max_rows`` rows, else once per ``part`` of each key."""
    if counts.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(counts)
    return counts.select("*", F.explode(F.sequence(F.lit(0), _parts(F.col("flag_key")) - 1)).alias("part"))


@dataclass(frozen=True)
class FlagLookups:
    """Prepared entity and partner lookups, each broadcast when small enough and in parts otherwise."""

    entity: DataFrame  # flag_key, n_zero, n_one  (entity-month scope flags)
    partner: DataFrame  # flag_key, n_zero, n_one  (partner-month elimination flags)

    @classmethod
    def from_sheets(
        cls,
        entity_flags: DataFrame,
        partner_flags: DataFrame,
        config: ConsolidationConfig = DEFAULT_CONFIG,
        entity_key: str = "Period_Level",
        entity_flag: str = "ConsoFlagFinal",
        partner_key: str = "Period_Partner",
        partner_flag: str = "ConsoFlag",
    ) -> "FlagLookups":
        limit = config.broadcast_row_limit
        return cls(
            entity=sized_lookup(flag_counts(entity_flags, entity_key, entity_flag), limit),
            partner=sized_lookup(flag_counts(partner_flags, partner_key, partner_flag), limit),
        )


def attach_counts(df: DataFrame, lookup: DataFrame, key: str, zero_as: str, one_as: str) -> DataFrame:
    """Left-join the counts of ``lookup`` on ``key``; null keys match null keys.

    Postings without a usable flag get counts of 0.
    """
    match = df[key].eqNullSafe(lookup["flag_key"])
    if "part" in lookup.columns:
        match = match & (F.pmod(F.xxhash64(*[df[c] for c in df.columns]), _parts(df[key])) == lookup["part"])
    joined = df.join(lookup, match, "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(lookup["n_zero"], F.lit(0)).alias(zero_as),
        F.coalesce(lookup["n_one"], F.lit(0)).alias(one_as),
    )


def annotate_flags(base: DataFrame, lookups: FlagLookups) -> DataFrame:
    """Add ``scope_out``/``scope_in`` (entity flags 0/1) and ``partner_keep``/
    ``eliminate`` (partner flags 0/1) counts to each posting of a base layer."""
    with_entity = attach_counts(base, lookups.entity, "Period_Level", "scope_out", "scope_in")
    return attach_counts(with_entity, lookups.partner, "Period_Partner", "partner_keep", "eliminate")
