"""Single-step DataFrame transforms of posting tables.

Each is one ``select``/``where``/``join`` over built-in expressions, for use
with ``DataFrame.transform`` when composing a job step by step. The layer
and roll-forward operators use the same column expressions in fused form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consoflow.config import DEFAULT_CONFIG, ConsolidationConfig
from consoflow.functions import (
    as_date_text,
    as_text,
    format_period_text,
    null_safe_not_in_year,
    offset_account,
    opening_account,
    parse_period_text,
    period_key,
    reverse_amount,
    serial_to_date,
    shift_days,
)
from consoflow.schemas import MissingColumnsError, missing_columns


def require_value(df: DataFrame, col: str) -> DataFrame:
    """Remove rows where ``col`` is null (no partner, no flow)."""
    return df.where(F.col(col).isNotNull())


def exclude_year(df: DataFrame, year: int, date_col: str = "dataPeriod") -> DataFrame:
    """Remove rows dated in calendar ``year``; null dates are kept."""
    return df.where(null_safe_not_in_year(date_col, year))


def conform_columns(df: DataFrame, keep=None, rename: dict | None = None, drop=()) -> DataFrame:
    """Drop, rename and select columns; naming a column that is not there is an error.

    Names are compared exactly (Spark's own ``drop`` ignores unknown names
    and resolves names case-insensitively).
    """
    missing = missing_columns(df, list(drop) + list((rename or {}).keys()))
    if missing:
        raise MissingColumnsError(f"no such columns: {', '.join(missing)}")
    out = df.drop(*drop) if drop else df
    if rename:
        out = out.withColumnsRenamed(rename)
    if keep is not None:
        absent = missing_columns(out, keep)
        if absent:
            raise MissingColumnsError(f"no such columns: {', '.join(absent)}")
        out = out.select(*[F.col(f"`{c}`") for c in keep])
    return out


def add_period_key(df: DataFrame, id_col: str, date_col: str, out: str) -> DataFrame:
    """Add ``<id>_<yyyy>_<MM>``; null when either part is null."""
    return df.withColumn(out, period_key(id_col, date_col))


def convert_period_text(df: DataFrame, col: str, to: str) -> DataFrame:
    """Turn a date column into dd/MM/yyyy text (``to='text'``) or such text into dates (``to='date'``)."""
    if to == "text":
        return df.withColumn(col, format_period_text(col))
    if to == "date":
        return df.withColumn(col, parse_period_text(col))
    raise ValueError(f"to must be 'text' or 'date', got {to!r}")


def normalize_serial_dates(df: DataFrame, col: str, strict: bool = True) -> DataFrame:
    """Turn spreadsheet serial day numbers in ``col`` into dd/MM/yyyy text (rounded to the second)."""
    return df.withColumn(col, format_period_text(serial_to_date(col, strict=strict)))


def reverse_amounts(df: DataFrame, col: str = "LC_Amount") -> DataFrame:
    """Flip the sign of the amount."""
    return df.withColumn(col, reverse_amount(col))


def reclassify_accounts(df: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Move postings to the offset account chosen by their flow, with the offset partner."""
    account = offset_account("FlowAccount", config.offset_account_no_flow, config.offset_account_with_flow)
    return df.withColumns(
        {"AccountCode": account, "codeAcc": account, "AccountName": account, "Partner": F.lit(config.offset_partner)}
    )


def shift_period(df: DataFrame, days: int = 365, date_col: str = "dataPeriod") -> DataFrame:
    """Move the accounting date forward by a fixed number of days."""
    return df.withColumn(date_col, shift_days(date_col, days))


def stringify_dimensions(df: DataFrame, cols, date_col: str = "dataPeriod") -> DataFrame:
    """Dimensions as text: missing values become 'nan', a missing date 'NaT'."""
    return df.withColumns({c: as_date_text(c) if c == date_col else as_text(c) for c in cols})


def label_opening_flow(df: DataFrame, config: ConsolidationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Relabel rows as opening balances: flow F00, marker C, account ``codeAcc`` + '_F00_CH'."""
    account = opening_account(F.col("codeAcc"), config.opening_account_suffix)
    return df.withColumns(
        {
            "FlowAccount": F.lit(config.opening_flow),
            "intercoAccount": F.lit(config.opening_interco),
            "AccountCode": account,
            "AccountName": account,
        }
    )


def _attach_flag(df: DataFrame, flags: DataFrame, key: str, flag: str) -> DataFrame:
    lookup = flags.select(F.col(key).alias("_flag_key"), F.col(flag).alias(flag))
    joined = df.join(lookup, df[key].eqNullSafe(lookup["_flag_key"]), "left")
    return joined.drop("_flag_key")


def attach_entity_flag(df: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join the entity flag sheet on ``Period_Level`` (null matches null), adding ``ConsoFlagFinal``.

    Each matching flag row gives its own output row. The layer operators
    use per-key counts instead (:mod:`consoflow.operators.lookups`), which
    give the same rows without a many-to-many join.
    """
    return _attach_flag(df, flags, "Period_Level", "ConsoFlagFinal")


def attach_partner_flag(df: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join the partner flag sheet on ``Period_Partner`` (null matches null), adding ``ConsoFlag``."""
    return _attach_flag(df, flags, "Period_Partner", "ConsoFlag")
