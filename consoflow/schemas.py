"""Column sets and schemas shared by the transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The ten columns of a ledger export that the consolidation uses, in order.
USED_COLUMNS = (
    "dataPeriod",
    "LevelName",
    "AccountCode",
    "CostCentre",
    "Partner",
    "codeAcc",
    "intercoAccount",
    "FlowAccount",
    "AccountName",
    "Amount",
)

# The eleven further export columns that must be present and are dropped.
DROPPED_COLUMNS = (
    "CompanyCode",
    "Country_Load",
    "Level_Type",
    "platformAccount",
    "BSSourceAccount",
    "Currency",
    "Rolls_up_to",
    "Park",
    "IsCP",
    "IsLinkCalc",
    "OM_Service",
)

EXPORT_COLUMNS = USED_COLUMNS + DROPPED_COLUMNS

# The nine posting dimensions carried unchanged from the export.
POSTING_DIMENSIONS = USED_COLUMNS[:-1]

# A posting layer: the export dimensions, the amount, then the stamps and keys.
LAYER_COLUMNS = POSTING_DIMENSIONS + ("LC_Amount", "D_SC", "D_AU", "Period_Level", "Period_Partner")

# The thirteen grouping dimensions of the opening balances.
OPENING_DIMENSIONS = POSTING_DIMENSIONS + ("D_SC", "D_AU", "Period_Level", "Period_Partner")

AMOUNT_TYPE = T.DecimalType(20, 4)
TOTAL_TYPE = T.DecimalType(38, 4)

LAYER_SCHEMA = T.StructType(
    [T.StructField("dataPeriod", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in POSTING_DIMENSIONS[1:]]
    + [T.StructField("LC_Amount", AMOUNT_TYPE)]
    + [T.StructField(c, T.StringType()) for c in ("D_SC", "D_AU", "Period_Level", "Period_Partner")]
)

OPENING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in OPENING_DIMENSIONS]
    + [T.StructField("LC_Amount", TOTAL_TYPE)]
)


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the job needs."""


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required names absent from ``df``, compared exactly (case and spaces count)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Fail before any work when ``df`` lacks a required column.

    Spark resolves names case-insensitively by default and ``drop`` ignores
    unknown names, so the check compares the schema's names exactly.
    """
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df
