"""Column expressions for keys, predicates, amounts, accounts and texts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from consoflow.schemas import TOTAL_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_key(id_col, date_col) -> Column:
    """``<id>_<yyyy>_<MM>``; null when the id or the date is null.

    ``concat`` (not ``concat_ws``) so that a null part gives a null key.
    """
    return F.concat(_col(id_col), F.lit("_"), F.date_format(_col(date_col), "yyyy_MM"))


def not_matching(predicate: Column) -> Column:
    """Rows for which ``predicate`` is false or unknown.

    A filter that deletes the matching rows keeps rows whose test is null
    (null date, null name); a plain ``~predicate`` would drop them.
    """
    return ~F.coalesce(predicate, F.lit(False))


def null_safe_not_in_year(date_col, year: int) -> Column:
    """True unless the date falls in ``year``; null dates pass.

    Stated as a date range so that the filter can reach a Parquet scan.
    """
    d = _col(date_col)
    start, end = F.lit(date(year, 1, 1)), F.lit(date(year + 1, 1, 1))
    return d.isNull() | (d < start) | (d >= end)


def is_exactly(c, value: float) -> Column:
    """Null-safe exact numeric test (null is never equal)."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def reverse_amount(c="LC_Amount") -> Column:
    """The negated amount; unary minus keeps the decimal type unchanged."""
    return -_col(c)


def offset_account(flow_col, no_flow: str, with_flow: str) -> Column:
    """Offset account of an elimination leg: by whether the flow is null."""
    return F.when(_col(flow_col).isNull(), F.lit(no_flow)).otherwise(F.lit(with_flow))


def as_text(c) -> Column:
    """Text form of a dimension for the opening balances: null becomes 'nan'."""
    return F.coalesce(_col(c).cast("string"), F.lit("nan"))


def as_date_text(c) -> Column:
    """ISO date text; a null date becomes 'NaT'."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit("NaT"))


def opening_account(code_text: Column, suffix: str) -> Column:
    """Opening-balance account: the base account followed by the suffix."""
    return F.concat(code_text, F.lit(suffix))


def exact_total(c="LC_Amount") -> Column:
    """Exact decimal sum, nulls skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(_col(c)).cast(TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))


# Windows-1252 assigns printable characters to bytes 0x80-0x9F, where
# ISO-8859-1 has control codes. Bytes are decoded as ISO-8859-1 and the code
# points U+0080-U+009F then mapped to the Windows-1252 characters below.
# Byte order 0x80..0x9F; the five bytes Windows-1252 leaves undefined
# (0x81, 0x8D, 0x8F, 0x90, 0x9D) keep their control code point.
_C1_CONTROLS = "".join(chr(b) for b in range(0x80, 0xA0))
_WINDOWS_1252_HIGH = (
    "€\u0081‚ƒ„…†‡ˆ‰Š‹Œ\u008dŽ\u008f"
    "\u0090‘’“”•–—˜™š›œ\u009džŸ"
)


def decode_windows_1252(binary_col) -> Column:
    """Decode Windows-1252 bytes without the legacy Java charset setting."""
    return F.translate(F.decode(_col(binary_col), "ISO-8859-1"), _C1_CONTROLS, _WINDOWS_1252_HIGH)
