"""Date expressions: period texts, spreadsheet serial days and period shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_period_text(date_col) -> Column:
    """Day/month/year text with two-digit day and month, e.g. '01/04/2020'."""
    return F.date_format(_col(date_col), "dd/MM/yyyy")


def parse_period_text(text_col) -> Column:
    """Parse day/month/year text; unpadded '1/4/2020' parses too.

    Under ANSI mode text that is not a date fails the job.
    """
    return F.to_date(_col(text_col), "d/M/yyyy")


# Serial day numbers of the 1900 date system: day 0 is 1899-12-30. Serials
# below 61 fall before 1900-03-01, where that system counts a 29 February
# 1900 that never was; 2958466 would be the year 10000.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MIN = 61
SERIAL_LIMIT = 2958466


def serial_to_date(serial_col, *, strict: bool = True) -> Column:
    """Spreadsheet serial (days, fraction = time of day) to a date.

    The serial is rounded to the second before the time of day is dropped,
    so 43922.999999 is the next day. Out-of-range serials fail the job when
    ``strict``; otherwise they give null.
    """
    x = _col(serial_col).cast("double")
    whole_days = F.floor(F.bround(x * F.lit(86400.0), 0) / F.lit(86400.0)).cast("int")
    converted = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), whole_days)
    out_of_range = (x < F.lit(float(SERIAL_MIN))) | (x >= F.lit(float(SERIAL_LIMIT)))
    if strict:
        bad = F.raise_error(F.concat(F.lit("spreadsheet serial date out of range: "), x.cast("string")))
        return F.when(x.isNull(), F.lit(None).cast("date")).when(out_of_range, bad.cast("date")).otherwise(converted)
    return F.when(out_of_range, F.lit(None).cast("date")).otherwise(converted)


def shift_days(date_col, days: int) -> Column:
    """Move a date forward by a fixed number of days (365 by default in the job)."""
    return F.date_add(_col(date_col), days)


def shift_months(date_col, months: int) -> Column:
    """Move a date forward by calendar months; month ends clamp (2024-02-29 -> 2025-02-28)."""
    return F.add_months(_col(date_col), months)
