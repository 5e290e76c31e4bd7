"""Raw ledger exports: ``;``-separated Windows-1252 text lines into typed postings.

Each export file arrives as lines (``file_name``, ``line_no``, ``raw`` bytes);
line 0 is the header, and the column order differs between files, so fields
are bound to columns by header name. Everything runs as built-in column
expressions: the bytes are decoded, a line is checked against the CSV
grammar with one regular expression, split into fields with another, and
each used column is picked by its position in the file's header.

A data line is rejected (quarantined) when its quotes do not close, its
field count differs from its header's, or its date or amount does not
parse. A header lacking any of the 21 export columns fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consoflow.functions import decode_windows_1252
from consoflow.operators.lookups import bounded_broadcast
from consoflow.schemas import AMOUNT_TYPE, EXPORT_COLUMNS, USED_COLUMNS

# Texts that stand for a missing value in an export (exact match).
NULL_TOKENS = ("", "NA", "N/A", "#N/A", "NULL", "nan")

# One field: a quoted text in which "" is a quote, or unquoted text without
# ';' or '"'. Possessive quantifiers keep long fields from backtracking.
_FIELD = r'"(?:[^"]++|"")*+"|[^;"]*+'
_LINE = rf"^(?:{_FIELD})(?:;(?:{_FIELD}))*+$"
_NUMBER = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)$"


def _unquote(f: Column) -> Column:
    inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
    return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)


def line_fields(text: Column) -> Column:
    """Split ``text`` at ';' outside double quotes and unquote each field."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(f";({_FIELD})"), 1)
    return F.transform(raw, _unquote)


def well_formed(text: Column) -> Column:
    """True when every quote of the line closes and quoted fields end at a separator."""
    return text.rlike(_LINE)


def _nullify(v: Column) -> Column:
    return F.when(v.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(v)


def decoded_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and the line decoded as Windows-1252 (``text``)."""
    return lines.select("file_name", "line_no", decode_windows_1252(F.col("raw")).alias("text"))


def export_headers(decoded: DataFrame, required=EXPORT_COLUMNS) -> DataFrame:
    """One row per file: its header names and the 1-based position of each required column.

    A file whose header lacks a required column fails the job when the
    header is read; the check is part of the plan, so it also holds for
    headers arriving in a stream.
    """
    is_header = F.col("line_no") == 0
    headers = decoded.where(is_header).select("file_name", "line_no", line_fields(F.col("text")).alias("header"))
    headers = headers.select(
        "file_name", "line_no", "header", *[F.array_position("header", c).cast("int").alias(f"_pos_{c}") for c in required]
    )
    absent = F.filter(F.array(*[F.when(F.col(f"_pos_{c}") == 0, F.lit(c)) for c in required]), lambda x: x.isNotNull())
    failure = F.raise_error(
        F.concat(F.lit("export header of "), F.col("file_name"), F.lit(" lacks columns: "), F.array_join(absent, ", "))
    )
    # The check names line_no itself, so wherever the optimizer places it,
    # it can only fail on a header line.
    check = F.when(is_header & (F.size(absent) > 0), failure.cast("boolean")).otherwise(F.lit(True))
    return headers.where(is_header & check).drop("line_no")


def parse_export_lines(lines: DataFrame, headers: DataFrame | None = None, broadcast_limit: int = 2_000_000) -> DataFrame:
    """Every data line with its verdict and, when accepted, its typed used columns.

    Columns: file_name, line_no, text, accepted, then the ten used columns
    (``dataPeriod`` DATE, ``Amount`` DECIMAL(20,4), the rest STRING). The
    header table has one row per file and is broadcast when small enough.
    Lines of a file without a header line fail the job.
    """
    decoded = decoded_lines(lines)
    if headers is None:
        headers = export_headers(decoded)
    headers = bounded_broadcast(headers, broadcast_limit)
    data = decoded.where(F.col("line_no") != 0).join(headers, "file_name", "left")
    fields = F.col("_fields")
    staged = data.select(
        "file_name", "line_no", "text", "header", *[f"_pos_{c}" for c in USED_COLUMNS],
        line_fields(F.col("text")).alias("_fields"),
    )
    no_header = F.raise_error(F.concat(F.lit("export file without a header line: "), F.col("file_name")))
    width = F.when(F.col("header").isNull(), no_header.cast("int")).otherwise(F.size("header"))
    # A short line is rejected by the shape check; its missing fields read as null.
    values = {c: _nullify(F.try_element_at(fields, F.col(f"_pos_{c}"))) for c in USED_COLUMNS}
    typed = staged.select(
        "file_name",
        "line_no",
        "text",
        ((F.size(fields) == width) & well_formed(F.col("text"))).alias("_shape_ok"),
        *[values[c].alias(c) for c in USED_COLUMNS[1:-1]],
        values["dataPeriod"].alias("_date_text"),
        values["Amount"].alias("_amount_text"),
    )
    date = F.try_to_date(F.col("_date_text"), "yyyy-MM-dd")
    amount = F.when(F.col("_amount_text").rlike(_NUMBER), F.col("_amount_text").try_cast(AMOUNT_TYPE))
    typed = typed.withColumns({"dataPeriod": date, "Amount": amount})
    accepted = (
        F.col("_shape_ok")
        & (F.col("_date_text").isNull() | F.col("dataPeriod").isNotNull())
        & (F.col("_amount_text").isNull() | F.col("Amount").isNotNull())
    )
    return typed.select("file_name", "line_no", "text", accepted.alias("accepted"), *USED_COLUMNS)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed posting rows: file_name, line_no and the ten used columns."""
    return parsed.where("accepted").select("file_name", "line_no", *USED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines for the quarantine: file_name, line_no and the decoded text."""
    return parsed.where(~F.col("accepted")).select("file_name", "line_no", "text")


def write_ingest(parsed: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write accepted rows and quarantined lines in one pass, split by ``status``.

    ``status=accepted`` holds the typed rows, ``status=rejected`` the raw
    text; each line lands in exactly one of them.
    """
    out = parsed.select(
        "file_name", "line_no",
        F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(~F.col("accepted"), F.col("text")).alias("text"),
        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in USED_COLUMNS],
    )
    out.write.mode(mode).partitionBy("status").parquet(path)
    return path
