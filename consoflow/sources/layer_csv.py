"""Posting layers as comma-separated UTF-8 text with a header.

Spark's CSV writer trims values and escapes quotes with a backslash by
default; layers are written with white space kept and quotes doubled, and
read back by header name, so that commas, quotes, surrounding spaces,
non-ASCII text and line breaks survive. A null is written as an empty field
and empty text as ``""``, so the two stay distinct. The files are compressed
with gzip: a layer repeats its texts so often that plain files are many times
larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consoflow.sources.files import is_complete_output

# Layers are read back with multiLine, where one part file is one read task.
# A write task can hold many million rows, as Parquet input is far smaller than
# text; capping the rows of a part file keeps each read task small.
MAX_ROWS_PER_FILE = 500_000

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "compression": "gzip",
}

# When reading, Spark turns an unquoted empty field into the reader's
# nullValue and a quoted "" into its emptyValue, and then treats any field
# equal to nullValue as null. With nullValue "" both would become null, so
# the reader takes this marker as nullValue: only unquoted empty fields
# (nulls, as written) become null, while "" stays empty text. A value equal
# to the marker itself would also read as null.
_NULL_MARKER = "\u0000null\u0000"

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def write_layer_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by=(), max_rows_per_file: int = MAX_ROWS_PER_FILE
) -> str:
    """Write ``df`` as gzip-compressed CSV files under ``path``; ``overwrite`` replaces an earlier output.

    No part file holds more than ``max_rows_per_file`` rows.
    """
    writer = df.write.mode(mode).options(**_WRITE_OPTIONS).option("maxRecordsPerFile", str(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_layer_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    require_complete: bool = True,
) -> DataFrame:
    """Read layer CSV files by header name and cast to ``schema``'s types.

    ``multi_line`` allows line breaks inside quoted values; each written part
    file is then read by one task.
    """
    if require_complete and not is_complete_output(spark, path):
        raise FileNotFoundError(f"no complete output at {path}")
    raw = spark.read.options(**_READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
