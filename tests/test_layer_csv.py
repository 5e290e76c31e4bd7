"""Layer CSV files: exact round trip of awkward text, with part files capped in rows."""

import glob
import os
from datetime import date
from decimal import Decimal

from pyspark.sql import types as T

from consoflow.sources.layer_csv import read_layer_csv, write_layer_csv

SCHEMA = T.StructType(
    [
        T.StructField("dataPeriod", T.DateType()),
        T.StructField("LevelName", T.StringType()),
        T.StructField("AccountName", T.StringType()),
        T.StructField("LC_Amount", T.DecimalType(20, 4)),
    ]
)

# Made-up names chosen to stress quoting: separators, quotes, edge spaces,
# line breaks, non-ASCII text, empty text and nulls.
ROWS = [
    (date(2021, 4, 30), "Alpha, Inc.", 'say "hi"', Decimal("1.2500")),
    (date(2021, 5, 31), "  padded  ", "line\nbreak", Decimal("-3.0000")),
    (None, "Zürich AG", "", Decimal("0.0000")),
    (date(2022, 1, 31), None, None, None),
    (date(2022, 1, 31), "Alpha, Inc.", 'say "hi"', Decimal("1.2500")),
]


def test_round_trip_is_exact_and_part_files_are_capped(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    path = write_layer_csv(df, str(tmp_path / "layer"), max_rows_per_file=2)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 3
    back = read_layer_csv(spark, path, SCHEMA)
    assert back.schema == SCHEMA
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, back.collect()), key=key) == sorted(ROWS, key=key)


def test_files_are_compressed_and_small_enough_for_one_task_each(spark, tmp_path):
    path = write_layer_csv(spark.range(1_100_000).coalesce(1), str(tmp_path / "long"))
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 3 and all(part.endswith(".csv.gz") for part in parts)
    assert read_layer_csv(spark, path, T.StructType([T.StructField("id", T.LongType())])).distinct().count() == 1_100_000
