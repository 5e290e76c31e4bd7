"""Export records that span lines, against Python's csv module. All file contents are made up for the test."""

import csv
import io
import os
import random

import pytest

from consoflow.plans.exports import scan_export_records
from consoflow.schemas import EXPORT_COLUMNS
from consoflow.sources.export_records import read_export_records


def _write(folder, files):
    os.makedirs(folder)
    for name, data in files.items():
        with open(f"{folder}/{name}", "wb") as out:
            out.write(data)
    return folder


def _quoted(rows, end):
    return "".join(";".join('"' + value.replace('"', '""') + '"' for value in row) + end for row in rows).encode("cp1252")


def _made_up_rows(seed):
    draw = random.Random(seed)
    parts = ["\n", '"', ";", "€", "é", "text", " ", "\n\n", "x" * 30, "\r\n"]
    return [["first", "second"]] + [["".join(draw.choice(parts) for _ in range(draw.randrange(9))) for _ in range(2)] for _ in range(60)]


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_records_do_not_depend_on_blocks(spark, scratch, block):
    files = {"a.csv": _quoted(_made_up_rows(1), "\n"), "b.csv": _quoted(_made_up_rows(2), "\r\n"), "c.csv": b"one;two\nno;quotes"}
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        got = read_export_records(spark, _write(f"{scratch}/in", files), f"{scratch}/staging", file_col="_file_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    for name, data in files.items():
        numbered = sorted((row["line_no"], bytes(row["raw"]).decode("cp1252")) for row in got if row["file_name"] == name)
        rows = list(csv.reader(io.StringIO(data.decode("cp1252"), newline=""), delimiter=";"))
        assert [number for number, _ in numbered] == list(range(len(rows)))
        assert [next(csv.reader(io.StringIO(text, newline=""), delimiter=";")) for _, text in numbered] == rows


def test_typed_rows_keep_line_breaks(spark, scratch):
    row = {name: "x" for name in EXPORT_COLUMNS} | {"dataPeriod": "2024-01-01", "Amount": "1.5", "AccountName": "Trade\nreceivables", "Partner": "NA"}
    bad = row | {"Amount": "one"}
    data = _quoted([list(EXPORT_COLUMNS), *([r[name] for name in EXPORT_COLUMNS] for r in (row, bad, row))], "\n")
    accepted, rejected = scan_export_records(spark, _write(f"{scratch}/in", {"a.csv": data}), f"{scratch}/out")
    assert sorted((r["record_no"], r["AccountName"], r["Partner"], str(r["Amount"])) for r in accepted.collect()) == [
        (1, "Trade\nreceivables", None, "1.5000"), (3, "Trade\nreceivables", None, "1.5000")
    ]
    assert [r["record_no"] for r in rejected.collect()] == [2]


def test_a_quote_that_never_closes_fails(spark, scratch):
    folder = _write(f"{scratch}/in", {"a.csv": b'h1;h2\n"open;1\n' + b"more;2\n" * 400})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        with pytest.raises(Exception, match="a quote does not close in export file .*a.csv"):
            read_export_records(spark, folder, f"{scratch}/staging", longest_record=1000).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
