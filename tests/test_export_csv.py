"""Parsing raw export lines, checked against Python's csv module on lines made up for the test."""

import csv

import pytest

from consoflow.schemas import EXPORT_COLUMNS, USED_COLUMNS
from consoflow.sources.export_csv import accepted_rows, parse_export_lines, rejected_lines

NULLS = {"", "NA", "N/A", "#N/A", "NULL", "nan"}


def _line(values):
    out = []
    for v in values:
        if any(ch in v for ch in ';"') or v.startswith(" "):
            v = '"' + v.replace('"', '""') + '"'
        out.append(v)
    return ";".join(out)


def _rows():
    header_a = list(EXPORT_COLUMNS)
    header_b = list(reversed(EXPORT_COLUMNS))
    base = {c: "x" for c in EXPORT_COLUMNS}
    good = dict(base, dataPeriod="2024-01-01", LevelName="Café €uro", AccountName='Name; with "quotes"', Amount="12.5000", Partner="NA")
    nulls = dict(base, dataPeriod="", LevelName="Beta", Amount="#N/A", CostCentre=" CC1 ")
    bad_date = dict(base, dataPeriod="01/02/2024", LevelName="Gamma", Amount="1")
    files = {
        "a.csv": [_line(header_a), _line([good[c] for c in header_a]), _line([nulls[c] for c in header_a]), "short;line"],
        "b.csv": [_line(header_b), _line([good[c] for c in header_b]), _line([bad_date[c] for c in header_b]), '"open;quote'],
    }
    return files


def test_matches_csv_module(spark):
    files = _rows()
    lines = [
        (i * 100 + n, name, n, bytearray(text.encode("cp1252")))
        for i, (name, texts) in enumerate(files.items())
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no bigint, raw binary")
    parsed = parse_export_lines(df)
    got = {(r["file_name"], r["line_no"]): r for r in accepted_rows(parsed).collect()}
    rejected = {(r["file_name"], r["line_no"]) for r in rejected_lines(parsed).collect()}

    expected_accepted = {}
    expected_rejected = set()
    for name, texts in files.items():
        header = next(csv.reader([texts[0]], delimiter=";", quotechar='"'))
        for n, text in enumerate(texts[1:], start=1):
            if text.count('"') % 2:
                expected_rejected.add((name, n))
                continue
            fields = next(csv.reader([text], delimiter=";", quotechar='"', strict=True), [])
            if len(fields) != len(header):
                expected_rejected.add((name, n))
                continue
            rec = {h: (None if v in NULLS else v) for h, v in zip(header, fields)}
            if rec["dataPeriod"] is not None and not rec["dataPeriod"][:4].isdigit():
                expected_rejected.add((name, n))
                continue
            expected_accepted[(name, n)] = rec

    assert rejected == expected_rejected
    assert set(got) == set(expected_accepted)
    for key, rec in expected_accepted.items():
        row = got[key]
        for c in USED_COLUMNS:
            v = row[c]
            if c == "dataPeriod":
                v = None if v is None else v.isoformat()
            elif c == "Amount":
                v = None if v is None else f"{v:.4f}"
            assert v == rec[c], (key, c, v, rec[c])


def test_lines_without_a_header_fail(spark):
    files = _rows()
    lines = [(name, n, bytearray(text.encode("cp1252"))) for name, texts in files.items() for n, text in enumerate(texts) if (name, n) != ("b.csv", 0)]
    parsed = parse_export_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, raw binary"))
    for part in (accepted_rows(parsed), rejected_lines(parsed)):
        with pytest.raises(Exception, match="without a header line: b.csv"):
            part.collect()
