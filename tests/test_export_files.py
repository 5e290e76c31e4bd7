"""Export files read as numbered raw lines, with files split between many tasks."""

import os

from consoflow.sources.export_files import read_export_files


def test_lines_numbered_across_splits(spark, scratch):
    files = {}
    for name, n in (("a.csv", 40), ("b.csv", 25)):
        # Made-up lines; byte 0x80 is the euro sign in Windows-1252.
        lines = [b"h1;h2"] + [f"{name};{i};".encode() + b"\x80" + b"x" * (i % 7) for i in range(1, n)]
        files[name] = lines
        os.makedirs(f"{scratch}/in", exist_ok=True)
        with open(f"{scratch}/in/{name}", "wb") as f:
            f.write(b"\r\n".join(lines) + b"\r\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = read_export_files(spark, f"{scratch}/in", f"{scratch}/staging", file_col="_file_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_file = {}
    for r in got:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = bytes(r["raw"])
    assert set(by_file) == set(files)
    for name, lines in files.items():
        assert by_file[name] == dict(enumerate(lines))
