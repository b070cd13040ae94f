"""Headed CSV files read back as the text rows they were written from."""

from __future__ import annotations

import csv
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from centerline.sources.csv_files import scan_csv
from tests.conftest import assert_same_rows, data_dir

COLS = ["CallId", "CallDate", "SubId", "Campaign", "Buyer", "FromNumber", "ToNumber", "State",
        "Disposition", "Tags", "Duration", "Agent", "PaidAmount"]


def write_files(rows_by_file, folder, header=COLS):
    for name, rows in rows_by_file.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(header)
            w.writerows(rows)


def test_round_trip_of_call_lines(spark):
    base = data_dir("sf0.01")
    lines = spark.read.parquet(os.path.join(base, "call_rows.parquet")).dropDuplicates(
        ["upload_file", "line_number"])
    pdf = lines.orderBy("upload_file", "line_number").toPandas()
    folder = tempfile.mkdtemp(prefix="run-")
    by_file = {}
    for path, part in pdf.groupby("upload_file"):
        assert list(part["line_number"]) == list(range(2, len(part) + 2))
        by_file[os.path.basename(path)] = [["" if v is None else v for v in r]
                                           for r in part[COLS].itertuples(index=False)]
    write_files(by_file, folder)
    got = scan_csv(spark, folder).withColumn("upload_file", F.regexp_extract("upload_file", r"[^/]+$", 0))
    expected = lines.select(*[F.when(F.col(c).isin("", "NULL", "N/A", "NA", "nan", "NaN", "None", "null",
                                                   "#N/A", "n/a", "<NA>"), None).otherwise(F.col(c)).alias(c)
                              for c in COLS],
                            F.regexp_extract("upload_file", r"[^/]+$", 0).alias("upload_file"),
                            "line_number")
    assert_same_rows(got, expected)


def test_odd_values_stay_text(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = [["007", " padded ", "a,b", 'say "hi"', "N/A", "", "NULL", "x", "y", "z", "630.5", "", "$5"]]
    write_files({"a.csv": rows}, folder)
    got = scan_csv(spark, folder).collect()[0]
    assert (got.CallId, got.CallDate, got.SubId, got.Campaign, got.Buyer, got.FromNumber,
            got.ToNumber, got.Duration, got.line_number) == (
        "007", " padded ", "a,b", 'say "hi"', None, None, None, "630.5", 2)


def test_repeated_headers_are_renamed_and_mixed_headers_rejected(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    write_files({"a.csv": [["1", "2", "3"]]}, folder, header=["Notes", "Notes", "x"])
    assert scan_csv(spark, folder).columns[:3] == ["Notes", "Notes_1", "x"]
    write_files({"b.csv": [["1", "2"]]}, folder, header=["Notes", "y"])
    with pytest.raises(ValueError):
        scan_csv(spark, folder)


def test_records_that_span_splits_are_read_once_and_whole(spark, tmp_path):
    # Texts with quotes, commas and line breaks are made up for the test.
    rng = random.Random(3)
    want = {}
    for name, ending in (("a", "\r\n"), ("b", "\n")):
        rows = [["".join(rng.choices('xy z,"' + "\n" * rng.randrange(2), k=rng.randrange(12))), f"5{'' if k % 9 else chr(34)} pipe", str(k)]
                for k in range(400)]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            file.write(f"text,size,n{ending}")
            for k, (text, size, n) in enumerate(rows):
                quoted = '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n') else text
                file.write(f"{quoted},{size},{n}{ending}" + ending * (k % 50 == 0))
        want[name] = [(text or None, size, n, k) for k, (text, size, n) in enumerate(rows, 2)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        rows = scan_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in want:
        got = [(*tuple(r)[:3], r.line_number) for r in rows if r.upload_file.endswith(f"{name}.csv")]
        assert sorted(got, key=lambda r: r[3]) == want[name]
