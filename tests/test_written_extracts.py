"""What centers receive: the written extracts of all reports, read back from their files."""

import csv
import glob
import hashlib
import os

import pytest
from centerline.plans import report_run
from centerline.plans.reports import report_run_summary
from tests.conftest import data_dir


def read_files(folder):
    """Header and rows of a folder's CSV files, in the order of their names."""
    header, rows = None, []
    for path in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(path, newline="", encoding="utf-8") as file:
            first, *rest = csv.reader(file)
            assert header in (None, first)
            header, rows = first, rows + rest
    return header, rows


def test_a_center_gets_all_its_sections_in_one_folder(spark, tmp_path):
    base = data_dir("sf0.001")
    report_run.center_exports(spark, base, "cgm", run_dir=str(tmp_path))
    summary = {hashlib.sha256(r.Identifier.encode()).hexdigest(): r for r in report_run_summary(spark, base, "cgm").collect()}
    folders = {f.rsplit("-", 1)[1]: f for f in glob.glob(str(tmp_path / "extracts" / "*" / "*"))}
    assert folders.keys() == summary.keys() and len(glob.glob(str(tmp_path / "extracts" / "*" / "*"))) == len(summary)
    for key, folder in folders.items():
        sections = {}
        for path in glob.glob(os.path.join(folder, "*.csv")):
            with open(path, newline="", encoding="utf-8") as file:
                sections[os.path.basename(path).split("-")[0]] = list(csv.reader(file))
        assert {"part", "scorecard", "performance"} <= sections.keys() <= {"part", "scorecard", "performance", "dispositions"}
        assert [r[0] for r in sections["scorecard"]] == ["Metric", "Report", "Center", "Identifier", "Total Leads",
                                                         "Payable Leads", "Not Payable", "Payable %"]
        assert sections["scorecard"][4][1] == str(summary[key].TotalRows)
        assert sections["performance"][0] == ["RunDate", "ReportType", "TotalRows", "PayableLeads", "PayableRate"]


def test_sizes_are_those_of_all_files_written_for_a_center(spark, tmp_path):
    base = data_dir("sf0.001")
    sizes = report_run.extract_sizes(spark, base, run_dir=str(tmp_path)).collect()
    written = {}
    for path in glob.glob(str(tmp_path / "*" / "extracts" / "*" / "*" / "*")):
        parts = os.path.relpath(path, tmp_path).split(os.sep)
        key = parts[0], parts[3].rsplit("-", 1)[1]
        written[key] = written.get(key, 0) + os.path.getsize(path)
    assert {(r.report_key, hashlib.sha256(r.Identifier.encode()).hexdigest()): r.bytes for r in sizes} == written
    for key in ("cgm", "ecp", "medadv"):
        summary = report_run_summary(spark, base, key).collect()
        assert {r.Identifier: r.rows for r in sizes if r.report_key == key} == {r.Identifier: r.TotalRows for r in summary}
