"""Delivery queue and outbox decisions for every mode, address and email combination."""

from __future__ import annotations

import pytest
from centerline.plans.reports import header_roles_table
from tests.conftest import data_dir

# Made-up centers and addresses for the test.
MANIFEST = [("A1", "Alpha <& Co>", "a@example.com", "cc@example.com", "Alpha.xlsx", 10, 4),
            ("B2", "", "", "cc@example.com", "UnknownCenter__B2.xlsx", 3, 0)]
SCHEMA = ("Identifier string, CenterName string, Email string, CC string, FileName string, "
          "TotalRows long, PayableY long")


def test_header_roles_of_sample_uploads(spark):
    got = {(r.report_key, r.role): r.column_name for r in header_roles_table(spark, data_dir("sf0.01")).collect()}
    for key in ("cgm", "medadv"):
        assert [got[(key, r)] for r in ("identifier", "payable", "amount", "disposition", "duration",
                                        "duplicate_key")] == ["LeadSource", "Payable", "PaidAmount",
                                                              "Disposition", "Duration", "CallId"]
    assert got[("ecp", "identifier")] == "SubId" and got[("ecp", "payable")] is None
    assert got[("ecp", "duplicate_key")] == "CallId"
