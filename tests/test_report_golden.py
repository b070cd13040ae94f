"""A small report batch worked out by hand, through every report operator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from centerline.operators import  summary as summ
from centerline.operators.lookup import enrich, profile_lookup
from centerline.operators.payable import apply_payable_rule
from centerline.operators.roles import header_roles
from centerline.plans.report_batch import ReportBatch
from centerline.sources.profiles import clean_profiles
from centerline.spec import report_spec

PROFILES = [  # profile_id, CenterName, TeamEmail, CGMIdentifier, Active
    (1, "Alpha Center", "a@example.com", "A1", "No"),
    (2, "Beta/Two", "", "B2", "Yes"),
    (3, "Alpha Copy", "c@example.com", "A1", "Yes"),
]
LEADS = [  # row_number, CallId, LeadSource, Payable, PaidAmount, Duration, Disposition
    (1, "c1", "A1", "N", "2", "900", "No Answer"),
    (2, "c2", " A1 ", " y", "25.5", "100", "Sale"),
    (3, "c2", "A1", "Y", "$10", "700", "Sale"),
    (4, "c3", "B2", "maybe", None, "50", None),
    (5, None, "Z9", "Y", "5", "10", "Sale"),
    (6, None, None, "N", None, None, "Busy"),
]


@pytest.fixture(scope="module")
def batch(spark):
    profiles = spark.createDataFrame(
        PROFILES, "profile_id long, CenterName string, TeamEmail string, CGMIdentifier string, Active string")
    leads = spark.createDataFrame(
        LEADS, "row_number long, CallId string, LeadSource string, Payable string, PaidAmount string, "
               "Duration string, Disposition string").withColumn("upload_file", F.lit("f.xlsx"))
    leads = leads.select("CallId", "LeadSource", "Payable", "PaidAmount", "Duration", "Disposition",
                         "upload_file", "row_number")
    spec = report_spec("cgm")
    cols = ["CallId", "LeadSource", "Payable", "PaidAmount", "Duration", "Disposition"]
    roles = header_roles(cols, spec)
    classified, payable = apply_payable_rule(leads, cols, spec, roles)
    lookup = profile_lookup(clean_profiles(profiles), "CGMIdentifier")
    enriched = enrich(classified, lookup, roles["identifier"])
    return ReportBatch(spec=spec, raw=leads, enriched=enriched, upload_cols=cols, roles=roles,
                       payable_column=payable)


def test_summary(batch):
    s = summ.center_summary(batch.enriched, batch.payable_column, "PaidAmount", "cc@x")
    got = {r.Identifier: (r.CenterName, r.Email, r.TotalRows, r.PayableY, r.PayableN,
                          r.TotalPaidAmount, r.ReadyToSend, r.CC) for r in s.collect()}
    assert got == {
        "": ("", "", 1, 0, 1, 0.0, "No", "cc@x"),
        "Z9": ("", "", 1, 1, 0, 5.0, "No", "cc@x"),
        "A1": ("Alpha Center", "a@example.com", 3, 2, 1, 27.5, "Yes", "cc@x"),
        "B2": ("Beta/Two", "", 1, 0, 0, 0.0, "No", "cc@x"),
    }
    totals = summ.batch_totals(s).first()
    assert (totals.Centers, totals.TotalRows, totals.PayableLeads, totals.ReadyCount,
            totals.ConversionRate) == (4, 6, 3, 1, "50.0%")


def test_export_columns_table_uses_written_headers(spark):
    from centerline.plans.reports import export_columns_table
    from tests.conftest import data_dir

    rows = {(r.report_key, r.position): r.column_name
            for r in export_columns_table(spark, data_dir("sf0.01")).collect()}
    cgm = [rows[("cgm", i)] for i in range(1, 13)]
    assert cgm == ["CallId", "LeadSource", "FirstName", "LastName", "Phone", "State", "CreatedDate",
                   "Payable", "Duration", "Disposition", "Notes", "Payable Audit Reason"]
    ecp = [rows[("ecp", i)] for i in range(1, 16)]
    assert ecp[4] == "FromNumber" and "Buyer" not in ecp
    assert ecp[-3:] == ["Payable", "Payable Audit Reason", "Payable Duration Seconds"]
