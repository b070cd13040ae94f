"""The three report types and what distinguishes them.

A report reads one kind of upload, binds its identifier column by name,
decides payability by one of two rules, attributes rows through one profile
identifier column and withholds some columns from the centers' extracts.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSpec:
    key: str
    name: str
    upload_kind: str  # "workbook" or "csv"
    identifier_label: str
    identifier_candidates: tuple[str, ...]
    profile_column: str
    payable_rule: str  # "passthrough" or "duration"
    withheld_names: tuple[str, ...] = ()
    withheld_positions: tuple[int, ...] = ()
    withhold_amount: bool = False
    duration_position: int = 10
    payable_threshold: float = 630.0
    accepted_extension: str = "xlsx"


# Columns of lead workbooks that centers never receive (payments and
# private fields), in both their compact and spaced spellings.
LEAD_WITHHELD = (
    "PaidAmount", "Paid Amount", "DiabeticOnMedicare", "Diabetic On Medicare",
    "AssignedTo", "Assigned To",
)

REPORTS: dict[str, ReportSpec] = {
    "cgm": ReportSpec(
        key="cgm", name="CGM Report", upload_kind="workbook",
        identifier_label="LeadSource", identifier_candidates=("LeadSource",),
        profile_column="CGMIdentifier", payable_rule="passthrough",
        withheld_names=LEAD_WITHHELD, withhold_amount=True,
        accepted_extension="xlsx",
    ),
    "ecp": ReportSpec(
        key="ecp", name="ECP Report", upload_kind="csv",
        identifier_label="Sub Id", identifier_candidates=("Sub Id", "SubId"),
        profile_column="ECPIdentifier", payable_rule="duration",
        withheld_positions=(4,), duration_position=10, payable_threshold=630.0,
        accepted_extension="csv",
    ),
    "medadv": ReportSpec(
        key="medadv", name="Med Advantage Report", upload_kind="workbook",
        identifier_label="LeadSource", identifier_candidates=("LeadSource",),
        profile_column="MAIdentifier", payable_rule="passthrough",
        withheld_names=LEAD_WITHHELD, withhold_amount=True,
        accepted_extension="xlsx",
    ),
}

REPORT_KEYS = ("cgm", "ecp", "medadv")


def report_spec(key: str) -> ReportSpec:
    try:
        return REPORTS[key]
    except KeyError:
        raise ValueError(f"unknown report {key!r}; expected one of {sorted(REPORTS)}") from None
