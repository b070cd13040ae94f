"""Binding report roles to an upload's actual header names.

Uploads come from many senders and their headers vary in case, spacing and
wording. A role is bound while the plan is built, from the header names
alone, so no data is read for it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from centerline.spec import ReportSpec

# Candidate headers for the key that identifies a lead or call, in the
# order they are tried; the first one that resolves is the duplicate key.
DUPLICATE_KEY_CANDIDATES = ("CallId", "Call ID", "CallShaperLeadId", "Lead ID", "FromNumber",
                            "Phone", "Phone Number")

ROLE_CANDIDATES = {
    "payable": ("Payable",),
    "amount": ("PaidAmount", "Paid Amount"),
    "disposition": ("Disposition",),
    "duration": ("Duration",),
}

ROLES = ("identifier", "payable", "amount", "disposition", "duration", "duplicate_key")


def find_column(headers: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The header that suits a role best, or None.

    Case and outer white space don't matter. Any header equal to a candidate
    beats any that only contains one; then earlier candidates come first.
    Equal headers go to the last of them, containing ones to the first.
    """
    wanted = [c.lower() for c in candidates]
    suited = []
    for place, header in enumerate(headers):
        plain = str(header).strip().lower()
        suited += [(0, rank, -place, header) for rank, c in enumerate(wanted) if plain == c]
        suited += [(1, rank, place, header) for rank, c in enumerate(wanted) if c in plain]
    return min(suited)[-1] if suited else None


def duplicate_key_column(headers: Sequence[str]) -> str | None:
    """The first duplicate-key candidate that resolves on its own."""
    for cand in DUPLICATE_KEY_CANDIDATES:
        found = find_column(headers, (cand,))
        if found is not None:
            return found
    return None


def identifier_column(headers: Sequence[str], spec: ReportSpec) -> str | None:
    found = find_column(headers, spec.identifier_candidates)
    if found is None:
        found = find_column(headers, (spec.identifier_label.replace(" ", ""),))
    return found


def header_roles(headers: Sequence[str], spec: ReportSpec) -> dict[str, str | None]:
    """Every role of a report bound to a header name (None when absent)."""
    roles = {"identifier": identifier_column(headers, spec)}
    for role, cands in ROLE_CANDIDATES.items():
        roles[role] = find_column(headers, cands)
    roles["duplicate_key"] = duplicate_key_column(headers)
    return roles


def unique_headers(headers: Sequence[str]) -> list[str]:
    """Trimmed header names that differ from each other even when case is ignored, as columns must.

    The first header of a name keeps it; each repeat takes the next number
    that makes a name which no header has.
    """
    names = [str(h).strip() for h in headers]
    present = {n.lower() for n in names}
    given: set[str] = set()
    for k, name in enumerate(names):
        if name.lower() in given:
            names[k] = next(new for n in count(1) if (new := f"{name}_{n}").lower() not in present | given)
        given.add(names[k].lower())
    return names


def conform_names(actual: Sequence[str], expected: Sequence[str]) -> dict[str, str | None]:
    """Map each expected column to an actual one.

    An exact name wins; otherwise the leftmost actual name that starts with
    the expected one. Unmatched expected columns map to None.
    """
    out: dict[str, str | None] = {}
    for want in expected:
        if want in actual:
            out[want] = want
            continue
        out[want] = next((a for a in actual if a.startswith(want)), None)
    return out
