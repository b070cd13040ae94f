"""Center matching and directory operators on hand-made rows, against brute force."""

from __future__ import annotations

import random

from centerline.operators import centers as C
from centerline.operators import directory as D
from centerline.sources.profiles import clean_profiles


def test_center_errors_literal_case_insensitive(spark):
    names = spark.createDataFrame([("Acme (US)",), ("Acme",), ("a.c",), ("Z[1]",), ("Ünï",)],
                                  "CenterName string")
    # Made-up error details for the test.
    errors = spark.createDataFrame([
        (1, "send failed for ACME (us) today"), (2, "abc"), (3, "a.c and z[1]"), (4, None),
        (5, "üNÏ broke"), (6, "acm"), (7, "x" * 3000 + "acme")], "sheet_row long, Details string")
    got = sorted((r.CenterName, r.sheet_row) for r in C.center_errors(names, errors).collect())
    brute = sorted((n, s) for n in ["Acme (US)", "Acme", "a.c", "Z[1]", "Ünï"]
                   for s, d in [(1, "send failed for ACME (us) today"), (2, "abc"), (3, "a.c and z[1]"),
                                (5, "üNÏ broke"), (6, "acm"), (7, "x" * 3000 + "acme")]
                   if n.lower() in d.lower())
    assert got == brute


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    seen = {}
    for pid, *vals in rows:
        for kind, v in enumerate(vals):
            if not v:
                continue
            key = (kind, v.lower() if kind == 4 else v)
            if key in seen:
                a, b = find(pid), find(seen[key])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = pid
    groups = {}
    for pid in parent:
        groups.setdefault(find(pid), []).append(pid)
    return {pid: (min(g), len(g)) for g in groups.values() for pid in g}


def test_identity_groups_match_union_find(spark):
    rnd = random.Random(3)
    rows = []

    def pick(prefix, n):
        return f"{prefix}{rnd.randint(0, n)}" if rnd.random() < 0.3 else ""

    for pid in range(1, 301):
        email = rnd.choice(["", "", f"T{rnd.randint(0, 60)}@X.com", f"t{rnd.randint(0, 60)}@x.com"])
        rows.append((pid, pick("LS", 200), pick("SUB", 200), pick("MA", 200), pick("BG", 200), email))
    df = spark.createDataFrame(rows, "profile_id long, CGMIdentifier string, ECPIdentifier string, "
                                     "MAIdentifier string, BGMIdentifier string, TeamEmail string")
    got = {r.profile_id: (r.group_id, r.group_size)
           for r in D.identity_groups(clean_profiles(df)).collect()}
    assert got == _union_find(rows)


def test_identity_groups_long_chain(spark):
    """A chain where each row shares a value only with the next one: one group.

    Rows alternate between sharing an identifier and sharing an email, with
    the smallest id at one end, so a label has to travel the whole chain.
    Two extra rows form their own pair and one row stands alone.
    """
    n = 200
    rows = []
    for pid in range(1, n + 1):
        cgm = f"LS{pid // 2}" if pid % 2 == 0 else f"LS{(pid - 1) // 2}"
        email = f"t{(pid + 1) // 2}@x.com"
        rows.append((pid, cgm, "", "", "", email))
    rows += [(n + 1, "PAIR", "", "", "", ""), (n + 2, "PAIR", "", "", "", ""),
             (n + 3, "", "", "", "", "")]
    df = spark.createDataFrame(rows, "profile_id long, CGMIdentifier string, ECPIdentifier string, "
                                     "MAIdentifier string, BGMIdentifier string, TeamEmail string")
    got = {r.profile_id: (r.group_id, r.group_size)
           for r in D.identity_groups(clean_profiles(df)).collect()}
    expected = _union_find(rows)
    assert got == expected
    assert expected[n] == (1, n)


def test_upsert_readd_replaces_and_moves_last(spark):
    profiles = spark.createDataFrame(
        [(1, "Alpha Center", "A1"), (2, "Beta/Two", "B2"), (3, "Alpha Copy", "A1"), (4, "", "")],
        "profile_id long, CenterName string, CGMIdentifier string")
    changes = spark.createDataFrame(
        [(1, "add", None, " Alpha Center ", "A1"), (2, "add", None, "  ", "Q"),
         (3, "edit", 2, None, "B3")],
        "change_id long, action string, profile_id long, CenterName string, CGMIdentifier string")
    got = sorted((r.profile_id, r.CenterName, r.CGMIdentifier)
                 for r in D.upsert_profiles(clean_profiles(profiles), changes).collect())
    assert got == [(2, "Beta/Two", "B2"), (3, "Alpha Copy", "A1"), (5, "Alpha Center", "A1")]


def test_upsert_without_adds_keeps_everything(spark):
    profiles = spark.createDataFrame([(1, "A"), (2, "A"), (3, "")], "profile_id long, CenterName string")
    changes = spark.createDataFrame([(1, "add", None, "   ")],
                                    "change_id long, action string, profile_id long, CenterName string")
    got = sorted(r.profile_id for r in D.upsert_profiles(clean_profiles(profiles), changes).collect())
    assert got == [1, 2, 3]


def test_update_latest_non_null_wins_and_keeps_address(spark):
    profiles = spark.createDataFrame([(1, "A", "addr", "x@y")], "profile_id long, CenterName string, "
                                                                "Address string, TeamEmail string")
    changes = spark.createDataFrame(
        [(1, "edit", 1, "B", "new addr", None), (2, "edit", 1, None, None, " z@y "),
         (3, "edit", 9, "Q", None, None)],
        "change_id long, action string, profile_id long, CenterName string, Address string, TeamEmail string")
    row = D.update_profiles(clean_profiles(profiles), changes).collect()
    assert [(r.profile_id, r.CenterName, r.Address, r.TeamEmail) for r in row] == [(1, "B", "addr", "z@y")]


def test_search_is_literal_unless_asked(spark):
    profiles = spark.createDataFrame([(1, "Acme (US)"), (2, "Acme US"), (3, " Alpha")],
                                     "profile_id long, CenterName string")
    clean = clean_profiles(profiles)
    def ids(df):
        return sorted(r.profile_id for r in df.collect())
    assert ids(D.search_profiles(clean, "acme (us)")) == [1]
    assert ids(D.search_profiles(clean, "Acme (US)", regex=True)) == [2]
    assert ids(D.search_profiles(clean, "")) == [1, 2, 3]
    assert ids(D.search_profiles(clean, " Alpha")) == []


def test_conform_table_prefers_exact_then_leftmost_prefix(spark):
    from centerline.sources.logs import typed_error_log
    from centerline.sources.tables import conform_table

    df = spark.createDataFrame([("a", "b", "c")], "Notes_1 string, Notes string, Extra string")
    assert [tuple(r) for r in conform_table(df, ["Notes", "Missing"]).collect()] == [("b", "")]
    drifted = spark.createDataFrame([(1, "2025-01-02 03:04:05", "x", "Email Send Failure", "d", "3")],
                                    "sheet_row long, Timestamp_1 string, ReportType string, "
                                    "ErrorType string, Details string, Count string")
    row = typed_error_log(drifted).first()
    assert str(row.Timestamp) == "2025-01-02 03:04:05" and row.Count == 3 and row.Mode == ""
