"""Attributing rows to centers through the profile lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.text import clean_text

LOOKUP_COLUMNS = ("Identifier", "CenterName", "Email", "ProfileNotes", "ContactPerson")
ENRICH_COLUMNS = ("Identifier_normalized", "FinalCenterName", "FinalEmail", "ProfileNotes",
                  "ContactPerson")

# The lookup is joined by broadcast only when its measured size is below
# this; larger directories use a shuffle join, where adaptive execution
# splits skewed identifiers.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def profile_lookup(profiles_clean: DataFrame, profile_column: str) -> DataFrame:
    """Identifier -> center, where the lowest profile_id holding it wins.

    Empty identifiers are dropped; ``Active`` plays no part, and a winning
    profile with an empty name or email still wins.
    """
    if profile_column not in profiles_clean.columns:
        return profiles_clean.sparkSession.createDataFrame(
            [], ", ".join(f"{c} string" for c in LOOKUP_COLUMNS))
    rows = profiles_clean.select(
        F.col(profile_column).alias("Identifier"), "profile_id",
        F.struct(F.col("CenterName"), F.col("TeamEmail").alias("Email"),
                 F.col("Notes").alias("ProfileNotes"), F.col("ContactPerson")).alias("p"))
    winners = (rows.where(F.col("Identifier") != "")
                   .groupBy("Identifier").agg(F.min_by("p", "profile_id").alias("p")))
    return winners.select("Identifier", "p.CenterName", "p.Email", "p.ProfileNotes",
                          "p.ContactPerson")


def size_checked_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the table's text volume.

    Measuring runs one small aggregate over the table; beyond the limit the
    table is returned unhinted, so the planner picks a shuffle join.
    """
    strings = [F.coalesce(F.octet_length(F.col(c)), F.lit(0))
               for c, t in df.dtypes if t == "string"]
    size = F.lit(0)
    for s in strings:
        size = size + s
    measured = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size + F.lit(32)).alias("b")).first()
    total = (measured["b"] or 0)
    return F.broadcast(df) if total <= limit_bytes else df


def enrich(batch: DataFrame, lookup: DataFrame, identifier_column: str | None) -> DataFrame:
    """Attach the owning center's name, email, notes and contact to every row.

    The identifier is compared trimmed and case-sensitively; unmatched rows
    get empty values. Row count is preserved. Upload columns named like the
    added ones are replaced by them.
    """
    ident = clean_text(identifier_column) if identifier_column else F.lit("")
    keyed = batch.withColumn("Identifier_normalized", ident)
    side = lookup.select(F.col("Identifier").alias("_lk_id"),
                         F.col("CenterName").alias("_lk_name"),
                         F.col("Email").alias("_lk_email"),
                         F.col("ProfileNotes").alias("_lk_notes"),
                         F.col("ContactPerson").alias("_lk_contact"))
    joined = keyed.join(side, keyed["Identifier_normalized"] == side["_lk_id"], "left")
    return (joined.withColumns({
        "FinalCenterName": F.coalesce("_lk_name", F.lit("")),
        "FinalEmail": F.coalesce("_lk_email", F.lit("")),
        "ProfileNotes": F.coalesce("_lk_notes", F.lit("")),
        "ContactPerson": F.coalesce("_lk_contact", F.lit("")),
    }).drop("_lk_id", "_lk_name", "_lk_email", "_lk_notes", "_lk_contact"))
