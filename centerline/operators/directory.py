"""Center directory operations: search, layouts, edits and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from centerline.functions.text import clean_text
from centerline.operators.ordering import number_within_groups, stored
from centerline.sources.tables import PROFILE_FIELDS

# Fields an add or edit form supplies; the others (address, BGM identifier
# and the dialed numbers) are left alone by edits.
FORM_FIELDS = ("CenterName", "Country", "ContactPerson", "TeamEmail", "Phone", "CGMIdentifier",
               "ECPIdentifier", "MAIdentifier", "Campaign", "CommunicationPreference",
               "PaymentSource", "PaymentEmail", "PaymentDetails", "Notes", "Active")

# Labelled basic and payment fields of a center, in display order.
FIELD_LABELS = (
    ("Center Name", "CenterName"), ("Country", "Country"), ("Address", "Address"),
    ("Phone", "Phone"), ("Contact Person", "ContactPerson"),
    ("Communication Preference", "CommunicationPreference"), ("Team Email", "TeamEmail"),
    ("Campaign", "Campaign"), ("Active", "Active"), ("Payment Source", "PaymentSource"),
    ("Payment Email", "PaymentEmail"), ("Payment Details", "PaymentDetails"),
)

# Report lines with their identifier and dialed-number columns.
IDENTIFIER_LINES = (
    ("CGM", "CGMIdentifier", "CGMDID"), ("ECP", "ECPIdentifier", "ECPDID"),
    ("BGM", "BGMIdentifier", "BGMDID"), ("Med Advantage", "MAIdentifier", "MADID"),
)

IDENTIFIER_COLUMNS = {"cgm": "CGMIdentifier", "ecp": "ECPIdentifier", "medadv": "MAIdentifier",
                      "bgm": "BGMIdentifier"}

PROFILE_OUTPUT = ("profile_id",) + PROFILE_FIELDS


def search_profiles(profiles_clean: DataFrame, text: str = "", regex: bool = False) -> DataFrame:
    """Rows where any field contains ``text``, ignoring case; all rows for ''.

    The text is matched literally unless ``regex`` is set, in which case it
    is a (case-insensitive) regular expression.
    """
    if text == "":
        return profiles_clean
    values = F.array(*[F.col(c) for c in PROFILE_FIELDS])
    if regex:
        pattern = "(?i)" + text
        return profiles_clean.where(F.exists(values, lambda v: v.rlike(pattern)))
    needle = F.lower(F.lit(text))
    return profiles_clean.where(F.exists(values, lambda v: F.instr(F.lower(v), needle) > 0))


def profile_mapping(profiles_clean: DataFrame, identifier_column: str) -> DataFrame:
    """Each center's contact fields next to one report's identifier."""
    return profiles_clean.select("profile_id", "CenterName", "TeamEmail",
                                 F.col(identifier_column).alias("Identifier"), "ContactPerson",
                                 "Notes", "Active")


def profile_fields(centers: DataFrame) -> DataFrame:
    """Twelve labelled field rows per center."""
    lines = F.array(*[F.struct(F.lit(i + 1).cast("bigint").alias("position"),
                               F.lit(label).alias("Field"), F.col(col).alias("Value"))
                      for i, (label, col) in enumerate(FIELD_LABELS)])
    return centers.select("CenterName", F.inline(lines))


def profile_identifiers(centers: DataFrame) -> DataFrame:
    """Four report-line rows per center with identifier and dialed number."""
    lines = F.array(*[F.struct(F.lit(report).alias("Report"), F.col(ident).alias("Identifier"),
                               F.col(did).alias("DID"))
                      for report, ident, did in IDENTIFIER_LINES])
    return centers.select("CenterName", F.inline(lines))


def _given(changes: DataFrame, action: str, fields) -> DataFrame:
    return changes.where(F.col("action") == action).select(
        "change_id", "profile_id", *[F.col(f) for f in fields])


def upsert_profiles(profiles_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the add requests of a change feed, in change order.

    An add with a blank name does nothing. Each other add appends a row with
    the next profile_id; after any add, nameless rows are dropped and only
    the last row of each name is kept, so re-adding a name replaces its
    earlier row.
    """
    adds = changes.where((F.col("action") == "add") & (clean_text("CenterName") != ""))
    top = profiles_clean.agg(F.coalesce(F.max("profile_id"), F.lit(0)).cast("bigint")).scalar()
    has_adds = adds.select(F.count(F.lit(1)) > 0).scalar()
    numbered = number_within_groups(adds, [], [F.col("change_id").asc()], "_k")
    new_rows = numbered.select(
        (top + F.col("_k")).alias("profile_id"),
        *[(clean_text(f) if f in changes.columns else F.lit("")).alias(f) for f in PROFILE_FIELDS])
    both = profiles_clean.select(*PROFILE_OUTPUT).unionByName(new_rows)
    last = both.groupBy("CenterName").agg(F.max("profile_id").alias("_last"))
    kept = both.join(last, "CenterName", "left").where(
        ~has_adds | ((F.col("CenterName") != "") & (F.col("profile_id") == F.col("_last"))))
    return kept.select(*PROFILE_OUTPUT)


def update_profiles(profiles_clean: DataFrame, changes: DataFrame,
                    fields=FORM_FIELDS) -> DataFrame:
    """Apply edit requests: per field, the latest edit that gives a value wins."""
    fields = tuple(f for f in fields if f in changes.columns)
    edits = _given(changes, "edit", fields)
    latest = edits.groupBy("profile_id").agg(*[
        F.max_by(clean_text(f), F.when(F.col(f).isNotNull(), F.col("change_id"))).alias(f"_new_{f}")
        for f in fields])
    joined = profiles_clean.join(latest, "profile_id", "left")
    return joined.select("profile_id", *[
        (F.coalesce(F.col(f"_new_{f}"), F.col(f)) if f in fields else F.col(f)).alias(f)
        for f in PROFILE_FIELDS])


def delete_profiles(profiles_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove rows named by delete requests; absent targets do nothing."""
    targets = changes.where((F.col("action") == "delete") & F.col("profile_id").isNotNull()) \
                     .select("profile_id").distinct()
    return profiles_clean.join(targets, "profile_id", "left_anti").select(*PROFILE_OUTPUT)


def identifier_conflicts(profiles_clean: DataFrame) -> DataFrame:
    """Identifiers held by two or more rows, with the row that wins attribution."""
    held = profiles_clean.select("profile_id", F.inline(F.array(*[
        F.struct(F.lit(key).alias("report_key"), F.col(col).alias("Identifier"))
        for key, col in IDENTIFIER_COLUMNS.items()]))).where(F.col("Identifier") != "")
    grouped = held.groupBy("report_key", "Identifier").agg(
        F.count(F.lit(1)).alias("holders"), F.min("profile_id").alias("winner_profile_id"),
        F.sort_array(F.collect_list("profile_id")).alias("holder_ids"))
    return grouped.where(F.col("holders") > 1)


def identity_links(profiles_clean: DataFrame) -> DataFrame:
    """(link, profile_id) memberships: rows sharing a link value are linked."""
    links = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"))
             for c in ("CGMIdentifier", "ECPIdentifier", "MAIdentifier", "BGMIdentifier")]
    links.append(F.struct(F.lit("TeamEmail").alias("kind"), F.lower("TeamEmail").alias("value")))
    return (profiles_clean.select("profile_id", F.inline(F.array(*links)))
                          .where(F.col("value") != "").distinct())


def connected_components(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node with the smallest node id connected to it.

    ``members`` holds (kind, value, profile_id): nodes sharing a (kind, value)
    are linked. Each shared value is a hyperedge. Every round lowers a node's
    label to the smallest label among nodes it shares a value with, then
    lets each node take its label's own label (pointer jumping), so a long
    chain of links is collapsed in a logarithmic number of rounds rather
    than one round per link. Labels only ever decrease and are node ids, so
    the loop ends; it runs until no label changes, with no round limit.
    Each round's labels are written once as a table in the shared
    checkpoint folder and read back, so lineage stays short.
    Returns (profile_id, label) for every node.
    """
    members = stored(members, "links")
    labels = nodes.select("profile_id", F.col("profile_id").alias("label"))
    step = 0
    while True:
        step += 1
        edge_min = (members.join(labels, "profile_id")
                           .groupBy("kind", "value").agg(F.min("label").alias("edge_label")))
        offered = (members.join(edge_min, ["kind", "value"])
                          .groupBy("profile_id").agg(F.min("edge_label").alias("offer")))
        lowered = (labels.join(offered, "profile_id", "left")
                         .select("profile_id", F.col("label").alias("_old"),
                                 F.least("label", F.coalesce("offer", "label")).alias("label")))
        parent = lowered.select(F.col("profile_id").alias("label"),
                                F.col("label").alias("_parent_label"))
        updated = stored(lowered.join(parent, "label", "left")
                          .select("profile_id",
                                  F.least("label", F.coalesce("_parent_label", "label"))
                                  .alias("label"), "_old")
                          .withColumn("_changed", F.col("label") < F.col("_old"))
                          .drop("_old"), f"labels-round-{step:05d}")
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def identity_groups(profiles_clean: DataFrame) -> DataFrame:
    """Connected components of rows linked by a shared identifier or team email."""
    labels = connected_components(identity_links(profiles_clean), profiles_clean)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("profile_id", F.col("label").alias("group_id"),
                                              "group_size")


def conform_snapshot(directory: DataFrame) -> DataFrame:
    """profile_id and exactly the 21 profile fields as text; absent or null is ''."""
    present = set(directory.columns)
    cols = [F.col("profile_id").cast("bigint").alias("profile_id")]
    for f in PROFILE_FIELDS:
        cols.append((F.coalesce(F.col(f).cast("string"), F.lit("")) if f in present
                     else F.lit("")).alias(f))
    return directory.select(*cols)
