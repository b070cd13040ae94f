"""Per-center views over the directory and the delivery logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from centerline.functions.numbers import percent_label
from centerline.functions.text import clean_text
from centerline.functions.times import minute_label, whole_days_between
from centerline.operators.lookup import size_checked_broadcast
from centerline.operators.ordering import stored, top_per_group

HISTORY_COLUMNS = ("Timestamp", "ReportType", "Identifier", "TotalRows", "PayableLeads", "Mode",
                   "MissingEmail")
#: Characters by which names are looked up in texts; shorter names are looked up whole.
GROUP_CHARS = 5
ERROR_COLUMNS = ("Timestamp", "ReportType", "ErrorType", "Details", "Count", "Mode")


def profile_by_name(profiles_clean: DataFrame) -> DataFrame:
    """Each non-empty center name with the lowest profile_id carrying it."""
    return (profiles_clean.where(F.col("CenterName") != "")
                          .groupBy("CenterName").agg(F.min("profile_id").alias("profile_id")))


def center_profiles_by_name(profiles_clean: DataFrame) -> DataFrame:
    """The directory row that stands for each center name."""
    names = profile_by_name(profiles_clean)
    return profiles_clean.join(names, ["CenterName", "profile_id"], "left_semi")


def center_history(names: DataFrame, center_log: DataFrame) -> DataFrame:
    """Center-log rows attached by trimmed, case-sensitive name, across report types."""
    log = center_log.withColumn("_name", clean_text("CenterName")).where(F.col("_name") != "")
    joined = log.join(names.select(F.col("CenterName").alias("_name")), "_name", "inner")
    return joined.drop("CenterName").withColumnRenamed("_name", "CenterName")


def _letter_groups(text: Column, sizes: list[int]) -> Column:
    """The distinct runs of ``sizes`` characters in a text."""
    def runs(letters, size):
        last = F.size(letters) - size + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice(letters, at, size), ""))

    # The outer array makes the letters a variable; else the text would be split again at every position.
    return F.array_distinct(F.flatten(F.flatten(F.transform(
        F.array(F.split(text, "")), lambda letters: F.array(*[runs(letters, size) for size in sizes])))))


def names_in_texts(names: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_id, name) for every ``name`` that a ``text`` contains literally.

    Each name is looked for only where its rarest group of characters stands,
    and compared in full there. So the rows that move between tasks grow with
    the matches, not with the lengths of texts and names.
    """
    size = F.least(F.char_length("name"), F.lit(GROUP_CHARS))
    sizes = sorted(names.agg(F.collect_set(size)).first()[0])
    if not sizes:
        return texts.join(names, F.lit(False)).select("text_id", "name")
    in_names = stored(reduce(DataFrame.unionByName, [
        names.where(size == n).select("name", F.explode(_letter_groups(F.col("name"), [n])).alias("group"))
        for n in sizes]), "name-groups")
    in_texts = texts.select("text_id", F.explode(_letter_groups(F.col("text"), sizes)).alias("group"))
    frequency = (in_texts.join(size_checked_broadcast(in_names.select("group").distinct()), "group", "left_semi")
                 .groupBy("group").agg(F.count(F.lit(1)).alias("texts")))
    # A name with a group that no text has is in no text.
    rarest = (in_names.join(frequency, "group", "left").groupBy("name")
              .agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "group")).alias("rarest"))
              .where("rarest.texts > 0").select("name", "rarest.group"))
    found = in_texts.join(size_checked_broadcast(stored(rarest, "rarest-groups")), "group").select("text_id", "name")
    return found.join(texts, "text_id").where(F.contains("text", "name")).select("text_id", "name")


def center_errors(names: DataFrame, error_log: DataFrame) -> DataFrame:
    """Pairs of a center and an error whose details contain its name, ignoring case."""
    lowered = names.select("CenterName", F.lower("CenterName").alias("name"))
    texts = stored(error_log.select(F.lower("Details").alias("text")).where("text is not null").distinct()
                   .withColumn("text_id", F.monotonically_increasing_id()), "error-texts")
    hits = (names_in_texts(lowered.select("name").distinct(), texts).join(lowered, "name")
            .join(texts, "text_id").select(F.col("text").alias("_text"), "CenterName"))
    return error_log.withColumn("_text", F.lower("Details")).join(hits, "_text").drop("_text")


def history_totals(history: DataFrame) -> DataFrame:
    """Per center name: activity sums, last run and missing-email runs."""
    return history.groupBy("CenterName").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("TotalRows").cast("bigint").alias("TotalLeads"),
        F.sum("PayableLeads").cast("bigint").alias("PayableLeads"),
        F.count_if(F.col("MissingEmail") == 0).alias("EmailsSent"),
        F.max("Timestamp").alias("_last"),
        F.sum("MissingEmail").cast("bigint").alias("MissingEmailIssues"))


def center_alerts(centers: DataFrame, totals: DataFrame, as_of: str) -> DataFrame:
    """Directory and activity alerts per center, in a fixed order.

    ``centers`` holds each center's directory row; ``totals`` its history
    totals (centers without history are absent from it).
    """
    t = centers.join(totals, "CenterName", "left")
    has_history = F.coalesce(F.col("_rows"), F.lit(0)) > 0
    stale = has_history & F.col("_last").isNotNull() & (
        whole_days_between(F.col("_last"), F.lit(as_of).cast("timestamp_ntz")) > 30)
    missing = F.coalesce(F.col("MissingEmailIssues"), F.lit(0))
    alerts = F.array_compact(F.array(
        F.when(F.col("TeamEmail") == "", F.lit("Missing Team Email.")),
        F.when((F.col("CGMIdentifier") == "") & (F.col("ECPIdentifier") == "")
               & (F.col("MAIdentifier") == ""), F.lit("No active report identifiers assigned.")),
        F.when(~has_history, F.lit("No report activity logged yet for this center.")),
        F.when(stale, F.lit("No report activity in the last 30 days.")),
        F.when(missing > 0, F.concat(missing.cast("string"),
                                     F.lit(" run(s) logged with missing email status."))),
    ))
    return t.select("CenterName", F.posexplode(alerts).alias("_pos", "Alert")).select(
        "CenterName", (F.col("_pos") + 1).cast("bigint").alias("position"), "Alert")


def recent_rows(rows: DataFrame, columns, k: int) -> DataFrame:
    """Each center's ``k`` newest rows; null times last, ties by sheet row."""
    order = [F.col("Timestamp").desc_nulls_last(), F.col("sheet_row").asc()]
    top = top_per_group(rows, ["CenterName"], order, k)
    return top.select("CenterName", "position", "sheet_row", *columns)


def center_kpis(names: DataFrame, totals: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per center: activity totals, conversion, last run, missing emails and alert count."""
    counts = alerts.groupBy("CenterName").agg(F.count(F.lit(1)).alias("AlertCount"))
    t = names.select("CenterName").join(totals, "CenterName", "left").join(counts, "CenterName", "left")
    zero = F.lit(0).cast("bigint")
    return t.select(
        "CenterName",
        F.coalesce("TotalLeads", zero).alias("TotalLeads"),
        F.coalesce("PayableLeads", zero).alias("PayableLeads"),
        percent_label(F.coalesce("PayableLeads", zero), F.coalesce("TotalLeads", zero))
         .alias("ConversionRate"),
        F.coalesce("EmailsSent", zero).alias("EmailsSent"),
        minute_label("_last").alias("LastRun"),
        F.coalesce("MissingEmailIssues", zero).alias("MissingEmailIssues"),
        F.coalesce("AlertCount", zero).alias("AlertCount"))


def orphaned_history(profiles_clean: DataFrame, center_log: DataFrame) -> DataFrame:
    """Logged center names that match no directory name, e.g. after a rename."""
    known = profiles_clean.select(F.col("CenterName").alias("_name")).distinct()
    log = center_log.withColumn("_name", clean_text("CenterName")).where(F.col("_name") != "")
    orphans = log.join(known, "_name", "left_anti")
    return orphans.groupBy(F.col("_name").alias("CenterName")).agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum("TotalRows").cast("bigint").alias("TotalRows"),
        F.max("Timestamp").alias("last_seen"))
