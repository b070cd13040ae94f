"""A complete report run: every output of one report, written under one folder.

Layout of a run folder:

- ``batch``: the enriched batch (the table every other output reads).
- ``rejected_files``: landed files of the report that were not read, with the reason.
- ``center_summary.csv`` and ``disposition_summary.csv``: headed CSV, summary
  ordered by center name then identifier.
- ``extracts/leads/export=<key>``: each center's redacted, payables-first
  rows (``part-*``) with its ``scorecard-*``, ``performance-*`` and
  ``dispositions-*``, one folder per identifier (the key is the file stem plus
  an identifier hash, so two identifiers with the same file name never share a
  folder).
- ``review/<table>``: the reviewer's bundle, including unredacted detail
  partitioned by identifier (``center_detail/bucket=<number>/export=<key>``).

The files of centers are written in one pass over the numbered rows, and their
rows and bytes are known from that pass (``sources/group_files.py``).
- ``outbox``: one prepared message per center, or why it is skipped.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from centerline.operators import delivery, extracts, quality, summary as summ
from centerline.operators.lookup import profile_lookup
from centerline.operators.ordering import opens_block
from centerline.operators.payable import WRITTEN_HEADERS
from centerline.plans.concurrency import run_concurrently
from centerline.plans.report_batch import ReportBatch, build_batch, materialize
from centerline.plans.reports import DEFAULT_AS_OF, extract_rows, report_summary, seconds_label
from centerline.session import new_run_dir
from centerline.sources.group_files import Output, spread, write_groups
from centerline.sources.logs import typed_center_log
from centerline.sources.profiles import clean_profiles
from centerline.sources.tables import read_table
from centerline.sources.uploads import rejected_uploads
from centerline.spec import REPORT_KEYS, report_spec

@dataclass
class RunOptions:
    cc: str = ""
    test_mode: bool = True
    test_email: str = ""
    as_of: str = DEFAULT_AS_OF
    extension: str = "xlsx"


#: Values are written as they are, padding included.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def _parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


#: Outputs with files per center.
LEADS, DETAIL = "leads", "center_detail"


def write_center_rows(batch: ReportBatch, numbered: DataFrame, run_dir: str, outputs: tuple[str, ...]) -> DataFrame:
    """Write each identifier's rows in position order: redacted for the center, whole for reviewers, or both."""
    kept = extracts.export_columns(batch.upload_cols, batch.spec, batch.roles, batch.payable_added)
    keyed = numbered.withColumn("export", F.when(opens_block(), extracts.export_key("FinalCenterName", "Identifier")))
    places = {LEADS: Output(os.path.join(run_dir, "extracts", LEADS), {c: WRITTEN_HEADERS.get(c, c) for c in kept}),
              DETAIL: Output(os.path.join(run_dir, "review", DETAIL), {c: c for c in numbered.columns}, buckets=True)}
    return write_groups(keyed, {name: places[name] for name in outputs}, in_order=True)


def write_extract_sections(batch: ReportBatch, summary: DataFrame, history: DataFrame, dispositions: DataFrame,
                           run_dir: str, opts: RunOptions) -> DataFrame:
    """Write the sections that go with each identifier's rows; one row per file."""
    name = batch.spec.name
    sections = {
        "scorecard": extracts.center_scorecard(summary, name),
        "performance": extracts.performance_series(history, summary, name, opts.as_of[:10]),
        "dispositions": extracts.center_dispositions(
            dispositions, extracts.export_file_names(summary, opts.extension)).withColumn(
            "position", F.row_number().over(Window.partitionBy("Identifier").orderBy("Disposition")).cast("bigint")),
    }
    keyed = summary.select("Identifier", extracts.export_key("CenterName", "Identifier").alias("export"))
    outputs = {section: Output(os.path.join(run_dir, "extracts", LEADS),
                               {c: c for c in table.columns if c not in ("Identifier", "position")}, stem=section)
               for section, table in sections.items()}
    # Written files hold text, so columns of one name in two sections may differ in type.
    rows = [table.select(F.lit(section).alias("section"), "Identifier", "position",
                         *[F.col(c).cast("string").alias(c) for c in outputs[section].columns])
            for section, table in sections.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return write_groups(spread(together.join(keyed, "Identifier")), outputs, output="section")


def write_review_bundle(batch: ReportBatch, summary: DataFrame, dispositions: DataFrame,
                        run_dir: str, opts: RunOptions) -> DataFrame:
    """Write the reviewer's tables but for the detail per center; one row per table with its row count."""
    spec = batch.spec
    unknown = quality.unknown_identifier_rows(batch.enriched, batch.row_key, batch.roles["identifier"])
    dups = quality.duplicate_leads(batch.raw, batch.roles.get("duplicate_key"), batch.row_key)
    manifest = delivery.delivery_manifest(summary, opts.cc, opts.extension)
    seconds = (F.col("PayableDurationSeconds") if spec.payable_rule == "duration"
               else F.lit(None).cast("double"))
    audit = batch.enriched.select("upload_file", F.col(batch.row_key).alias("row_number"),
                                  "Identifier_normalized", "FinalCenterName",
                                  F.col(batch.payable_column).alias("Payable"),
                                  "PayableAuditReason", seconds.alias("PayableDurationSeconds"))
    tables = {
        "review_kpis": quality.review_kpis(spec.name, seconds_label(opts.as_of), summary, unknown,
                                           dups),
        "center_summary": summary,
        "email_queue": delivery.delivery_queue(manifest, opts.test_mode, opts.test_email),
        "missing_emails": quality.missing_email_centers(summary),
        "unknown_identifiers": unknown,
        "duplicate_leads": dups,
        "payable_audit": audit,
        "exceptions": quality.exception_report(summary, batch.enriched),
        "raw_import": batch.raw,
    }
    if not dispositions.isEmpty():
        tables["disposition_summary"] = dispositions
    root = os.path.join(run_dir, "review")
    spark = summary.sparkSession
    jobs = {name: (lambda t=table, n=name: t.write.parquet(os.path.join(root, n)))
            for name, table in tables.items()}
    run_concurrently(jobs)
    counts = [spark.read.parquet(os.path.join(root, name)).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)


def _with_detail(bundle: DataFrame, files: DataFrame) -> DataFrame:
    """The bundle's row counts with those of the detail per center."""
    detail = files.where(F.col("output") == DETAIL).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    return bundle.unionByName(detail.select(F.lit(DETAIL).alias("table_name"), "rows"))


def run_report(spark: SparkSession, base_dir: str, report_key: str,
               opts: RunOptions | None = None, run_dir: str | None = None,
               raw: DataFrame | None = None, profiles: DataFrame | None = None) -> dict[str, DataFrame]:
    """Produce every output of one report run; returns the main tables.

    ``raw`` restricts the run to given batch rows (for example the rows of
    newly landed files); by default the run covers every accepted file.
    ``profiles`` is a directory to use in place of the stored one.
    """
    opts = opts or RunOptions()
    run_dir = run_dir or new_run_dir(spark, f"{report_key}_report")
    lookup = None if profiles is None else profile_lookup(clean_profiles(profiles), report_spec(report_key).profile_column)
    batch = materialize(build_batch(spark, base_dir, report_key, raw=raw, lookup=lookup),
                        os.path.join(run_dir, "batch"))
    spec = batch.spec
    files = read_table(spark, base_dir, "upload_files")
    numbered_holder = {}
    run_concurrently({
        "rejected_files": lambda: rejected_uploads(
            files, read_table(spark, base_dir, "lead_rows"), spec).write.parquet(
            os.path.join(run_dir, "rejected_files")),
        "summary": lambda: report_summary(batch, opts.cc).write.parquet(
            os.path.join(run_dir, "summary")),
        "dispositions": lambda: summ.disposition_summary(
            batch.enriched, batch.roles.get("disposition")).write.parquet(
            os.path.join(run_dir, "dispositions")),
        "numbered": lambda: numbered_holder.setdefault("df", extract_rows(batch)),
    })
    summary = spark.read.parquet(os.path.join(run_dir, "summary"))
    dispositions = spark.read.parquet(os.path.join(run_dir, "dispositions"))
    numbered = numbered_holder["df"]
    log = typed_center_log(read_table(spark, base_dir, "center_logs"))
    history = extracts.batch_history(log, summary, spec.name)
    manifest = delivery.delivery_manifest(summary, opts.cc, opts.extension)
    outbox_path = os.path.join(run_dir, "outbox")
    has_dispositions = not dispositions.isEmpty()
    made = {}
    jobs = {
        "center_summary_csv": lambda: _csv(summ.ordered_summary(summary),
                                           os.path.join(run_dir, "center_summary.csv")),
        "center_rows": lambda: made.setdefault("rows", write_center_rows(batch, numbered, run_dir, (LEADS, DETAIL))),
        "sections": lambda: made.setdefault("sections", write_extract_sections(
            batch, summary, history, dispositions, run_dir, opts)),
        "review": lambda: made.setdefault("bundle", write_review_bundle(batch, summary, dispositions, run_dir, opts)),
        "outbox": lambda: delivery.outbox(manifest, spec.name, opts.test_mode,
                                          opts.test_email).write.parquet(outbox_path),
    }
    if has_dispositions:
        jobs["disposition_csv"] = lambda: _csv(dispositions.orderBy("Identifier", "Disposition"),
                                               os.path.join(run_dir, "disposition_summary.csv"))
    run_concurrently(jobs)
    outbox = spark.read.parquet(outbox_path)
    return {"summary": summary, "bundle": _with_detail(made["bundle"], made["rows"]), "outbox": outbox,
            "batch": batch.enriched, "files": made["rows"].unionByName(made["sections"]), "run_dir": run_dir}


def cgm_report_run(spark: SparkSession, base_dir: str, opts: RunOptions | None = None) -> DataFrame:
    """Run the CGM report over all landed CGM workbooks; returns the center summary."""
    return run_report(spark, base_dir, "cgm", opts)["summary"]


def medadv_report_run(spark: SparkSession, base_dir: str,
                      opts: RunOptions | None = None) -> DataFrame:
    """Run the Med Advantage report over all landed workbooks; returns the center summary."""
    return run_report(spark, base_dir, "medadv", opts)["summary"]


def ecp_report_run(spark: SparkSession, base_dir: str, opts: RunOptions | None = None) -> DataFrame:
    """Run the ECP report over all landed call CSV files; returns the center summary."""
    return run_report(spark, base_dir, "ecp", opts)["summary"]


def write_extracts(spark: SparkSession, base_dir: str, report_key: str, opts: RunOptions,
                   run_dir: str) -> tuple[ReportBatch, DataFrame, DataFrame]:
    """Write every center's redacted extract and sections; returns the batch, its numbered rows and the files."""
    batch = materialize(build_batch(spark, base_dir, report_key), os.path.join(run_dir, "batch"))
    summary = _parquet(report_summary(batch, opts.cc), os.path.join(run_dir, "summary"))
    dispositions = summ.disposition_summary(batch.enriched, batch.roles.get("disposition"))
    history = extracts.batch_history(typed_center_log(read_table(spark, base_dir, "center_logs")), summary,
                                     batch.spec.name)
    numbered = extract_rows(batch)
    files = run_concurrently({
        "rows": lambda: write_center_rows(batch, numbered, run_dir, (LEADS,)),
        "sections": lambda: write_extract_sections(batch, summary, history, dispositions, run_dir, opts)})
    return batch, numbered, files["rows"].unionByName(files["sections"])


def center_exports(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                   opts: RunOptions | None = None, run_dir: str | None = None) -> DataFrame:
    """Write every center's redacted extract and sections; returns the extracts' rows."""
    run_dir = run_dir or new_run_dir(spark, f"{report_key}_exports")
    batch, numbered, _ = write_extracts(spark, base_dir, report_key, opts or RunOptions(), run_dir)
    kept = extracts.export_columns(batch.upload_cols, batch.spec, batch.roles, batch.payable_added)
    return numbered.select("Identifier", "position", *kept)


def extract_sizes(spark: SparkSession, base_dir: str, opts: RunOptions | None = None,
                  run_dir: str | None = None) -> DataFrame:
    """Write the extracts of all reports; rows and bytes of each, to see which fit into a message.

    ``rows`` counts leads or calls, ``bytes`` everything written for the extract,
    its sections included.
    """
    run_dir = run_dir or new_run_dir(spark, "extract_sizes")
    written = run_concurrently({key: lambda k=key: write_extracts(spark, base_dir, k, opts or RunOptions(), os.path.join(run_dir, k))
                                for key in REPORT_KEYS})
    sizes = []
    for key, (_, _, files) in written.items():
        sizes.append(files.groupBy(F.lit(key).alias("report_key"), "Identifier").agg(
            F.sum(F.when(F.col("output") == LEADS, F.col("rows")).otherwise(0)).alias("rows"), F.sum("bytes").alias("bytes")))
    return reduce(DataFrame.unionByName, sizes)


def admin_review_bundle(spark: SparkSession, base_dir: str, report_key: str = "cgm",
                        opts: RunOptions | None = None) -> DataFrame:
    """Write the reviewer's bundle for one report; one row per table with its row count."""
    opts = opts or RunOptions()
    run_dir = new_run_dir(spark, f"{report_key}_review")
    batch = materialize(build_batch(spark, base_dir, report_key), os.path.join(run_dir, "batch"))
    summary = _parquet(report_summary(batch, opts.cc), os.path.join(run_dir, "summary"))
    dispositions = summ.disposition_summary(batch.enriched, batch.roles.get("disposition"))
    made = run_concurrently({
        "bundle": lambda: write_review_bundle(batch, summary, dispositions, run_dir, opts),
        "detail": lambda: write_center_rows(batch, extract_rows(batch), run_dir, (DETAIL,))})
    return _with_detail(made["bundle"], made["detail"])
