"""A reporting day, message outbox, batch ids and sales to several centers."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from centerline.plans import reports
from centerline.sources.sinks import append_once, read_batches
from tests.conftest import data_dir


def test_batch_ids_keep_their_text(spark, tmp_path):
    for batch in ("007", "7"):
        append_once(spark.range(1).select(F.lit(f"rows of {batch}").alias("what")), str(tmp_path), batch)
    assert {tuple(r) for r in read_batches(spark, str(tmp_path)).collect()} == {("rows of 007", "007"), ("rows of 7", "7")}


def test_outbox_is_written_with_own_templates(spark, tmp_path):
    got = reports.outbox_messages(spark, data_dir("sf0.001"), text_template="{center}: {total_rows}",
                                  html_template="<b>{identifier}</b>", run_dir=str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "outbox")).collect()
    assert sorted(got.collect()) == sorted(written) and written
    totals = {r.Identifier: r.TotalRows for r in reports.report_run_summary(spark, data_dir("sf0.001"), "cgm").collect()}
    assert all(r.BodyText.endswith(f": {totals[r.Identifier]}") and r.BodyHtml.startswith("<b>") for r in written)
