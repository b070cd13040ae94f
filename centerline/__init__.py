"""centerline: lead and call reporting on Spark.

The package turns landed lead workbooks and call CSV files into per-center
reports: which rows are payable, which call center supplied them, what each
center is owed, redacted extracts, data-quality reports, a delivery outbox,
and dashboards over the run history. Every operator is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.

Layout:

- ``functions``: column expressions (text cleaning, numbers, times, messages).
- ``sources``: readers for the stored tables and landed uploads, and sinks.
- ``operators``: DataFrame -> DataFrame building blocks of the reports.
- ``plans``: complete jobs that read tables from a folder and compose operators.
- ``streaming``: Structured Streaming versions of the running totals.
"""

__version__ = "0.1.0"
