"""Numbering rows within groups without sending a group to one task.

A window partitioned by the group key puts every row of a group in a single
task, which stalls when one center holds a large share of the rows. Here the
rows are range-partitioned on the full sort order instead (a large group is
spread over many tasks), numbered within each task, and shifted by the
counts of the same group in earlier tasks. The small per-task count table is
the only extra data moved.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Larger groups are shared by several tasks, in blocks of this many rows.
BLOCK_ROWS = 100_000


def shuffle_width(df: DataFrame) -> int:
    """Partitions for a sort or spread of ``df``: the session's shuffle width.

    ``spark.sql.shuffle.partitions`` is sized to the data of a run; reading it
    plans nothing and runs no job.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder, read back.

    Cuts lineage like a reliable checkpoint and survives lost executors, but
    computes ``df`` once: an eager checkpoint runs the last stage twice (to
    count, then to save), which for a sorted batch means sorting it twice.
    """
    from centerline.session import checkpoint_root

    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "stored", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                         name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n within each group, following ``order``.

    ``order`` must make the order total (end with a unique key). The sorted,
    numbered rows are stored in the shared checkpoint folder so that both
    passes see identical task boundaries, also after a lost executor.
    """
    keys = [F.col(c) for c in group_cols]
    # An explicit partition count keeps the sorted rows spread over at least
    # the shuffle width, however small the data; later per-group writes then
    # run in parallel.
    parts = shuffle_width(df)
    ranked = (df.repartitionByRange(parts, *keys, *order)
                .sortWithinPartitions(*keys, *order)
                .withColumn("_task", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id()))
    ranked = stored(ranked, "numbered")
    per_task = (ranked.groupBy(*group_cols, "_task")
                      .agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(per_task.drop("_n"), [*group_cols, "_task"], "inner")
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1)
                                 .cast("bigint"))
    return numbered.drop("_task", "_seq", "_first", "_offset")


def number_by_group_size(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                         name: str = "position") -> DataFrame:
    """The same numbers, for tables with very many small groups, in one shuffle.

    A group of up to ``BLOCK_ROWS`` rows is numbered by the task that gets it;
    only larger ones take the sort over all tasks. The result is dealt over the
    shuffle width by whole groups, large ones by blocks, and every task holds its
    rows by group and number. Group columns may not be null.
    """
    keys = [F.col(c) for c in group_cols]
    columns = [*group_cols, *(c for c in df.columns if c not in group_cols), name]
    large = stored(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK_ROWS)
                     .select(*group_cols), "large-groups")
    none = large.isEmpty()
    small = df if none else df.join(F.broadcast(large), [*group_cols], "left_anti")
    numbered = small.repartition(shuffle_width(df), *keys).withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")).select(*columns)
    if none:
        return numbered
    rest = number_within_groups(df.join(F.broadcast(large), [*group_cols], "left_semi"), group_cols, order, name)
    return numbered.unionByName(rest.repartition(shuffle_width(df), *keys, F.floor(F.col(name) / BLOCK_ROWS))
                                    .sortWithinPartitions(*keys, name))


def opens_block(name: str = "position") -> Column:
    """Whether a row is the first of its group or of a block of it, by its number."""
    return (F.col(name) == 1) | (F.col(name) % BLOCK_ROWS == 0)


def top_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                  name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    The rank filter lets Spark cut each group to ``k`` rows inside every
    task before the shuffle, so a large group moves at most ``k`` rows per
    task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w).cast("bigint"))
              .where(F.col(name) <= k))


def first_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows overall, numbered 1..n (a top-n sort, no full sort)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast("bigint"))


def prefix_count(df: DataFrame, order: Sequence[Column], flag: Column,
                 name: str = "before") -> DataFrame:
    """Add ``name`` = number of earlier rows (in ``order``) where ``flag`` holds.

    Same scheme as ``number_within_groups``: a global range-partitioned sort,
    per-task totals, and offsets from the small table of task totals.
    """
    parts = shuffle_width(df)
    ranked = stored(df.withColumn("_flag", F.when(flag, 1).otherwise(0))
                      .repartitionByRange(parts, *order).sortWithinPartitions(*order)
                      .withColumn("_task", F.spark_partition_id())
                      .withColumn("_seq", F.monotonically_increasing_id()), "prefix")
    totals = ranked.groupBy("_task").agg(F.sum("_flag").alias("_s"))
    earlier_tasks = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_s").over(earlier_tasks), F.lit(0)))
    within = Window.partitionBy("_task").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    out = (ranked.withColumn("_in", F.coalesce(F.sum("_flag").over(within), F.lit(0)))
                 .join(F.broadcast(totals.select("_task", "_off")), "_task"))
    return (out.withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
               .drop("_flag", "_task", "_seq", "_off", "_in"))
