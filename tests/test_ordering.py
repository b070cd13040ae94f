"""Numbering within groups matches a window row_number, also with a dominant key."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from centerline.operators import ordering
from centerline.operators.ordering import number_by_group_size, number_within_groups


def test_matches_row_number_with_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 30)}", rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = number_within_groups(df, ["g"], order)
    ref = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    a = sorted((r.g, r.id, r.position) for r in ours.collect())
    b = sorted((r.g, r.id, r.position) for r in ref.collect())
    assert a == b


def test_global_numbering_without_groups(spark):
    df = spark.createDataFrame([(i,) for i in range(100, 0, -1)], "v int").repartition(4)
    got = sorted((r.v, r.position) for r in number_within_groups(df, [], [F.col("v")]).collect())
    assert got == [(v, v) for v in range(1, 101)]


def test_small_groups_are_numbered_in_one_task_and_large_ones_in_several(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 100)
    rows = [("hot" if i % 2 else f"k{i % 37}", i * 7919 % 1000, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "v string, g int, id int").select("id", F.col("g").alias("v"), F.col("v").alias("g"))
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = number_by_group_size(df, ["g"], order)
    ref = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert ours.columns == ["g", "id", "v", "position"]
    assert sorted(ours.collect()) == sorted(ref.select(*ours.columns).collect())
    dealt = ours.withColumn("task", F.spark_partition_id()).groupBy("g").agg(F.count_distinct("task").alias("n"))
    tasks = {r.g: r.n for r in dealt.collect()}
    assert tasks.pop("hot") > 1 and set(tasks.values()) == {1}
