"""Positions of rows in a sorted order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.llm.columns import written


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in the group's order) and ``size`` (rows of the group).

    Rows are dealt out by ranges of ``group`` and ``order``, so a group may span many tasks.  Each task
    numbers its own rows; the counts of the tasks before it, a small table, give the rest.  ``group`` has
    no nulls; ``order`` should tell all rows apart, else equal rows stay in one task.
    """
    keys = [group, *order]
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = written(dealt.withColumn("task", F.shiftright("at", 33)), "places")
    counts = dealt.groupBy(group, "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(group, "task", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return dealt.join(starts, [group, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")
