"""Total order of a large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.operators.materialize import checkpointed

_ROW_BITS = 33  # of an id from monotonically_increasing_id; the partition's number is above them


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` sorted by ``order``, with ``position`` numbering its rows from 1 without gaps.

    Rows are sorted in ranges, each in its own task, and the sorted table is saved.  Only the sizes of
    the ranges, a row for each task, are added up in one place.
    """
    saved = checkpointed(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", _ROW_BITS)
    sizes = saved.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    placed = saved.join(F.broadcast(starts), part == F.col("_part"))
    position = F.col("_before") + F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1
    return placed.select(position.alias("position"), *df.columns)
