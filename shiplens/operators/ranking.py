"""Customer volume rank against the one-third and two-thirds quantiles of lifetime counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.operators.quantiles import approx_quantiles, at_or_above, exact_quantiles, scalar_row

# Rank cut points: the 1/3 and 2/3 quantiles; the extremes are reported alongside.
RANK_CUTS = {"c1": (1, 3), "c2": (2, 3)}
COUNT_QUANTILES = {"q0": (0, 1), "q1_3": (1, 3), "q2_3": (2, 3), "q1": (1, 1)}


def volume_rank(counts: DataFrame, count_col: str = "shipment_count") -> DataFrame:
    """Add ``volume_rank``: 1 when the count reaches the 2/3 quantile, 2 when it reaches the 1/3, else 3.

    Ties share a rank and equal counts everywhere rank 1.  The cut points are one row, read as a
    scalar subquery; comparisons are exact (see :func:`at_or_above`).
    """
    staged = counts.select("*", scalar_row(exact_quantiles(counts, count_col, RANK_CUTS)).alias("_cuts"))
    c, cuts = F.col(count_col), F.col("_cuts")
    rank = F.when(at_or_above(c, "c2", cuts), 1).when(at_or_above(c, "c1", cuts), 2).otherwise(3)
    return staged.select(*counts.columns, rank.cast("int").alias("volume_rank"))


def volume_rank_per_run(counts: DataFrame, count_col: str = "shipment_count") -> DataFrame:
    """As :func:`volume_rank`, with the cut points of each run date (``as_of``); there is one row of them per run."""
    cuts = exact_quantiles(counts, count_col, RANK_CUTS, ["as_of"]).drop("n", *RANK_CUTS)
    c = F.col(count_col)
    rank = F.when(at_or_above(c, "c2"), 1).when(at_or_above(c, "c1"), 2).otherwise(3)
    return counts.join(F.broadcast(cuts), "as_of").select(*counts.columns, rank.cast("int").alias("volume_rank"))


def approx_volume_rank(counts: DataFrame, count_col: str = "shipment_count", accuracy: int = 10_000) -> DataFrame:
    """As :func:`volume_rank` with cut points from the bounded-memory ``percentile_approx`` sketch."""
    staged = counts.select("*", scalar_row(approx_quantiles(counts, count_col, RANK_CUTS, accuracy=accuracy)).alias("_cuts"))
    c, cuts = F.col(count_col), F.col("_cuts")
    rank = F.when(c >= cuts["c2"], 1).when(c >= cuts["c1"], 2).otherwise(3)
    return staged.select(*counts.columns, rank.cast("int").alias("volume_rank"))


def count_quantiles(counts: DataFrame, count_col: str = "shipment_count") -> DataFrame:
    """Minimum, 1/3, 2/3 and maximum quantiles of the counts (one row)."""
    return exact_quantiles(counts, count_col, COUNT_QUANTILES).select(*COUNT_QUANTILES)
