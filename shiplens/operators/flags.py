"""Account flags: tenure tiers, interquartile margin outliers and the flag report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiplens.functions.tiers import NEW_TIER_2, NEW_TIER_3, tenure_tier, tier_change_flag
from shiplens.operators.quantiles import approx_quantiles, exact_quantiles, scalar_row

QUARTILES = {"q1": (1, 4), "q3": (3, 4)}
FENCE_FACTOR = 1.5


def with_tiers(accounts: DataFrame, months_col: str = "active_months") -> DataFrame:
    m = F.col(months_col)
    return accounts.select("*", tenure_tier(m).alias("tier_status"), tier_change_flag(m).alias("flagged_tier"))


def _fences(q: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "n", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - FENCE_FACTOR * iqr).alias("lower_fence"),
        (F.col("q3") + FENCE_FACTOR * iqr).alias("upper_fence"),
    )


def iqr_fences(df: DataFrame, value_col: str, group_cols=()) -> DataFrame:
    """Exact quartiles, IQR and fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR`` (per group if given)."""
    q = exact_quantiles(df, value_col, QUARTILES, group_cols)
    g = list(group_cols)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *g, "n", "q1", "q3", iqr.alias("iqr"),
        (F.col("q1") - FENCE_FACTOR * iqr).alias("lower_fence"),
        (F.col("q3") + FENCE_FACTOR * iqr).alias("upper_fence"),
    )


def approx_iqr_fences(df: DataFrame, value_col: str, accuracy: int = 10_000) -> DataFrame:
    return _fences(approx_quantiles(df, value_col, QUARTILES, accuracy=accuracy))


def _with_outlier_flag(df: DataFrame, value_col: str, fences: DataFrame) -> DataFrame:
    """``df`` plus ``_outlier``: strictly outside the fences of the one-row ``fences`` table.

    The fences are read once as a scalar subquery into a column, then compared.
    """
    staged = df.select("*", scalar_row(fences.select("lower_fence", "upper_fence")).alias("_fences"))
    v, f = F.col(value_col), F.col("_fences")
    outside = (v.isNotNull() & ~F.isnan(v)) & ((v < f["lower_fence"]) | (v > f["upper_fence"]))
    return staged.select(*df.columns, F.coalesce(outside, F.lit(False)).alias("_outlier"))


def outliers(df: DataFrame, value_col: str, fences: DataFrame) -> DataFrame:
    """Rows strictly outside the fences (a value on a fence is not an outlier); nulls and NaN never are."""
    return _with_outlier_flag(df, value_col, fences).where(F.col("_outlier")).drop("_outlier")


def outlier_column(df: DataFrame, value_col: str, fences: DataFrame, out_col: str) -> DataFrame:
    """Keep every row; ``out_col`` holds the value when it is an outlier, else null."""
    flagged = _with_outlier_flag(df, value_col, fences)
    return flagged.select(*df.columns, F.when(F.col("_outlier"), F.col(value_col)).alias(out_col))


def outlier_summary(outlier_rows: DataFrame, value_col: str) -> DataFrame:
    """Count, largest and smallest outlier (one row; max and min null when there is none)."""
    return outlier_rows.agg(
        F.count(F.lit(1)).alias("outlier_count"),
        F.max(value_col).alias("max_outlier"),
        F.min(value_col).alias("min_outlier"),
    )


def new_tier_rows(flagged: DataFrame) -> DataFrame:
    """Rows that just reached Tier 2 or Tier 3."""
    return flagged.where(F.col("flagged_tier").isin(NEW_TIER_2, NEW_TIER_3))
