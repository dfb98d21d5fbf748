"""Trend jobs: per-company straight-line trend, its label, and a one-month forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.operators import trend as T
from shiplens.operators.volume import distinct_companies
from shiplens.plans import DEFAULT_AS_OF
from shiplens.sources import tables


def company_volume_trend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """OLS line through each company's daily counts of the 365 days before ``as_of``."""
    fitted = T.fit(T.trend_sums(tables.shipments(spark, data_dir), as_of))
    return fitted.select("company", "slope", "intercept", "r2", "mean_daily")


def overall_trend_label(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every company's overall trend over the last year: Growing, Declining, Stable or Not Enough Data.

    Growing and Declining need a slope significantly different from 0 (two-sided t-test, 1%);
    companies without rows in the year are Not Enough Data.
    """
    ship = tables.shipments(spark, data_dir)
    labelled = T.trend_label(T.fit(T.trend_sums(ship, as_of)))
    all_companies = distinct_companies(ship)
    j = all_companies.join(labelled, on="company", how="left")
    return j.select(
        "company", "slope", "mean_daily", "slope_p_value",
        F.coalesce(F.col("trend"), F.lit(T.NO_DATA)).alias("trend"),
    )


def company_volume_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, horizon_days: int = 30) -> DataFrame:
    """Expected shipments of every company in the ``horizon_days`` from ``as_of``."""
    return T.forecast(tables.shipments(spark, data_dir), as_of, horizon_days)
