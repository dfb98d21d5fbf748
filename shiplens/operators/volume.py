"""Per-customer volume aggregates over the shipment fact table.

All aggregates here are plain ``groupBy`` aggregations, so Spark combines map-side before the
shuffle: a customer holding a large share of the rows sends one partial row per map task, not
its raw rows.  A shipment counts when its bill of lading is present; repeated rows count each
time; an empty charge sum is 0.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.functions.dates import as_date, calendar_day, month_start


def ts_literal(day: _dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal (folds to a constant, so it is pushed down)."""
    return F.lit(as_date(day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def shipment_count() -> Column:
    return F.count("bol")


def charge_total(col: str = "charge") -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def within_days(df: DataFrame, start, end, ts_col: str = "date_generated") -> DataFrame:
    """Rows whose timestamp falls on a calendar day from ``start`` to ``end`` inclusive.

    Written as a half-open timestamp range so Parquet row groups outside it are skipped.
    """
    lo = ts_literal(start)
    hi = ts_literal(as_date(end) + _dt.timedelta(days=1))
    return df.where((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def distinct_companies(shipments: DataFrame) -> DataFrame:
    """Every distinct non-null company (exact text)."""
    return shipments.select("company").where(F.col("company").isNotNull()).distinct()


def company_lifespan(shipments: DataFrame) -> DataFrame:
    """First and last non-null shipment time of every non-null company, over all history."""
    return (
        shipments.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.min("date_generated").alias("first_date"), F.max("date_generated").alias("last_date"))
    )


def with_lifespan(shipments: DataFrame, lifespan: DataFrame | None = None) -> DataFrame:
    """Every shipment row with its company's first and last shipment time (null company: null).

    A join against the per-company aggregate rather than a window: a window would gather all
    rows of the largest customer in one task, while the aggregate is combined map-side and, one
    row per company, is broadcast after a size check so the shipment rows are not shuffled.
    """
    from shiplens.operators.joins import small_side

    if lifespan is None:
        lifespan = company_lifespan(shipments)
    return shipments.join(small_side(lifespan), on="company", how="left").select(*shipments.columns, "first_date", "last_date")


def daily_volume(shipments: DataFrame, start=None, end=None) -> DataFrame:
    """Shipment count and charge per (company, calendar day); optional inclusive day range."""
    df = shipments.where(F.col("company").isNotNull() & F.col("date_generated").isNotNull())
    if start is not None and end is not None:
        df = within_days(df, start, end)
    return df.groupBy("company", calendar_day(F.col("date_generated")).alias("day")).agg(
        shipment_count().alias("shipment_count"), charge_total().alias("total_charge")
    )


def monthly_volume(shipments: DataFrame) -> DataFrame:
    """Shipment count and charge per (company, first day of the calendar month)."""
    df = shipments.where(F.col("company").isNotNull() & F.col("date_generated").isNotNull())
    return df.groupBy("company", month_start(F.col("date_generated")).alias("month")).agg(
        shipment_count().alias("shipment_count"), charge_total().alias("total_charge")
    )


def weekly_counts(shipments: DataFrame) -> DataFrame:
    """Rows per company and supplied week number (every row counts, bill or not)."""
    return (
        shipments.where(F.col("company").isNotNull() & F.col("week_num").isNotNull())
        .groupBy("company", "week_num")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def latest_weeks(shipments: DataFrame, year: int, keep: int = 2) -> DataFrame:
    """Per company, the ``keep`` highest supplied week numbers among rows dated in ``year``.

    The window runs over the small per-(company, week) aggregate; ``row_number`` with a
    ``<= keep`` filter is planned as a window group limit.
    """
    in_year = within_days(shipments, _dt.date(year, 1, 1), _dt.date(year, 12, 31))
    counts = weekly_counts(in_year).withColumnRenamed("row_count", "shipment_count")
    w = Window.partitionBy("company").orderBy(F.col("week_num").desc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= keep).drop("_rn")


def company_rollup(shipments: DataFrame) -> DataFrame:
    """Lifetime totals per company (exact text).

    ``mode`` is the non-null mode of the earliest-dated row that has one and ``week_num`` the
    non-null week of the latest-dated row that has one; ``min_by``/``max_by`` with a null-masked
    ordering skip rows without a value or a date, and need no sort.  Of rows at the same time the first mode
    in order and the highest week count.
    """
    date = F.col("date_generated")
    return (
        shipments.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(
            shipment_count().alias("shipment_count"),
            charge_total().alias("total_charge"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.min_by("mode", F.when(F.col("mode").isNotNull() & date.isNotNull(), F.struct(date, "mode"))).alias("mode"),
            F.max_by("week_num", F.when(F.col("week_num").isNotNull() & date.isNotNull(), F.struct(date, "week_num"))).alias("week_num"),
        )
    )


def lifetime_counts(shipments: DataFrame) -> DataFrame:
    """Shipments (non-null bills) per distinct non-null company over all history; can be 0."""
    return (
        shipments.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(shipment_count().alias("shipment_count"))
    )
