"""Stored totals of shipments, from which a report of any run date can be made.

A row counts for a run from the day after it was loaded on.  Totals are therefore kept per company, shipment
day and day of loading; they add up in any order, also across loads, and are far fewer than the rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.functions.dates import calendar_day
from shiplens.operators import periods as P

TOTALS_SCHEMA = (
    "company string, day date, loaded_day date, shipment_count bigint, total_charge double, first_date timestamp_ntz, last_date timestamp_ntz, "
    "first_mode struct<date: timestamp_ntz, mode: string>, last_week struct<date: timestamp_ntz, week_num: int>"
)
_KEYS = ["company", "day", "loaded_day"]


def _merged() -> list[Column]:
    return [F.sum("shipment_count").alias("shipment_count"), F.sum("total_charge").alias("total_charge"), F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"), F.min("first_mode").alias("first_mode"), F.max("last_week").alias("last_week")]


def shipment_totals(shipments: DataFrame) -> DataFrame:
    """One row per non-null company, shipment day (null without a date) and day of loading."""
    date = F.col("date_generated")
    mode = F.when(date.isNotNull() & F.col("mode").isNotNull(), F.struct(date.alias("date"), "mode"))
    week = F.when(date.isNotNull() & F.col("week_num").isNotNull(), F.struct(date.alias("date"), "week_num"))
    return shipments.where(F.col("company").isNotNull()).groupBy("company", calendar_day(date).alias("day"), F.to_date("loaded_at").alias("loaded_day")).agg(
        F.count("bol").alias("shipment_count"), F.coalesce(F.sum("charge"), F.lit(0.0)).alias("total_charge"), F.min(date).alias("first_date"),
        F.max(date).alias("last_date"), F.min(mode).alias("first_mode"), F.max(week).alias("last_week"))


def _first_run(run_dates: list[_dt.date]) -> Column:
    """The first run that sees a row, null if none does."""
    seen = F.lit(None).cast("date")
    for run in sorted(run_dates, reverse=True):
        seen = F.when(F.col("loaded_day") < F.lit(run), F.lit(run)).otherwise(seen)
    return seen.alias("seen")


def rollups_at(totals: DataFrame, run_dates: list[_dt.date]) -> DataFrame:
    """The lifetime roll-up of every company as each run (``as_of``) sees it.

    Totals are first added up per first run that sees them, and only those few rows are repeated for later runs.
    """
    runs = F.array(*[F.lit(d) for d in sorted(run_dates)])
    seen = totals.select("*", _first_run(run_dates)).where("seen is not null").groupBy("company", "seen").agg(*_merged())
    each = seen.select("*", F.explode(F.filter(runs, lambda d: d >= F.col("seen"))).alias("as_of"))
    merged = each.groupBy("as_of", "company").agg(*_merged())
    return merged.select("as_of", "company", "shipment_count", "total_charge", "first_date", "last_date", F.col("first_mode.mode").alias("mode"), "last_week.week_num")


def daily_counts_at(totals: DataFrame, run_dates: list[_dt.date]) -> DataFrame:
    """Per company and day of any alert period, ``counts``: the day's shipments as each run sees them, in the order of ``run_dates``."""
    first, last = P.date_span(run_dates)
    seen = [F.coalesce(F.sum(F.when(F.col("loaded_day") < F.lit(run), F.col("shipment_count"))), F.lit(0)) for run in run_dates]
    days = totals.where(F.col("day").between(F.lit(first), F.lit(last))).select("company", "day", "loaded_day", "shipment_count")
    # Totals are few for each company, and later steps need its days together.
    return days.repartition("company").groupBy("company", "day").agg(F.array(*seen).alias("counts"))
