"""Shipment-volume views: lifespans, roll-ups, daily / weekly / monthly volumes, ranks and mixes."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.functions.dates import as_date, calendar_day, iso_week, iso_week_year
from shiplens.functions.text import mode_key, name_key
from shiplens.operators import ranking as R
from shiplens.operators import volume as V
from shiplens.operators.materialize import checkpointed
from shiplens.operators.ordering import numbered
from shiplens.plans import DEFAULT_AS_OF
from shiplens.session import run_folder
from shiplens.sources import tables
from shiplens.sources.files import write_csv


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct non-null company name (exact text)."""
    return V.distinct_companies(tables.shipments(spark, data_dir))


def company_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last shipment time of every company over all history."""
    return V.company_lifespan(tables.shipments(spark, data_dir))


def shipments_with_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment row with its company's first and last shipment time."""
    return V.with_lifespan(tables.shipments(spark, data_dir))


def company_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment count and charge per company and calendar day over all history."""
    return V.daily_volume(tables.shipments(spark, data_dir))


def company_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per company and supplied week number over all history."""
    return V.weekly_counts(tables.shipments(spark, data_dir))


def company_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment count and charge per company and calendar month."""
    return V.monthly_volume(tables.shipments(spark, data_dir))


def shipments_in_date_range(spark: SparkSession, data_dir: str, start=_dt.date(2024, 6, 1), end=_dt.date(2024, 6, 30)) -> DataFrame:
    """Shipment rows generated on a calendar day from ``start`` to ``end`` inclusive."""
    return V.within_days(tables.shipments(spark, data_dir), start, end)


def latest_two_weeks(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Each company's two highest supplied week numbers among rows dated in ``year``, with row counts."""
    return V.latest_weeks(tables.shipments(spark, data_dir), year, 2)


def company_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime totals per company: count, charge, first/last time, earliest mode, latest week."""
    return V.company_rollup(tables.shipments(spark, data_dir))


def company_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1-3 of every company's lifetime count against the exact 1/3 and 2/3 quantiles.

    The counts (one row per company) are materialised once: the cut points and the ranking both
    read them, so the shipment history is scanned once.
    """
    return R.volume_rank(checkpointed(V.lifetime_counts(tables.shipments(spark, data_dir))))


def approx_volume_rank(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Volume rank with approximate cut points, for very many companies."""
    return R.approx_volume_rank(checkpointed(V.lifetime_counts(tables.shipments(spark, data_dir))), accuracy=accuracy)


def shipment_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, 1/3, 2/3 and maximum of lifetime shipment counts across companies."""
    return R.count_quantiles(checkpointed(V.lifetime_counts(tables.shipments(spark, data_dir))))


def bill_of_lading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bill-of-lading records: six named fields per shipment row."""
    s = tables.shipments(spark, data_dir)
    return s.select(
        F.col("bol").cast("string"), F.col("company").cast("string"), F.col("mode").cast("string"),
        F.col("cleaned_carrier").cast("string"), F.col("charge").cast("double"), F.col("total_weight").cast("double"),
    )


def company_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's shipment count, share and charge by normalised transport mode."""
    s = tables.shipments(spark, data_dir).where(F.col("company").isNotNull())
    mix = s.groupBy("company", mode_key(F.col("mode")).alias("mode_key")).agg(
        V.shipment_count().alias("shipment_count"), V.charge_total().alias("total_charge")
    )
    # The window runs over the aggregate: at most one row per mode for each company.
    total = F.sum("shipment_count").over(Window.partitionBy("company"))
    share = F.when(total > 0, F.col("shipment_count") / total)
    return mix.select("company", "mode_key", "shipment_count", share.alias("share"), "total_charge")


def carrier_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, charge and weight per carrier and ISO week of the shipment date."""
    s = tables.shipments(spark, data_dir).where(
        F.col("cleaned_carrier").isNotNull() & F.col("date_generated").isNotNull()
    )
    day = calendar_day(F.col("date_generated"))
    return s.groupBy(
        "cleaned_carrier", iso_week_year(day).cast("int").alias("iso_year"), iso_week(day).cast("int").alias("iso_week")
    ).agg(
        V.shipment_count().alias("shipment_count"),
        V.charge_total().alias("total_charge"),
        F.coalesce(F.sum("total_weight"), F.lit(0.0)).alias("total_weight"),
    )


def monthly_yoy_growth(spark: SparkSession, data_dir: str, first_month=_dt.date(2022, 7, 1), last_month=_dt.date(2024, 6, 1)) -> DataFrame:
    """Each company's monthly count against the same month a year earlier, from ``first_month`` to ``last_month``."""
    lo, hi = as_date(first_month), as_date(last_month)
    first, last = _dt.date(lo.year - 1, lo.month, 1), hi + _dt.timedelta(days=31)  # what lies beyond ``hi``'s month is dropped below
    covered = V.within_days(tables.shipments(spark, data_dir), first, last)
    monthly = V.monthly_volume(covered)
    # Each month counts for itself and for the same month a year later.
    count, none = F.col("shipment_count"), F.lit(0).cast("bigint")
    uses = F.array(F.struct(F.col("month"), count.alias("now"), none.alias("before")),
                   F.struct(F.add_months("month", 12).alias("month"), none.alias("now"), count.alias("before")))
    used = monthly.select("company", F.inline(uses)).where(F.col("month").between(F.lit(lo), F.lit(hi)))
    out = used.groupBy("company", "month").agg(F.sum("now").alias("shipment_count"), F.sum("before").alias("prior_count"))
    growth = F.when(F.col("prior_count") > 0, (F.col("shipment_count") - F.col("prior_count")) / F.col("prior_count"))
    return out.where((F.col("shipment_count") > 0) | (F.col("prior_count") > 0)).withColumn("growth", growth)


def top_companies_by_charge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Companies with the highest total charge over the 365 days before ``as_of``; ties share a rank.

    The k-th largest total comes from a distributed top-k (at most k rows per partition reach the
    final merge); only companies at or above it are ranked.
    """
    run = as_date(as_of)
    s = V.within_days(tables.shipments(spark, data_dir), run - _dt.timedelta(days=365), run - _dt.timedelta(days=1))
    # Saved, so that both uses see the same sums: doubles depend on the order in which they are added.
    totals = checkpointed(s.where(F.col("company").isNotNull()).groupBy("company").agg(V.charge_total().alias("total_charge")))
    kth = totals.orderBy(F.col("total_charge").desc()).limit(k).agg(F.min("total_charge").alias("_kth"))
    top = totals.where(F.col("total_charge") >= kth.scalar())
    rank = F.rank().over(Window.orderBy(F.col("total_charge").desc()))
    return top.select("company", "total_charge", rank.cast("int").alias("rank")).where(F.col("rank") <= k)


def approx_distinct_bols(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Approximate distinct bills of lading per company.

    HyperLogLog sketches of up to ``2 ** log_size`` registers (14: a relative error of about 0.8%), which
    take little room for companies with few bills.
    """
    s = tables.shipments(spark, data_dir).where(F.col("company").isNotNull())
    bill = F.when(F.col("bol").isNotNull(), F.xxhash64("bol"))  # sketches leave out empty text, hashes don't
    return s.groupBy("company").agg(F.hll_sketch_estimate(F.hll_sketch_agg(bill, log_size)).cast("bigint").alias("distinct_bols"))


def shipment_history_export(spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023) -> DataFrame:
    """The whole history in date order, numbered from 1, as files to read from top to bottom.

    Equal dates are ordered by company, bill, mode, charge and week; nulls come last.  Below
    ``output_dir`` (default: a new run folder under the session's checkpoint folder) it writes
    ``shipments``, and ``latest_weeks`` with each company's two latest weeks of ``year``, newest first.
    The names of the CSV files follow the order of the rows.
    """
    ship = tables.shipments(spark, data_dir)
    columns = ["company", "bol", "mode", "charge", "date_generated", "week_num"]
    order = ["date_generated", "company", "bol", "mode", "charge", "week_num"]
    history = numbered(ship.select(*columns), [F.asc_nulls_last(c) for c in order]).select("position", *columns)
    output_dir = output_dir or run_folder(spark, "shipment-history")
    write_csv(history, os.path.join(output_dir, "shipments"))
    write_csv(V.latest_weeks(ship, year, 2).orderBy("company", F.desc("week_num")), os.path.join(output_dir, "latest_weeks"))
    return history


def approx_charge_quantiles_by_mode(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of charge per normalised mode."""
    s = tables.shipments(spark, data_dir).where(F.col("mode").isNotNull() & F.col("charge").isNotNull())
    s = s.select(mode_key(F.col("mode")).alias("mode_key"), "charge")
    agg = s.groupBy("mode_key").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("charge", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select("mode_key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def unassigned_active_companies_from(shipments: DataFrame, assigned: DataFrame, as_of) -> DataFrame:
    run = as_date(as_of)
    s = shipments.where(F.col("company").isNotNull())
    recent = V.within_days(s, run - _dt.timedelta(days=30), run - _dt.timedelta(days=1))
    active = recent.groupBy("company").agg(V.shipment_count().alias("recent_count")).where(F.col("recent_count") > 0)
    named = assigned.where(F.col("sales_rep") != "Unassigned").select("company")
    lifetime = V.lifetime_counts(s)
    return active.join(named, on="company", how="left_anti").join(lifetime, on="company").select(
        "company", "recent_count", "shipment_count"
    )


def silent_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers silent for longer than their longest pause within the last 365 days.

    Spellings that differ only in case or white space are one customer.  At most 365 days are gathered for each.
    """
    run = as_date(as_of)
    rows = V.within_days(tables.shipments(spark, data_dir), run - _dt.timedelta(days=365), run - _dt.timedelta(days=1))
    named = rows.where("company is not null and bol is not null").groupBy("company", calendar_day(F.col("date_generated")).alias("day")).agg(F.lit(1))
    days = named.groupBy(name_key(F.col("company")).alias("name_key")).agg(F.array_sort(F.collect_set("day")).alias("days"))
    gaps = F.zip_with(F.slice("days", 2, F.size("days")), F.slice("days", 1, F.size("days") - 1), F.datediff)
    found = days.where(F.size("days") > 1).select(
        "name_key", F.element_at("days", -1).alias("last_day"), F.datediff(F.lit(run), F.element_at("days", -1)).alias("days_silent"),
        F.array_max(gaps).alias("longest_gap"), F.size("days").alias("shipping_days"))
    return found.where("days_silent > longest_gap")
