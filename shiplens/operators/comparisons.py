"""Period comparisons: paired daily counts, the paired t-test and the alert statuses.

One plan serves all five comparisons (and any number of run dates):

1. aggregate shipments to (company, day) once, reading only the days some period covers;
2. bring the days of a company together and add to each the counts of the days it can be paired
   with, which lie a fixed number of days earlier for every alert;
3. equi-join the days to the broadcast period calendar (one row per day of each period) and add up,
   in the same task, the two sums of the differences per (run, alert, company), from which t and p
   are column expressions (``shiplens.functions.stats``).

A day belongs to several periods of every run.  These many rows are added up where they arise; every
shuffle carries aggregates, one row per company and day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.functions.stats import paired_t_from_sums, with_student_t_p
from shiplens.operators.periods import RECENCY_DAYS, period_calendar, with_periods
from shiplens.operators.volume import company_lifespan, daily_volume

ALPHA = 0.01

# Status labels of the alert report.
MORE = "Significantly More"
LESS = "Significantly Less"
NO_DIFFERENCE = "No Significant Difference"
NOT_ENOUGH_DATA = "Not Enough Data"
NO_P_VALUE = "No p-value"
ERROR = "Error"

RUN_KEYS = ["as_of", "alert", "company"]


def _span(periods_rows) -> tuple:
    starts = [r[7] for r in periods_rows]
    ends = [r[6] for r in periods_rows]
    return min(starts), max(ends)


def tagged_days(shipments: DataFrame, periods: DataFrame, span) -> DataFrame:
    """Daily counts of each company tagged with every (run, alert, period, day offset) holding the day.

    ``span`` is the (first, last) calendar day of all periods; it becomes a pushed-down filter.
    """
    daily = daily_volume(shipments, span[0], span[1])
    return daily.join(F.broadcast(period_calendar(periods)), on="day")


def period_totals(tagged: DataFrame) -> DataFrame:
    """Count and charge of each company in the recent and previous period of each run and alert."""
    is_recent = F.col("period") == "recent"
    return tagged.groupBy(*RUN_KEYS).agg(
        F.sum(F.when(is_recent, F.col("shipment_count")).otherwise(0)).alias("recent_count"),
        F.sum(F.when(~is_recent, F.col("shipment_count")).otherwise(0)).alias("previous_count"),
        F.sum(F.when(is_recent, F.col("total_charge")).otherwise(0.0)).alias("recent_charge"),
        F.sum(F.when(~is_recent, F.col("total_charge")).otherwise(0.0)).alias("previous_charge"),
    )


def paired_differences(tagged: DataFrame) -> DataFrame:
    """Previous and recent count per day offset, only for offsets where either is non-zero."""
    is_recent = F.col("period") == "recent"
    return tagged.groupBy(*RUN_KEYS, "day_offset").agg(
        F.sum(F.when(~is_recent, F.col("shipment_count")).otherwise(0)).alias("previous_count"),
        F.sum(F.when(is_recent, F.col("shipment_count")).otherwise(0)).alias("recent_count"),
    )


def difference_sums(daily: DataFrame, periods: DataFrame, lags: set[int], runs: list | None = None, within_day: bool = False) -> DataFrame:
    """S1 = sum of (previous - recent) and S2 = sum of its squares, exact, per run, alert and company.

    ``daily`` has one row per ``company`` and ``day`` with ``counts``: the day's count as each of ``runs`` sees it,
    or a single one that holds for all.  ``lags`` are the lags of ``periods``, in days.  The squares are added up as
    those of both counts less twice their product, so a pair needs no row of its own.
    """
    company = Window.partitionBy("company").orderBy(F.unix_date("day"))
    days = daily.select("*", *[F.first("counts").over(company.rangeBetween(-lag, -lag)).alias(f"before_{lag}") for lag in sorted(lags)])
    at = F.array_position(F.array(*map(F.lit, runs)), F.col("as_of")).cast("int") - 1 if runs else F.lit(0)
    calendar = period_calendar(periods, keep=["lag_days"]).where(F.col("day_offset") >= int(within_day)).select(
        "as_of", "alert", "lag_days", "day", (F.col("period") == "recent").alias("recent"), at.alias("at"))
    before = F.coalesce(*[F.when(F.col("lag_days") == lag, F.get(f"before_{lag}", F.col("at"))) for lag in sorted(lags)], F.lit(0))
    tagged = days.join(F.broadcast(calendar), on="day").select(*RUN_KEYS, "recent", F.get("counts", F.col("at")).alias("n"), before.alias("before")).where("n > 0")
    n, both = F.col("n").cast("decimal(19,0)"), F.col("before").cast("decimal(19,0)") * 2
    sums = tagged.groupBy(*RUN_KEYS).agg(
        F.sum(F.when(F.col("recent"), F.col("n")).otherwise(0)).alias("recent_count"),
        F.sum(F.when(~F.col("recent"), F.col("n")).otherwise(0)).alias("previous_count"),
        F.sum((n * F.when(F.col("recent"), n - both).otherwise(n)).cast("decimal(38,0)")).alias("sum_d2"),
    )
    return sums.withColumn("sum_d", (F.col("previous_count") - F.col("recent_count")).cast("decimal(38,0)"))


def alert_results(shipments: DataFrame, periods: DataFrame, period_rows: list[tuple], lifespan: DataFrame | None = None,
                  within_day: bool = False) -> DataFrame:
    """Test result of every non-null company for every (run, alert) of ``periods``.

    Columns: as_of, alert, company, n_days, gated, first_date, last_date, testable,
    recent_count, previous_count, raw_t, raw_p (ignoring the gate), t_stat, p_value (null when the
    gate fails) and status.  ``period_rows`` are the rows ``periods`` was built from.

    ``within_day`` is for runs after midnight whose bounds keep the time of day: shipments count as of
    00:00, so a period's first day holds none, though it stays one of the days tested.
    """
    if lifespan is None:
        lifespan = company_lifespan(shipments)
    daily = daily_volume(shipments, *_span(period_rows)).select("company", "day", F.array("shipment_count").alias("counts"))
    sums = difference_sums(daily, periods, {r[3] for r in period_rows}, within_day=within_day)
    return tested(with_periods(lifespan, period_rows), sums, within_day)


def tested(grid: DataFrame, sums: DataFrame, within_day: bool = False) -> DataFrame:
    """The results of :func:`alert_results` for a grid of companies with lifespan and periods, from :func:`difference_sums`."""
    joined = grid.join(sums, on=RUN_KEYS, how="left")
    zero = F.lit(0).cast("decimal(38,0)")
    sum_d = F.coalesce(F.col("sum_d"), zero)
    sum_d2 = F.coalesce(F.col("sum_d2"), zero)
    raw_t, kind = paired_t_from_sums(F.col("n_days"), sum_d, sum_d2)
    testable = F.coalesce(
        (F.to_date("first_date") <= F.col("previous_start"))
        & (F.to_date("last_date") >= F.date_sub(F.col("recent_end"), RECENCY_DAYS - within_day)),
        F.lit(False),
    )
    recent = F.coalesce(F.col("recent_count"), F.lit(0)).cast("bigint")
    previous = F.coalesce(F.col("previous_count"), F.lit(0)).cast("bigint")
    with_t = joined.select(
        "as_of", "alert", "company", "n_days", "gated", "first_date", "last_date",
        "previous_start", "recent_end",
        kind.alias("_kind"),
        testable.alias("testable"),
        recent.alias("recent_count"),
        previous.alias("previous_count"),
        raw_t.alias("raw_t"),
    )
    tail = with_student_t_p(with_t, "raw_t", F.col("n_days") - 1, "_tail")
    raw_p = F.when(F.col("_kind") == "none", F.lit(None).cast("double")).when(F.col("_kind") == "zero", F.lit(0.0)).otherwise(F.col("_tail"))
    out = tail.select("*", raw_p.alias("raw_p")).drop("_kind", "_tail")
    gate_failed = F.col("gated") & ~F.col("testable")
    significant = F.col("raw_p") < ALPHA
    status = (
        F.when(gate_failed, NOT_ENOUGH_DATA)
        .when(F.col("raw_p").isNull(), F.when(F.col("gated"), NO_P_VALUE).otherwise(NOT_ENOUGH_DATA))
        .when(significant & (F.col("recent_count") > F.col("previous_count")), MORE)
        .when(significant & (F.col("recent_count") < F.col("previous_count")), LESS)
        .when(significant, ERROR)
        .otherwise(NO_DIFFERENCE)
    )
    return out.select(
        "*",
        F.when(~gate_failed, F.col("raw_t")).alias("t_stat"),
        F.when(~gate_failed, F.col("raw_p")).alias("p_value"),
        status.alias("status"),
    )


def daily_pairs(shipments: DataFrame, periods: DataFrame, period_rows: list[tuple], companies: DataFrame) -> DataFrame:
    """One row per company, run, alert and day offset with the previous and recent day's counts."""
    counts = paired_differences(tagged_days(shipments, periods, _span(period_rows)))
    grid = with_periods(companies.select("company"), period_rows).select(
        "company", "as_of", "alert",
        F.posexplode(F.sequence(F.col("previous_start"), F.col("previous_end"))).alias("day_offset", "previous_day"),
        "recent_start",
    ).withColumn("recent_day", F.date_add(F.col("recent_start"), F.col("day_offset")))
    j = grid.join(counts, on=[*RUN_KEYS, "day_offset"], how="left")
    prev = F.coalesce(F.col("previous_count"), F.lit(0)).cast("bigint")
    rec = F.coalesce(F.col("recent_count"), F.lit(0)).cast("bigint")
    return j.select(
        "as_of", "company", "alert", F.col("day_offset").cast("int").alias("day_offset"),
        "previous_day", "recent_day",
        prev.alias("previous_count"), rec.alias("recent_count"), (prev - rec).alias("diff"),
    )


def zero_filled_series(shipments: DataFrame, periods: DataFrame, period_rows: list[tuple], companies: DataFrame) -> DataFrame:
    """Complete daily series (count and charge, 0 on empty days) per company, run, alert and period."""
    tagged = tagged_days(shipments, periods, _span(period_rows)).select(
        "as_of", "alert", "period", "day", "company", "shipment_count", "total_charge"
    )
    grid = period_calendar(with_periods(companies.select("company"), period_rows), keep=["company"]).select(
        "company", "as_of", "alert", "period", "day"
    )
    j = grid.join(tagged, on=["as_of", "alert", "period", "day", "company"], how="left")
    return j.select(
        "as_of", "company", "alert", "period", "day",
        F.coalesce(F.col("shipment_count"), F.lit(0)).cast("bigint").alias("shipment_count"),
        F.coalesce(F.col("total_charge"), F.lit(0.0)).alias("charge"),
    )
