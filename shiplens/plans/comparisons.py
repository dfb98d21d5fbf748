"""Volume-alert jobs: one function per view of the period comparisons."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.functions.dates import as_date
from shiplens.operators import comparisons as ops
from shiplens.operators import periods as P
from shiplens.operators.materialize import checkpointed
from shiplens.operators.significance import level_changes, with_q_values
from shiplens.operators.volume import company_lifespan, daily_volume, distinct_companies
from shiplens.plans import DEFAULT_AS_OF
from shiplens.sources import tables

ALERT_COLUMNS = ["company", "recent_count", "previous_count", "t_stat", "p_value", "status"]


def alert_period_table(spark: SparkSession, data_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The five rows of period bounds for a run on ``as_of``."""
    return P.period_table(spark, [as_date(as_of)]).drop("as_of")


def _results(spark: SparkSession, data_dir: str, as_of_dates, comparisons=P.COMPARISONS) -> DataFrame:
    rows = P.period_rows([as_date(d) for d in as_of_dates], comparisons)
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    return ops.alert_results(tables.shipments(spark, data_dir), periods, rows)


def alert_results(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every company's result for all five comparisons at ``as_of`` (long form, all test columns)."""
    return _results(spark, data_dir, [as_of])


def _single_alert(spec: P.Comparison):
    def run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
        return _results(spark, data_dir, [as_of], [spec]).select(*ALERT_COLUMNS)

    run.__name__ = "alert_" + spec.name.lower().replace("-", "_").replace(" alert", "").replace(" ", "_")
    run.__doc__ = (
        f"{spec.name}: last {spec.n_days} days against the {spec.n_days} days {spec.lag_days} days earlier, "
        f"one row per company with counts, t, p and status"
        + (" (companies without enough history get 'Not Enough Data')." if spec.gated else ".")
    )
    return run


alert_monthly = _single_alert(P.MONTHLY)
alert_monthly_yoy = _single_alert(P.MONTHLY_YOY)
alert_yoy = _single_alert(P.YOY)
alert_six_monthly = _single_alert(P.SIX_MONTHLY)
alert_three_monthly = _single_alert(P.THREE_MONTHLY)


def paired_ttest_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """t and p of every company for every alert, ignoring the history gate."""
    r = alert_results(spark, data_dir, as_of)
    return r.select(
        "company", "alert", F.col("n_days").cast("int").alias("n_days"), "recent_count", "previous_count",
        F.col("raw_t").alias("t_stat"), F.col("raw_p").alias("p_value"),
    )


def company_alert_statuses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per company and alert with its status."""
    return alert_results(spark, data_dir, as_of).select("company", "alert", "status")


def alert_statuses_at_run_time(spark: SparkSession, data_dir: str, run_time=_dt.datetime(2024, 7, 1, 9)) -> DataFrame:
    """Statuses and counts as a run at this time of day gives them: period bounds keep the time.

    Shipments count as of 00:00 of their day.  A run after midnight therefore finds none on a period's first
    day, and a company's last shipment must be a day younger to pass the history gate.
    """
    rows = P.period_rows([as_date(run_time)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    within_day = isinstance(run_time, _dt.datetime) and run_time.time() > _dt.time()
    results = ops.alert_results(tables.shipments(spark, data_dir), periods, rows, within_day=within_day)
    return results.select("company", "alert", "recent_count", "previous_count", "status")


def alert_false_alarm_control(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: float = 0.01) -> DataFrame:
    """Every test that was made, and whether its finding stands when all tests of its alert are considered.

    Among thousands of unchanged customers some look changed by chance.  ``q_value`` is the share of such
    findings to expect among all that are at least as clear; ``confirmed`` ones stay below ``limit``.
    """
    tests = alert_results(spark, data_dir, as_of).where("p_value is not null").select("company", "alert", "status", "p_value")
    found = with_q_values(checkpointed(tests))
    return found.select("company", "alert", "status", "p_value", "q_value", (F.col("q_value") < limit).alias("confirmed"))


def alert_change_dates(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Since when?  For every customer with a significant alert, the day on which its daily count changed most clearly.

    The two years of the yearly comparison are searched; both levels last 30 days at least.
    """
    n_days, run = P.YOY.n_days + P.YOY.lag_days, as_date(as_of)
    start = run - _dt.timedelta(days=n_days)
    significant = alert_results(spark, data_dir, run).where(F.col("status").isin(ops.MORE, ops.LESS)).select("company").distinct()
    days = daily_volume(tables.shipments(spark, data_dir), start, run - _dt.timedelta(days=1))
    counts = days.select("company", F.datediff("day", F.lit(start)).alias("day"), F.col("shipment_count").alias("n"))
    found = level_changes(counts, checkpointed(significant), n_days, P.MONTHLY.n_days)
    return found.select("company", F.date_add(F.lit(start), F.col("at")).alias("change_date"), "mean_before", "mean_after")


def alert_history_gate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each company has enough history for each gated alert."""
    gated = [a for a in P.COMPARISONS if a.gated]
    life = company_lifespan(tables.shipments(spark, data_dir))
    g = P.with_periods(life, P.period_rows([as_date(as_of)], gated))
    testable = F.coalesce(
        (F.to_date("first_date") <= F.col("previous_start"))
        & (F.to_date("last_date") >= F.date_sub(F.col("recent_end"), P.RECENCY_DAYS)),
        F.lit(False),
    )
    return g.select("company", "alert", "first_date", "last_date", testable.alias("testable"))


def alert_period_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count and charge of every company in each alert's recent and previous period (0 when empty)."""
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    totals = ops.period_totals(ops.tagged_days(ship, periods, ops._span(rows)))
    grid = P.with_periods(distinct_companies(ship), rows).select("company", "as_of", "alert")
    j = grid.join(totals, on=ops.RUN_KEYS, how="left")
    return j.select(
        "company", "alert",
        F.coalesce("recent_count", F.lit(0)).cast("bigint").alias("recent_count"),
        F.coalesce("previous_count", F.lit(0)).cast("bigint").alias("previous_count"),
        F.coalesce("recent_charge", F.lit(0.0)).alias("recent_charge"),
        F.coalesce("previous_charge", F.lit(0.0)).alias("previous_charge"),
    )


def paired_daily_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Day-by-day previous and recent counts per company and alert: the input of the paired test."""
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    return ops.daily_pairs(ship, periods, rows, distinct_companies(ship)).drop("as_of")


def zero_filled_daily_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Complete daily series per company, alert and period with zeros on days without shipments."""
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    return ops.zero_filled_series(ship, periods, rows, distinct_companies(ship)).drop("as_of")


def alert_backtest(spark: SparkSession, data_dir: str, first=None, last=None) -> DataFrame:
    """Statuses of all five comparisons replayed at the first of each month from ``first`` to ``last``.

    All run dates share one plan: the period table holds every run, so the shipments are read
    and aggregated to company-days once.
    """
    first = as_date(first or _dt.date(2023, 7, 1))
    last = as_date(last or _dt.date(2024, 7, 1))
    runs = []
    y, m = first.year, first.month
    while _dt.date(y, m, 1) <= last:
        runs.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return _results(spark, data_dir, runs).select("as_of", "company", "alert", "status")


def company_status_changes(spark: SparkSession, data_dir: str, from_as_of=None, to_as_of=None) -> DataFrame:
    """Companies and comparisons whose status differs between two run dates."""
    a = as_date(from_as_of or _dt.date(2024, 6, 1))
    b = as_date(to_as_of or DEFAULT_AS_OF)
    r = _results(spark, data_dir, [a, b]).select("as_of", "company", "alert", "status")
    old = r.where(F.col("as_of") == F.lit(a)).select("company", "alert", F.col("status").alias("old_status"))
    new = r.where(F.col("as_of") == F.lit(b)).select("company", "alert", F.col("status").alias("new_status"))
    return old.join(new, on=["company", "alert"]).where(F.col("old_status") != F.col("new_status"))
