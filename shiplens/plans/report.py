"""The customer alert report and the views built on it.

``company_alert_report`` is the whole alert job: a lifetime roll-up per company, the five alert
statuses, the volume rank and the sales rep.  The roll-up is computed once and also serves as
the lifespan for the history gate and as the counts for the rank.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.functions.dates import as_date, calendar_day
from shiplens.operators import comparisons as ops
from shiplens.operators import directory as D
from shiplens.operators import periods as P
from shiplens.operators import ranking as R
from shiplens.operators import totals as T
from shiplens.operators import volume as V
from shiplens.operators.joins import small_side
from shiplens.operators.matching import match_names, shipment_targets
from shiplens.operators.materialize import checkpointed
from shiplens.plans import DEFAULT_AS_OF
from shiplens.plans import feed_load as FL
from shiplens.plans.flags import account_flag_report
from shiplens.plans.shipments import unassigned_active_companies_from
from shiplens.sources import tables
from shiplens.session import run_folder
from shiplens.sources.files import in_place_of, write_csv
from shiplens.sources.versions import commit_version, read_versions, write_version

# Report column of each alert's status, in report order.
STATUS_COLUMNS = [
    ("monthly_alert", P.MONTHLY.name),
    ("monthly_yoy_alert", P.MONTHLY_YOY.name),
    ("three_monthly_alert", P.THREE_MONTHLY.name),
    ("six_monthly_alert", P.SIX_MONTHLY.name),
    ("yoy_alert", P.YOY.name),
]
REPORT_COLUMNS = [
    "company", "shipment_count", "first_date", "last_date", "total_charge", "mode", "week_num",
    *[c for c, _ in STATUS_COLUMNS], "volume_rank", "sales_rep",
]
REPORT_SCHEMA = ("company string, shipment_count bigint, first_date timestamp_ntz, last_date timestamp_ntz, total_charge double, mode string, "
                 "week_num int, " + "".join(f"{c} string, " for c, _ in STATUS_COLUMNS) + "volume_rank int, sales_rep string")
# Run dates of the history when none are given: the first of each month over a year.
HISTORY_DATES = [_dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(6, 19)]
EXTRACT_COLUMNS = [
    "company", "bol", "mode", "charge", "date_generated", "week_num", "first_date", "last_date", "alert", "period",
]


def _sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = D.cleaned_directory(
        tables.rep_assignments(spark, data_dir),
        tables.rep_name_fixes(spark, data_dir),
        tables.company_aliases(spark, data_dir),
    )
    return D.sales_rep_per_company(clean)


def build_alert_report(shipments: DataFrame, reps: DataFrame, periods: DataFrame, period_rows: list[tuple],
                       rollup: DataFrame | None = None) -> DataFrame:
    """Report rows from shipments, the per-company rep table and a one-run period table.

    The lifetime roll-up (one row per company) is materialised once in the checkpoint folder: it
    feeds the report, the history gate and the rank, which would otherwise each scan all history.
    Pass ``rollup`` to reuse one already materialised.
    """
    if rollup is None:
        rollup = checkpointed(V.company_rollup(shipments))
    results = ops.alert_results(shipments, periods, period_rows, lifespan=rollup.select("company", "first_date", "last_date"))
    statuses = statuses_by_company(results)
    ranked = R.volume_rank(rollup.select("company", "shipment_count")).select("company", "volume_rank")
    report = (
        rollup.join(statuses, on="company", how="left")
        .join(ranked, on="company", how="left")
        .join(reps, on="company", how="left")
        .withColumn("sales_rep", F.coalesce(F.col("sales_rep"), F.lit(D.UNASSIGNED)))
    )
    return report.select(*REPORT_COLUMNS)


def statuses_by_company(results: DataFrame) -> DataFrame:
    """One row per company with its five statuses as columns (from long-form alert results)."""
    return results.groupBy("company").agg(*_status_columns())


def _status_columns() -> list[Column]:
    return [F.max(F.when(F.col("alert") == name, F.col("status"))).alias(col) for col, name in STATUS_COLUMNS]


def attach_statuses(shipments: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every shipment row with its company's five statuses (null for rows without a company).

    The statuses are one row per company, materialised and broadcast after a size check, so the
    shipment rows are never shuffled by company.
    """
    return shipments.join(small_side(statuses), on="company", how="left").select(
        *shipments.columns, *[c for c, _ in STATUS_COLUMNS]
    )


def period_extracts(shipments: DataFrame, periods: DataFrame, lifespan: DataFrame) -> DataFrame:
    """Raw shipment rows tagged with every (alert, period) whose days hold the row's date."""
    calendar = P.period_calendar(periods).select("alert", "period", "day")
    days = calendar.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    covered = V.within_days(shipments, days["first"], days["last"])  # reaches the scan
    rows = V.with_lifespan(covered.select(*EXTRACT_COLUMNS[:6]), lifespan)
    tagged = rows.withColumn("day", calendar_day(F.col("date_generated"))).join(F.broadcast(calendar), on="day")
    return tagged.select(*EXTRACT_COLUMNS)


def write_extracts(extracts: DataFrame, period_rows: list[tuple], path: str) -> None:
    """One Parquet extract per alert and period (``alert=.../period=...``), an empty one where a period has no rows.

    Each is written on its own, from the days of its period only: writing all at once would sort every task's rows
    by extract, which takes memory for several copies of the task's input.
    """
    with in_place_of(extracts.sparkSession, path) as new:
        for _, alert, _, _, _, *bounds in period_rows:
            for period, first, last in (("recent", *bounds[:2]), ("previous", *bounds[2:])):
                rows = V.within_days(extracts.where((F.col("alert") == alert) & (F.col("period") == period)), first, last)
                rows.drop("alert", "period").write.parquet(os.path.join(new, f"alert={alert}", f"period={period}"))


def company_alert_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None,
                         sort_output: bool = False) -> DataFrame:
    """The whole alert job at ``as_of``.

    Writes ``alert_report`` (the report, CSV), ``date_intervals`` (the five-row period table,
    CSV) and ``period_extracts`` (raw rows of both periods of each alert, Parquet partitioned by
    alert and period: ten extracts) below ``output_dir`` (default: a new run folder under the session's
    checkpoint folder) and returns the report's rows.  ``sort_output`` writes
    the report ordered by company (a range-partitioned sort at the sink).
    """
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    rollup = checkpointed(V.company_rollup(ship))
    report = checkpointed(build_alert_report(ship, _sales_reps(spark, data_dir), periods, rows, rollup))
    output_dir = output_dir or run_folder(spark, "company-alert-report")
    report_path = os.path.join(output_dir, "alert_report")
    write_csv(report.orderBy("company") if sort_output else report, report_path)
    write_csv(periods.drop("as_of"), os.path.join(output_dir, "date_intervals"), single_file=True)
    extracts = period_extracts(ship, periods, rollup.select("company", "first_date", "last_date"))
    write_extracts(extracts, rows, os.path.join(output_dir, "period_extracts"))
    return report


def reports_from_totals(totals: DataFrame, reps: DataFrame, run_dates: list) -> DataFrame:
    """The report of every run date (``run_date``) in one plan, from totals of shipments by day of loading."""
    runs = sorted(set(map(as_date, run_dates)))
    rows = P.period_rows(runs)
    periods = P.rows_frame(totals.sparkSession, rows, P.PERIOD_TABLE_SCHEMA)
    rollup = checkpointed(T.rollups_at(totals, runs))
    grid = rollup.select("as_of", "company", "first_date", "last_date").join(F.broadcast(periods), "as_of")
    results = ops.tested(grid, ops.difference_sums(T.daily_counts_at(totals, runs), periods, {r[3] for r in rows}, runs))
    statuses = results.groupBy("as_of", "company").agg(*_status_columns())
    ranked = R.volume_rank_per_run(rollup.select("as_of", "company", "shipment_count")).drop("shipment_count")
    report = rollup.join(statuses, ["as_of", "company"], "left").join(ranked, ["as_of", "company"], "left").join(reps, "company", "left")
    return report.withColumn("sales_rep", F.coalesce("sales_rep", F.lit(D.UNASSIGNED))).select(F.col("as_of").alias("run_date"), *REPORT_COLUMNS)


def save_reports(reports: DataFrame, path: str, run_dates: list) -> None:
    """Replace the reports of these run dates in the table at ``path``; the old ones are readable until the new ones are complete."""
    commit_version(reports.sparkSession, path, write_version(reports, path), list(map(as_date, run_dates)))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports of all run dates kept at ``path``."""
    return read_versions(spark, path, REPORT_SCHEMA).select("run_date", *REPORT_COLUMNS)


def customer_alert_history(spark: SparkSession, data_dir: str, run_dates=HISTORY_DATES, output_path: str | None = None) -> DataFrame:
    """The alert report of every run date, each made only from rows loaded before that date.

    The history is read once for all dates.  The table at ``output_path`` (default: a new run folder under
    the session's checkpoint folder) is partitioned by run date.  Running a date again replaces its rows and
    leaves the other dates; a stop leaves the table as it was.  Directory, rep fixes and alias rules are used
    as they are now.  Returns the whole table.
    """
    output_path = output_path or run_folder(spark, "alert-history")
    totals = checkpointed(T.shipment_totals(tables.shipments(spark, data_dir)))
    save_reports(reports_from_totals(totals, _sales_reps(spark, data_dir), run_dates), output_path, run_dates)
    return read_reports(spark, output_path)


def refresh_alert_report(spark: SparkSession, feed: DataFrame, data_dir: str, folder: str, run_date) -> None:
    """The scheduled alert job: load new export files, then renew the report from stored totals.

    ``folder`` keeps the shipment table (``shipments``), the totals of each of its loads (``totals``) and the
    reports (``reports``).  Files loaded before are skipped, and only loads without totals are read.  A run
    can be repeated, also after a stop at any point: it loads and counts nothing twice, and the last complete
    report of a date stays readable until the new one is.
    """
    shipped, kept = os.path.join(folder, "shipments"), os.path.join(folder, "totals")
    FL.load_feed(spark, feed, shipped)
    done = FL.registry(spark, kept).select(F.col("file_name").alias("load_id"))
    new = FL.registry(spark, shipped).select("load_id").distinct().join(done, "load_id", "left_anti")
    loads = [r["load_id"] for r in new.collect()]  # a load or two since the last run
    if loads:
        rows = FL.read_loads(spark, shipped, loads)
        names = spark.createDataFrame([(load, None) for load in loads], "file_name string, received_at timestamp_ntz")
        FL.append_load(spark, kept, T.shipment_totals(rows), names)
    totals = FL.read_loaded(spark, kept, T.TOTALS_SCHEMA, ["*"]).drop("load_id")
    save_reports(reports_from_totals(totals, _sales_reps(spark, data_dir), [run_date]), os.path.join(folder, "reports"), [run_date])


def account_review_list(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_path: str | None = None) -> DataFrame:
    """Every account row that just reached a new tier, with the state of its shipment customer.

    Account names are matched to shipment customers as in ``company_fuzzy_match``; without a match the
    shipment columns are null.  The list is written as Parquet to ``output_path`` (default: a new run
    folder under the session's checkpoint folder) and read back.
    """
    flagged = account_flag_report(spark, data_dir)
    names = flagged.select(F.lit("accounts").alias("source"), F.col("company").alias("name"))
    ship = tables.shipments(spark, data_dir)
    matches = match_names(names, shipment_targets(ship), D.resolve_alias_rules(tables.company_aliases(spark, data_dir)))
    customers = _report(spark, data_dir, as_of).withColumnRenamed("company", "shipment_company")
    state = ["shipment_count", "last_date", "volume_rank", "sales_rep", *[c for c, _ in STATUS_COLUMNS]]
    # One row per account name, so accounts are neither dropped nor multiplied.
    known = matches.select(F.col("name").alias("company"), F.col("matched_company").alias("shipment_company")).join(
        customers.select("shipment_company", *state), "shipment_company", "left")
    out = flagged.join(small_side(known), "company", "left").select(
        "company", "account_id", "region", "active_months", "margin", "flagged_tier", "margin_outlier", "shipment_company", *state)
    output_path = output_path or run_folder(spark, "account-review")
    with in_place_of(spark, output_path) as new:
        out.write.parquet(new)
    return spark.read.schema(out.schema).parquet(output_path)


def alert_period_extracts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, output_dir: str | None = None) -> DataFrame:
    """Raw rows in each alert's recent and previous period, tagged for audit.

    One Parquet extract per alert and period is written below ``output_dir``
    (``alert=.../period=...``; default: a new run folder under the session's checkpoint folder).
    """
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    out = period_extracts(ship, periods, V.company_lifespan(ship))
    output_dir = output_dir or run_folder(spark, "alert-period-extracts")
    write_extracts(out, rows, output_dir)
    return spark.read.schema(out.schema).parquet(output_dir).select(*EXTRACT_COLUMNS)


def _report(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    return build_alert_report(tables.shipments(spark, data_dir), _sales_reps(spark, data_dir), periods, rows)


def rep_alert_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per sales rep, alert and status: how many of the rep's companies have that status."""
    report = _report(spark, data_dir, as_of)
    pairs = ", ".join(f"'{name}', {col}" for col, name in STATUS_COLUMNS)
    long = report.select("sales_rep", F.expr(f"stack({len(STATUS_COLUMNS)}, {pairs}) as (alert, status)"))
    return long.groupBy("sales_rep", "alert", "status").agg(F.count(F.lit(1)).alias("company_count"))


def rep_book_volume(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per sales rep: companies, their lifetime shipments and charge, and how many rank 1."""
    report = _report(spark, data_dir, as_of)
    return report.groupBy("sales_rep").agg(
        F.count(F.lit(1)).alias("company_count"),
        F.sum("shipment_count").cast("bigint").alias("shipment_count"),
        F.sum("total_charge").alias("total_charge"),
        F.count(F.when(F.col("volume_rank") == 1, 1)).alias("rank1_count"),
    )


def unassigned_active_companies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Companies that shipped in the 30 days before ``as_of`` but have no named sales rep."""
    return unassigned_active_companies_from(tables.shipments(spark, data_dir), _sales_reps(spark, data_dir), as_of)


def shipments_with_statuses(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every shipment row with its company's five alert statuses at ``as_of``."""
    rows = P.period_rows([as_date(as_of)])
    periods = P.rows_frame(spark, rows, P.PERIOD_TABLE_SCHEMA)
    ship = tables.shipments(spark, data_dir)
    return attach_statuses(ship, statuses_by_company(ops.alert_results(ship, periods, rows)))
