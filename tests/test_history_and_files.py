"""Jobs that keep tables over time or read and write files, against plain Python on the same rows."""

import csv
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from shiplens.plans import feed, report, shipments
from shiplens.plans import feed_load as FL
from shiplens.sources import tables
from shiplens.sources.versions import commit_version, write_version
from tests.helpers import ship, write_tables

T1, T2 = dt.datetime(2024, 6, 1, 9), dt.datetime(2024, 6, 3, 9)
FEED = "file_name string, line_no bigint, received_at timestamp_ntz, line string"
HEAD = "Company,Bill of Lading,Mode,Charge,Date Generated,Week Num,Cleaned Carrier,Total Weight"


def rows(df):
    """All rows as text; sums of charges depend on the order of rows beyond the sixth place."""
    return sorted(repr([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_history_sees_only_rows_loaded_by_each_date(spark, odd_dir, tmp_path):
    out, dates = str(tmp_path / "history"), [dt.date(2024, 3, 1), dt.date(2023, 9, 1)]
    history = report.customer_alert_history(spark, odd_dir, dates, out)
    assert {r.run_date for r in history.select("run_date").distinct().collect()} == set(dates)
    for date in dates:
        known = tables.shipments(spark, odd_dir).where(F.col("loaded_at") < F.lit(date).cast("timestamp_ntz"))
        names = [t for t in tables.SCHEMAS if t != "shipments"]
        then = write_tables(spark, str(tmp_path / str(date)), shipments=known, **{t: tables.read_table(spark, odd_dir, t) for t in names})
        assert rows(history.where(F.col("run_date") == date).drop("run_date")) == rows(report.company_alert_report(spark, then, date))
    before = rows(history)
    assert rows(report.customer_alert_history(spark, odd_dir, dates[:1], out)) == before


def test_a_stopped_rerun_leaves_the_old_reports(spark, sf0001, tmp_path):
    out, dates = str(tmp_path / "history"), [dt.date(2024, 3, 1), dt.date(2023, 9, 1)]
    before = rows(report.customer_alert_history(spark, sf0001, dates, out))
    changed = report.read_reports(spark, out).where(F.col("run_date") == dates[0]).withColumn("shipment_count", F.lit(-1).cast("long"))
    version = write_version(changed, out)  # stopped before the record
    assert rows(report.read_reports(spark, out)) == before
    commit_version(spark, out, version, dates[:1])
    counts = {r.run_date: r.n for r in report.read_reports(spark, out).groupBy("run_date").agg(F.min("shipment_count").alias("n")).collect()}
    assert counts[dates[0]] == -1 and counts[dates[1]] >= 0
    commit_version(spark, out, version, dates[1:])  # a version without rows for a date empties it
    assert report.read_reports(spark, out).where(F.col("run_date") == dates[1]).isEmpty()


def test_refreshed_reports_equal_full_ones(spark, sf0001, tmp_path):
    """Each load is added up once; the report sees late rows from the next run on, also after a repeated run."""
    folder, feed_lines = str(tmp_path / "job"), tables.shipment_feed(spark, sf0001)
    FL.append_rows(spark, os.path.join(folder, "shipments"), tables.shipments(spark, sf0001))
    dates = [dt.date(2024, 7, 1), dt.date(2024, 7, 22), dt.date(2024, 7, 22)]
    for date in dates:
        report.refresh_alert_report(spark, feed_lines.where(F.col("received_at") < F.lit(date).cast("timestamp_ntz")), sf0001, folder, date)
    assert FL.registry(spark, os.path.join(folder, "totals")).count() == FL.registry(spark, os.path.join(folder, "shipments")).select("load_id").distinct().count()
    names = [t for t in tables.SCHEMAS if t != "shipments"]
    loaded = FL.read_table(spark, os.path.join(folder, "shipments"))
    then = write_tables(spark, str(tmp_path / "then"), shipments=loaded, **{t: tables.read_table(spark, sf0001, t) for t in names})
    assert rows(report.read_reports(spark, os.path.join(folder, "reports"))) == rows(report.customer_alert_history(spark, then, dates[:2]))


def test_current_bills_in_any_order_of_loading(spark, sf0001, tmp_path):
    versions = {}
    for r in feed.shipment_feed_ingest(spark, sf0001).where("bol is not null").collect():
        versions.setdefault(r.bol, []).append(r)
    want = []
    for found in versions.values():
        newest = max(found, key=lambda r: (r.received_at, r.file_name, r.line_no))
        want.append(repr((*newest, len(found), min(r.received_at for r in found))))
    assert any(len(v) > 1 for v in versions.values())
    assert sorted(repr(tuple(r)) for r in feed.current_bills(spark, sf0001).collect()) == sorted(want)
    lines, table = tables.shipment_feed(spark, sf0001), str(tmp_path / "bills")
    middle = lines.groupBy("file_name").agg(F.min("received_at").alias("at")).select(F.percentile_approx("at", 0.5)).first()[0]
    late = lines.groupBy("file_name").agg(F.min("received_at").alias("at")).where(F.col("at") > middle).select("file_name")
    for part in (lines.join(late, "file_name"), lines, lines):  # newer files first, then all, then all again
        feed.load_current_bills(spark, part.select("file_name", "line_no", "received_at", "line"), table)
    assert sorted(repr(tuple(r)) for r in feed.read_current_bills(spark, table).collect()) == sorted(want)


def test_unreadable_numbers_are_repaired(spark, tmp_path):
    # Lines made up for the test, some of them damaged.
    lines = [HEAD, "A,B1,LTL,N/A,2024-05-30,W22,C,", "A,B2,LTL,10,2024-05-30,22,C,5", "A,B3,LTL,x,2024-02-30,22,C,5",
             "A,B4,LTL,\"$1,200.50\",2024-05-30,7,C,heavy", "A,B5,LTL"]
    folder = write_tables(spark, str(tmp_path), shipment_feed=[("f", i + 1, T1, line) for i, line in enumerate(lines)])
    got = {r.bol: (r.charge, r.total_weight, r.week_num, r.repaired) for r in feed.feed_number_repair(spark, folder).collect()}
    assert got == {"B1": (0.0, 0.0, 0, ["charge", "week_num"]), "B4": (1200.5, 0.0, 7, ["total_weight"])}
    got = {r.bol: (r.charge, r.total_weight, r.week_num) for r in feed.feed_number_repair(spark, folder, "null").collect()}
    assert got == {"B1": (None, None, None), "B4": (1200.5, None, 7)}


def test_history_export_in_order(spark, odd_dir, tmp_path):
    def key(r):
        values = [r.date_generated, r.company and r.company.encode(), r.bol, r.mode and r.mode.encode(), r.charge, r.week_num]
        return [(v is None, isinstance(v, float) and math.isnan(v), 0 if v is None or v != v else v) for v in values]

    got = sorted(shipments.shipment_history_export(spark, odd_dir, str(tmp_path)).collect(), key=lambda r: r.position)
    want = sorted(tables.shipments(spark, odd_dir).collect(), key=key)
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [repr(key(r)) for r in got] == [repr(key(r)) for r in want]
    for folder in ("shipments", "latest_weeks"):
        written = []
        for name in sorted(n for n in os.listdir(tmp_path / folder) if n.endswith(".csv")):
            with open(tmp_path / folder / name, encoding="utf-8", newline="") as file:
                written += csv.DictReader(file)
        if folder == "shipments":
            assert [int(r["position"]) for r in written] == [r.position for r in got]
        else:
            order = [(r["company"].encode(), -int(r["week_num"])) for r in written]
            assert order and order == sorted(order)


def test_growth_counts_months_without_shipments(spark, tmp_path):
    days = [dt.date(2023, 5, 31), dt.date(2023, 5, 1), dt.date(2024, 5, 31), dt.date(2023, 6, 3), dt.date(2024, 7, 1)]
    folder = write_tables(spark, str(tmp_path), shipments=[ship("A", d) for d in days])
    got = {(r.month, r.shipment_count, r.prior_count, r.growth) for r in shipments.monthly_yoy_growth(spark, folder).collect()}
    assert got == {(dt.date(2023, 5, 1), 2, 0, None), (dt.date(2023, 6, 1), 1, 0, None), (dt.date(2024, 5, 1), 1, 2, -0.5), (dt.date(2024, 6, 1), 0, 1, -1.0)}
