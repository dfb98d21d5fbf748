"""The alert report agrees with the queries it is made of, after its write and read back."""

import datetime as dt
import os

from pyspark.sql import DataFrameWriter

from shiplens.plans import flags, report, shipments
from tests.helpers import ship, write_tables


def test_reports_keep_names_that_csv_would_change(spark, tmp_path):
    odd = ["", "two\nlines", " spaces ", 'a "quoted", name']
    day = dt.date(2024, 6, 20)
    accounts = [(n, i, 13.0, 1.0, "r", 1.0, "f") for i, n in enumerate(odd)]
    folder = write_tables(spark, str(tmp_path / "in"), shipments=[ship(n, day) for n in odd], accounts=accounts)
    assert {r.company for r in report.company_alert_report(spark, folder).collect()} == set(odd)
    out = str(tmp_path / "flags")
    assert {r.company for r in flags.account_flag_report(spark, folder, out).collect()} == set(odd)
    assert spark.read.option("header", "true").csv(out + "/margin_outliers").first()["outlier_count"] == "0"


def extracts(folder):
    return {(a.name, p.name) for a in folder.glob("alert=*") for p in a.glob("period=*") if list(p.glob("*.parquet"))}


def test_ten_extracts_also_for_periods_without_shipments(spark, sf0001, odd_dir, tmp_path):
    assert report.alert_period_extracts(spark, odd_dir, "1990-01-01", str(tmp_path / "none")).count() == 0
    assert len(extracts(tmp_path / "none")) == 10
    some = report.alert_period_extracts(spark, sf0001, "2022-01-15", str(tmp_path / "some"))
    assert 0 < some.select("alert", "period").distinct().count() < 10 == len(extracts(tmp_path / "some"))


def test_extracts_are_written_without_sorting(spark, sf0001, tmp_path, monkeypatch):
    """Writing by partition columns sorts all rows of a task, which needs memory for several copies of them."""
    monkeypatch.setattr(DataFrameWriter, "partitionBy", None)
    assert report.alert_period_extracts(spark, sf0001, output_dir=str(tmp_path / "out")).count() > 0
