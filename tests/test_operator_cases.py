"""Hand-built cases for roll-ups, ranks, directory rules, tiers, fences and CSV folders."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from shiplens.functions.tiers import tenure_tier, tier_change_flag
from shiplens.operators import matching as M
from shiplens.operators import flags as FL
from shiplens.operators import ranking as R
from shiplens.operators import volume as V
from shiplens.plans import flags as flag_jobs
from shiplens.sources.files import read_csv_folder, write_csv
from tests.helpers import ship, shipments_df, write_tables

DAY = dt.date(2023, 5, 2)


def test_daily_counts_bills_weekly_counts_rows(spark):
    rows = [ship("X", DAY, bol="a", week=18), ship("X", DAY, bol="a", week=18), ship("X", DAY, bol=None, week=18)]
    df = shipments_df(spark, rows)
    assert V.daily_volume(df).first().shipment_count == 2
    assert V.weekly_counts(df).first().row_count == 3


def test_rollup_takes_earliest_non_null_mode_and_latest_week(spark):
    rows = [
        ship("X", dt.date(2023, 1, 1), mode=None, week=1),
        ship("X", dt.date(2023, 1, 2), mode="LTL", week=2),
        ship("X", dt.date(2023, 1, 3), mode="TL", week=None),
        ship("X", None if False else dt.date(2023, 1, 4), mode="Parcel", week=4),
    ]
    rows.append(("X", "b", "Rail", 1.0, None, 99, "C", 1.0, dt.datetime(2023, 1, 9)))  # no date: never supplies values
    r = V.company_rollup(shipments_df(spark, rows)).first()
    assert r.mode == "LTL" and r.week_num == 4
    assert r.shipment_count == 5 and r.first_date == dt.datetime(2023, 1, 1)


def test_volume_rank_cuts_and_ties(spark):
    counts = spark.createDataFrame([(c, n) for c, n in zip("abcde", [1, 2, 3, 4, 100])], "company string, shipment_count bigint")
    got = {r.company: r.volume_rank for r in R.volume_rank(counts).collect()}
    assert got == {"a": 3, "b": 3, "c": 2, "d": 1, "e": 1}
    q = R.count_quantiles(counts).first()
    assert (q.q0, q.q1) == (1.0, 100.0)
    assert q.q1_3 == pytest.approx(7 / 3) and q.q2_3 == pytest.approx(11 / 3)
    same = spark.createDataFrame([(c, 5) for c in "abc"], "company string, shipment_count bigint")
    assert {r.volume_rank for r in R.volume_rank(same).collect()} == {1}


def test_volume_rank_compares_cut_points_exactly(spark):
    # 4 companies: the 1/3 cut sits at position 1 of [0, 3, 6, 9] -> exactly 3, and 3 ranks 2.
    counts = spark.createDataFrame([("a", 0), ("b", 3), ("c", 6), ("d", 9)], "company string, shipment_count bigint")
    got = {r.company: r.volume_rank for r in R.volume_rank(counts).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "d": 1}


def test_latest_two_weeks_keeps_the_highest(spark):
    rows = [ship("X", dt.date(2023, 1, 20), week=3), ship("X", dt.date(2023, 2, 20), week=7),
            ship("X", dt.date(2023, 3, 3), week=9), ship("X", dt.date(2022, 3, 3), week=50)]
    got = sorted(r.week_num for r in V.latest_weeks(shipments_df(spark, rows), 2023).collect())
    assert got == [7, 9]


def _rules(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, alias string, canonical string")


def test_tiers_and_flags(spark):
    months = [0.0, 12.0, 12.5, 13.0, 24.0, 24.5, 25.0, None, float("nan"), -3.0]
    df = spark.createDataFrame([(m,) for m in months], "m double")
    got = [(r.t, r.f) for r in df.select(tenure_tier(F.col("m")).alias("t"), tier_change_flag(F.col("m")).alias("f")).collect()]
    assert [t for t, _ in got] == ["Tier 1", "Tier 1", "No Tier Assigned", "Tier 2", "Tier 2", "No Tier Assigned",
                                   "Tier 3", "No Tier Assigned", "No Tier Assigned", "Tier 1"]
    assert [f for _, f in got][3] == "New Tier 2 Status" and [f for _, f in got][6] == "New Tier 3 Status"
    assert {f for i, (_, f) in enumerate(got) if i not in (3, 6)} == {"No Status Change"}


@pytest.mark.parametrize("margins,lo,hi,outliers", [([1, 2, 3, 4, 100], -1.0, 7.0, [100]), ([1, 2, 3, 4, 7], -1.0, 7.0, [])])
def test_fences_are_strict(spark, margins, lo, hi, outliers):
    df = spark.createDataFrame([(float(m),) for m in margins] + [(None,), (float("nan"),)], "margin double")
    f = FL.iqr_fences(df, "margin").first()
    assert (f.lower_fence, f.upper_fence) == (lo, hi)
    assert sorted(r.margin for r in FL.outliers(df, "margin", FL.iqr_fences(df, "margin")).collect()) == outliers


def test_flag_report_fences_use_all_rows(spark, tmp_tables):
    # Account names and figures are made up for the test.
    acc = [("A", 1, 13.0, 1.0, "R", 1.0, "f"), ("B", 2, 14.0, 1000.0, "R", 1.0, "f"), ("C", 3, 5.0, 2.0, "R", 1.0, "f"),
           ("D", 4, 25.0, 3.0, "R", 1.0, "f"), ("E", 5, 2.0, 4.0, "R", 1.0, "f")]
    folder = write_tables(spark, tmp_tables, accounts=acc)
    report = {r.company: r for r in flag_jobs.account_flag_report(spark, folder, output_path=os.path.join(folder, "out")).collect()}
    assert set(report) == {"A", "D"}
    assert report["A"].margin_outlier is None and report["A"].tier_status == "Tier 2"
    summary = flag_jobs.margin_outlier_summary(spark, folder).first()
    assert (summary.outlier_count, summary.max_outlier) == (1, 1000.0)


def test_csv_folder_aligns_columns_by_name(spark, tmp_path):
    folder = tmp_path / "reps"
    folder.mkdir()
    (folder / "a.csv").write_text("Sales Rep,Company\nAnn,Acme\n")
    (folder / "b.csv").write_text("Company,Sales Rep,Region\nBolt,Ben,West\n")
    (folder / "notes.txt").write_text("ignored\n")
    rows = {r["Company"]: r for r in read_csv_folder(spark, str(folder)).collect()}
    assert rows["Acme"]["Sales Rep"] == "Ann" and rows["Acme"]["Region"] is None
    assert rows["Bolt"]["Sales Rep"] == "Ben" and rows["Bolt"]["Region"] == "West"
    assert {rows["Acme"]["file_name"], rows["Bolt"]["file_name"]} == {"a.csv", "b.csv"}


def test_csv_round_trip_keeps_values(spark, tmp_path):
    df = shipments_df(spark, [ship('Quote "Co", Inc', DAY, charge=12.5), ship("Plain", DAY, bol=None, charge=math.pi),
                              ship(" Padded  Name ", DAY), ship("Back\\slash Ölberg", DAY)])
    path = str(tmp_path / "out")
    write_csv(df, path)
    from shiplens.sources.files import read_csv

    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_typed_records_from_csv_by_header_name(spark, tmp_path):
    # A made-up export with its columns in another order, an extra column and a bad amount.
    path = tmp_path / "export.csv"
    path.write_text("Company,Total Weight,Bill of Lading,Extra,Charge,Mode\nAcme,12.5,B1,x,N/A,LTL\n")
    from shiplens.sources.files import bill_of_lading_records_from_csv

    r = bill_of_lading_records_from_csv(spark, str(path)).first()
    assert (r.bol, r.company, r.mode, r.cleaned_carrier, r.charge, r.total_weight) == ("B1", "Acme", "LTL", None, None, 12.5)


def test_statuses_attach_to_every_shipment_row(spark):
    from shiplens.plans.report import STATUS_COLUMNS, attach_statuses

    rows = [ship("A", DAY), ship("A", DAY), ship(None, DAY), ship("B", DAY)]
    statuses = spark.createDataFrame([("A",) + ("Not Enough Data",) * 5], ", ".join(["company string"] + [f"{c} string" for c, _ in STATUS_COLUMNS]))
    out = attach_statuses(shipments_df(spark, rows), statuses).collect()
    assert len(out) == 4
    assert sorted((r.company or "", r.monthly_alert or "") for r in out) == [("", ""), ("A", "Not Enough Data"), ("A", "Not Enough Data"), ("B", "")]


def _apply_in_order(rules, name):
    cur = name
    for _, alias, canonical in sorted(rules):
        if cur == alias:
            cur = canonical
    return cur


def test_numbered_and_short_names_do_not_match_their_neighbours(spark):
    targets = M.shipment_targets(shipments_df(spark, [ship("Store 12", dt.date(2024, 1, 1)), ship("Acme Tools", dt.date(2024, 1, 1)), ship("ABC", dt.date(2024, 1, 1))]))
    names = spark.createDataFrame([("crm", n) for n in ("Store 13", "Stor 12", "Acme Tool", "ABD")], "source string, name string")
    none = spark.createDataFrame([], "alias string, final_name string")
    got = {r.name: r.matched_company for r in M.match_names(names, targets, none).collect()}
    assert got == {"Store 13": None, "Stor 12": "Store 12", "Acme Tool": "Acme Tools", "ABD": None}
