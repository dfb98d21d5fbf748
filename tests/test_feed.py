"""Feed parsing against Python's csv module, hand-made lines, the inventory and the incremental load."""

import csv
import datetime as dt
import os
import re

import pytest

from shiplens.plans import feed as feed_jobs
from shiplens.plans import feed_load as FLD
from shiplens.sources import feed as FD
from shiplens.sources import tables

SYN = {"Bill_of_Lading": "Bill of Lading", "Date_Generated": "Date Generated", "Total_Weight": "Total Weight",
       "Cleaned_Carrier": "Cleaned Carrier"}
FORMS = [(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
         (r"\d\d/\d\d/\d{4} \d\d:\d\d", "%m/%d/%Y %H:%M")]


def _time(s):
    for pat, fmt in FORMS:
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt)
            except ValueError:
                return None
    return None


def _number(s):
    s = s.replace("$", "").replace(",", "")
    return s == "" or re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", s) is not None


def expected_reasons(feed_rows):
    """Brute-force: every non-blank data line of every delivery and its first failed check."""
    headers = {(r.file_name, r.received_at): [SYN.get(h, h) for h in next(csv.reader([r.line]))]
               for r in feed_rows if r.line_no == 1}
    out = {}
    for r in feed_rows:
        if r.line_no == 1 or r.line.strip() == "":
            continue
        h = headers[(r.file_name, r.received_at)]
        f = next(csv.reader([r.line]))
        if len(f) != len(h):
            reason = "field_count"
        else:
            d = dict(zip(h, f))
            if _time(d["Date Generated"]) is None:
                reason = "bad_date"
            elif not _number(d["Charge"]):
                reason = "bad_charge"
            elif not _number(d["Total Weight"]):
                reason = "bad_weight"
            elif not (d["Week Num"] == "" or re.fullmatch(r"[+-]?\d+", d["Week Num"])):
                reason = "bad_week"
            else:
                reason = None
        out[(r.file_name, r.line_no, r.received_at)] = reason
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_line_checks_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    feed = tables.shipment_feed(spark, folder)
    want = expected_reasons(feed.collect())
    got = {(r.file_name, r.line_no, r.received_at): r.reason for r in FD.checked_lines(feed).collect()}
    assert got == want


def _feed(spark, lines):
    return spark.createDataFrame(lines, "file_name string, line_no bigint, received_at timestamp_ntz, line string")


T1, T2 = dt.datetime(2024, 6, 1, 9), dt.datetime(2024, 6, 3, 9)
HEAD_A = "Company,Bill of Lading,Mode,Charge,Date Generated,Week Num,Cleaned Carrier,Total Weight"
HEAD_B = "Bill_of_Lading,Company,Date_Generated,Mode,Charge,Total_Weight,Cleaned_Carrier,Week Num"


def test_hand_made_lines(spark):
    # Company names, bills and amounts are made up for the test.
    lines = [
        ("tms_a_export_1.csv", 1, T1, HEAD_A),
        ("tms_a_export_1.csv", 2, T1, '"Acme, Inc",BOL1,LTL,"$1,234.50",2024-05-30 10:00:00,22,Carrier,100'),
        ("tms_a_export_1.csv", 3, T1, ""),
        ("tms_a_export_1.csv", 4, T1, "Acme,BOL2,LTL,N/A,2024-05-30,22,Carrier,100"),
        ("tms_a_export_1.csv", 5, T1, "Acme,BOL3,LTL,10,2024-02-30,22,Carrier,100"),
        ("tms_a_export_1.csv", 6, T1, "Acme,BOL4,LTL,10,2024-05-30,W22,Carrier,100"),
        ("tms_a_export_1.csv", 7, T1, "Acme,BOL5,LTL"),
        ("tms_a_export_1.csv", 8, T1, ' Spaced ,BOL6,,,2024-05-30,,,'),
        ("tms_b_export_1.csv", 1, T1, HEAD_B),
        ("tms_b_export_1.csv", 2, T1, 'BOL7,"Say ""Hi"" Co",05/31/2024 23:59,TL,12,5,Carrier,22'),
        ("tms_b_export_1.csv", 1, T2, HEAD_B),
        ("tms_b_export_1.csv", 2, T2, 'BOL7,"Say ""Hi"" Co",05/31/2024 23:59,TL,12,5,Carrier,22'),
    ]
    checked = FD.checked_lines(_feed(spark, lines))
    rows = {(r.file_name, r.line_no, r.received_at): r for r in checked.collect()}

    def a(n):
        return rows[("tms_a_export_1.csv", n, T1)]

    assert a(2).reason is None and a(2).company == "Acme, Inc" and a(2).charge == 1234.5
    assert a(2).date_generated == dt.datetime(2024, 5, 30, 10)
    assert ("tms_a_export_1.csv", 3, T1) not in rows
    assert [a(n).reason for n in (4, 5, 6, 7)] == ["bad_charge", "bad_date", "bad_week", "field_count"]
    assert a(8).reason is None and a(8).company == " Spaced " and a(8).mode is None and a(8).charge is None
    b = rows[("tms_b_export_1.csv", 2, T1)]
    assert b.company == 'Say "Hi" Co' and b.date_generated == dt.datetime(2024, 5, 31, 23, 59) and b.week_num == 22
    ingest = FD.ingest_rows(checked).collect()
    assert sorted((r.file_name, r.line_no) for r in ingest) == [("tms_a_export_1.csv", 2), ("tms_a_export_1.csv", 8), ("tms_b_export_1.csv", 2)]
    assert {r.received_at for r in ingest if r.file_name == "tms_b_export_1.csv"} == {T1}
    inv = {(r.file_name, r.received_at): r for r in FD.file_inventory(_feed(spark, lines), checked).collect()}
    first = inv[("tms_a_export_1.csv", T1)]
    assert (first.system, first.line_count, first.data_lines, first.valid_lines, first.rejected_lines) == ("tms_a", 8, 6, 2, 4)
    assert inv[("tms_b_export_1.csv", T2)].repeat_delivery is True


def test_every_data_line_is_either_ingested_or_rejected(spark, sf001):
    ing = feed_jobs.shipment_feed_ingest(spark, sf001).select("file_name", "line_no").collect()
    rej = feed_jobs.shipment_feed_rejects(spark, sf001).select("file_name", "line_no").collect()
    keys = [tuple(r) for r in ing] + [tuple(r) for r in rej]
    assert len(keys) == len(set(keys))
    feed = tables.shipment_feed(spark, sf001).collect()
    first = {}
    for r in feed:
        first[r.file_name] = min(first.get(r.file_name, r.received_at), r.received_at)
    want = {(r.file_name, r.line_no) for r in feed if r.line_no > 1 and r.line.strip() and r.received_at == first[r.file_name]}
    assert set(keys) == want


def test_incremental_load_is_idempotent_and_survives_a_partial_load(spark, sf001, tmp_path):
    table = str(tmp_path / "shipments")
    base = tables.shipments(spark, sf001)
    FLD.append_rows(spark, table, base)
    feed = tables.shipment_feed(spark, sf001)
    # A load that stopped after writing its rows but before committing: its rows stay invisible.
    lines = FD.ingest_rows(FD.checked_lines(feed)).withColumnRenamed("received_at", "loaded_at")
    lines.select(*tables.SHIPMENT_COLUMNS).write.parquet(os.path.join(table, "load_id=stopped"))
    assert FLD.read_table(spark, table).count() == base.count()
    FLD.load_feed(spark, feed, table)
    after_one = FLD.read_table(spark, table).count()
    assert FLD.load_feed(spark, feed, table) is None
    assert FLD.read_table(spark, table).count() == after_one == base.count() + lines.count()


def test_batch_ingest_loads_each_file_once_across_reruns(spark, sf001, tmp_path):
    out = str(tmp_path / "rows")
    first = feed_jobs.shipment_feed_ingest(spark, sf001, output_path=out).count()
    again = feed_jobs.shipment_feed_ingest(spark, sf001, output_path=out).count()
    assert first == again > 0


def test_seconds_and_large_week_numbers(spark):
    from shiplens.sources.feed import checked_lines

    head = "Company,Bill of Lading,Mode,Charge,Date Generated,Week Num,Cleaned Carrier,Total Weight"
    lines = [head, "A,B1,LTL,1,2024-01-02 10:00:60,1,C,1", "A,B2,LTL,1,2024-01-02 10:00:59,3000000000,C,1"]
    feed = spark.createDataFrame([("f", i, dt.datetime(2024, 1, 3), t) for i, t in enumerate(lines, 1)],
                                 "file_name string, line_no bigint, received_at timestamp_ntz, line string")
    got = {r.bol: (r.reason, r.week_num) for r in checked_lines(feed).collect()}
    assert got == {"B1": ("bad_date", 1), "B2": (None, None)}


def test_a_storage_fault_is_not_an_empty_registry(spark, tmp_path, sf0001):
    from shiplens.plans import feed, feed_load

    feed.shipment_feed_ingest(spark, sf0001, str(tmp_path))
    assert len(list((tmp_path / feed_load.REGISTRY_DIR).glob("load_id=*/*.parquet"))) == 1
    for f in (tmp_path / feed_load.REGISTRY_DIR).glob("load_id=*/*"):
        f.write_bytes(b"not a table")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        feed.shipment_feed_ingest(spark, sf0001, str(tmp_path))


def test_one_load_fills_table_and_quarantine(spark, tmp_path, sf0001):
    from shiplens.plans import feed, feed_load

    rows = feed.shipment_feed_ingest(spark, sf0001, str(tmp_path)).count()
    rejected = feed.shipment_feed_rejects(spark, sf0001, str(tmp_path))
    assert rejected.count() == feed.shipment_feed_rejects(spark, sf0001).count() > 0
    assert feed.shipment_feed_ingest(spark, sf0001, str(tmp_path)).count() == rows
    assert feed_load.registry(spark, str(tmp_path)).select("load_id").distinct().count() == 1
