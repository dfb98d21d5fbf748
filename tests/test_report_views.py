"""Views on the alert report, period extracts and trend labels against plain Python; outputs replaced without a gap."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from shiplens.operators import periods as P
from shiplens.plans import report, trends
from shiplens.sources import tables
from shiplens.sources.files import in_place_of, read_csv, write_csv
from tests.helpers import ship, write_tables


def test_rep_views_add_up_the_report(spark, odd_dir):
    rows = report.company_alert_report(spark, odd_dir).collect()
    statuses = Counter((r.sales_rep, alert, r[column]) for r in rows for column, alert in report.STATUS_COLUMNS)
    got = report.rep_alert_summary(spark, odd_dir).collect()
    assert {(r.sales_rep, r.alert, r.status): r.company_count for r in got} == statuses and len(got) == len(statuses)

    books = defaultdict(list)
    for r in rows:
        books[r.sales_rep].append(r)
    got = {r.sales_rep: r for r in report.rep_book_volume(spark, odd_dir).collect()}
    assert got.keys() == books.keys() and "Unassigned" in got
    for rep, book in books.items():
        assert (got[rep].company_count, got[rep].shipment_count, got[rep].rank1_count) == (
            len(book), sum(r.shipment_count for r in book), sum(r.volume_rank == 1 for r in book))
        assert got[rep].total_charge == pytest.approx(sum(r.total_charge or 0 for r in book))


def test_extracts_hold_every_row_of_every_period(spark, odd_dir):
    rows = tables.shipments(spark, odd_dir).collect()
    dates = defaultdict(list)
    for r in rows:
        if r.company is not None and r.date_generated is not None:
            dates[r.company].append(r.date_generated)
    span = {company: (min(d), max(d)) for company, d in dates.items()}
    wanted = Counter()
    for _, alert, _, _, _, *bounds in P.period_rows([dt.date(2024, 7, 1)]):
        for period, (first, last) in zip(("recent", "previous"), (bounds[:2], bounds[2:]), strict=True):
            for r in rows:
                if r.date_generated is not None and first <= r.date_generated.date() <= last:
                    wanted[(*r[:6], *span.get(r.company, (None, None)), alert, period)] += 1
    assert Counter(map(tuple, report.alert_period_extracts(spark, odd_dir, "2024-07-01").collect())) == wanted
    assert None in {r[0] for r in wanted} and max(wanted.values()) > 1  # rows without company, and repeated ones


def test_trend_labels(spark, tmp_path):
    days = [dt.date(2023, 7, 2) + dt.timedelta(days=k) for k in range(365)]
    rows = [ship("rising", d) for k, d in enumerate(days) for _ in range(k // 60)]
    rows += [ship("falling", d) for k, d in enumerate(days) for _ in range(6 - k // 60)]
    rows += [ship("steady", d) for d in days[::2]] + [ship("gone", dt.date(2022, 1, 5)), ship("undated", None)]
    folder = write_tables(spark, str(tmp_path), shipments=rows)
    assert {r.company: r.trend for r in trends.overall_trend_label(spark, folder, "2024-07-01").collect()} == {
        "rising": "Growing", "falling": "Declining", "steady": "Stable", "gone": "Not Enough Data", "undated": "Not Enough Data"}


def test_outputs_are_replaced_only_when_complete(spark, tmp_path):
    path = str(tmp_path / "out")
    ids = lambda where=path: sorted(int(r.id) for r in read_csv(spark, where).collect())
    write_csv(spark.range(3), path)
    with pytest.raises(ZeroDivisionError), in_place_of(spark, path) as new:
        spark.range(9).write.csv(new, header=True)
        1 / 0
    assert ids() == [0, 1, 2]
    write_csv(spark.range(5, 7), path + "/")
    assert ids() == [5, 6]
    assert [ids(str(p)) for p in tmp_path.glob("_replaced-*")] == [[0, 1, 2]]  # nothing is deleted
