"""Views beside the alert report against plain Python on the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shiplens.operators.significance import level_changes, with_q_values
from shiplens.plans import comparisons, shipments
from shiplens.sources import tables

RUN = dt.date(2024, 7, 1)


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request, odd_dir, sf0001):
    return odd_dir if request.param == "odd" else sf0001


def test_a_run_after_midnight_misses_the_first_day(spark, folder):
    got = {(r.company, r.alert): r for r in comparisons.alert_statuses_at_run_time(spark, folder).collect()}
    rows = [(r.company, r.date_generated) for r in tables.shipments(spark, folder).where("company is not null and bol is not null and date_generated is not null").collect()]
    end = RUN - dt.timedelta(days=1)
    for alert, n, lag in (("Monthly Alert", 30, 30), ("YOY Alert", 365, 365), ("Monthly YOY Alert", 30, 365)):
        for column, back in (("recent_count", 0), ("previous_count", lag)):
            last = end - dt.timedelta(days=back)
            counts = Counter(c for c, t in rows if last - dt.timedelta(days=n - 1) < t.date() <= last)
            assert {c: r[column] for (c, a), r in got.items() if a == alert and r[column]} == dict(counts)
    at_midnight = comparisons.alert_statuses_at_run_time(spark, folder, dt.datetime(2024, 7, 1))
    usual = comparisons.company_alert_statuses(spark, folder)
    assert sorted(map(tuple, at_midnight.select("company", "alert", "status").collect())) == sorted(map(tuple, usual.collect()))


def test_q_values(spark):
    values = {"a": [0.0, 0.0, 0.001, 0.001, 0.002, 0.03, 0.2, 0.5, 0.5, 1.0, *[k / 97 for k in range(97)]], "b": [0.04], "c": [0.9, 0.01]}
    table = spark.createDataFrame([(a, p) for a, ps in values.items() for p in ps], "alert string, p_value double")
    got = defaultdict(list)
    for r in with_q_values(table).collect():
        got[r.alert].append((r.p_value, round(r.q_value, 9)))
    for a, ps in values.items():
        share = {x: x * len(ps) / sum(p <= x for p in ps) for x in ps}
        assert sorted(got[a]) == sorted((p, round(min(v for x, v in share.items() if x >= p), 9)) for p in ps)


def test_confirmed_findings(spark, folder):
    found = comparisons.alert_false_alarm_control(spark, folder).collect()
    assert all(r.p_value <= r.q_value + 1e-12 <= 1 + 1e-9 and r.confirmed == (r.q_value < 0.01) for r in found)
    assert len(found) == comparisons.alert_results(spark, folder).where("p_value is not null").count()


def best_split(counts, least):
    def spread(part):
        mean = sum(part) / len(part)
        return sum((y - mean) ** 2 for y in part)

    return min(range(least, len(counts) - least + 1), key=lambda s: (round(spread(counts[:s]) + spread(counts[s:]), 6), s))


def test_level_changes(spark):
    series = {"up": [1] * 20 + [5] * 40, "even": [3] * 60, "spike": [0] * 59 + [100], "down": [9, 8] * 15 + [2, 1] * 15, "none": [0] * 60, "tie": [0] * 20 + [1] * 20 + [0] * 20}
    daily = spark.createDataFrame([(c, d, n) for c, counts in series.items() for d, n in enumerate(counts) if n], "company string, day int, n long")
    found = level_changes(daily, spark.createDataFrame([(c,) for c in series], "company string"), 60, 10).collect()
    for r in found:
        counts, at = series[r.company], r["at"]
        assert at == best_split(counts, 10), r.company
        assert math.isclose(r.mean_before, sum(counts[:at]) / at) and math.isclose(r.mean_after, sum(counts[at:]) / (60 - at))
    assert len(found) == len(series)


def test_change_dates_are_given_for_significant_alerts(spark, sf001):
    found = {r.company: r for r in comparisons.alert_change_dates(spark, sf001).collect()}
    significant = comparisons.company_alert_statuses(spark, sf001).where("status like 'Significantly%'").select("company").distinct()
    assert found.keys() == {r.company for r in significant.collect()} != set()
    start = RUN - dt.timedelta(days=730)
    series = {c: [0] * 730 for c in found}
    rows = tables.shipments(spark, sf001).where("bol is not null and date_generated is not null").where(F.col("company").isin(list(found)))
    for r in rows.collect():
        if 0 <= (day := (r.date_generated.date() - start).days) < 730:
            series[r.company][day] += 1
    for company in list(found)[:5]:
        at = best_split(series[company], 30)
        assert found[company].change_date == start + dt.timedelta(days=at)


def test_silent_customers(spark, folder):
    days = defaultdict(set)
    for r in tables.shipments(spark, folder).where("company is not null and bol is not null and date_generated is not null").collect():
        if dt.timedelta(1) <= RUN - r.date_generated.date() <= dt.timedelta(365):
            days[" ".join(r.company.split()).lower()].add(r.date_generated.date())
    want = []
    for key, found in days.items():
        ordered = sorted(found)
        gaps = [(b - a).days for a, b in zip(ordered, ordered[1:])]
        silent = (RUN - ordered[-1]).days
        if gaps and silent > max(gaps):
            want.append((key, ordered[-1], silent, max(gaps), len(ordered)))
    assert sorted(map(tuple, shipments.silent_customers(spark, folder).collect())) == sorted(want)
