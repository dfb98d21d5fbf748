"""Period bounds, the paired test and the alert statuses on hand-built shipments."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiplens.functions.stats import paired_t_from_sums, with_student_t_p
from shiplens.operators import comparisons as ops
from shiplens.operators import periods as P
from tests.helpers import paired_t, ship, shipments_df, t_two_sided_p

D = dt.date


def test_period_bounds_for_a_run_on_the_first_of_december():
    got = {a.name: P.period_bounds(a, D(2023, 12, 1)) for a in P.COMPARISONS}
    assert got["Monthly YOY Alert"] == (D(2023, 11, 1), D(2023, 11, 30), D(2022, 11, 1), D(2022, 11, 30))
    assert got["YOY Alert"] == (D(2022, 12, 1), D(2023, 11, 30), D(2021, 12, 1), D(2022, 11, 30))
    assert got["Six-Monthly Alert"] == (D(2023, 6, 2), D(2023, 11, 30), D(2022, 12, 2), D(2023, 6, 1))
    assert got["Three-Monthly Alert"] == (D(2023, 9, 2), D(2023, 11, 30), D(2023, 6, 4), D(2023, 9, 1))
    assert got["Monthly Alert"] == (D(2023, 11, 1), D(2023, 11, 30), D(2023, 10, 2), D(2023, 10, 31))


def test_a_year_is_365_days_even_across_a_leap_day():
    rs, re_, ps, pe = P.period_bounds(P.MONTHLY_YOY, D(2024, 3, 15))
    assert (rs, re_) == (D(2024, 2, 14), D(2024, 3, 14))
    assert (ps, pe) == (D(2023, 2, 14), D(2023, 3, 15))


def _run(spark, rows, as_of, comparisons=P.COMPARISONS):
    prow = P.period_rows([as_of], comparisons)
    periods = P.rows_frame(spark, prow, P.PERIOD_TABLE_SCHEMA)
    res = ops.alert_results(shipments_df(spark, rows), periods, prow)
    return {(r.company, r.alert): r for r in res.collect()}


AS_OF = D(2023, 12, 1)
RECENT = [D(2023, 11, 1) + dt.timedelta(days=k) for k in range(30)]
PREVIOUS = [D(2023, 10, 2) + dt.timedelta(days=k) for k in range(30)]


@pytest.mark.parametrize(
    "name,recent_extra,t,p,status",
    [
        ("six", {k: 1 for k in range(6)}, -2.692582, 0.011655, "No Significant Difference"),
        ("seven", {k: 1 for k in range(7)}, -2.970873, 0.005913, "Significantly More"),
        ("hundred", {3: 100}, -1.0, 0.325582, "No Significant Difference"),
        ("every", {k: 1 for k in range(30)}, None, 0.0, "Significantly More"),
    ],
)
def test_paired_test_table_for_thirty_days(spark, name, recent_extra, t, p, status):
    rows = []
    for k, n in recent_extra.items():
        rows += [ship("X", RECENT[k], bol=f"r{k}-{i}") for i in range(n)]
    r = _run(spark, rows, AS_OF, [P.MONTHLY])[("X", "Monthly Alert")]
    assert r.status == status
    if t is None:
        assert r.t_stat is None
    else:
        assert r.t_stat == pytest.approx(t, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_fall_gives_positive_t_and_significantly_less(spark):
    rows = [ship("X", PREVIOUS[k], bol=f"p{k}") for k in range(7)]
    r = _run(spark, rows, AS_OF, [P.MONTHLY])[("X", "Monthly Alert")]
    assert r.t_stat == pytest.approx(2.970873, abs=1e-6)
    assert r.status == "Significantly Less"


def test_identical_periods_give_not_enough_data_or_no_p_value(spark):
    # History on both sides of the periods but nothing inside them: the gate passes, every difference is 0.
    # X: history on both sides of the year-over-year periods but nothing inside them, so the gate
    # passes and every difference is 0.  Y: rows only years before, so both monthly periods are empty.
    rows = [ship("X", D(2022, 10, 31)), ship("X", D(2023, 10, 31)), ship("Y", D(2020, 1, 1))]
    got = _run(spark, rows, AS_OF)
    assert got[("X", "Monthly YOY Alert")].status == "No p-value"
    assert got[("X", "Monthly YOY Alert")].p_value is None
    assert got[("Y", "Monthly Alert")].status == "Not Enough Data"
    assert got[("Y", "Monthly Alert")].p_value is None


def test_history_gate_recency_limit(spark):
    rows = [ship("A", D(2020, 1, 1)), ship("A", D(2023, 10, 31)), ship("B", D(2020, 1, 1)), ship("B", D(2023, 10, 30))]
    got = _run(spark, rows, AS_OF)
    assert got[("A", "Monthly YOY Alert")].testable is True
    assert got[("B", "Monthly YOY Alert")].testable is False
    assert got[("B", "Monthly YOY Alert")].status == "Not Enough Data"
    assert got[("B", "Monthly YOY Alert")].t_stat is None


def test_history_counts_rows_after_the_run_date_and_ignores_null_companies(spark):
    rows = [ship("A", D(2020, 1, 1)), ship("A", D(2030, 1, 1)), ship(None, D(2023, 11, 5))]
    got = _run(spark, rows, AS_OF)
    assert {c for c, _ in got} == {"A"}
    assert got[("A", "YOY Alert")].last_date == dt.datetime(2030, 1, 1)


def test_times_of_day_fall_on_their_calendar_day_and_null_bills_do_not_count(spark):
    day = RECENT[0]
    rows = [
        ship("X", dt.datetime(day.year, day.month, day.day, 8, 0), bol="a"),
        ship("X", dt.datetime(day.year, day.month, day.day, 23, 59), bol="a"),
        ship("X", dt.datetime(day.year, day.month, day.day, 12, 0), bol=None),
    ]
    r = _run(spark, rows, AS_OF, [P.MONTHLY])[("X", "Monthly Alert")]
    assert (r.recent_count, r.previous_count) == (2, 0)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-40, max_value=40), min_size=30, max_size=30),
       st.sampled_from([30, 90, 182, 365]))
def test_t_and_p_from_sums_match_a_direct_computation(spark, head, n):
    diffs = (head * (n // 30 + 1))[:n]
    s1, s2 = sum(diffs), sum(d * d for d in diffs)
    t, kind = paired_t_from_sums(F.lit(n), F.lit(s1), F.lit(s2))
    df = spark.range(1).select(t.alias("t"), kind.alias("kind"))
    row = with_student_t_p(df, "t", n - 1, "tail").first()
    et, ep = paired_t(diffs)
    got_p = None if row.kind == "none" else (0.0 if row.kind == "zero" else row.tail)
    if et is None:
        assert row.t is None
    else:
        assert row.t == pytest.approx(et, rel=1e-9, abs=1e-12)
    if ep is None:
        assert got_p is None
    else:
        assert got_p == pytest.approx(ep, abs=1e-9)
    # Swapping the periods negates t and keeps p.
    t2, _ = paired_t_from_sums(F.lit(n), F.lit(-s1), F.lit(s2))
    row2 = with_student_t_p(spark.range(1).select(t2.alias("t")), "t", n - 1, "tail").first()
    if row.t is not None:
        assert row2.t == pytest.approx(-row.t)
        assert row2.tail == pytest.approx(row.tail, abs=1e-12)


@pytest.mark.parametrize("nu", [1, 2, 3, 4, 29, 89, 181, 364])
def test_student_t_tail_matches_incomplete_beta(spark, nu):
    ts = [0.0, 0.1, 0.7, 1.3, 2.0, 2.7, 3.5, 5.0, 9.0]
    df = spark.createDataFrame([(t,) for t in ts], "t double")
    got = {r.t: r.p for r in with_student_t_p(df, "t", nu, "p").collect()}
    for t in ts:
        assert got[t] == pytest.approx(t_two_sided_p(t, nu), abs=1e-12)


def test_row_order_and_partitioning_do_not_change_results(spark):
    random.seed(7)
    rows = []
    for c in ["A", "B", "C"]:
        for k in range(400):
            day = D(2022, 1, 1) + dt.timedelta(days=random.randint(0, 700))
            rows.append(ship(c, day, bol=f"{c}{k}"))
    a = _run(spark, rows, AS_OF)
    random.shuffle(rows)
    prow = P.period_rows([AS_OF])
    periods = P.rows_frame(spark, prow, P.PERIOD_TABLE_SCHEMA)
    b = {(r.company, r.alert): r for r in ops.alert_results(shipments_df(spark, rows).repartition(7), periods, prow).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].status == b[k].status
        assert a[k].recent_count == b[k].recent_count
        assert (a[k].t_stat is None) == (b[k].t_stat is None)
        if a[k].t_stat is not None:
            assert a[k].t_stat == pytest.approx(b[k].t_stat)
    assert all(r.status != "Error" for r in a.values())


def _brute_force(rows, as_of):
    """Statuses, counts, t and p of every company and alert, straight from the definitions."""
    out = {}
    companies = {r[0] for r in rows if r[0] is not None}
    for c in companies:
        mine = [r for r in rows if r[0] == c]
        dates = [r[4] for r in mine if r[4] is not None]
        first, last = (min(dates), max(dates)) if dates else (None, None)
        per_day = {}
        for r in mine:
            if r[1] is not None and r[4] is not None:
                per_day[r[4].date()] = per_day.get(r[4].date(), 0) + 1
        for spec in P.COMPARISONS:
            rs, re_, ps, pe = P.period_bounds(spec, as_of)
            rec = [per_day.get(rs + dt.timedelta(days=k), 0) for k in range(spec.n_days)]
            prev = [per_day.get(ps + dt.timedelta(days=k), 0) for k in range(spec.n_days)]
            t, p = paired_t([a - b for a, b in zip(prev, rec)])
            testable = first is not None and first.date() <= ps and last.date() >= re_ - dt.timedelta(days=30)
            if spec.gated and not testable:
                status = "Not Enough Data"
            elif p is None:
                status = "No p-value" if spec.gated else "Not Enough Data"
            elif p < 0.01 and sum(rec) > sum(prev):
                status = "Significantly More"
            elif p < 0.01 and sum(rec) < sum(prev):
                status = "Significantly Less"
            else:
                status = "No Significant Difference"
            out[(c, spec.name)] = (status, sum(rec), sum(prev), t, p)
    return out


def test_alert_results_match_brute_force_on_random_shipments(spark):
    rng = random.Random(21)
    start = dt.datetime(2021, 11, 1)
    rows = []
    for i in range(3000):
        c = rng.choice(["A", "B", "C", "D", None])
        when = start + dt.timedelta(days=rng.randint(0, 800) * (1 if c != "D" else 0.3), hours=rng.randint(0, 23))
        bol = None if rng.random() < 0.05 else f"b{i % 500}"
        rows.append(ship(c, when if rng.random() > 0.02 else None, bol=bol))
    rows += rows[:50]  # repeated rows count each time
    # A steady company next to one that doubles in the last month.
    for k in range(60):
        day = dt.datetime(2023, 10, 2) + dt.timedelta(days=k)
        rows += [ship("E", day, bol=f"e{k}")] + [ship("F", day, bol=f"f{k}-{j}") for j in range(1 if k < 30 else 3)]
    rows += [ship("E", dt.datetime(2020, 1, 1)), ship("F", dt.datetime(2020, 1, 1))]
    got = _run(spark, rows, AS_OF)
    want = _brute_force(rows, AS_OF)
    assert got.keys() == want.keys()
    for k, (status, rec, prev, t, p) in want.items():
        g = got[k]
        assert (g.status, g.recent_count, g.previous_count) == (status, rec, prev), k
        if t is None:
            assert g.raw_t is None
        else:
            assert g.raw_t == pytest.approx(t, rel=1e-9)
        if p is None:
            assert g.raw_p is None
        else:
            assert g.raw_p == pytest.approx(p, abs=1e-9)
    assert got[("F", "Monthly Alert")].status == "Significantly More"
