"""Approximate queries within their error bounds, trends against numpy, forecast accuracy, name matching."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiplens.operators import matching as M
from shiplens.plans import flags as flag_jobs
from shiplens.plans import shipments as S
from shiplens.plans import trends as T
from shiplens.sources import tables


def _rank_window(sorted_vals, q, n, err):
    lo = min(max(math.floor(q * n - err * n), 1), n)
    hi = min(max(math.ceil(q * n + err * n), 1), n)
    return sorted_vals[lo - 1], sorted_vals[hi - 1]


def test_approx_volume_rank_within_one_percent_rank_error(spark, sf001):
    got = S.approx_volume_rank(spark, sf001).collect()
    counts = sorted(r.shipment_count for r in got)
    n = len(counts)
    c1_lo, c1_hi = _rank_window(counts, 1 / 3, n, 0.01)
    c2_lo, c2_hi = _rank_window(counts, 2 / 3, n, 0.01)
    exact = {r.company: r.shipment_count for r in S.company_volume_rank(spark, sf001).collect()}
    assert {r.company: r.shipment_count for r in got} == exact
    # Some pair of cuts within the windows must explain every rank.
    ok = False
    for c1 in sorted(set([c1_lo, c1_hi] + [c for c in counts if c1_lo <= c <= c1_hi])):
        for c2 in sorted(set([c2_lo, c2_hi] + [c for c in counts if c2_lo <= c <= c2_hi])):
            if c1 <= c2 and all(r.volume_rank == (1 if r.shipment_count >= c2 else 2 if r.shipment_count >= c1 else 3) for r in got):
                ok = True
    assert ok


def test_approx_margin_outliers_within_bounds(spark, sf001):
    acc = tables.accounts(spark, sf001).collect()
    vals = sorted(r.margin for r in acc if r.margin is not None and not math.isnan(r.margin))
    n = len(vals)
    got = flag_jobs.approx_margin_outliers(spark, sf001).collect()
    q1s = [vals[i] for i in range(n) if _rank_window(vals, 0.25, n, 0.01)[0] <= vals[i] <= _rank_window(vals, 0.25, n, 0.01)[1]]
    q3s = [vals[i] for i in range(n) if _rank_window(vals, 0.75, n, 0.01)[0] <= vals[i] <= _rank_window(vals, 0.75, n, 0.01)[1]]
    got_keys = sorted(str(tuple(r)) for r in got)
    found = False
    for q1 in set(q1s):
        for q3 in set(q3s):
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            want = sorted(str(tuple(r)) for r in acc if r.margin is not None and not math.isnan(r.margin) and (r.margin < lo or r.margin > hi))
            found |= want == got_keys
    assert found


def test_approx_distinct_bols_within_ten_percent(spark, sf001):
    ship = tables.shipments(spark, sf001).collect()
    exact = {}
    for r in ship:
        if r.company is not None:
            exact.setdefault(r.company, set())
            if r.bol is not None:
                exact[r.company].add(r.bol)
    got = {r.company: r.distinct_bols for r in S.approx_distinct_bols(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for c, bols in exact.items():
        if not bols:
            assert got[c] == 0
        else:
            assert abs(got[c] - len(bols)) <= 0.1 * len(bols)


def test_approx_charge_quantiles_are_charges_near_the_rank(spark, sf001):
    ship = tables.shipments(spark, sf001).where(F.col("mode").isNotNull() & F.col("charge").isNotNull()).collect()
    by_mode = {}
    for r in ship:
        by_mode.setdefault(r.mode.strip().upper(), []).append(r.charge)
    for r in S.approx_charge_quantiles_by_mode(spark, sf001).collect():
        vals = sorted(by_mode[r.mode_key])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.001 * n + 1


def test_trend_matches_numpy_least_squares(spark, sf001):
    as_of = dt.date(2024, 7, 1)
    start = as_of - dt.timedelta(days=365)
    ship = tables.shipments(spark, sf001).collect()
    series, present = {}, set()
    for r in ship:
        if r.company is None or r.date_generated is None:
            continue
        d = r.date_generated.date()
        if start <= d < as_of:
            present.add(r.company)
            if r.bol is not None:
                series.setdefault(r.company, np.zeros(365))[(d - start).days] += 1
    got = {r.company: r for r in T.company_volume_trend(spark, sf001).collect()}
    assert set(got) == present
    x = np.arange(365)
    for c in present:
        y = series.get(c, np.zeros(365))
        slope, intercept = np.polyfit(x, y, 1)
        assert got[c].slope == pytest.approx(slope, abs=1e-9)
        assert got[c].intercept == pytest.approx(intercept, abs=1e-7)
        assert got[c].mean_daily == pytest.approx(y.mean())
        if np.all(y == y[0]):
            assert got[c].r2 is None
        else:
            assert got[c].r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, abs=1e-9)


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    """Forecast five months from the data before each and compare with what shipped."""
    folder = sf001
    ship = [(r.company, r.date_generated.date()) for r in tables.shipments(spark, folder).collect()
            if r.company is not None and r.bol is not None and r.date_generated is not None]
    model = naive = zero = 0.0
    for as_of in (dt.date(2023, 10, 1), dt.date(2023, 12, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1), dt.date(2024, 6, 1)):
        fc = {r.company: r.forecast for r in T.company_volume_forecast(spark, folder, as_of=as_of).collect()}
        actual, last = {}, {}
        for c, d in ship:
            if as_of <= d < as_of + dt.timedelta(days=30):
                actual[c] = actual.get(c, 0) + 1
            if as_of - dt.timedelta(days=30) <= d < as_of:
                last[c] = last.get(c, 0) + 1
        model += sum(abs(fc[c] - actual.get(c, 0)) for c in fc)
        naive += sum(abs(last.get(c, 0) - actual.get(c, 0)) for c in fc)
        zero += sum(actual.get(c, 0) for c in fc)
    assert model < naive
    assert model < 0.5 * zero


def test_matching_rules(spark):
    # Names are made up for the test.
    targets = spark.createDataFrame(
        [("Marlow & Vane Textiles", 50), ("MARLOW & VANE TEXTILES", 2), ("Orrin Bay Provisions", 9), ("Kestrel Point", 4)],
        "company string, rows bigint",
    ).withColumn("key", M.normalized_name(F.col("company")))
    names = spark.createDataFrame(
        [("d", "Marlow and Vane Textiles Inc"), ("d", "Orrin Bay Provisons"), ("d", "Kestrel Point"), ("d", "Nobody Here"), ("a", "Alias Name")],
        "source string, name string",
    )
    aliases = spark.createDataFrame([("Alias Name", "Orrin Bay Provisions")], "alias string, final_name string")
    got = {r.name: (r.matched_company, r.match_type) for r in M.match_names(names, targets, aliases).collect()}
    assert got["Marlow and Vane Textiles Inc"] == ("Marlow & Vane Textiles", "normalized")
    assert got["Orrin Bay Provisons"] == ("Orrin Bay Provisions", "edit_distance_1")
    assert got["Kestrel Point"] == ("Kestrel Point", "exact")
    assert got["Nobody Here"] == (None, "none")
    assert got["Alias Name"] == ("Orrin Bay Provisions", "alias")
