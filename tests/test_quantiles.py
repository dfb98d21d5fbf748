"""Exact and approximate quantiles against numpy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiplens.operators.quantiles import _bracketed_counts, approx_quantiles, exact_quantiles

FRACTIONS = {"q0": (0, 1), "q1_3": (1, 3), "q1": (1, 4), "half": (1, 2), "q2_3": (2, 3), "q3": (3, 4), "top": (1, 1)}

values = st.one_of(st.integers(-20, 20).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.just(float("nan")), values)),
                min_size=1, max_size=120)


@settings(max_examples=15, deadline=None)
@given(rows, st.booleans(), st.integers(1, 9), st.sampled_from([20, 1000]))
def test_exact_quantiles_match_numpy(spark, data, grouped, parts, accuracy):
    df = spark.createDataFrame(data, "g string, v double")
    out = exact_quantiles(df, "v", FRACTIONS, ["g"] if grouped else [], partitions=parts, accuracy=accuracy).collect()
    for row in out:
        xs = np.array([v for g, v in data if (not grouped or g == row["g"]) and v is not None and v == v])
        if len(xs) == 0:
            assert row["n"] == 0
            continue
        assert row["n"] == len(xs)
        for name, (a, b) in FRACTIONS.items():
            assert row[name] == pytest.approx(float(np.quantile(xs, a / b)), rel=1e-12, abs=1e-9)


def test_only_values_near_the_quantiles_are_ranked(spark):
    """Distinct values, one of which holds a third of all rows, in two groups of different size."""
    df = spark.range(60_000).selectExpr("if(id % 5 = 0, 'small', 'large') as g", "if(id % 3 = 0, 7e8, cast((id * 7919) % 59999 as double) * 12345.5) as _v")
    cuts = {"q1": (1, 4), "q3": (3, 4)}
    counted = _bracketed_counts(df, ["g"], cuts, 1000)
    assert counted.agg({"_c": "sum"}).first()[0] == 60_000
    assert counted.count() < 0.05 * df.distinct().count()
    xs = df.toPandas()
    for row in exact_quantiles(df, "_v", cuts, ["g"]).collect():
        want = np.quantile(xs[xs.g == row["g"]]._v, [0.25, 0.75])
        assert (row["q1"], row["q3"]) == pytest.approx(tuple(want), rel=1e-12)


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(5000).selectExpr("cast((id * 7919) % 1009 as double) / 7 as v")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        row = exact_quantiles(df, "v", {"q1": (1, 4)}, partitions=7).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert row["q1"] == pytest.approx(float(np.quantile([(i * 7919) % 1009 / 7 for i in range(5000)], 0.25)))


def test_approx_quantiles_are_values_of_the_data(spark):
    data = [(float(i % 97),) for i in range(5000)]
    row = approx_quantiles(spark.createDataFrame(data, "v double"), "v", {"m": (1, 2)}).first()
    assert row["n"] == 5000 and row["m"] in {v for (v,) in data}
