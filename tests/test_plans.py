"""Plan checks: no Python evaluation in the jobs, and filters and pruning reach the scan."""

import contextlib
import io
import re

import pytest

from shiplens.operators.totals import shipment_totals
from shiplens.plans import comparisons, report, shipments
from shiplens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_alert_scan_reads_few_columns_and_only_the_period_days(spark, sf001):
    plan = _plan(comparisons.alert_monthly(spark, sf001))
    assert "GreaterThanOrEqual(date_generated,2024-05-02T00:00)" in plan
    assert "LessThan(date_generated,2024-07-01T00:00)" in plan
    assert "ReadSchema: struct<company:string,bol:string,date_generated:timestamp_ntz>" in plan


def _shuffled_by(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\((.*?)\)", plan)


def test_a_replay_shuffles_no_row_per_run_and_day(spark, sf001):
    """A day belongs to several periods of every run; shuffling it once for each takes many times the table's size."""
    keys = _shuffled_by(_plan(comparisons.alert_backtest(spark, sf001)))
    assert keys and not [k for k in keys if "as_of" in k and "day" in k]


def test_a_history_shuffles_no_row_per_run_and_day(spark, sf001):
    reps = spark.createDataFrame([], "company string, sales_rep string")
    keys = _shuffled_by(_plan(report.reports_from_totals(shipment_totals(tables.shipments(spark, sf001)), reps, report.HISTORY_DATES)))
    assert keys and not [k for k in keys if "as_of" in k and "day" in k]
