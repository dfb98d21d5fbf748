"""The five period comparisons of the volume comparisons and their calendars.

A run on day ``as_of`` tests the ``N`` days ending the day before ``as_of`` (the recent period)
against the same ``N`` days moved back ``lag`` days (the previous period).  Days pair by position
(day ``k`` of one period with day ``k`` of the other), never by weekday, and a year is always
365 days.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.functions.dates import as_date


@dataclass(frozen=True)
class Comparison:
    name: str
    n_days: int
    lag_days: int
    gated: bool


# The five alert names, period lengths (days), lags (days) and whether the history gate applies.
MONTHLY_YOY = Comparison("Monthly YOY Alert", 30, 365, True)
YOY = Comparison("YOY Alert", 365, 365, True)
SIX_MONTHLY = Comparison("Six-Monthly Alert", 182, 182, True)
THREE_MONTHLY = Comparison("Three-Monthly Alert", 90, 90, True)
MONTHLY = Comparison("Monthly Alert", 30, 30, False)
COMPARISONS = (MONTHLY_YOY, YOY, SIX_MONTHLY, THREE_MONTHLY, MONTHLY)
COMPARISONS_BY_NAME = {a.name: a for a in COMPARISONS}

# A gated company must have shipped on or after this many days before the recent period's end.
RECENCY_DAYS = 30

PERIOD_TABLE_SCHEMA = (
    "as_of date, alert string, n_days int, lag_days int, gated boolean, "
    "recent_start date, recent_end date, previous_start date, previous_end date"
)


def period_bounds(spec: Comparison, as_of) -> tuple[_dt.date, _dt.date, _dt.date, _dt.date]:
    """(recent_start, recent_end, previous_start, previous_end) for a run on ``as_of``."""
    run = as_date(as_of)
    recent_end = run - _dt.timedelta(days=1)
    recent_start = recent_end - _dt.timedelta(days=spec.n_days - 1)
    lag = _dt.timedelta(days=spec.lag_days)
    return recent_start, recent_end, recent_start - lag, recent_end - lag


def period_rows(as_of_dates: Iterable, comparisons: Iterable[Comparison] = COMPARISONS) -> list[tuple]:
    rows = []
    for as_of in as_of_dates:
        for spec in comparisons:
            rs, re_, ps, pe = period_bounds(spec, as_of)
            rows.append((as_date(as_of), spec.name, spec.n_days, spec.lag_days, spec.gated, rs, re_, ps, pe))
    return rows


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, _dt.date):
        return f"DATE '{v.isoformat()}'"
    text = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def rows_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small literal table as a ``VALUES`` relation: one compact plan node, read without Python."""
    fields = spark.createDataFrame([], schema).schema.fields
    if not rows:
        return spark.createDataFrame([], schema)
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    names = ", ".join(f.name for f in fields)
    raw = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def with_periods(df: DataFrame, rows: list[tuple]) -> DataFrame:
    """Every row of ``df`` once per period row (run date and alert), with the period columns.

    The period rows are literals fixed by the alert definitions and the run dates; they are
    generated inside each row (``inline`` of a literal array), so no join is planned.
    """
    names = [c.split(" ")[0] for c in PERIOD_TABLE_SCHEMA.split(", ")]
    structs = [
        "named_struct(" + ", ".join(f"'{n}', {_sql_literal(v)}" for n, v in zip(names, row)) + ")"
        for row in rows
    ]
    return df.select("*", F.expr("inline(array(" + ", ".join(structs) + "))"))


def period_table(spark: SparkSession, as_of_dates, comparisons: Iterable[Comparison] = COMPARISONS) -> DataFrame:
    """One row per run date and alert with the four period bounds (a small literal table)."""
    if not isinstance(as_of_dates, (list, tuple)):
        as_of_dates = [as_of_dates]
    return rows_frame(spark, period_rows(as_of_dates, comparisons), PERIOD_TABLE_SCHEMA)


def date_span(as_of_dates, comparisons: Iterable[Comparison] = COMPARISONS) -> tuple[_dt.date, _dt.date]:
    """Earliest and latest calendar day covered by any period of the given runs."""
    if not isinstance(as_of_dates, (list, tuple)):
        as_of_dates = [as_of_dates]
    bounds = [period_bounds(a, d) for d in as_of_dates for a in comparisons]
    return min(b[2] for b in bounds), max(b[1] for b in bounds)


def period_calendar(periods: DataFrame, keep=()) -> DataFrame:
    """Every day of every period: (as_of, alert, n_days, period, day_offset, day), plus ``keep`` columns.

    For the period table alone its size is the sum of the period lengths (1,394 rows per run date
    for the five comparisons), fixed by the alert specs, so it is safe to broadcast.
    """
    keep = list(keep)
    both = periods.select(
        *keep, "as_of", "alert", "n_days",
        F.explode(
            F.array(
                F.struct(F.lit("recent").alias("period"), F.col("recent_start").alias("start")),
                F.struct(F.lit("previous").alias("period"), F.col("previous_start").alias("start")),
            )
        ).alias("p"),
    )
    return both.select(
        *keep, "as_of", "alert", "n_days", F.col("p.period").alias("period"),
        F.posexplode(F.sequence(F.col("p.start"), F.date_add(F.col("p.start"), F.col("n_days") - 1))).alias("day_offset", "day"),
    )
