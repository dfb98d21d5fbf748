"""Straight-line trend of daily shipment counts, its significance and a one-month forecast.

Over a window of ``n`` consecutive days with day index ``x = 0..n-1`` and count ``y_x`` (0 on days
without shipments), ordinary least squares needs only ``Sy = sum y``, ``Sxy = sum x*y`` and
``Syy = sum y^2`` per company; ``Sx`` and ``Sxx`` follow from ``n``.  Days without shipments add
nothing to the sums, so the series is never zero-filled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiplens.functions.dates import as_date, calendar_day
from shiplens.functions.stats import with_student_t_p
from shiplens.operators.volume import daily_volume, shipment_count

# Trend labels.
GROWING, DECLINING, STABLE, NO_DATA = "Growing", "Declining", "Stable", "Not Enough Data"


def trend_sums(shipments: DataFrame, as_of, n_days: int = 365) -> DataFrame:
    """Per company with any row in the ``n_days`` before ``as_of``: Sy, Sxy, Syy (exact decimals)."""
    run = as_date(as_of)
    start = run - _dt.timedelta(days=n_days)
    return daily_volume(shipments, start, run - _dt.timedelta(days=1)).groupBy("company").agg(*_line_sums(start))


def _line_sums(start: _dt.date) -> list[Column]:
    """Sy, Sxy and Syy of daily counts from ``start`` on."""
    x = F.datediff(F.col("day"), F.lit(start)).cast("decimal(38,0)")
    y = F.when(F.col("day") >= F.lit(start), F.col("shipment_count")).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    return [F.coalesce(F.sum(v), zero).alias(name) for name, v in (("sy", y), ("sxy", x * y), ("syy", y * y))]


def _covariance(n: int) -> tuple[int, int, Column]:
    """The sum of x, n^2 times the variance of x, and n^2 times the covariance of x and y; all exact."""
    sx = n * (n - 1) // 2
    sxx = (n - 1) * n * (2 * n - 1) // 6
    cov = F.lit(n).cast("decimal(38,0)") * F.col("sxy") - F.lit(sx).cast("decimal(38,0)") * F.col("sy")
    return sx, n * sxx - sx * sx, cov


def line(n_days: int = 365) -> tuple[Column, Column]:
    """Slope and intercept of the least-squares line, from its sums."""
    sx, dx, cov = _covariance(n_days)
    slope = cov.cast("double") / float(dx)
    return slope, (F.col("sy").cast("double") - slope * sx) / n_days


def fit(sums: DataFrame, n_days: int = 365) -> DataFrame:
    """Slope, intercept, r2, mean, and the slope's two-sided p-value (n - 2 degrees of freedom)."""
    n = n_days
    _, dx, cov = _covariance(n)
    sy, syy = F.col("sy"), F.col("syy")
    dy = F.lit(n).cast("decimal(38,0)") * syy - sy * sy
    slope, intercept = line(n)
    r2 = F.when(dy > 0, (cov.cast("double") * cov.cast("double")) / (float(dx) * dy.cast("double")))
    # Residual sum of squares: (dy - cov^2 / dx) / n, clamped at 0 against rounding.
    sse = F.greatest((dy.cast("double") - cov.cast("double") * cov.cast("double") / float(dx)) / n, F.lit(0.0))
    se = F.sqrt(sse / (n - 2) / (dx / n))
    t = F.when(se > 0, slope / se)
    kind = F.when(dy == 0, "none").when(se == 0, "zero").otherwise("tail")
    fitted = sums.select(
        "company",
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
        (sy.cast("double") / n).alias("mean_daily"),
        t.alias("_t"),
        kind.alias("_kind"),
    )
    tail = with_student_t_p(fitted, "_t", n - 2, "_tail")
    p = F.when(F.col("_kind") == "none", F.lit(None).cast("double")).when(F.col("_kind") == "zero", F.lit(0.0)).otherwise(F.col("_tail"))
    return tail.select("company", "slope", "intercept", "r2", "mean_daily", p.alias("slope_p_value"))


def trend_label(fitted: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Growing / Declining when the slope is significant at ``alpha``, else Stable."""
    significant = F.col("slope_p_value") < alpha
    label = (
        F.when(significant & (F.col("slope") > 0), GROWING)
        .when(significant & (F.col("slope") < 0), DECLINING)
        .otherwise(STABLE)
    )
    return fitted.withColumn("trend", label)


# Pseudo-count that shrinks last year's month-over-month change toward "no change".
SEASONAL_SHRINK = 500.0


def forecast(shipments: DataFrame, as_of, horizon_days: int = 30, n_days: int = 365) -> DataFrame:
    """Shipments expected of every company in the ``horizon_days`` starting at ``as_of``.

    The forecast is the recent level (the last ``horizon_days``) scaled by last year's change
    from the same days to the days that followed them, shrunk toward no change:
    ``recent * (last_year_ahead + k) / (last_year_recent + k)`` with ``k = 500``.  The trend-line total
    is kept as ``trend_forecast``.  Companies that have not shipped lately have a forecast of 0.
    """
    run, h = as_date(as_of), horizon_days
    year = _dt.timedelta(days=365)
    trend_start, first = run - _dt.timedelta(days=n_days), run - max(year, _dt.timedelta(days=n_days)) - _dt.timedelta(days=h)
    day = calendar_day(F.col("date_generated"))
    covered = F.when((day >= F.lit(first)) & (day < F.lit(run)), day)
    # All history in one pass: a row for each company and day covered, and one for the rest.
    daily = shipments.where(F.col("company").isNotNull()).groupBy("company", covered.alias("day")).agg(shipment_count().alias("shipment_count"))

    def total(start: _dt.date, name: str) -> Column:
        inside = (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(start + _dt.timedelta(days=h)))
        return F.coalesce(F.sum(F.when(inside, F.col("shipment_count"))), F.lit(0)).cast("bigint").alias(name)

    sums = daily.groupBy("company").agg(
        *_line_sums(trend_start), total(run - _dt.timedelta(days=h), "recent"),
        total(run - year - _dt.timedelta(days=h), "ly_recent"), total(run - year, "ly_ahead"),
    )
    slope, intercept = line(n_days)
    days_ahead = float(sum(n_days + i for i in range(h)))
    ratio = (F.col("ly_ahead") + SEASONAL_SHRINK) / (F.col("ly_recent") + SEASONAL_SHRINK)
    return sums.select(
        "company",
        F.lit(run).alias("forecast_start"),
        F.lit(run + _dt.timedelta(days=h - 1)).alias("forecast_end"),
        F.col("recent").alias("last_period_count"),
        ratio.alias("seasonal_ratio"),
        F.greatest(intercept * h + slope * days_ahead, F.lit(0.0)).alias("trend_forecast"),
        (F.col("recent") * ratio).alias("forecast"),
    )
