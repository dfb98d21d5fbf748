"""Small tables built by tests."""

from __future__ import annotations

import datetime as dt
import math
import os

from shiplens.sources.tables import SCHEMAS


def ship(company, day, bol="B", charge=1.0, mode="LTL", week=None, carrier="C", weight=1.0, loaded=None):
    """One shipment row; ``day`` is a date, a datetime or None (no date)."""
    if day is None:
        return (company, bol, mode, charge, None, week, carrier, weight, loaded or dt.datetime(2024, 1, 1))
    ts = day if isinstance(day, dt.datetime) else dt.datetime(day.year, day.month, day.day)
    return (company, bol, mode, charge, ts, week, carrier, weight, loaded or ts + dt.timedelta(hours=1))


def shipments_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shipments"])


def write_tables(spark, folder: str, **tables) -> str:
    """Write each given table (rows or DataFrame) as ``<name>.parquet`` in ``folder``; empty defaults."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        df = rows if hasattr(rows, "write") else spark.createDataFrame(rows, SCHEMAS[name])
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction (an independent check)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - betainc(b, a, 1 - x)
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    front = math.exp(lbeta) / a
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 10000):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0)


def t_two_sided_p(t: float, nu: int) -> float:
    return betainc(nu / 2.0, 0.5, nu / (nu + t * t))


def paired_t(diffs: list[int]) -> tuple[float | None, float | None]:
    """t and p of a paired test of daily differences, computed directly."""
    n = len(diffs)
    mean = sum(diffs) / n
    var = sum((x - mean) ** 2 for x in diffs) / (n - 1)
    if all(x == 0 for x in diffs):
        return None, None
    if var == 0:
        return None, 0.0
    t = mean / math.sqrt(var / n)
    return t, t_two_sided_p(t, n - 1)


__all__ = ["betainc", "paired_t", "ship", "shipments_df", "t_two_sided_p", "write_tables"]
