"""Paired t statistic and two-sided Student-t probability as Spark column expressions.

Spark has no Student-t distribution.  For an integer number of degrees of freedom ``nu``
the two-sided tail probability has a closed finite series (Abramowitz and Stegun 26.7.3
and 26.7.4).  With ``theta = atan(|t| / sqrt(nu))`` and ``c = cos(theta)``:

* ``nu`` even: ``A = sin(theta) * (1 + 1/2 c^2 + (1*3)/(2*4) c^4 + ... up to c^(nu-2))``
* ``nu`` odd:  ``A = 2/pi * (theta + sin(theta) * (c + 2/3 c^3 + (2*4)/(3*5) c^5 + ... up to c^(nu-2)))``

and ``p = 1 - A``.  The series is folded with ``aggregate`` over ``sequence``, so it stays
inside whole-stage code generation; its absolute error is about 1e-15.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def student_t_two_sided_p(t: Column, dof) -> Column:
    """Two-sided p-value ``P(|T| >= |t|)`` for integer degrees of freedom ``dof`` >= 1.

    Null ``t`` gives null.  ``dof`` may be a column or a Python int.  Everything the loop needs
    per row (``cos^2`` and the parity) is computed once and carried in the accumulator: inside a
    lambda an outer expression would be evaluated again on every step.
    """
    nu = _as_col(dof).cast("int")
    abs_t = F.abs(t)
    theta = F.atan(abs_t / F.sqrt(nu.cast("double")))
    sin_t = F.sin(theta)
    cos_t = F.cos(theta)
    even = (nu % 2) == 0
    # Number of series terms after the first one.
    last_k = F.when(even, (nu - 2) / 2).otherwise((nu - 3) / 2).cast("int")
    first_term = F.when(even, F.lit(1.0)).otherwise(cos_t)
    start = F.struct(
        (cos_t * cos_t).alias("c2"), even.alias("even"), first_term.alias("term"), first_term.alias("total")
    )

    def step(acc, k):
        kd = k.cast("double")
        ratio = F.when(acc["even"], (2.0 * kd - 1.0) / (2.0 * kd)).otherwise((2.0 * kd) / (2.0 * kd + 1.0))
        term = acc["term"] * ratio * acc["c2"]
        return F.struct(acc["c2"].alias("c2"), acc["even"].alias("even"), term.alias("term"), (acc["total"] + term).alias("total"))

    series = F.aggregate(
        F.when(last_k >= 1, F.sequence(F.lit(1), last_k)).otherwise(F.array().cast("array<int>")),
        start,
        step,
        lambda acc: acc["total"],
    )
    inside = (
        F.when(nu == 1, theta * (2.0 / math.pi))
        .when(even, sin_t * series)
        .otherwise((theta + sin_t * series) * (2.0 / math.pi))
    )
    p = F.lit(1.0) - inside
    return F.when(t.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def with_student_t_p(df, t_col: str, dof, out_col: str):
    """``df`` plus ``out_col``: the two-sided Student-t p-value of column ``t_col``.

    The DataFrame form of :func:`student_t_two_sided_p`, and faster: ``theta``, ``cos^2`` and the
    parity are selected as columns first, so the series is folded with a scalar Horner step
    ``acc = 1 + r_k cos^2 * acc`` that reads only columns and the loop index.
    """
    nu = _as_col(dof).cast("int")
    t = F.col(t_col)
    theta = F.atan(F.abs(t) / F.sqrt(nu.cast("double")))
    staged = df.select("*", nu.alias("_nu"), theta.alias("_theta"), F.pow(F.cos(theta), 2).alias("_c2"))
    nu, theta, c2 = F.col("_nu"), F.col("_theta"), F.col("_c2")
    even = (nu % 2) == 0
    last_k = F.when(even, (nu - 2) / 2).otherwise((nu - 3) / 2).cast("int")
    ks = F.when(last_k >= 1, F.sequence(last_k, F.lit(1))).otherwise(F.array().cast("array<int>"))

    def step(acc, k):
        kd = k.cast("double")
        ratio = F.when(even, (2.0 * kd - 1.0) / (2.0 * kd)).otherwise((2.0 * kd) / (2.0 * kd + 1.0))
        return F.lit(1.0) + ratio * c2 * acc

    series = F.aggregate(ks, F.lit(1.0), step)
    sin_t = F.sin(theta)
    inside = (
        F.when(nu == 1, theta * (2.0 / math.pi))
        .when(even, sin_t * series)
        .otherwise((theta + sin_t * F.cos(theta) * series) * (2.0 / math.pi))
    )
    p = F.when(t.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(F.lit(1.0) - inside, F.lit(0.0)), F.lit(1.0))
    )
    return staged.select("*", p.alias(out_col)).drop("_nu", "_theta", "_c2")


def paired_t_from_sums(n_days, sum_d: Column, sum_d2: Column) -> tuple[Column, Column]:
    """t statistic of a paired test from the sums of the differences, and the p-value guard.

    ``sum_d`` is the sum of the daily differences and ``sum_d2`` the sum of their squares,
    both exact integers (``decimal(38,0)``); ``n_days`` is the number of pairs.  Days without
    shipments contribute 0 to both sums, so no zero-filled series is needed.

    Returns ``(t, kind)``: ``t`` is ``S1 * sqrt(N - 1) / sqrt(N * S2 - S1^2)``, null when that
    spread is 0; ``kind`` is ``'none'`` when every difference is 0 (p undefined), ``'zero'`` for
    a constant non-zero difference (infinite t, p = 0) and ``'tail'`` when p is the Student-t tail
    with N - 1 degrees of freedom (:func:`with_student_t_p`).
    """
    n = _as_col(n_days)
    n_dec = n.cast("decimal(38,0)")
    s1 = sum_d.cast("decimal(38,0)")
    s2 = sum_d2.cast("decimal(38,0)")
    spread = n_dec * s2 - s1 * s1  # N^2 (N - 1) / N times the sample variance; exact
    t = F.when(
        spread > 0,
        s1.cast("double") * F.sqrt((n - 1).cast("double")) / F.sqrt(spread.cast("double")),
    )
    kind = F.when(s2 == 0, "none").when(spread == 0, "zero").otherwise("tail")
    return t, kind
