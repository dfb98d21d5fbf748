"""Exact and approximate quantiles, global or per group, that scale with the data.

Exact quantiles use linear interpolation at position ``(n - 1) * q`` of the sorted values (the
rule of pandas and of Spark's ``percentile``).  Spark's ``percentile`` keeps every distinct
value of a group in one aggregation buffer; here the ranks are computed instead:

1. a mergeable sketch gives each quantile a bracket: two values that surely enclose it;
2. values inside a bracket are counted one by one, all others as one row for each gap between
   brackets (combined map-side), so ranks stay exact and most distinct values are never sorted;
3. range-partition the counted values by (group, value), so one large group is spread over
   many partitions, and take running counts inside each partition;
4. per-partition totals give each partition's rank offset (a table of at most partitions x
   groups rows), joined back on (partition, group);
5. the value at rank ``r`` is the smallest value whose running count exceeds ``r``: one grouped
   aggregation of conditional minimums picks all wanted ranks.

The values are read twice, for the sketch and for the counts; save an expensive input first.

Quantiles are given as exact fractions ``(num, den)``: the interpolation weight is then the
rational ``rem / den``, and :func:`at_or_above` compares integer counts with a cut point
without rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.operators.joins import small_side
from shiplens.operators.materialize import checkpointed

#: The sketch misplaces a value by at most one rank in this many; groups of no more values need no brackets.
SKETCH_ACCURACY = 1000
_MARGIN = 4  # brackets reach this many times the sketch's error to both sides


def _fraction(q) -> tuple[int, int]:
    if isinstance(q, tuple):
        return int(q[0]), int(q[1])
    f = Fraction(q).limit_denominator(10_000)
    return f.numerator, f.denominator


def _valid(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def _pick(ranked: DataFrame, g: list[str], fracs: dict, n_col: str, cum_col: str) -> DataFrame:
    """Value at each wanted rank: the smallest value whose running count passes the rank.

    ``ranked`` holds the rows of :func:`_bracketed_counts` with ``cum_col`` (count of values up to
    and including the row's) and ``n_col`` (the group's count).  One grouped aggregation with
    conditional minimums, combined map-side, picks every rank.
    """
    n, at = F.col(n_col), F.struct("_gap", "_v")
    aggs = [F.max(n).alias("n")]
    for name, (num, den) in fracs.items():
        pos = (n - 1) * num
        lo_rank = F.floor(pos / den)
        rem = pos % den
        hi_rank = lo_rank + F.when(rem > 0, 1).otherwise(0)
        aggs += [
            F.min(F.when(F.col(cum_col) > lo_rank, at)).alias(f"{name}_lo"),
            F.min(F.when(F.col(cum_col) > hi_rank, at)).alias(f"{name}_hi"),
            F.max(rem).alias(f"{name}_rem"),
        ]
    return ranked.groupBy(*g).agg(*aggs)


def _bracketed_counts(values: DataFrame, g: list[str], fracs: dict, accuracy: int) -> DataFrame:
    """Counts ``_c`` of the values near a wanted quantile, in order of ``_gap`` and ``_v``.

    ``_gap`` is the number of bracket ends below a value, so it never falls as values grow.  All values
    between two brackets share one row without ``_v``.
    """
    margin = Fraction(_MARGIN, accuracy)
    ends = [float(min(max(Fraction(num, den) + d, 0), 1)) for num, den in fracs.values() for d in (-margin, margin)]
    sketch = F.when(F.count(F.lit(1)) > accuracy, F.percentile_approx("_v", ends, accuracy)).alias("_ends")
    if g:
        joined = values.join(small_side(values.groupBy(*g).agg(sketch)), g)
    else:
        joined = values.select("*", scalar_row(values.agg(sketch))["_ends"].alias("_ends"))
    v, end = F.col("_v"), F.col("_ends")
    brackets = [(end[2 * k], end[2 * k + 1]) for k in range(len(fracs))]
    gap, near = F.lit(0), F.lit(False)
    for low, high in brackets:
        gap += (v >= low).cast("int") + (v > high).cast("int")
        near |= (v >= low) & (v <= high)
    near = end.isNull() | near
    return joined.select(*g, F.coalesce(gap, F.lit(0)).alias("_gap"), F.when(near, v).alias("_v")).groupBy(*g, "_gap", "_v").agg(F.count(F.lit(1)).alias("_c"))


def _inside(picked: Column) -> Column:
    """The value at a rank, which fails rather than be wrong if the sketch broke its error bound."""
    missed = picked.isNotNull() & picked["_v"].isNull()
    return F.when(missed, F.raise_error(F.lit("a quantile lies outside its bracket"))).otherwise(picked["_v"])


def exact_quantiles(df: DataFrame, value_col: str, quantiles: dict, group_cols=(), partitions: int | None = None,
                    accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value_col``, ignoring nulls and NaN.

    ``quantiles`` maps an output name to a fraction, e.g. ``{"q1": (1, 4), "q3": (3, 4)}``.
    Returns one row per group that has values (one row in total, possibly with ``n = 0``, when
    there are no groups), with ``n``, each quantile as a double, and for each quantile ``name``
    the exact parts ``name_lo``, ``name_hi``, ``name_rem``, ``name_den`` such that
    ``value = lo + rem / den * (hi - lo)``.

    The counted values are range-partitioned, so no group has to fit in one task.  A higher ``accuracy``
    leaves fewer of them and takes a larger sketch.
    """
    spark = df.sparkSession
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    vals = df.select(*g, v.alias("_v")).where(_valid(F.col("_v")))
    fracs = {name: _fraction(q) for name, q in quantiles.items()}
    freq = _bracketed_counts(vals, g, fracs, accuracy)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Saved, so that the running counts and the totals read the same partitions.
    ranged = checkpointed(freq.repartitionByRange(nparts, *g, "_gap", "_v").withColumn("_pid", F.spark_partition_id()))
    in_part = Window.partitionBy("_pid", *g).orderBy("_gap", "_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_c").over(in_part))
    part_tot = ranged.groupBy("_pid", *g).agg(F.sum("_c").alias("_tot"))
    across = Window.partitionBy(*g).orderBy("_pid")
    offsets = part_tot.select(
        "_pid", *g,
        F.coalesce(F.sum("_tot").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_tot").over(Window.partitionBy(*g)).alias("_n"),
    )
    # offsets has at most (partitions x groups) rows; the join is on (partition, group).
    placed = local.join(offsets, on=["_pid", *g]).select(
        *g, "_gap", "_v", (F.col("_off") + F.col("_cum")).alias("_gcum"), "_n"
    )
    picked = _pick(placed, g, fracs, "_n", "_gcum")
    cols = [*g, F.col("n").cast("bigint").alias("n")]
    for name, (num, den) in fracs.items():
        lo, hi, rem = _inside(F.col(f"{name}_lo")), _inside(F.col(f"{name}_hi")), F.col(f"{name}_rem")
        cols += [
            (lo + (rem.cast("double") / F.lit(float(den))) * (hi - lo)).alias(name),
            lo.alias(f"{name}_lo"), hi.alias(f"{name}_hi"), rem.cast("bigint").alias(f"{name}_rem"),
            F.lit(den).cast("bigint").alias(f"{name}_den"),
        ]
    result = picked.select(*cols)
    if not g:
        # Keep exactly one row even when there is no value at all.
        one = spark.range(1).select(F.lit(0).cast("bigint").alias("_k"))
        result = one.join(result.withColumn("_k", F.lit(0).cast("bigint")), on="_k", how="left").drop("_k")
        result = result.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("bigint")))
    return result


def scalar_row(one_row: DataFrame) -> Column:
    """The single row of ``one_row`` as a struct-valued scalar subquery.

    Spark runs the subquery once and uses its value in every row of the outer query; fields are
    read with ``col["name"]``.
    """
    return one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()


def at_or_above(value: Column, quantile_prefix: str, row: Column | None = None) -> Column:
    """Exact ``value >= cut`` for a cut from :func:`exact_quantiles` (fields ``<prefix>_lo`` ...).

    ``row`` is the quantile row as a struct (see :func:`scalar_row`); without it the fields are
    read as columns.  ``value * den >= lo * den + rem * (hi - lo)`` is evaluated in
    ``decimal(38,10)`` so integer counts compare exactly with rational cut points such as 7/3.
    """
    p = quantile_prefix
    dec = "decimal(38,10)"

    def field(name: str) -> Column:
        return row[f"{p}_{name}"] if row is not None else F.col(f"{p}_{name}")

    lo, hi = field("lo").cast(dec), field("hi").cast(dec)
    rem, den = field("rem").cast(dec), field("den").cast(dec)
    return value.cast(dec) * den >= lo * den + rem * (hi - lo)


def approx_quantiles(df: DataFrame, value_col: str, quantiles: dict, group_cols=(), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with Spark's mergeable ``percentile_approx`` sketch (bounded memory).

    The rank error is at most ``n / accuracy``.  Returns ``n`` and one column per quantile.
    """
    g = list(group_cols)
    names = list(quantiles)
    qs = [float(Fraction(*_fraction(quantiles[k]))) for k in names]
    v = F.col(value_col).cast("double")
    vals = df.select(*g, v.alias("_v")).where(_valid(F.col("_v")))
    agg = vals.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", qs, accuracy).alias("_qs"),
    )
    return agg.select(*g, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])
