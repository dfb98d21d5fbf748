"""What a list of significant changes is worth, and since when a change lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.operators.joins import small_side
from shiplens.operators.materialize import checkpointed


def with_q_values(tests: DataFrame, family: str = "alert", p: str = "p_value") -> DataFrame:
    """``tests`` with ``q_value``: the share of chance findings if all tests of the family up to this p-value are believed.

    That is the least ``x m / r(x)`` over the family's p-values ``x`` from the test's own on, with ``m`` tests in
    all and ``r(x)`` of at most ``x``.  Different p-values are dealt out by ranges, and what lies before and
    after a range comes from one row per range, so a family need not fit in one task.
    """
    parts = int(tests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = tests.groupBy(family, p).agg(F.count("*").alias("n"))
    ranged = checkpointed(values.repartitionByRange(parts, family, p).withColumn("part", F.spark_partition_id()))
    own = Window.partitionBy("part", family)
    all_parts = Window.partitionBy(family)
    before = F.coalesce(F.sum("n").over(all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = ranged.groupBy("part", family).agg(F.sum("n").alias("n")).select("part", family, before.alias("before"), F.sum("n").over(all_parts).alias("m"))
    rank = F.col("before") + F.sum("n").over(own.orderBy(p).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shares = checkpointed(ranged.join(sizes, ["part", family]).select("part", family, p, (F.col(p) * F.col("m") / rank).alias("share")))
    after = F.min("share").over(all_parts.orderBy("part").rowsBetween(1, Window.unboundedFollowing))
    later = shares.groupBy("part", family).agg(F.min("share").alias("share")).select("part", family, after.alias("later"))
    least = F.min("share").over(own.orderBy(F.desc(p)).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = shares.join(later, ["part", family]).select(family, p, F.least(least, "later").alias("q_value"))
    return tests.join(small_side(found), [family, p])


def level_changes(daily: DataFrame, companies: DataFrame, n_days: int, least_days: int) -> DataFrame:
    """For each company: the day ``at`` that splits its daily counts best, and the mean count on both sides.

    ``daily`` has ``company``, ``day`` (0 to ``n_days`` - 1) and ``n``; missing days count 0.  The best split leaves
    the smallest squared differences from the two means; both sides have ``least_days`` at least, and the
    earliest of equal splits counts.  Sums are compared as exact fractions.
    """
    grid = companies.select("company", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("day"))
    company = Window.partitionBy("company")
    n = F.coalesce("n", F.lit(0))
    days = grid.join(daily, ["company", "day"], "left").select(
        "company", "day", F.sum(n).over(company).alias("total"),
        F.coalesce(F.sum(n).over(company.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    # The smaller the differences, the larger (N before - day total)^2 / (day (N - day)).
    apart = (n_days * F.col("before") - F.col("day") * F.col("total")).cast("decimal(15,0)")
    splits = days.where(F.col("day").between(least_days, n_days - least_days)).withColumn("above", apart * apart).withColumn(
        "below", (F.col("day") * (n_days - F.col("day"))).cast("decimal(6,0)"))
    rest = F.col("above") % F.col("below")
    # Different fractions with such denominators differ by more than 1e-12.
    gain = F.struct(((F.col("above") - rest) / F.col("below")).alias("whole"), F.floor(rest.cast("long") * F.lit(10**12) / F.col("below").cast("long")).alias("part"),
                    (-F.col("day")).alias("earlier"), "before", "total")
    best = splits.groupBy("company").agg(F.max(gain).alias("best")).select("company", (-F.col("best.earlier")).alias("at"), "best.before", "best.total")
    return best.select("company", "at", (F.col("before") / F.col("at")).alias("mean_before"), ((F.col("total") - F.col("before")) / (n_days - F.col("at"))).alias("mean_after"))
