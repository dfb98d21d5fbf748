"""Labelled documents to learn from, as a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1_000_000


def sampled_labels(labels: DataFrame, label: str, doc_id: str, sample: int) -> DataFrame:
    """``id``, ``label`` (0 or 1) and ``weight`` of about ``sample`` documents of each label at most.

    A hash of the id decides which documents are taken; ``weight`` makes up for those left out.  Ids
    with a null or with both labels are left out.
    """
    by_id = (
        labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other")).where("label = other").drop("other")
    )
    sizes = {r["label"]: r["count"] for r in by_id.groupBy("label").count().collect()}
    n = F.when(F.col("label") == 1, sizes.get(1, 0)).otherwise(sizes.get(0, 0)).cast("long")
    taken = by_id.where(F.pmod(F.xxhash64("id"), F.lit(_PARTS)) * n < F.lit(_PARTS * sample))
    return taken.withColumn("weight", F.greatest(F.lit(1.0), n / F.lit(float(sample))))
