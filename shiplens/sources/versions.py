"""Tables whose partitions are replaced without a gap.

A new version of a partition is written beside the old one and counts once its record is complete, so a
stop in between leaves the old rows readable.  Superseded versions stay until an operator removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.sources.files import parquet_or_empty

RECORDS_DIR = "_versions"
RECORDS_SCHEMA = "value string, number bigint, version string"


def _records(spark: SparkSession, path: str) -> DataFrame:
    return parquet_or_empty(spark, os.path.join(path, RECORDS_DIR), RECORDS_SCHEMA)


def write_version(rows: DataFrame, path: str) -> str:
    """Write ``rows``, with the partition column ``run_date``, as a version that no reader sees yet."""
    version = uuid.uuid4().hex
    rows.write.partitionBy("run_date").parquet(os.path.join(path, f"version={version}"))
    return version


def commit_version(spark: SparkSession, path: str, version: str, run_dates: list) -> None:
    """From now on ``version`` holds the rows of all ``run_dates``, also of those without any."""
    number = (_records(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    records = spark.createDataFrame([(str(d), number, version) for d in run_dates], RECORDS_SCHEMA)
    records.coalesce(1).write.mode("append").parquet(os.path.join(path, RECORDS_DIR))  # one file, which appears whole or not at all


def read_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of every run date in its last committed version; ``schema`` is that of the rows without ``run_date``."""
    last = _records(spark, path).groupBy("value").agg(F.max_by("version", "number").alias("version")).collect()  # a row per run date
    by_version: dict[str, list[str]] = {}
    for r in last:
        by_version.setdefault(r["version"], []).append(r["value"])
    table = parquet_or_empty(spark, path, f"{schema}, version string, run_date date")
    current = F.lit(False)
    for version, dates in by_version.items():  # conditions on partition columns: other versions aren't read
        current |= (F.col("version") == version) & F.col("run_date").isin([F.lit(d).cast("date") for d in dates])
    return table.where(current).drop("version")
