"""Incremental, restart-safe loads of the export feed.

A loaded table is a Parquet folder partitioned by ``load_id``.  A load appends the rows made from
every file not loaded before (its earliest delivery only) as a new ``load_id`` partition, then
commits by writing that load's registry entries under ``_loads``.  Readers only see committed
loads, so a stop between the two writes leaves an invisible partition and the next run loads
those files again; rerunning after a complete load adds nothing.

The same protocol serves the shipment table (valid feed rows appended to the history), the typed
feed rows and the quarantine of rejected lines.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.operators.joins import broadcast_if_small
from shiplens.sources import feed as FD
from shiplens.sources.feed import new_deliveries
from shiplens.sources.files import parquet_or_empty
from shiplens.sources.tables import SHIPMENT_COLUMNS, SHIPMENTS_SCHEMA

REGISTRY_DIR = "_loads"
QUARANTINE_DIR = "_rejects"
REGISTRY_SCHEMA = "file_name string, received_at timestamp_ntz, load_id string"


def registry(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed loads of the table: one row per loaded file (and one per load without files)."""
    return parquet_or_empty(spark, os.path.join(table_path, REGISTRY_DIR), REGISTRY_SCHEMA)


def commit(spark: SparkSession, table_path: str, load_id: str, files: DataFrame) -> None:
    """Record ``load_id`` (and the files it loaded) as committed."""
    entries = files.select("file_name", "received_at").withColumn("load_id", F.lit(load_id))
    if entries.isEmpty():
        entries = spark.createDataFrame([(None, None, load_id)], REGISTRY_SCHEMA)
    # One file, which appears whole or not at all; it has a row for each loaded file.
    entries.coalesce(1).write.mode("append").partitionBy("load_id").parquet(os.path.join(table_path, REGISTRY_DIR))


def append_load(spark: SparkSession, table_path: str, rows: DataFrame, files: DataFrame | None = None,
                rejects: DataFrame | None = None) -> str:
    """Append ``rows`` as a new committed load of the table at ``table_path``; returns its ``load_id``.

    ``rejects`` are committed with them, in the table's quarantine.
    """
    load_id = uuid.uuid4().hex
    if rejects is not None:
        rejects.write.mode("overwrite").parquet(os.path.join(table_path, QUARANTINE_DIR, f"load_id={load_id}"))
    rows.write.mode("overwrite").parquet(os.path.join(table_path, f"load_id={load_id}"))
    if files is None:
        files = spark.createDataFrame([], "file_name string, received_at timestamp_ntz")
    commit(spark, table_path, load_id, files)
    return load_id


def read_loaded(spark: SparkSession, table_path: str, schema: str, columns: list[str], folder: str = "") -> DataFrame:
    """Rows of every committed load of the table, or of its ``folder`` (``schema`` without ``load_id``)."""
    data = parquet_or_empty(spark, os.path.join(table_path, folder) if folder else table_path, f"{schema}, load_id string")
    committed = registry(spark, table_path).select("load_id").distinct()
    return data.join(broadcast_if_small(committed), on="load_id", how="left_semi").select(*columns)


def read_loads(spark: SparkSession, table_path: str, load_ids: list[str]) -> DataFrame:
    """Shipment rows of these loads alone; the files of others aren't read."""
    rows = parquet_or_empty(spark, table_path, f"{SHIPMENTS_SCHEMA}, load_id string")
    return rows.where(F.col("load_id").isin(load_ids)).select(*SHIPMENT_COLUMNS)


def unloaded_deliveries(spark: SparkSession, feed: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Lines of the first delivery of every file the table has not loaded, and those files."""
    loaded = registry(spark, table_path).where(F.col("file_name").isNotNull())
    lines = new_deliveries(feed, loaded)
    return lines, lines.select("file_name", "received_at").distinct()


def append_rows(spark: SparkSession, table_path: str, rows: DataFrame, files: DataFrame | None = None) -> str:
    """Append shipment rows as a new committed load of the shipment table."""
    return append_load(spark, table_path, rows.select(*SHIPMENT_COLUMNS), files)


def load_feed(spark: SparkSession, feed: DataFrame, table_path: str) -> str | None:
    """Append the valid rows of every feed file the shipment table has not loaded yet.

    Each row's ``loaded_at`` is its file's receipt time.  Returns the new load id, if any.
    """
    lines, files = unloaded_deliveries(spark, feed, table_path)
    if files.isEmpty():
        return None
    rows = FD.ingest_rows(FD.checked_lines(lines, spark)).withColumnRenamed("received_at", "loaded_at")
    return append_rows(spark, table_path, rows, files)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The shipment table as of its last committed load."""
    return read_loaded(spark, table_path, SHIPMENTS_SCHEMA, SHIPMENT_COLUMNS)
