"""Streaming ingest of delivered export files, each file loaded exactly once.

The feed arrives in receipt order with all lines of a delivery in one micro-batch.  A batch
keeps each file's earliest delivery within the batch, drops files recorded as loaded by earlier
batches (the registry), validates the lines and writes typed rows, rejects and registry entries
as the batch's partition.  A replayed batch ignores its own earlier registry entries and
replaces its partitions, so a stop at any point neither loses nor duplicates a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiplens.sources import feed as FD
from shiplens.sources.feed import new_deliveries
from shiplens.streaming.sinks import read_batches, read_once, write_batch

ROWS_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp_ntz, company string, bol string, mode string, "
    "charge double, date_generated timestamp_ntz, week_num int, cleaned_carrier string, total_weight double, "
    "notes string"
)
REJECTS_SCHEMA = "file_name string, line_no bigint, line string, reason string"
REGISTRY_SCHEMA = "file_name string, received_at timestamp_ntz"


def paths(root: str) -> dict[str, str]:
    return {k: os.path.join(root, k) for k in ("rows", "rejects", "registry")}


def start(stream: DataFrame, out_root: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    p = paths(out_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        registry = read_batches(spark, p["registry"], REGISTRY_SCHEMA, before=batch_id)
        with read_once(batch) as received, read_once(new_deliveries(received, registry)) as lines:
            with read_once(FD.checked_lines(lines, spark)) as checked:
                write_batch(FD.ingest_rows(checked), batch_id, p["rows"])
                write_batch(FD.reject_rows(checked), batch_id, p["rejects"])
            write_batch(lines.select("file_name", "received_at").distinct(), batch_id, p["registry"])

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, paths(out_root)["rows"], ROWS_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, paths(out_root)["rejects"], REJECTS_SCHEMA).drop("batch_id")
