"""Streaming first and last shipment time per company, kept as aggregation state.

The state holds one row per company (a dimension, not the fact stream); each micro-batch emits
the companies it changed (update mode) and the sink keeps them by batch.  Reading takes the
minimum and maximum over the emitted rows, which ``compact`` reduces to one per company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiplens.streaming import sinks
from shiplens.streaming.sinks import write_batch

LIFESPAN_SCHEMA = "company string, first_date timestamp_ntz, last_date timestamp_ntz"


def lifespan_updates(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.min("date_generated").alias("first_date"), F.max("date_generated").alias("last_date"))
    )


def start(stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table_path)

    writer = (
        lifespan_updates(stream).writeStream.outputMode("update").foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _extremes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("company").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def compact(spark: SparkSession, table_path: str, upto: int) -> None:
    """Fold the rows of batches up to ``upto``, a committed one, into one row per company."""
    sinks.compact(spark, table_path, LIFESPAN_SCHEMA, _extremes, upto)


def read_lifespan(spark: SparkSession, table_path: str) -> DataFrame:
    return sinks.read_combined(spark, table_path, LIFESPAN_SCHEMA, _extremes)
