"""Feed jobs: typed rows, rejects and the delivery inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiplens.operators.materialize import checkpointed
from shiplens.plans import feed_load as FL
from shiplens.session import run_folder
from shiplens.sources import feed as FD
from shiplens.sources import tables
from shiplens.streaming.feed_ingest import REJECTS_SCHEMA, ROWS_SCHEMA

REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _load(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """One committed load of valid rows and rejected lines of all files not loaded before."""
    lines, files = FL.unloaded_deliveries(spark, tables.shipment_feed(spark, data_dir), output_path)
    if not files.isEmpty():
        checked = checkpointed(FD.checked_lines(lines))
        FL.append_load(spark, output_path, FD.ingest_rows(checked), files, FD.reject_rows(checked))


def shipment_feed_ingest(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed shipment rows from the valid lines of each file's first delivery.

    The rows are loaded into the table at ``output_path`` (default: a new run folder under the
    session's checkpoint folder), and invalid lines into its quarantine in the same load.  Files that
    the table has already loaded are skipped, so rerunning or restarting after a stop loads every file
    exactly once.  Returns the table.
    """
    output_path = output_path or run_folder(spark, "feed-ingest")
    _load(spark, data_dir, output_path)
    return FL.read_loaded(spark, output_path, ROWS_SCHEMA, FD.INGEST_COLUMNS)


def shipment_feed_rejects(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The quarantine of the same load: invalid feed lines with the first failed check."""
    output_path = output_path or run_folder(spark, "feed-ingest")
    _load(spark, data_dir, output_path)
    return FL.read_loaded(spark, output_path, REJECTS_SCHEMA, REJECT_COLUMNS, FL.QUARANTINE_DIR)


def feed_number_repair(spark: SparkSession, data_dir: str, bad_number: str = "zero", output_path: str | None = None) -> DataFrame:
    """Rejected feed lines whose only fault is unreadable number text, as rows with 0 in its place.

    ``bad_number="null"`` leaves such numbers, and empty ones, null.  ``repaired`` names the unreadable
    ones.  The rows are loaded into the table at ``output_path`` (default: a new run folder under the
    session's checkpoint folder), each file once; lines that stay rejected go to its quarantine.
    """
    if bad_number not in ("zero", "null"):
        raise ValueError(f"bad_number must be 'zero' or 'null', not {bad_number!r}")
    output_path = output_path or run_folder(spark, "feed-number-repair")
    lines, files = FL.unloaded_deliveries(spark, tables.shipment_feed(spark, data_dir), output_path)
    if not files.isEmpty():
        checked = checkpointed(FD.checked_lines(lines).where("reason is not null"))
        rejected = FD.reject_rows(checked).where(~F.col("reason").isin(FD.NUMBER_REASONS))
        FL.append_load(spark, output_path, FD.repaired_rows(checked, bad_number == "zero"), files, rejected)
    return FL.read_loaded(spark, output_path, f"{ROWS_SCHEMA}, repaired array<string>", [*FD.INGEST_COLUMNS, "repaired"])


def load_current_bills(spark: SparkSession, feed: DataFrame, table_path: str) -> None:
    """Merge the feed files that the table of bills has not loaded yet into it.

    A load stores, per bill, the newest version among its own files and what its counts add.  These
    merge in any order when the table is read, so a late old file never replaces a newer version.
    """
    lines, files = FL.unloaded_deliveries(spark, feed, table_path)
    if not files.isEmpty():
        versions = FD.ingest_rows(FD.checked_lines(lines)).where(F.col("bol").isNotNull())
        newest = F.max(F.struct("received_at", "file_name", "line_no", *FD.TYPED_COLUMNS)).alias("version")
        bills = versions.groupBy("bol").agg(newest, F.count("*").alias("version_count"), F.min("received_at").alias("first_received_at"))
        FL.append_load(spark, table_path, bills.select("version.*", "version_count", "first_received_at"), files)


def read_current_bills(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of every bill, its number of versions and when the first was received."""
    counts = ["version_count", "first_received_at"]
    bills = FL.read_loaded(spark, table_path, f"{ROWS_SCHEMA}, version_count bigint, first_received_at timestamp_ntz", [*FD.INGEST_COLUMNS, *counts])
    newest = F.max(F.struct("received_at", "file_name", "line_no", *[c for c in FD.TYPED_COLUMNS if c != "bol"])).alias("version")
    merged = bills.groupBy("bol").agg(newest, F.sum("version_count").alias("version_count"), F.min("first_received_at").alias("first_received_at"))
    return merged.select("bol", "version.*", *counts).select(*FD.INGEST_COLUMNS, *counts)


def current_bills(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The current version of every bill of lading; lines re-sent in later files replace earlier ones.

    The version received last counts, then the greatest file name and line number, with its nulls.
    New files are merged into the table at ``table_path`` (default: a new run folder under the
    session's checkpoint folder), each once, also after a stop.
    """
    table_path = table_path or run_folder(spark, "current-bills")
    load_current_bills(spark, tables.shipment_feed(spark, data_dir), table_path)
    return read_current_bills(spark, table_path)


def feed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivered file and receipt time."""
    feed = tables.shipment_feed(spark, data_dir)
    return FD.file_inventory(feed, FD.checked_lines(feed))
