"""The project tables and their schemas.

Every reader is lazy: callers select the columns they need and filter early, so column
pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SHIPMENTS_SCHEMA = (
    "company string, bol string, mode string, charge double, date_generated timestamp_ntz, "
    "week_num int, cleaned_carrier string, total_weight double, loaded_at timestamp_ntz"
)
SHIPMENT_COLUMNS = [
    "company", "bol", "mode", "charge", "date_generated", "week_num",
    "cleaned_carrier", "total_weight", "loaded_at",
]
FEED_SCHEMA = "file_name string, line_no bigint, received_at timestamp_ntz, line string"
REP_ASSIGNMENTS_SCHEMA = "source string, row_no bigint, sales_rep string, company string"
COMPANY_ALIASES_SCHEMA = "seq bigint, alias string, canonical string"
REP_NAME_FIXES_SCHEMA = "seq bigint, find_text string, replace_text string"
ACCOUNTS_SCHEMA = (
    "company string, account_id bigint, active_months double, margin double, region string, "
    "annual_revenue double, source_file string"
)
CRM_CUSTOMERS_SCHEMA = "crm_id bigint, company string, region string, created_at timestamp_ntz"
ACCOUNT_COLUMNS = [
    "company", "account_id", "active_months", "margin", "region", "annual_revenue", "source_file",
]

SCHEMAS = {
    "shipments": SHIPMENTS_SCHEMA,
    "shipment_feed": FEED_SCHEMA,
    "rep_assignments": REP_ASSIGNMENTS_SCHEMA,
    "company_aliases": COMPANY_ALIASES_SCHEMA,
    "rep_name_fixes": REP_NAME_FIXES_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "crm_customers": CRM_CUSTOMERS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``: ``<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipments")


def shipment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_feed")


def rep_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rep_assignments")


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_aliases")


def rep_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rep_name_fixes")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def crm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_customers")
