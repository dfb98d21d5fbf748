"""Account-flag jobs: tenure tiers, margin outliers and the flag report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiplens.operators import flags as FL
from shiplens.operators.materialize import checkpointed
from shiplens.sources import tables
from shiplens.session import run_folder
from shiplens.sources.files import write_csv


def account_tenure_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row with its tenure tier and new-tier flag."""
    return FL.with_tiers(tables.accounts(spark, data_dir))


def margin_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of margin, the IQR and the outlier fences (one row)."""
    return FL.iqr_fences(tables.accounts(spark, data_dir), "margin")


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows whose margin lies strictly outside the fences."""
    acc = tables.accounts(spark, data_dir)
    return FL.outliers(acc, "margin", FL.iqr_fences(acc, "margin"))


def approx_margin_outliers(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As :func:`margin_outliers` with quartiles from the bounded-memory sketch."""
    acc = tables.accounts(spark, data_dir)
    return FL.outliers(acc, "margin", FL.approx_iqr_fences(acc, "margin", accuracy))


def accounts_with_margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account row plus ``margin_outlier``: its margin when an outlier, else null."""
    acc = tables.accounts(spark, data_dir)
    return FL.outlier_column(acc, "margin", FL.iqr_fences(acc, "margin"), "margin_outlier")


def margin_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, largest and smallest margin outlier."""
    return FL.outlier_summary(margin_outliers(spark, data_dir), "margin")


def account_flag_report(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The flag job: tiers, new-tier flag and outlier margin, reporting rows that just reached Tier 2 or 3.

    Fences come from all rows before the tier filter.  Below ``output_path`` (default: a new run
    folder under the session's checkpoint folder) the report is written as ``accounts``, and the
    count, largest and smallest margin outlier as ``margin_outliers``, both CSV with a header.
    """
    acc = tables.accounts(spark, data_dir)
    fences = FL.iqr_fences(acc, "margin")
    flagged = FL.outlier_column(FL.with_tiers(acc), "margin", fences, "margin_outlier")
    report = checkpointed(FL.new_tier_rows(flagged))
    output_path = output_path or run_folder(spark, "account-flag-report")
    write_csv(report, os.path.join(output_path, "accounts"))
    write_csv(FL.outlier_summary(FL.outliers(acc, "margin", fences), "margin"), os.path.join(output_path, "margin_outliers"), single_file=True)
    return report
