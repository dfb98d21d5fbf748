"""CSV in and out.

``read_csv_folder`` stacks every ``*.csv`` of a folder aligning columns by header *name*: a
single Spark CSV read aligns by position, so files are grouped by their header line and each
group is read with its own column names, then the groups are unioned by name.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

# An empty field is null and a quoted empty one is empty text: the marker below stands for null, as no field holds it.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0001", "mode": "PERMISSIVE"}
# Written timestamps keep microseconds, so a report read back equals the one written.
TIMESTAMP_FORMATS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Spark's CSV writer trims values by default; names such as 'Acme ' must be written as they are.
KEEP_WHITESPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str | list[str], schema=None, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header; every column as text unless a schema is given.

    Quoted fields may hold line breaks, so each file is read by one task.  Where none do,
    ``line_breaks=False`` lets Spark split large files.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**TIMESTAMP_FORMATS).options(**KEEP_WHITESPACE).option("multiLine", line_breaks)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_folder(spark: SparkSession, folder: str, file_name_col: str | None = "file_name", row_no_col: str | None = None) -> DataFrame:
    """Stack every ``*.csv`` directly in ``folder`` aligning columns by header name (missing: null).

    Headers are read as the first line of each file (a small text scan); files sharing a header
    are read together.  ``file_name_col`` keeps the source file name, ``row_no_col`` a row's position
    among the data rows of its file, from 1.  Quoted fields may hold line breaks.
    """
    glob = folder.rstrip("/") + "/*.csv"
    headers: dict[str, list[str]] = {}
    for path, header in _first_lines(spark, glob):
        headers.setdefault(header, []).append(path)
    parts = []
    for _, paths in sorted(headers.items()):
        df = read_csv(spark, paths)
        names = [F.col(f"`{c}`") for c in df.columns]
        if file_name_col:
            # Spark gives names as in a URL, with a plain plus sign.
            names.append(F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias(file_name_col))
        if row_no_col:  # one task reads a whole file from top to bottom, so ids ascend within it
            at = df.select(*names, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
            row_no = F.row_number().over(Window.partitionBy("_file").orderBy("_at")).cast("bigint")
            parts.append(at.withColumn(row_no_col, row_no).drop("_file", "_at"))
        else:
            parts.append(df.select(*names))
    if not parts:
        raise FileNotFoundError(f"no CSV files in {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _first_lines(spark: SparkSession, glob: str) -> list[tuple[str, str]]:
    """(path, first line) of every file: one row per file, so bounded by the number of files.

    Only each file's first split is scanned; its lines are read in order, so the line with the
    smallest ``monotonically_increasing_id`` of a file is its header.
    """
    lines = spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("_pos"),
    )
    first = lines.where(F.col("start") == 0).groupBy("path").agg(F.min_by("value", "_pos").alias("header"))
    return [(unquote(r["path"]), r["header"]) for r in first.collect()]


@contextmanager
def in_place_of(spark: SparkSession, path: str) -> Iterator[str]:
    """A new folder to write to, which takes the place of ``path`` once everything is written.

    A stop while writing leaves ``path`` as it was.  Nothing is deleted: what ``path`` held moves to a folder
    beside it named ``_replaced-...``, which Spark's readers pass over, until an operator removes it.
    """
    folder, name = os.path.split(path.rstrip("/"))
    run = uuid.uuid4().hex[:12]
    new = os.path.join(folder, f"_new-{run}-{name}")
    yield new
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    target = as_path(path.rstrip("/"))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    moves = [(as_path(new), target)]
    if store.exists(target):
        moves.insert(0, (target, as_path(os.path.join(folder, f"_replaced-{run}-{name}"))))
    for source, goal in moves:
        if not store.rename(source, goal):
            raise OSError(f"can't move {source} to {goal}")


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by=None) -> None:
    """Write ``df`` as CSV with a header, in place of what ``path`` holds (see :func:`in_place_of`).

    ``single_file`` coalesces to one part file; use it only for small reports.  ``partition_by``
    writes one sub-folder per value combination.
    """
    out = df.coalesce(1) if single_file else df
    w = (
        out.write.options(header="true", quote='"', escape='"')
        .options(**TIMESTAMP_FORMATS).options(**KEEP_WHITESPACE)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    with in_place_of(df.sparkSession, path) as new:
        w.csv(new)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names the frame does not have are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


# Export header names of the bill-of-lading fields and the record field each becomes.
RECORD_FIELDS = {
    "Bill of Lading": "bol",
    "Company": "company",
    "Mode": "mode",
    "Cleaned Carrier": "cleaned_carrier",
    "Charge": "charge",
    "Total Weight": "total_weight",
}
RECORD_TYPES = {"bol": "string", "company": "string", "mode": "string", "cleaned_carrier": "string",
                "charge": "double", "total_weight": "double"}


def bill_of_lading_records_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed records (bol, company, mode, cleaned_carrier, charge, total_weight) from a CSV export.

    Columns are found by header name; a missing column gives nulls and a value that is not a
    number gives a null amount.
    """
    raw = rename_columns(read_csv(spark, path), RECORD_FIELDS)
    cols = []
    for name, typ in RECORD_TYPES.items():
        c = F.col(name) if name in raw.columns else F.lit(None)
        cols.append((c.try_cast(typ) if typ != "string" else c.cast("string")).alias(name))
    return raw.select(*cols)


def parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing has been written there yet.

    Any other failure is raised: taking a storage fault for an empty table would load data twice.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
