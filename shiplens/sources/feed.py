"""Raw CSV export feed: header layouts, line validation, typed rows and rejects.

The feed table holds one row per text line of each delivered file.  A delivery is all lines of
one ``(file_name, received_at)``; line 1 is its header.  Lines are split with Spark's CSV parser
(``from_csv``, comma separated, double-quote quoting with doubled quotes), using one explicit
schema per distinct header layout; a line whose field count differs from its header is flagged
by the parser's corrupt-record column.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from shiplens.operators.joins import broadcast_if_small

# Header spellings of the sending systems that mean the same field.
HEADER_SYNONYMS = {
    "Bill_of_Lading": "Bill of Lading",
    "Date_Generated": "Date Generated",
    "Total_Weight": "Total Weight",
    "Cleaned_Carrier": "Cleaned Carrier",
}
# Output column of each header field.
FIELD_COLUMNS = {
    "Company": "company",
    "Bill of Lading": "bol",
    "Mode": "mode",
    "Charge": "charge",
    "Date Generated": "date_generated",
    "Week Num": "week_num",
    "Cleaned Carrier": "cleaned_carrier",
    "Total Weight": "total_weight",
    "Notes": "notes",
}
TYPED_COLUMNS = [
    "company", "bol", "mode", "charge", "date_generated", "week_num", "cleaned_carrier", "total_weight", "notes",
]
INGEST_COLUMNS = ["file_name", "line_no", "received_at", *TYPED_COLUMNS]
REJECT_REASONS = ["field_count", "bad_date", "bad_charge", "bad_weight", "bad_week"]
# Reasons that concern nothing but a number, and the number columns.
NUMBER_REASONS = ["bad_charge", "bad_weight", "bad_week"]
NUMBERS = ["charge", "total_weight", "week_num"]

_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "escape": '"', "quote": '"'}
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"
_BLANK = r"^\s*$"
# Accepted date forms: yyyy-MM-dd HH:mm:ss, yyyy-MM-dd and MM/dd/yyyy HH:mm.
_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_US_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def _ts(y, mo, d, h, mi, sec) -> Column:
    return F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, sec)


def parse_feed_time(s: Column) -> Column:
    """A real date-time in one of the three accepted forms as ``timestamp_ntz``, else null."""
    zero = F.lit(0)
    iso_time = _ts(*[_part(s, _ISO_TIME, i) for i in range(1, 7)])
    iso_date = _ts(_part(s, _ISO_DATE, 1), _part(s, _ISO_DATE, 2), _part(s, _ISO_DATE, 3), zero, zero, zero)
    us_time = _ts(_part(s, _US_TIME, 3), _part(s, _US_TIME, 1), _part(s, _US_TIME, 2),
                  _part(s, _US_TIME, 4), _part(s, _US_TIME, 5), zero)
    return (
        F.when(s.rlike(_ISO_TIME), iso_time)
        .when(s.rlike(_ISO_DATE), iso_date)
        .when(s.rlike(_US_TIME), us_time)
    )


def money_text(s: Column) -> Column:
    """Amount text without ``$`` and thousands separators."""
    return F.regexp_replace(s, r"[$,]", "")


def header_fields(header: str) -> list[str]:
    """Field names of a header line, with system spellings mapped to the common names."""
    names = next(csv.reader([header]), [])
    return [HEADER_SYNONYMS.get(n, n) for n in names]


def deliveries(feed: DataFrame) -> DataFrame:
    """One row per delivery with its header, and whether it is the file's first delivery."""
    heads = feed.where(F.col("line_no") == 1).select("file_name", "received_at", F.col("line").alias("header"))
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    return heads.select("*", (F.col("received_at") == first).alias("is_first"))


def checked_lines(feed: DataFrame, spark=None) -> DataFrame:
    """Every non-blank data line of every delivery, parsed by its own header and checked.

    Columns: file_name, line_no, received_at, line, is_first, the typed fields and ``reason``
    (null for a valid line, else the first failed check).  The distinct headers are a handful of
    layouts, each with its own explicit schema; one scan parses every line by its file's layout.
    """
    heads = deliveries(feed)
    layouts = [r["header"] for r in heads.select("header").distinct().collect()]
    data = feed.where((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))
    data = data.join(broadcast_if_small(heads), on=["file_name", "received_at"])

    def fields(header: str) -> Column:
        """The line's fields by output column, and whether their number differs from the header's."""
        names = header_fields(header)
        schema = ", ".join(f"f{i} string" for i in range(len(names))) + ", _malformed string"
        at = {FIELD_COLUMNS.get(n, n): f"f{i}" for i, n in enumerate(names)}
        # Inside a one-element array, so that the line is parsed once for all its fields.
        return F.transform(F.array(F.from_csv(F.col("line"), schema, _CSV_OPTIONS)), lambda r: F.struct(
            r["_malformed"].isNotNull().alias("_bad_count"),
            *[(r[at[c]] if c in at else F.lit(None).cast("string")).alias(f"raw_{c}") for c in TYPED_COLUMNS],
        ))[0]

    known = [h for h in sorted(h for h in layouts if h is not None)]
    nothing = F.struct(F.lit(False).alias("_bad_count"), *[F.lit(None).cast("string").alias(f"raw_{c}") for c in TYPED_COLUMNS])
    parsed = F.coalesce(*[F.when(F.col("header") == h, fields(h)) for h in known], nothing)
    data = data.where(F.col("header").isNotNull())
    return validate(data.select("file_name", "line_no", "received_at", "line", "is_first", parsed.alias("_r")).select("*", "_r.*"))


def validate(raw: DataFrame) -> DataFrame:
    """Type the raw text fields and name the first failed check.

    A week number that is an integer too large for the column passes and becomes null.
    ``unreadable`` lists the number columns whose text is neither empty nor a number.
    """
    date_text, charge_text = F.col("raw_date_generated"), money_text(F.col("raw_charge"))
    weight_text, week_text = money_text(F.col("raw_total_weight")), F.col("raw_week_num")
    ts = parse_feed_time(date_text)
    charge_ok = charge_text.isNull() | (charge_text == "") | charge_text.rlike(_NUMBER)
    weight_ok = weight_text.isNull() | (weight_text == "") | weight_text.rlike(_NUMBER)
    week_ok = week_text.isNull() | week_text.rlike(_INTEGER)
    reason = (
        F.when(F.col("_bad_count"), "field_count")
        .when(ts.isNull(), "bad_date")
        .when(~charge_ok, "bad_charge")
        .when(~weight_ok, "bad_weight")
        .when(~week_ok, "bad_week")
    )
    return raw.select(
        "file_name", "line_no", "received_at", "line", "is_first",
        F.col("raw_company").alias("company"),
        F.col("raw_bol").alias("bol"),
        F.col("raw_mode").alias("mode"),
        F.when(charge_ok, F.nullif(charge_text, F.lit("")).cast("double")).alias("charge"),
        ts.alias("date_generated"),
        F.when(week_ok, week_text.try_cast("int")).alias("week_num"),
        F.col("raw_cleaned_carrier").alias("cleaned_carrier"),
        F.when(weight_ok, F.nullif(weight_text, F.lit("")).cast("double")).alias("total_weight"),
        F.col("raw_notes").alias("notes"),
        reason.alias("reason"),
        F.array_compact(F.array(*[F.when(~ok, name) for name, ok in zip(NUMBERS, (charge_ok, weight_ok, week_ok))])).alias("unreadable"),
    )


def ingest_rows(checked: DataFrame) -> DataFrame:
    """Valid lines of each file's first delivery as typed shipment rows."""
    return checked.where(F.col("is_first") & F.col("reason").isNull()).select(*INGEST_COLUMNS)


def reject_rows(checked: DataFrame) -> DataFrame:
    """Invalid lines of each file's first delivery, raw text kept, with the first failed check."""
    return checked.where(F.col("is_first") & F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def repaired_rows(checked: DataFrame, zero: bool = True) -> DataFrame:
    """Rejected lines that only have unreadable numbers, as typed rows; ``repaired`` names those numbers.

    Unreadable and empty numbers alike become 0, or null without ``zero``.  So does a week number
    too large for its column.
    """
    lines = checked.where(F.col("is_first") & F.col("reason").isin(NUMBER_REASONS))
    numbers = {c: F.coalesce(F.col(c), F.lit(0)).cast(lines.schema[c].dataType) for c in NUMBERS} if zero else {}
    return lines.withColumns(numbers).select(*INGEST_COLUMNS, F.col("unreadable").alias("repaired"))


def file_inventory(feed: DataFrame, checked: DataFrame) -> DataFrame:
    """Audit of every delivery: layout system, line counts, valid and rejected lines, repeats."""
    keys = ["file_name", "received_at"]
    lines = feed.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"))
    checks = checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
    )
    j = lines.join(checks, on=keys, how="left")
    first = F.min("received_at").over(Window.partitionBy("file_name"))
    zero = F.lit(0).cast("bigint")
    return j.select(
        "file_name", "received_at",
        F.regexp_extract(F.col("file_name"), r"^(.*?)_export", 1).alias("system"),
        "line_count",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        F.coalesce("rejected_lines", zero).alias("rejected_lines"),
        (F.col("received_at") > first).alias("repeat_delivery"),
    )


def new_deliveries(batch: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines of the earliest delivery in ``batch`` of every file not yet in ``registry``.

    The earliest receipt of each file comes from an aggregate over the deliveries (combined
    map-side, one row per file), so a file with very many lines never sits in one task; the
    lines are then kept by a semi-join against that small table.
    """
    firsts = (
        batch.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
        .join(registry.select("file_name").distinct(), on="file_name", how="left_anti")
    )
    return batch.join(broadcast_if_small(firsts), on=["file_name", "received_at"], how="left_semi")
