"""CSV exports of source addresses, read and written with a fixed schema.

Format: UTF-8, a header line, strings quoted with quotes doubled inside (the
writer quotes where needed and always quotes the empty string), NULL as an
empty unquoted field, timestamps as ISO-8601 UTC with microseconds.  Files
that quote every string read the same way.  Reading applies the schema
without inference, keeps leading and trailing whitespace and quoted line
breaks, and fails on a malformed line instead of guessing, so values survive
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from address_engine import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The parser hands unquoted empty fields over as this text, which is read as
# NULL, while a quoted empty field stays the empty string.  (A field holding
# exactly one NUL character therefore also reads as NULL.)
UNQUOTED_EMPTY = "\u0000"

COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}


def write_addresses_csv(df: DataFrame, path: str) -> None:
    """Write source rows as CSV files into the folder ``path`` (replacing it)."""
    df.select(*schemas.RAW_ADDRESSES.fieldNames()).write.mode("errorifexists").options(
        **COMMON, nullValue="", emptyValue='""',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)


def read_addresses_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of source rows with the fixed source schema."""
    return spark.read.schema(schemas.RAW_ADDRESSES).options(
        **COMMON, nullValue=UNQUOTED_EMPTY, multiLine="true", mode="FAILFAST", emptyValue="",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
