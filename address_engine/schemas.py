"""Explicit schemas of the tables the library reads and writes.

Schemas are never inferred: inference turns postal codes such as ``00950``
into numbers and loses their leading zeros.
"""

from pyspark.sql import types as T

ADDRESS_FIELDS = ["street", "city", "postal_code", "country"]

RAW_ADDRESSES = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

GEOCODED_ADDRESSES = T.StructType(
    [
        T.StructField("address_key", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("formatted_address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("geocoded_at", T.TimestampType()),
    ]
)

ABBREVIATIONS = T.StructType(
    [
        T.StructField("abbr", T.StringType()),
        T.StructField("expansion", T.StringType()),
    ]
)

PLACEHOLDERS = T.StructType([T.StructField("token", T.StringType())])

RESULT_COLUMNS = [f.name for f in GEOCODED_ADDRESSES.fields]
