"""Cleaning rules for address fields, written as Spark column expressions.

Rules, in order, for each of street, city, postal code and country:

1. lower-case with Unicode default case mapping;
2. replace each run of characters that are not Unicode letters, marks or
   numbers, ``/`` or ``-`` with one space, then trim (``/`` and ``-`` stay
   because ``12/3`` and ``12-3`` can be different buildings);
3. map placeholder tokens (such as ``n/a``) to NULL.

Then the last word of a multi-word street is expanded if it is a known
abbreviation (``st john rd`` becomes ``st john road``, keeping the saint),
and spaces, ``/`` and ``-`` are removed from postal codes, which are mapped
through the placeholders once more.  Cleaning its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["street", "city", "postal_code", "country"]

# Runs of characters other than letters, marks, numbers, '/' and '-'.
SEPARATOR_RUN = r"[^\p{L}\p{M}\p{N}/-]+"
# The last word of a text with at least two words.
LAST_WORD = r"^.+ ([^ ]+)$"
# Separators dropped from postal codes.
POSTAL_SEPARATORS = r"[ /-]"
# A Unicode letter anywhere in the text.
ANY_LETTER = r"\p{L}"


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_placeholders(c: Column, placeholders: Iterable[str]) -> Column:
    """NULL where ``c`` equals a placeholder token, else ``c``."""
    tokens = list(placeholders)
    if not tokens:
        return c
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def normalize_text(c) -> Column:
    """Lower-case, collapse separator runs to one space and trim."""
    return F.trim(F.regexp_replace(F.lower(as_column(c)), SEPARATOR_RUN, " "))


def _looked_up(df: DataFrame, column: str, table: DataFrame, value: str) -> DataFrame:
    """``df`` with ``value`` of the row of ``table`` whose key equals ``column``, or NULL; Spark chooses the kind of join."""
    return df.join(table, F.col(column) == F.col("__key"), "left").select(*df.columns, value)


def _without_placeholders(df: DataFrame, columns: list[str], rules) -> DataFrame:
    if rules.tokens is None:
        return df.withColumns({c: null_placeholders(F.col(c), rules.placeholders) for c in columns})
    table = rules.tokens.select(F.col("token").alias("__key"), F.lit(True).alias("__found"))
    for c in columns:
        df = _looked_up(df, c, table, "__found").withColumn(c, F.when(F.col("__found").isNull(), F.col(c))).drop("__found")
    return df


def _with_expansion(df: DataFrame, street: str, rules) -> DataFrame:
    """Add ``__expansion``, what the last word of a street stands for."""
    last = F.regexp_extract(F.col(street), LAST_WORD, 1)
    if rules.expansions is not None:
        table = rules.expansions.select(F.col("abbr").alias("__key"), F.col("expansion").alias("__expansion"))
        return _looked_up(df.withColumn("__last", last), "__last", table, "__expansion").drop("__last")
    lookup = F.create_map(*[F.lit(x) for pair in rules.abbreviations for x in pair])
    return df.withColumn("__expansion", F.try_element_at(lookup, last))


def clean_columns(df: DataFrame, rules, inputs: dict[str, str] | None = None,
                  outputs: dict[str, str] | None = None) -> DataFrame:
    """Clean the four address fields of ``df`` as successive projections.

    ``inputs`` and ``outputs`` map each field (street, city, postal_code,
    country) to a column name; by default both are the field names, so the
    fields are replaced in place.  Each rule is its own projection that
    refers to the previous result by name, so no regular expression is
    evaluated twice for a row; the projections still run in one generated
    code stage.  Rules that are too many for literals are joined instead.
    """
    inputs = inputs or {f: f for f in FIELDS}
    outputs = outputs or dict(inputs)
    out = df.withColumns({outputs[f]: normalize_text(F.col(inputs[f])) for f in FIELDS})
    out = _without_placeholders(out, [outputs[f] for f in FIELDS], rules)
    street, postal = outputs["street"], outputs["postal_code"]
    if rules.abbreviations or rules.expansions is not None:
        out = _with_expansion(out, street, rules)
        out = out.withColumn(street, F.when(
            F.col("__expansion").isNotNull(),
            F.concat(F.regexp_replace(F.col(street), "[^ ]+$", ""), F.col("__expansion")),
        ).otherwise(F.col(street))).drop("__expansion")
    out = out.withColumn(postal, F.regexp_replace(F.col(postal), POSTAL_SEPARATORS, ""))
    return _without_placeholders(out, [postal], rules)


def reject_reason(street="street", city="city") -> Column:
    """First reason a cleaned address cannot be geocoded, NULL if valid."""
    street, city = as_column(street), as_column(city)
    return (
        F.when(street.isNull(), F.lit("missing_street"))
        .when(~street.rlike(ANY_LETTER), F.lit("bad_street"))
        .when(city.isNull(), F.lit("missing_city"))
    )


def address_key(street="street", city="city", postal_code="postal_code", country="country") -> Column:
    """Hex SHA-256 of ``street|city|postal_code|country``, NULL as empty.

    Cleaning removes ``|``, so the encoding is unambiguous; every field is
    coalesced because ``concat_ws`` would otherwise skip NULLs and make
    ``('a', NULL, 'b')`` equal ``('a', 'b', NULL)``.
    """
    parts = [F.coalesce(as_column(c), F.lit("")) for c in (street, city, postal_code, country)]
    return F.sha2(F.concat_ws("|", *parts), 256)


def query_text(street="street", postal_code="postal_code", city="city", country="country") -> Column:
    """Geocoder request text: ``street, postal_code, city, country``, NULLs left out."""
    return F.concat_ws(", ", *[as_column(c) for c in (street, postal_code, city, country)])
