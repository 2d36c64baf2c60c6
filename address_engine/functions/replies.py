"""Decoding of geocoder reply bodies, written as Spark column expressions.

A reply body is JSON of the form
``{"status": ..., "candidates": [{"formatted_address", "lat", "lon", "precision", "partial"}]}``.
Bodies are parsed into Spark's VARIANT type, which keeps JSON types, so a
status written as a number is told apart from one written as text and an
ill-typed candidate field becomes NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Outcomes of a candidate, in the order they are tested.
OUTCOMES = ["malformed", "error", "no_match", "bad_coordinates", "partial", "imprecise", "accepted"]
DEFAULT_PRECISIONS = ("exact",)


def parsed(body) -> Column:
    """The body as VARIANT; NULL when NULL or not valid JSON.

    The parser stops after the first value and ignores what follows.  A text
    that parses both as an array's only element and as a member's value holds
    exactly one value and nothing else.
    """
    text = F.col(body) if isinstance(body, str) else body
    as_member = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_member.isNotNull(), F.try_variant_get(as_element, "$[0]", "variant"))


def repeated_members(body: str) -> Column:
    """``(status, candidates)`` of an object that repeats a member name; the last value of each name holds.

    VARIANT refuses such objects, so they are read with a fixed schema, which
    keeps candidates as text until each is read in turn.  NULL if the body is
    not exactly one object.
    """
    text = F.col(body)
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "ARRAY<STRUCT<status VARIANT, candidates ARRAY<STRING>>>")
    as_member = F.from_json(F.concat(F.lit('{"b":'), text, F.lit("}")), "b STRING")["b"]
    fields = "formatted_address VARIANT, lat VARIANT, lon VARIANT, precision VARIANT, partial VARIANT"

    def typed(c: Column) -> Column:
        e = F.from_json(c, fields)
        return F.struct(text_member(e["formatted_address"], "$").alias("formatted_address"), number_member(e["lat"], "$").alias("lat"),
                        number_member(e["lon"], "$").alias("lon"), text_member(e["precision"], "$").alias("precision"),
                        boolean_member(e["partial"], "$").alias("partial"))

    one = F.when((F.size(found) == 1) & as_member.isNotNull(), F.get(found, 0))
    return F.struct(text_member(one["status"], "$").alias("status"), F.transform(one["candidates"], typed).alias("candidates"))


def _member(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _typed(v: Column, path: str, sql_type: str, type_test) -> Column:
    member = _member(v, path)
    return F.when(type_test(F.schema_of_variant(member)), F.try_variant_get(v, path, sql_type))


def text_member(v: Column, path: str) -> Column:
    return _typed(v, path, "string", lambda t: t == "STRING")


def number_member(v: Column, path: str) -> Column:
    return _typed(v, path, "double", lambda t: t.rlike(NUMERIC_TYPE))


def boolean_member(v: Column, path: str) -> Column:
    return _typed(v, path, "boolean", lambda t: t == "BOOLEAN")


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def reply_status(v: Column) -> Column:
    """The text ``status`` of an object body, exactly as written; else NULL."""
    return F.when(is_object(v), text_member(v, "$.status"))


def candidate(e: Column) -> Column:
    """One candidate element as a typed struct; ill-typed fields are NULL."""
    return F.struct(
        text_member(e, "$.formatted_address").alias("formatted_address"),
        number_member(e, "$.lat").alias("lat"),
        number_member(e, "$.lon").alias("lon"),
        text_member(e, "$.precision").alias("precision"),
        boolean_member(e, "$.partial").alias("partial"),
    )


def reply_candidates(v: Column) -> Column:
    """The ``candidates`` array of an object body as typed structs, else NULL."""
    arr = F.when(is_object(v), F.try_variant_get(v, "$.candidates", "array<variant>"))
    return F.transform(arr, candidate)


def outcome(status: Column, c: Column, precisions=DEFAULT_PRECISIONS) -> Column:
    """First failing test of one candidate ``c`` (a struct or NULL) under ``status``."""
    lat, lon = c["lat"], c["lon"]
    return (
        F.when(status.isNull(), F.lit("malformed"))
        .when(status == "error", F.lit("error"))
        .when((status != "ok") | c["formatted_address"].isNull(), F.lit("no_match"))
        .when(lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0),
              F.lit("bad_coordinates"))
        .when(F.coalesce(c["partial"], F.lit(True)), F.lit("partial"))
        .when(c["precision"].isNull() | ~c["precision"].isin(list(precisions)), F.lit("imprecise"))
        .otherwise(F.lit("accepted"))
    )


def no_candidate() -> Column:
    """A candidate struct with every field NULL."""
    return F.struct(
        F.lit(None).cast("string").alias("formatted_address"),
        F.lit(None).cast("double").alias("lat"),
        F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("string").alias("precision"),
        F.lit(None).cast("boolean").alias("partial"),
    )


def best_candidate(status: Column, candidates: Column, precisions=DEFAULT_PRECISIONS) -> Column:
    """The accepted candidate with the lowest position, else the first one.

    Returns a struct ``(pos, outcome, formatted_address, lat, lon, precision)``.
    Works on the array within one row, so choosing needs no shuffle.
    """
    rated = F.transform(
        candidates,
        lambda c, i: F.struct(
            i.alias("pos"),
            outcome(status, c, precisions).alias("outcome"),
            c["formatted_address"].alias("formatted_address"),
            c["lat"].alias("lat"),
            c["lon"].alias("lon"),
            c["precision"].alias("precision"),
        ),
    )
    none = no_candidate()
    fallback = F.struct(
        F.lit(None).cast("int").alias("pos"),
        outcome(status, none, precisions).alias("outcome"),
        none["formatted_address"].alias("formatted_address"),
        none["lat"].alias("lat"),
        none["lon"].alias("lon"),
        none["precision"].alias("precision"),
    )
    accepted = F.filter(rated, lambda j: j["outcome"] == "accepted")
    return F.coalesce(F.get(accepted, 0), F.get(rated, 0), fallback)
