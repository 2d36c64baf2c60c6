"""Decoding replies and accepting the correct and accurate matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.functions import replies as rx


def with_reply(looked_up: DataFrame) -> DataFrame:
    """Add ``status`` and typed ``candidates`` from ``body`` and ``found``.

    A request without a recorded reply gets status ``error`` and no
    candidates, so the next run retries it.  The parsed body is a column of
    its own, so that no body is parsed again for each value read from it.
    """
    v, again = F.col("__reply"), rx.repeated_members("body")
    found = F.col("found")
    return looked_up.withColumn("__reply", rx.parsed("body")).withColumns({
        "status": F.when(found & v.isNotNull(), rx.reply_status(v)).when(found, again["status"]).otherwise(F.lit("error")),
        "candidates": F.when(found & v.isNotNull(), rx.reply_candidates(v)).when(found, again["candidates"]),
    }).drop("__reply")


def decode_responses(looked_up: DataFrame, keep: tuple[str, ...] = ("address_key",)) -> DataFrame:
    """One row per candidate place with zero-based ``pos``.

    An address whose reply is empty, broken or has no candidates keeps one
    row with ``pos`` and the candidate fields NULL.
    """
    d = with_reply(looked_up)
    exploded = d.select(*keep, "status", F.posexplode_outer("candidates").alias("pos", "c"))
    return exploded.select(
        *keep, "status", F.col("pos").cast("int").alias("pos"),
        *[F.col(f"c.{f}").alias(f) for f in ("formatted_address", "lat", "lon", "precision", "partial")],
    )


def candidate_outcomes(decoded: DataFrame, precisions=rx.DEFAULT_PRECISIONS) -> DataFrame:
    """Add ``outcome`` to each decoded candidate row."""
    c = F.struct(*[F.col(f) for f in ("formatted_address", "lat", "lon", "precision", "partial")])
    return decoded.withColumn("outcome", rx.outcome(F.col("status"), c, precisions))


def accept_matches(looked_up: DataFrame, precisions=rx.DEFAULT_PRECISIONS,
                   keep: tuple[str, ...] = ("address_key",)) -> DataFrame:
    """One row per address: its accepted candidate with the lowest ``pos``.

    Without an accepted candidate, the outcome of the first candidate (or of
    the empty reply) is reported and the place columns are NULL.  The choice
    is made inside each row's candidate array, so it needs no shuffle and no
    window over a possibly skewed key.
    """
    return chosen_matches(with_reply(looked_up), precisions, keep)


def chosen_matches(d: DataFrame, precisions=rx.DEFAULT_PRECISIONS, keep: tuple[str, ...] = ("address_key",)) -> DataFrame:
    """``accept_matches`` for rows that already have their ``status`` and ``candidates``."""
    best = rx.best_candidate(F.col("status"), F.col("candidates"), precisions)
    chosen = d.select(*keep, best.alias("_b"))
    accepted = F.col("_b.outcome") == "accepted"
    return chosen.select(
        *keep,
        F.col("_b.outcome").alias("outcome"),
        F.col("_b.pos").alias("pos"),
        *[F.when(accepted, F.col(f"_b.{f}")).alias(f) for f in ("formatted_address", "lat", "lon", "precision")],
    )
