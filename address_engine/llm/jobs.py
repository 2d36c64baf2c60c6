"""Corpus jobs over a folder of tables, one function ``(spark, tables_dir)`` each.

The folder holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic).  Every job reads whole
tables and returns one row per document with compact columns: counts, scores
and digests of the operators' full results, for comparing runs cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine.llm import (decontamination, language_id, licenses, line_dedup, mixing, packing, privacy, quality_model,
                                quality_rules, resampling, simhash, toxicity)
from address_engine.sources.tables import table_path

# Weights dealt in turn to the sources of a mix.
SOURCE_WEIGHTS = (5, 2, 1)
# A score from here on predicts class 1.
THRESHOLD = 0.3


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, with count and place of the plain phrases."""
    found = licenses.scan_licenses(read(spark, tables_dir, "documents"))
    phrases = F.filter("detections", licenses.is_phrase)
    firsts = F.transform(phrases, lambda d: d["first"].cast("long"))

    def labels(d):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(d, lambda x: x["label"]))), ",")

    kept = F.filter("detections", lambda d: ~d["suppressed"] | licenses.is_phrase(d))
    score = F.array_max(F.transform(kept, lambda d: d["relevance"]))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(kept).alias("labels"),
                        F.coalesce(score, F.lit(0.0)).alias("score"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text every document holds, and of which items."""
    found = decontamination.find_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(F.col("i").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        decontamination.contaminated().alias("contaminated"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after removing shared lines, as counts and a hash of the kept text."""
    kept = line_dedup.drop_shared_lines(read(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data and of terms that disclose it, for every document, and whether each is generalised or removed."""
    found = privacy.find_personal_data(read(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in [*privacy.KINDS, privacy.TERM]])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank):
        return F.size(F.filter("spans", lambda s: s["kind"] == rank)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(privacy.KINDS))
    return found.select(F.col("i").alias("doc_id"), *[count(r).alias(f"n_{k}") for r, k in enumerate(privacy.KINDS)],
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.array_join(F.transform("spans", lambda s: s["action"]), ",").alias("actions"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score of every document; a fifth of the documents is held out."""
    out = quality_model.score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out(5, 0))
    return out.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats counted."""
    docs = read(spark, tables_dir, "documents")
    return mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        F.col("i").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents")).select(
        F.col("i").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < quality_rules.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out."""
    docs = read(spark, tables_dir, "documents")
    return language_id.identify(docs, ~held_out(3, 1)).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document and the places of its toxic passages; a quarter of the documents is held out."""
    out = toxicity.score_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out(4, 2))
    places = F.transform("spans", lambda s: F.concat_ws(":", s["start"].cast("string"), s["end"].cast("string")))
    return out.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
                      F.array_join(places, ",").alias("spans"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the quarter of the documents that most resembles the benchmark's texts, with every document's weight."""
    drawn = resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return drawn.select(F.col("i").alias("doc_id"), "n_features", "weight", "score", "rank")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(read(spark, tables_dir, "documents"))
    return packing.pack(pieces.select(F.col("i").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
