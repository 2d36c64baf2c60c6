"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that
remain.  ``run`` saves every stage's result before the next one reads it, in
the shared folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from address_engine.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from address_engine.llm.jobs import SOURCE_WEIGHTS, read
from address_engine.llm.text import saved
from address_engine.plans.common import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return line_dedup.drop_shared_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the final mix; a document taken twice is two rows with different ``copy``."""
    return mixing.mixed_documents(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the mix."""
    docs = read(spark, tables_dir, "documents")
    work = new_work_dir(spark, "corpus_pipeline")
    for k, (name, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, tables_dir), work, f"{k}-{name.replace(' ', '-')}")
    return docs
