"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Run with ``spark-submit corpus_pipeline.py SOURCE TARGET``. The source directory contains the ``documents``,
``labels`` and ``benchmark`` tables. Each stage writes Parquet that the next stage reads; all but the last preserve
the ``documents`` schema. Null text is treated as empty, and rows with a null ``doc_id`` are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm.dedup.exact import drop_exact_duplicates
from shelfledger.llm.dedup.jaccard import drop_near_duplicates
from shelfledger.llm.filters.decontamination import drop_contaminated
from shelfledger.llm.filters.quality import drop_low_quality
from shelfledger.llm.jobs import encode_and_decode, fit_quality_classifier, read_table
from shelfledger.scratch import resolve_output_dir
from shelfledger.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, fit_quality_classifier(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (5-gram Jaccard similarity threshold of 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs, with hashes of the IDs and the decoded text."""
    return encode_and_decode(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages, writing each to a new ``<target>/<stage>`` directory, and return the final output."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source")
    parser.add_argument("target")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target)
