"""Jobs that run each corpus operator on the tables in a source directory and return a compact per-row report.

The directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Reports replace long results with digests so that
runs can be compared. Tokenizer files are read from the ``TOKENIZER_DIR`` directory by default.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
)

from shelfledger.llm.corpus import select_texts
from shelfledger.llm.dedup.exact import find_exact_duplicates
from shelfledger.llm.dedup.jaccard import jaccard_join
from shelfledger.llm.dedup.substrings import remove_repeated_passages
from shelfledger.llm.extraction.pages import extract_main_text
from shelfledger.llm.filters.byte_network import ByteNetwork
from shelfledger.llm.filters.decontamination import mark_contaminated
from shelfledger.llm.filters.quality import (
    QUALITY_THRESHOLD,
    score_quality,
    train_quality_network,
)
from shelfledger.llm.privacy.candidates import BASE_PATTERNS
from shelfledger.llm.privacy.detection import detect_pii
from shelfledger.llm.sharding import assign_balanced_shards, build_group_edges
from shelfledger.llm.tokens.files import read_token_files, write_token_files
from shelfledger.llm.tokens.pieces import encode_pieces
from shelfledger.scratch import materialize, resolve_output_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_END_ID = 1
_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of ``name`` in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    texts = extract_main_text(read_table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_files(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ``target``, then read them back to report each document's offset, length and checksum."""
    output_dir = resolve_output_dir(spark, target)
    docs = read_table(spark, source_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), _END_ID
    )
    stored_tokens = read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def fit_quality_classifier(spark: SparkSession, source_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled documents, excluding the held-out fold (25%)."""
    train_labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return train_quality_network(
        read_table(spark, source_dir, "documents"), train_labels
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it is in the held-out fold."""
    scores = score_quality(
        read_table(spark, source_dir, "documents"),
        fit_quality_classifier(spark, source_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_shards(
    spark: SparkSession, source_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    doc_stats = select_texts(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        unhex(sha2("text", 256)).alias("text_key"),
    )
    doc_stats = materialize(doc_stats)
    assignments = assign_balanced_shards(
        doc_stats.drop("text_key"), build_group_edges(doc_stats, "text_key"), num_shards
    )
    # grown_shard is null because only hash-based sharding can predict a document's shard after one is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def piece_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    ).drop("ids")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``piece_digests`` columns followed by each document's SentencePiece ``ids``."""
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a digest of its base spans, and a list of all spans."""
    detections = detect_pii(read_table(spark, source_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detections.select(
        "doc_id",
        *(_count_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and closest matching benchmark item."""
    return mark_contaminated(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return jaccard_join(read_table(spark, source_dir, "documents"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == _HELD_OUT_FOLD


def _count_spans(kind: str) -> Column:
    return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
