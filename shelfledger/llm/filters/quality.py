"""Document quality scoring with a byte-level convolutional network."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from shelfledger.llm.batches import (
    Batches,
    Columns,
    as_objects,
    map_batches,
    configure_python_workers,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import drop_null_ids, text_or_empty, select_texts
from shelfledger.llm.filters.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    sample_chunks_evenly,
)

QUALITY_THRESHOLD = 0.7


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    chunks_per_example: int = 6,
    steps: int = 600,
) -> ByteNetwork:
    """Train a network to predict the binary ``labels.quality`` from document text alone, joined on ``doc_id``.

    The network is fitted on a deterministic random sample of at most ``max_examples`` labelled documents, each
    represented by ``chunks_per_example`` chunks (15 MB in total by default). Null labels are ignored and conflicting
    labels are averaged. With no training examples, the network accepts every text.
    """
    texts = select_texts(docs)
    sample_order = (xxhash64("doc_id"), "doc_id")
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("double")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = texts.join(
        broadcast(doc_labels.orderBy(*sample_order).limit(max_examples)), "doc_id"
    )
    build_examples = partial(_build_training_examples, per_text=chunks_per_example)
    examples = map_batches(
        sample, build_examples, "doc_id long, label double, chunks binary"
    )
    train_table = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )
    chunks = np.frombuffer(b"".join(as_objects(train_table["chunks"])), np.int16)
    return ByteNetwork.fit(
        chunks.reshape(-1, chunks_per_example, CHUNK_BYTES),
        train_table["label"].to_numpy(),
        steps,
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based on its full text. Empty texts are scored too."""
    return select_texts(docs).select(
        "doc_id", _score_column(docs, network).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns. Requires no shuffle."""
    return drop_null_ids(docs).filter(_score_column(docs, network) >= threshold)


def _build_training_examples(batches: Batches, per_text: int) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        yield batch["doc_id"], batch["label"], [
            chunks.tobytes() for chunks in sample_chunks_evenly(batch["text"], per_text)
        ]


def _score_column(docs: DataFrame, network: ByteNetwork) -> Column:
    configure_python_workers(docs.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(texts))

    return quality_score(text_or_empty())
