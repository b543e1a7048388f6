"""Corpus DataFrame helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from shelfledger.functions.numbers import total
from shelfledger.operators.joins import broadcast_if_small
from shelfledger.scratch import materialize_and_release_shuffles


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.filter(col("doc_id").isNotNull())


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null IDs and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def estimate_num_partitions(texts_df: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for about ``partition_bytes`` of text per partition."""
    return (
        texts_df.agg(total(octet_length("text").cast("long") + 1)).first()[0]
        // partition_bytes
        + 1
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``doc_id``, broadcasting small ID sets to avoid a shuffle."""
    ids_df = broadcast_if_small(
        materialize_and_release_shuffles(
            excluded_df.select(col("doc_id").alias("unwanted_id"))
        )
    )
    return drop_null_ids(docs).join(
        ids_df, docs["doc_id"] == ids_df["unwanted_id"], "left_anti"
    )
