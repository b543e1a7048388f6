"""Benchmark decontamination: find documents that contain a benchmark item, exactly or within a few word edits.

The benchmark is indexed in blocks of bounded size. Each block is broadcast and matched in one scan of the corpus,
so no text is shuffled. Words are lowercased and stripped of non-alphanumeric characters before comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct
from pyspark.sql.types import StructType

from shelfledger.llm.batches import (
    Batches,
    Columns,
    as_objects,
    map_batches,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import text_or_empty, select_texts, exclude_documents
from shelfledger.llm.filters.edit_search import ItemIndex, EditTolerance
from shelfledger.llm.words import split_words
from shelfledger.operators.rows import create_empty_df
from shelfledger.scratch import materialize

BLOCK_CHARACTERS = 4 << 20

# Fixed hash table overhead per item, regardless of its length.
_CHARACTERS_PER_ITEM = 64
_LEAK_SCHEMA = "doc_id long, item_id long, distance int"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and minimum word edit ``distance`` for each row and each item it contains.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Items with no words never match, and items
    too short to allow an edit must match exactly. Items are compared in full regardless of length, so a partial
    quote is not a leak. Items without an id are reported with a null ``item_id``.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    leak_dfs = [create_empty_df(spark, StructType.fromDDL(_LEAK_SCHEMA))]
    for block in _iter_benchmark_blocks(benchmark, block_characters):
        item_ids, item_texts = zip(*block)
        word_hashes, offsets = _hash_normalized_words(pa.array(item_texts))
        index = ItemIndex(
            [word_hashes[start:end] for start, end in pairwise(offsets)], tolerance
        )
        broadcast_block = spark.sparkContext.broadcast((item_ids, index))
        leak_dfs.append(
            materialize(
                map_batches(
                    texts, partial(_search_batches, block=broadcast_block), _LEAK_SCHEMA
                )
            )
        )
        broadcast_block.unpersist()
    return reduce(lambda acc, df: acc.union(df), leak_dfs)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items``, and closest item and distance.

    Ties are broken by the smallest ``item_id``. Both ``item_id`` and ``distance`` are null for clean documents.
    """
    closest = F.min(struct("distance", "item_id"))
    leaks_by_doc = find_leaks(docs, benchmark, tolerance).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"), closest.alias("closest")
    )
    docs_with_stats = (
        select_texts(docs)
        .select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return docs_with_stats.select(
        "doc_id", is_contaminated, "n_items", "closest.item_id", "closest.distance"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Drop documents that contain any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, tolerance))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).toLocalIterator():
        block.append(item)
        size += len(item.text) + _CHARACTERS_PER_ITEM
        if size >= block_characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pN]+", ""
    )
    words = words.respelled(pc.replace_with_mask(lowercased, has_non_alnum, stripped))
    return words.hashes(), words.offsets


def _search_batches(batches: Batches, block: Broadcast) -> Iterator[Columns]:
    item_ids, index = block.value
    for batch in rebatch_by_bytes(batches):
        doc_ids, matches = as_objects(batch["doc_id"]), index.search(
            *_hash_normalized_words(batch["text"])
        )
        yield list(
            zip(
                *(
                    (doc_ids[doc_pos], item_ids[item_pos], distance)
                    for doc_pos, item_pos, distance in matches
                )
            )
        )
