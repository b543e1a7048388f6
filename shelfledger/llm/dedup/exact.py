"""Two-pass exact deduplication with a counting Bloom filter, using only DataFrame functions.

The first pass inserts each text's hash into the filter and retains the counters that reach two. The second
probes the filter for each row. Rows with any counter below two are guaranteed unique and skip the shuffle;
only the remaining candidates are shuffled and compared by full SHA-256 hash.

This is a blocked Bloom filter: each hash selects one 64-bit block and three of its fifteen 4-bit counters.
Blocks can therefore be summed by partial aggregation, which avoids skew from large duplicate groups.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from shelfledger.llm.corpus import drop_null_ids, text_or_empty, select_texts
from shelfledger.operators.joins import join_aggregate
from shelfledger.scratch import materialize

# At 32 bytes per block in the hash table, this caps the broadcast filter at 64 MB.
MAX_FILTER_BLOCKS = 1 << 21

_BLOCKS_PER_ROW = 2
_COUNTERS_PER_BLOCK = 15
_COUNTER_BITS = 4
_NUM_PROBES = 3
_COUNTER_LOW_BITS_MASK = int("1" * _COUNTERS_PER_BLOCK, 16)


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter of ``size`` blocks that flags counters incremented at least twice. Empty blocks are omitted."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, hashed_df: DataFrame, max_blocks: int = MAX_FILTER_BLOCKS
    ) -> "RepeatFilter":
        """Build a filter from the ``text_sha256`` column.

        The filter is sized to the row count while counting, then folded down to at most ``max_blocks``.
        Folding increases the false positive rate but never introduces false negatives.
        """
        required_blocks = _BLOCKS_PER_ROW * hashed_df.count() + 1
        size = min(required_blocks, max_blocks)
        digest = col("text_sha256")
        counts_df = hashed_df.groupBy(
            _block_index(digest, required_blocks + -required_blocks % size).alias(
                "block"
            )
        ).agg(
            count("*").alias("rows"),
            try_sum(_counter_increments(digest)).alias("counters"),
        )
        high_bits = _bitwise_or_all(
            [shiftright("counters", bit) for bit in range(1, _COUNTER_BITS)]
        )
        may_have_overflowed = col("rows") >= 1 << _COUNTER_BITS
        repeated_mask = (
            when(may_have_overflowed, -1)
            .otherwise(high_bits)
            .bitwiseAND(_COUNTER_LOW_BITS_MASK)
        )
        grouped_blocks = counts_df.filter(repeated_mask != 0).groupBy(
            (col("block") % size).alias("block")
        )
        return cls(
            materialize(grouped_blocks.agg(bit_or(repeated_mask).alias("repeated"))),
            size,
        )

    def split(self, df: DataFrame, digest: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into guaranteed unique rows and duplicate candidates, without a shuffle."""
        blocks_df = broadcast(self.blocks)
        probes = _counter_increments(digest)
        is_candidate = (blocks_df["block"] == _block_index(digest, self.size)) & (
            blocks_df["repeated"].bitwiseAND(probes) == probes
        )
        return df.join(blocks_df, is_candidate, "left_anti"), df.join(
            blocks_df, is_candidate, "left_semi"
        )


def find_exact_duplicates(
    docs: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by identical text, treating null as empty, and the largest ``doc_id`` in each group is kept.
    Rows with the same ID and text each count toward ``group_size`` and get the same result.
    """
    hashed_df = _hash_texts(docs)
    unique_df, candidates_df = RepeatFilter.of(hashed_df, max_filter_blocks).split(
        hashed_df, hashed_df["text_sha256"]
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    result_df = singletons_df.unionByName(
        join_aggregate(candidates_df, _group_by_hash(candidates_df), ["text_sha256"])
    )
    is_kept = col("doc_id") == col("keep_id")
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_blocks: int = MAX_FILTER_BLOCKS
) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest ``doc_id``. Ties are broken arbitrarily."""
    hashed_df = _hash_texts(docs)
    bloom_filter = RepeatFilter.of(hashed_df, max_filter_blocks)
    groups_df = _group_by_hash(
        bloom_filter.split(hashed_df, hashed_df["text_sha256"])[1]
    )
    unique_df, candidates_df = bloom_filter.split(
        drop_null_ids(docs), _digest(docs["text"])
    )
    join_keys = ["keep_id", "text_sha256"]
    keyed_df = candidates_df.select(
        col("doc_id").cast("long"), _digest(col("text")), struct("*")
    ).toDF(*join_keys, "row")
    return unique_df.union(
        keyed_df.join(groups_df, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _hash_texts(docs: DataFrame) -> DataFrame:
    return materialize(
        select_texts(docs).select("doc_id", _digest(col("text")).alias("text_sha256"))
    )


def _group_by_hash(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )


def _digest(text: Column) -> Column:
    return sha2(text_or_empty(text), 256)


def _block_index(digest: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(digest), lit(num_blocks))


def _counter_increments(digest: Column) -> Column:
    """Return a block in which each counter selected by ``digest`` is set to 1."""
    counter_indices = (
        pmod(F.hash(digest, lit(probe)), lit(_COUNTERS_PER_BLOCK))
        for probe in range(_NUM_PROBES)
    )
    one = lit(1).cast("long")
    return _bitwise_or_all(
        [
            call_function("shiftleft", one, index * _COUNTER_BITS)
            for index in counter_indices
        ]
    )


def _bitwise_or_all(values: list[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)
