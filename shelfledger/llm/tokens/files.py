"""Read and write files of range-coded token ids, sorted by document id.

An output directory contains two Parquet tables. ``blocks`` has one file per *part* (a range partition of the
documents) and one row per block, holding the compressed token ids and each document's id and length. ``parts``
is written last and stores each part's starting token offset.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfledger.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    rebatch_by_bytes,
    create_broadcast_df,
)
from shelfledger.llm.corpus import estimate_num_partitions, select_texts
from shelfledger.llm.tokens.encoder import TextEncoder
from shelfledger.llm.tokens.range_coder import decode_block, encode_block
from shelfledger.operators.joins import broadcast_if_small

_BLOCK_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
_PART_SCHEMA = "part int, part_start long"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str | Path,
    end_id: int,
    part_bytes: int = 64 << 20,
    block_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new ``output_dir``.

    Parts and blocks hold about ``part_bytes`` and ``block_bytes`` of text and never split a document. An empty text
    encodes to just ``end_id``. Rows sharing a ``doc_id`` are stored consecutively, ordered by text. Existing files
    are never overwritten.
    """
    spark = docs_df.sparkSession
    texts_df = select_texts(docs_df)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sorted_df = texts_df.repartitionByRange(
        estimate_num_partitions(texts_df, part_bytes), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    encode_fn = partial(
        _encode_partition, tokenizer=tokenizer, end_id=end_id, block_bytes=block_bytes
    )
    map_batches(sorted_df, encode_fn, _BLOCK_SCHEMA).write.parquet(
        f"{output_dir}/blocks"
    )

    token_counts = dict(
        sorted(
            _read_blocks(spark, output_dir).groupBy("part").sum("n_tokens").collect()
        )
    )
    part_offsets = zip(token_counts, accumulate(token_counts.values(), initial=0))
    create_broadcast_df(spark, part_offsets, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{output_dir}/parts"
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers, the layout that training
    code memory-maps. A corrupt block fails the read.
    """
    parts_df = broadcast_if_small(
        spark.read.schema(_PART_SCHEMA).parquet(f"{input_dir}/parts")
    )
    start = (col("part_start") + col("start_in_part")).alias("start")
    blocks_df = (
        _read_blocks(spark, input_dir)
        .join(parts_df, "part")
        .select(start, "doc_ids", "lengths", "coded")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(blocks_df, partial(_decode_blocks, packed=packed), schema)


def _read_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{input_dir}/blocks")


def _encode_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int, block_bytes: int
) -> Iterator[Columns]:
    # A Spark task gets one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    encoder = None
    for batch in rebatch_by_bytes(batches, size=block_bytes):
        encoder = encoder or TextEncoder(tokenizer.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        yield [partition_id], [token_offset], [len(ids)], [
            batch["doc_id"].to_numpy()
        ], [np.diff(offsets) + 1], [encode_block(ids)]
        token_offset += len(ids)


def _decode_blocks(batches: Batches, packed: bool) -> Iterator[Columns]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            doc_tokens = (
                to_binary_array(ids.astype("<u4"), offsets)
                if packed
                else to_list_array(ids, offsets)
            )
            yield doc_ids.values, start.as_py() + offsets[
                :-1
            ], lengths.values, doc_tokens
