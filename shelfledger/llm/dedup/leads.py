"""Find candidate matches ("leads") between a document span and a span of an earlier document that it may duplicate.

Candidates avoid streaming every document through every shard's automaton. They are generated from
64-bit hashes of sliding word windows, which are serialized and shuffled in evenly sized buckets.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from shelfledger.llm.batches import (
    Batches,
    Columns,
    as_objects,
    map_batches,
    run_bounds,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import estimate_num_partitions
from shelfledger.llm.words import ngrams_within_texts, split_words

# Section length in words. In each document, all windows of a candidate start in the same section.
SECTION_WORDS = 128

_TEXT_BYTES_PER_BUCKET = 3 << 20
_MAX_CHUNK_BYTES = 16 << 20
# Fixed Python memory overhead per serialized payload, regardless of its length.
_BYTES_PER_PACK = 256
_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("start", "<i4")])


def find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return candidates as ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start`` and ``source_end``.

    Offsets are in words. Every ``width``-word window that also occurs in an earlier document is covered
    by a candidate that points to such a document.
    """
    bucket_fn = partial(
        deal_windows,
        width=width,
        buckets=estimate_num_partitions(texts, _TEXT_BYTES_PER_BUCKET),
    )
    bucketed_windows = (
        map_batches(texts, bucket_fn, "bucket long, windows binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    matches = map_batches(
        bucketed_windows,
        match_windows,
        "doc_id long, at int, source_id long, source_at int",
    )
    section_cols = [
        floor(col(name) / SECTION_WORDS).alias(f"{name}_section")
        for name in ("at", "source_at")
    ]
    candidates = matches.groupBy("doc_id", "source_id", *section_cols).agg(
        F.min("at").alias("start"),
        (F.max("at") + width).alias("end"),
        F.min("source_at").alias("source_start"),
        (F.max("source_at") + width).alias("source_end"),
    )
    return candidates.drop("at_section", "source_at_section")


def deal_windows(batches: Batches, width: int, buckets: int) -> Iterator[Columns]:
    """Assign windows to shuffle buckets without turning frequent passages into hot keys.

    A window is bucketed by its hash only for the first document in the batch that contains it. Occurrences in
    the batch's other documents go, along with the first, to a bucket chosen by hashing the batch's document ids.
    Hashing the content would cause skew, since all batches in a large duplicate group have the same content.
    """
    for batch in rebatch_by_bytes(batches):
        windows = _hash_windows(batch.sort_by("doc_id"), width)
        first_indices = _first_occurrences(windows["hash"])
        is_first = first_indices == np.arange(len(first_indices))
        is_repeated = windows["doc_id"][first_indices] < windows["doc_id"]
        first_doc_windows = np.concatenate(
            [
                windows.compress(is_first),
                _keep_outermost_windows(windows.compress(~is_first & ~is_repeated)),
            ]
        )
        bucket_ids = (
            (first_doc_windows["hash"] >> 32) * np.uint64(buckets) >> 32
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, first_doc_windows = bucket_ids[order], first_doc_windows.take(order)
        bounds = run_bounds(bucket_ids)
        yield bucket_ids[bounds[:-1]].astype(np.int64), [
            _serialize_windows(first_doc_windows[start:end])
            for start, end in pairwise(bounds)
        ]

        is_repeated[first_indices[is_repeated]] = True
        if is_repeated.any():
            bucket_id = xxhash.xxh3_64_intdigest(batch["doc_id"].to_numpy()) % buckets
            yield [bucket_id], [_serialize_windows(windows.compress(is_repeated))]


def _keep_outermost_windows(windows: np.ndarray) -> np.ndarray:
    """Keep the first and last occurrence of each window per section. Their candidate span covers the rest."""
    keys = windows["hash"] + (windows["start"] // SECTION_WORDS).astype(np.uint64)
    indices = np.arange(len(keys))
    return windows.compress(
        (_first_occurrences(keys) == indices)
        | (_first_occurrences(keys[::-1]) == indices)[::-1]
    )


def _hash_windows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    words = split_words(batch["text"])
    hashes, text_indices, starts = ngrams_within_texts(
        words.hashes(), words.offsets, width
    )
    windows = np.empty(len(hashes), _WINDOW_DTYPE)
    windows["hash"], windows["doc_id"], windows["start"] = (
        hashes,
        batch["doc_id"].to_numpy()[text_indices],
        starts,
    )
    return windows


def match_windows(
    batches: Batches, portion_bytes: int = _MAX_CHUNK_BYTES
) -> Iterator[Columns]:
    """Match each window to one with the same hash from an earlier document in the same bucket.

    Buckets are read in chunks, and only unmatched windows carry over to the next chunk, so a passage that
    occurs in every batch of the corpus uses no more memory than any other.
    """
    rows = (
        row
        for batch in batches
        for row in zip(as_objects(batch["bucket"]), as_objects(batch["windows"]))
    )
    for _, bucket_rows in groupby(rows, itemgetter(0)):
        windows = np.empty(0, _WINDOW_DTYPE)
        for chunk in _iter_window_chunks(
            map(itemgetter(1), bucket_rows), portion_bytes
        ):
            windows = np.concatenate([windows, *chunk])
            windows = windows.take(np.argsort(windows["doc_id"], kind="stable"))
            first_indices = _first_occurrences(windows["hash"])
            doc_ids = windows["doc_id"]
            starts = windows["start"]
            is_repeated = doc_ids[first_indices] < doc_ids
            yield doc_ids[is_repeated], starts[is_repeated], doc_ids[
                first_indices[is_repeated]
            ], starts[first_indices[is_repeated]]
            windows = windows.compress(~is_repeated)


def _iter_window_chunks(
    payloads: Iterable[bytes], portion_bytes: int
) -> Iterator[list[np.ndarray]]:
    chunk, chunk_bytes = [], 0
    for payload in payloads:
        if chunk_bytes >= portion_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(_deserialize_windows(payload))
        chunk_bytes += len(payload) + _BYTES_PER_PACK
    yield chunk


def _first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    bounds = run_bounds(values[order])
    first_indices = np.empty(len(values), np.int64)
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, bounds[:-1]), np.diff(bounds)
    )
    return first_indices


def _serialize_windows(windows: np.ndarray) -> bytes:
    """Serialize windows in byte-transposed order so that ids and start offsets compress well in the shuffle."""
    return windows.view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize).T.copy().tobytes()


def _deserialize_windows(payload: bytes) -> np.ndarray:
    return (
        np.frombuffer(payload, np.uint8)
        .reshape(_WINDOW_DTYPE.itemsize, -1)
        .T.copy()
        .view(_WINDOW_DTYPE)
        .ravel()
    )
