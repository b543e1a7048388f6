"""Jaccard similarity self-join over word n-grams, using MinHash LSH with exact verification.

1. Deduplicate documents by n-gram set, keeping one representative and a row count.
2. Shuffle the band hashes. Each shared bucket is identified by its smallest document key hash, its *hub*.
3. Group buckets with the same hub into a *cell*, so near-duplicates that collide in many bands are shuffled once.
   Large cells are split into blocks, and each pair of blocks is a *tile* processed by a single task.
4. Verify each tile's pairs on their full sets. To avoid double counting, a pair belongs to the cell of its first
   matching band. Pairs are never materialized as rows: a tile returns link counts and a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import zero_if_null
from shelfledger.llm.batches import (
    Batches,
    Columns,
    to_list_array,
    as_objects,
    map_batches,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import select_texts, exclude_documents
from shelfledger.llm.dedup.minhash import (
    Banding,
    compute_ngram_sets,
    pairwise_intersection_sizes,
)
from shelfledger.operators.graphs import connected_components
from shelfledger.operators.joins import broadcast_if_small, join_aggregate
from shelfledger.scratch import materialize_and_release_shuffles

_TILE_COLUMNS = ("hub", "low", "high")
# text_key distinguishes different texts that share a doc_id.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]
_SKETCH_SCHEMA = (
    "doc_id long, text_key int, set_key binary, grams long, keys array<long>"
)
_VERIFIED_SCHEMA = "doc_id long, text_key int, root long, links long"
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``width``-gram sets have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    ``block_documents`` and ``block_grams`` roughly cap the block size. They limit memory use and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_documents: int = 1024
    block_grams: int = 1 << 19

    @property
    def banding(self) -> Banding:
        """The LSH band and row counts that achieve the target recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class _TileMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    doc_id: int
    text_key: int
    copies: int
    hubs: np.ndarray
    grams: np.ndarray


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster similar documents and return ``doc_id``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` is the number of other similar rows, including exact duplicates and repeated rows.
    ``class_id`` is the smallest id in the row's connected component. Words are lowercased before comparison.
    A text that is empty or shorter than one n-gram only matches texts with the same words.
    Different texts that share an id have separate link counts, but the shared id can connect their components.
    """
    texts = select_texts(docs).withColumn("text_key", F.hash("text"))
    sketch_fn = partial(
        _compute_sketches, width=similarity.width, banding=similarity.banding
    )
    sketches = materialize_and_release_shuffles(
        map_batches(texts, sketch_fn, _SKETCH_SCHEMA)
    )
    representative_cols = (
        min_by(name, "doc_id").alias(name) for name in _DOCUMENT_KEY_COLUMNS
    )
    distinct_sets = materialize_and_release_shuffles(
        sketches.groupBy("set_key", "grams", "keys").agg(
            *representative_cols, count("*").alias("copies")
        )
    )
    tiles = _assign_tiles(
        materialize_and_release_shuffles(
            _candidates(distinct_sets, similarity.banding)
        ),
        texts,
        similarity,
    )
    sorted_tiles = tiles.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, "doc_id"
    )
    verified = materialize_and_release_shuffles(
        map_batches(
            sorted_tiles,
            partial(_verify_candidates, similarity=similarity),
            _VERIFIED_SCHEMA,
        )
    )

    link_counts = verified.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(
        verified.select("doc_id", "root").toDF("a", "b")
    ).withColumnRenamed("node", "doc_id")
    results_by_set = (
        distinct_sets.join(link_counts, _DOCUMENT_KEY_COLUMNS, "left")
        .join(components, "doc_id", "left")
        .select(
            "set_key",
            coalesce("component", "doc_id").alias("class_id"),
            (zero_if_null(col("links")) + col("copies") - 1).alias("n_links"),
        )
    )
    return join_aggregate(
        sketches.select("doc_id", "set_key"), results_by_set, ["set_key"]
    ).drop("set_key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    return exclude_documents(
        docs, jaccard_join(docs, similarity).filter(col("doc_id") != col("class_id"))
    )


def _compute_sketches(
    batches: Batches, width: int, banding: Banding
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        ngram_sets = compute_ngram_sets(batch["text"], width)
        band_keys = to_list_array(
            banding.keys(ngram_sets).ravel(),
            np.arange(len(ngram_sets) + 1) * banding.bands,
        )
        yield batch["doc_id"], batch["text_key"], list(
            map(xxhash.xxh3_128_digest, ngram_sets)
        ), list(map(len, ngram_sets)), band_keys


def _candidates(distinct_sets: DataFrame, banding: Banding) -> DataFrame:
    """Return sets that share an LSH bucket, with their ``cells`` and per-band ``hubs``; a set is its own hub in an unshared bucket."""
    band_entries = distinct_sets.select(
        *_DOCUMENT_KEY_COLUMNS, posexplode("keys").alias("band", "key")
    )
    doc_hash = xxhash64(*_DOCUMENT_KEY_COLUMNS)
    buckets = band_entries.groupBy("key").agg(
        F.min(doc_hash).alias("hub"), count("*").alias("size")
    )
    collisions = join_aggregate(band_entries, buckets.filter(col("size") > 1), ["key"])
    hubs = [
        F.min(when(col("band") == band, col("hub"))) for band in range(banding.bands)
    ]
    candidates = collisions.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        array(*(coalesce(hub, doc_hash) for hub in hubs)).alias("hubs"),
        array_distinct(array_compact(array(*hubs))).alias("cells"),
    )
    return candidates.join(
        distinct_sets.select(*_DOCUMENT_KEY_COLUMNS, "grams", "copies"),
        _DOCUMENT_KEY_COLUMNS,
    )


def _assign_tiles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each candidate to its text and replicate it to every tile that includes its block."""
    members = candidates.withColumn("hub", explode("cells"))
    required_blocks = greatest(
        count("*") / similarity.block_documents, F.sum("grams") / similarity.block_grams
    )
    cells = members.groupBy("hub").agg(
        least(ceil(required_blocks), count("*")).alias("blocks")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    return (
        join_aggregate(members, cells, ["hub"])
        .join(
            candidate_texts.dropDuplicates(_DOCUMENT_KEY_COLUMNS), _DOCUMENT_KEY_COLUMNS
        )
        .withColumn("block", pmod(xxhash64("doc_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            *_TILE_COLUMNS, "block", *_DOCUMENT_KEY_COLUMNS, "copies", "hubs", "text"
        )
    )


def _verify_candidates(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[Columns]:
    tiles = groupby(_iter_tile_members(batches, similarity.width), attrgetter("tile"))
    rows = chain.from_iterable(
        _verify_tile(list(members), similarity.threshold) for _, members in tiles
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch_rows))


def _iter_tile_members(batches: Batches, width: int) -> Iterator[_TileMember]:
    for batch in rebatch_by_bytes(batches):
        tiles = zip(*(as_objects(batch[name]) for name in _TILE_COLUMNS))
        scalar_columns = (
            as_objects(batch[name])
            for name in ("block", *_DOCUMENT_KEY_COLUMNS, "copies")
        )
        hubs = batch["hubs"].flatten().to_numpy().reshape(len(batch), -1)
        yield from map(
            _TileMember,
            tiles,
            *scalar_columns,
            hubs,
            compute_ngram_sets(batch["text"], width),
        )


def _verify_tile(
    members: list[_TileMember], threshold: float
) -> Iterator[tuple[int, int, int, int]]:
    """Verify a tile's pairs and return each linked member's key, smallest connected ``doc_id`` and link count."""
    tiles, *columns, ngram_sets = zip(*members)
    hub, low, high = tiles[0]
    blocks, doc_ids, text_keys, copies, hubs = map(np.array, columns)
    sizes = np.array([len(ngrams) for ngrams in ngram_sets], np.int32)
    intersection_sizes = pairwise_intersection_sizes(ngram_sets)
    is_similar = np.triu(
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes) >= threshold,
        1,
    )
    if low != high:
        is_similar &= blocks[:, None] != blocks
    left, right = _filter_pairs_by_first_hub(hub, hubs, *np.nonzero(is_similar))
    link_counts = np.bincount(left, copies[right], len(doc_ids)) + np.bincount(
        right, copies[left], len(doc_ids)
    )
    linked_indices = np.flatnonzero(link_counts)
    roots = _find_component_roots(left, right, len(doc_ids))
    return zip(
        *(
            column[linked_indices].tolist()
            for column in (
                doc_ids,
                text_keys,
                doc_ids[roots],
                link_counts.astype(np.int64),
            )
        )
    )


def _filter_pairs_by_first_hub(
    hub: int, hubs: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose first shared bucket belongs to ``hub``."""
    keep_mask = np.zeros(len(left), bool)
    unmatched = np.arange(len(left))
    for band_hubs in hubs.T:
        if not len(unmatched):
            break
        left_hubs = band_hubs[left[unmatched]]
        is_match = left_hubs == band_hubs[right[unmatched]]
        keep_mask[unmatched[is_match & (left_hubs == hub)]] = True
        unmatched = unmatched[~is_match]
    return left[keep_mask], right[keep_mask]


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, right, roots[left])
        np.minimum.at(roots, left, roots[right])
        roots = roots[roots]
    return roots
