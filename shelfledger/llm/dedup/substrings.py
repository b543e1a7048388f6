"""Exact substring deduplication: remove passages that occur in an earlier document, using sharded suffix automata.

Source segments that later documents may duplicate (``is_original``) are partitioned into shards of bounded size,
each indexed by a suffix automaton. Query segments are streamed through the automata to compute matching statistics,
and maximal matches that meet the minimum length are removed. Candidate spans route each segment to the relevant
shards, so the work is linear rather than quadratic in the corpus size. Only the automata, which compare the
actual words, determine what is removed.

The most heavily queried automata are broadcast, up to a limit on their measured size. The rest stay in the task that
built them, and their query segments are shuffled there. Skewed shards are replicated across tasks that split the queries.
"""

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import total
from shelfledger.llm.batches import (
    Batches,
    Columns,
    as_objects,
    map_batches,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import select_texts
from shelfledger.llm.dedup.automaton import SuffixAutomaton
from shelfledger.llm.dedup.leads import SECTION_WORDS, find_candidate_spans
from shelfledger.operators.joins import broadcast_if_small
from shelfledger.scratch import materialize_and_release_shuffles

# Very long source passages are distributed across shards in chunks of this many words.
_RUN_WORDS = 32 * SECTION_WORDS
_MAX_BROADCAST_SHARDS = 64
# When estimating broadcast size, very long words count as one word per this many bytes.
_BYTES_PER_WORD = 64
_SPAN_SCHEMA = "doc_id long, start int, end int"


class _Segment(NamedTuple):
    shard: int
    is_original: bool
    doc_id: int
    start: int
    end: int
    words: bytes


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_words: int = 25_000,
    broadcast_words: int = 125_000,
    replica_words: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` word spans.

    Text is split on ASCII whitespace. A word is removed if it is part of a sequence of ``min_words`` words that also
    occurs in an input document with a smaller id. Repeats within one id, including duplicate rows, cause no removals.
    The remaining words are joined with single spaces. ``shard_words`` is the mean automaton size,
    ``broadcast_words`` caps the total size of the broadcast automata, and ``replica_words`` roughly caps the words
    matched against each replica of a non-broadcast automaton. These three settings do not affect the result.
    """
    texts = select_texts(docs)
    segment_plan = _plan_segments(
        materialize_and_release_shuffles(find_candidate_spans(texts, min_words)),
        shard_words,
    )
    segment_schema = f"shard long, is_original boolean, {_SPAN_SCHEMA}, words binary"
    segments = materialize_and_release_shuffles(
        map_batches(
            texts.join(segment_plan, "doc_id"), _extract_segments, segment_schema
        )
    )

    shard_loads = materialize_and_release_shuffles(_compute_shard_loads(segments))
    is_broadcast = col("shard").isin(
        _select_broadcast_shards(shard_loads, broadcast_words)
    )
    automata = _broadcast_automata(segments.filter(is_broadcast & col("is_original")))
    broadcast_match_fn = partial(
        _match_broadcast, automata=automata, min_words=min_words
    )
    shuffled_segments = _partition_by_shard(
        replicate_skewed_shards(
            segments.filter(~is_broadcast), shard_loads, replica_words
        )
    )
    matches = map_batches(
        segments.filter(is_broadcast & ~col("is_original")),
        broadcast_match_fn,
        _SPAN_SCHEMA,
    ).union(
        map_batches(
            shuffled_segments, partial(_match_sorted, min_words=min_words), _SPAN_SCHEMA
        )
    )
    spans_by_doc = matches.groupBy("doc_id").agg(
        sort_array(collect_set(array("start", "end"))).alias("spans")
    )
    output_schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
    return map_batches(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, output_schema
    )


def _plan_segments(candidates: DataFrame, shard_words: int) -> DataFrame:
    """Assign source and query spans to shards and collect them into a sorted list per document."""
    source_spans = candidates.groupBy(
        "source_id", floor(col("source_start") / SECTION_WORDS)
    ).agg(
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    )
    num_shards = (
        source_spans.agg(total(col("source_end") - col("source_start"))).first()[0]
        // shard_words
        + 1
    )
    shard = pmod(
        xxhash64("source_id", floor(col("source_start") / _RUN_WORDS)), lit(num_shards)
    ).alias("shard")
    all_spans = candidates.select(
        "doc_id", shard, lit(False).alias("is_original"), "start", "end"
    ).union(
        source_spans.select("source_id", shard, lit(True), "source_start", "source_end")
    )
    segment = struct("shard", "is_original", "start", "end")
    return all_spans.groupBy("doc_id").agg(
        sort_array(collect_list(segment)).alias("wanted")
    )


def _extract_segments(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        segments = []
        for doc_id, words, planned_spans in zip(
            as_objects(batch["doc_id"]), _words(batch), batch["wanted"].to_pylist()
        ):
            grouped_spans: dict[tuple[int, bool], list[tuple[int, int]]] = {}
            for span in planned_spans:
                grouped_spans.setdefault(
                    (span["shard"], span["is_original"]), []
                ).append((span["start"], span["end"]))
            for group_key, spans in grouped_spans.items():
                for start, end in _merge_spans(spans):
                    segments.append(
                        _Segment(
                            *group_key, doc_id, start, end, b" ".join(words[start:end])
                        )
                    )
        yield list(zip(*segments))


def _compute_shard_loads(segments: DataFrame) -> DataFrame:
    """Compute each shard's ``size`` (source words to index) and ``demand`` (query words to match)."""
    word_count = greatest(
        col("end") - col("start"), ceil(octet_length("words") / _BYTES_PER_WORD)
    )
    return segments.groupBy("shard").agg(
        total(when(col("is_original"), word_count)).alias("size"),
        total(when(~col("is_original"), word_count)).alias("demand"),
    )


def replicate_skewed_shards(
    segments: DataFrame, shard_loads: DataFrame, replica_words: int
) -> DataFrame:
    """Salt skewed shards: copy their source segments to every replica and hash each query segment to one replica."""
    required_replicas = ceil(col("demand") / replica_words).alias("replicas")
    skewed_shards = broadcast_if_small(
        shard_loads.filter(col("demand") > replica_words).select(
            "shard", required_replicas
        )
    )
    num_replicas = coalesce("replicas", lit(1))
    all_replicas = sequence(lit(0), num_replicas - 1)
    assigned_replica = array(pmod(xxhash64("doc_id", "start"), num_replicas))
    replica = explode(
        when(col("is_original"), all_replicas).otherwise(assigned_replica)
    )
    replicated = segments.join(skewed_shards, "shard", "left").withColumn(
        "replica", replica
    )
    return replicated.withColumn("shard", xxhash64("shard", "replica")).select(
        *segments.columns
    )


def _select_broadcast_shards(shard_loads: DataFrame, broadcast_words: int) -> list[int]:
    """Greedily select the most heavily queried shards whose combined size fits within ``broadcast_words``."""
    selected_shards = []
    remaining_words = broadcast_words
    for shard, size, _ in shard_loads.orderBy(desc("demand"), "shard").take(
        _MAX_BROADCAST_SHARDS
    ):
        if size <= remaining_words:
            selected_shards.append(shard)
            remaining_words -= size
    return selected_shards


def _partition_by_shard(segments: DataFrame) -> DataFrame:
    """Repartition by shard and sort each shard's source segments before its query segments, then by ``doc_id``."""
    return segments.repartition("shard").sortWithinPartitions(
        "shard", desc("is_original"), "doc_id"
    )


def _broadcast_automata(source_segments: DataFrame) -> Broadcast:
    serialized_automata = map_batches(
        _partition_by_shard(source_segments),
        _build_automata,
        "shard long, automaton binary",
    ).collect()
    return source_segments.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(payload) for shard, payload in serialized_automata}
    )


def _build_automata(batches: Batches) -> Iterator[Columns]:
    automata: dict[int, SuffixAutomaton] = {}
    for batch in batches:
        for segment in _iter_segments(batch):
            automata.setdefault(segment.shard, SuffixAutomaton()).add(
                segment.doc_id, segment.words.split()
            )
    yield list(automata), [pickle.dumps(automaton) for automaton in automata.values()]


def _match_broadcast(
    batches: Batches, automata: Broadcast, min_words: int
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "words"):
        matches = (
            span
            for segment in _iter_segments(batch)
            for span in _match_segment(
                automata.value[segment.shard], segment, min_words
            )
        )
        yield list(zip(*matches))


def _match_sorted(batches: Batches, min_words: int) -> Iterator[Columns]:
    shard, automaton = None, SuffixAutomaton()
    for batch in rebatch_by_bytes(batches, "words"):
        matches = []
        for segment in _iter_segments(batch):
            if segment.shard != shard:
                shard = segment.shard
                automaton = SuffixAutomaton()
            if segment.is_original:
                automaton.add(segment.doc_id, segment.words.split())
            else:
                matches += _match_segment(automaton, segment, min_words)
        yield list(zip(*matches))


def _match_segment(
    automaton: SuffixAutomaton, segment: _Segment, min_words: int
) -> list[tuple[int, int, int]]:
    spans = automaton.maximal_matches(segment.words.split(), segment.doc_id, min_words)
    return [
        (segment.doc_id, segment.start + start, segment.start + end)
        for start, end in _merge_spans(spans)
    ]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        rows = []
        for words, spans in zip(_words(batch), batch["spans"].to_pylist()):
            removed_spans = _merge_spans(spans or [])
            retained_words = []
            cursor = 0
            for start, end in removed_spans:
                retained_words += words[cursor:start]
                cursor = end
            retained_words += words[cursor:]
            rows.append(
                (
                    b" ".join(retained_words),
                    len(words),
                    len(words) - len(retained_words),
                    removed_spans,
                )
            )
        yield batch["doc_id"], *zip(*rows)


def _iter_segments(batch: pa.RecordBatch) -> Iterator[_Segment]:
    return map(_Segment, *(as_objects(batch[name]) for name in _Segment._fields))


def _words(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    return map(bytes.split, as_objects(batch["text"].cast(pa.large_binary())))


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
