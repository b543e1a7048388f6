"""Extract the main text of web pages using a wrapper (page template) inferred per host from all its pages.

The first scan aligns each task's pages into partial wrappers, which are merged in a two-stage salted aggregation
to avoid skew from hosts with many pages. The second scan aligns each page with its host's wrapper. Pages are
shuffled only if the wrappers are too large to broadcast, or their host's wrapper is too large to join to every row.
"""

import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from shelfledger.llm.batches import (
    Batches,
    Columns,
    as_objects,
    map_batches,
    rebatch_by_bytes,
)
from shelfledger.llm.corpus import text_or_empty
from shelfledger.llm.extraction.article import article_text, build_wrapper_index
from shelfledger.llm.extraction.markup import Element, parse
from shelfledger.llm.extraction.wrappers import Term, generalise, build_page_wrapper
from shelfledger.operators.joins import broadcast_if_small
from shelfledger.scratch import materialize

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_NUM_SALTS = 64
_HOSTS_IN_MEMORY = 256
# A scan task flushes its partial wrappers, unpruned, when a periodic check finds at least this many terms in total.
_TERMS_IN_MEMORY = 50_000
# Serialized wrappers up to this size are joined to every page. Larger ones are sent in header rows before the pages.
_MAX_ATTACHED_WRAPPER_BYTES = 8 << 10
_WRAPPER_SCHEMA = "host string, first_page long, wrapper binary"
_TEXT_SCHEMA = "page_id long, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one serialized ``wrapper`` per ``host``, containing the branches and counts of all its pages.

    A wrapper grows with the number of distinct branches in a host's pages and must fit in a single task's memory.
    """
    pages_with_host = _with_host(pages).filter(col("host") != "")
    first_page = coalesce(col("page_id").cast("long"), lit(0)).alias("first_page")
    wrappers = map_batches(
        pages_with_host.select("host", first_page, "html"),
        _infer_partial_wrappers,
        _WRAPPER_SCHEMA,
    )
    for partition_keys in (
        ["host", pmod(xxhash64("first_page"), lit(_NUM_SALTS))],
        ["host"],
    ):
        sorted_wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "first_page"
        )
        wrappers = map_batches(
            sorted_wrappers, _merge_partial_wrappers, _WRAPPER_SCHEMA
        )
    return wrappers.drop("first_page")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are removed. Null or empty HTML yields
    empty text. Pages without a host are processed individually, duplicate rows yield identical text, null IDs are
    preserved, and other columns are ignored. ``wrappers`` may come from an earlier crawl; by default they are
    inferred from ``pages``.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    pages_with_host = _with_host(pages).withColumn(
        "page_id", col("page_id").cast("long")
    )
    is_large = octet_length("wrapper") > _MAX_ATTACHED_WRAPPER_BYTES
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return _extract_via_join(pages_with_host, wrappers)
    hosts = broadcast_if_small(large_wrappers.select("host"))
    texts = _extract_via_join(
        pages_with_host.join(hosts, "host", "left_anti"), wrappers.filter(~is_large)
    )
    return texts.unionByName(
        _extract_via_salted_partitions(
            pages_with_host.join(hosts, "host", "left_semi"), large_wrappers
        )
    )


def deserialize_wrapper(packed: bytes) -> Term:
    """Deserialize a wrapper produced by ``infer_wrappers``. Call ``str`` on the result to see its expression.

    This uses pickle, so only deserialize wrappers from a trusted source.
    """
    return pickle.loads(zlib.decompress(packed))


def _with_host(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id", "url", text_or_empty("html").alias("html"), host.alias("host")
    )


def _extract_via_join(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    joined = pages.join(broadcast_if_small(wrappers), "host", "left")
    return map_batches(
        joined.select("page_id", "url", "html", "wrapper"),
        _extract_joined_batches,
        _TEXT_SCHEMA,
    )


def _extract_via_salted_partitions(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text from pages partitioned by host and salt, sending each group's wrapper in one header row."""
    salted_pages = pages.withColumn(
        "salt", pmod(xxhash64("page_id", "url"), lit(_NUM_SALTS))
    )
    header_rows = salted_pages.select("host", "salt").distinct().join(wrappers, "host")
    header_rows = header_rows.select("host", "salt", "wrapper", lit("").alias("html"))
    rows = salted_pages.unionByName(header_rows, allowMissingColumns=True).repartition(
        "host", "salt"
    )
    sorted_rows = rows.sortWithinPartitions("host", col("wrapper").isNull())
    return map_batches(
        sorted_rows.select("page_id", "url", "html", "wrapper"),
        _extract_salted_batches,
        _TEXT_SCHEMA,
    )


def _infer_partial_wrappers(batches: Batches) -> Iterator[Columns]:
    rows = (
        row
        for batch in rebatch_by_bytes(batches, "html")
        for row in zip(*map(as_objects, batch.columns))
    )
    wrappers_by_host: dict[str, tuple[int, Term]] = {}
    terms_since_check = 0
    for host, page_id, html in rows:
        should_flush = (
            host not in wrappers_by_host and len(wrappers_by_host) == _HOSTS_IN_MEMORY
        )
        if terms_since_check >= _TERMS_IN_MEMORY:
            should_flush |= (
                sum(_count_terms(buffered) for _, buffered in wrappers_by_host.values())
                >= _TERMS_IN_MEMORY
            )
            terms_since_check = 0
        if should_flush:
            yield _wrappers_to_columns(wrappers_by_host)
            wrappers_by_host = {}
        wrapper = build_page_wrapper(parse(html))
        terms_since_check += _count_terms(wrapper)
        if host in wrappers_by_host:
            generalise(wrappers_by_host[host][1], wrapper)
        else:
            wrappers_by_host[host] = page_id, wrapper
    yield _wrappers_to_columns(wrappers_by_host)


def _merge_partial_wrappers(batches: Batches) -> Iterator[Columns]:
    """Merge each host's partial wrappers, deserializing one host at a time. A host's rows must be contiguous."""
    rows = (row for batch in batches for row in zip(*map(as_objects, batch.columns)))
    merged_rows = []
    for host, host_rows in groupby(rows, itemgetter(0)):
        _, first_page, serialized = next(host_rows)
        wrapper = None
        for *_, other_serialized in host_rows:
            wrapper = wrapper or deserialize_wrapper(serialized)
            generalise(wrapper, deserialize_wrapper(other_serialized))
        serialized = _serialize_wrapper(wrapper) if wrapper else serialized
        merged_rows.append((host, first_page, serialized))
        if (
            len(merged_rows) == _HOSTS_IN_MEMORY
            or len(serialized) > _MAX_ATTACHED_WRAPPER_BYTES
        ):
            yield list(zip(*merged_rows))
            merged_rows = []
    yield list(zip(*merged_rows))


def _count_terms(wrapper: Term) -> int:
    return sum(1 for _ in wrapper.walk())


def _serialize_wrapper(wrapper: Term) -> bytes:
    return zlib.compress(pickle.dumps(wrapper))


def _wrappers_to_columns(wrappers_by_host: dict[str, tuple[int, Term]]) -> Columns:
    return list(
        zip(
            *(
                (host, first_page, _serialize_wrapper(wrapper))
                for host, (first_page, wrapper) in wrappers_by_host.items()
            )
        )
    )


def _build_extractor(packed: bytes | None) -> Callable[[Element], str]:
    wrapper = deserialize_wrapper(packed) if packed else None
    return partial(article_text, wrapper=wrapper, index=build_wrapper_index(wrapper))


def _extract_joined_batches(batches: Batches) -> Iterator[Columns]:
    get_extractor = lru_cache(_HOSTS_IN_MEMORY)(_build_extractor)
    for batch in rebatch_by_bytes(batches, "html"):
        pages = zip(as_objects(batch["html"]), batch["wrapper"].to_pylist())
        yield batch["page_id"], batch["url"], [
            get_extractor(serialized)(parse(html)) for html, serialized in pages
        ]


def _extract_salted_batches(batches: Batches) -> Iterator[Columns]:
    get_extractor = lru_cache(1)(_build_extractor)
    extract_text = None
    for batch in batches:
        texts = []
        for html, serialized in zip(
            as_objects(batch["html"]), batch["wrapper"].to_pylist()
        ):
            if serialized:
                extract_text = get_extractor(serialized)
            else:
                texts.append(extract_text(parse(html)))
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages["page_id"], pages["url"], texts
