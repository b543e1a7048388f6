"""Extraction of candidate PII spans with their offsets and context, using only built-in DataFrame functions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfledger.llm.privacy.gazetteers import FUNCTION_WORDS, STREET_WORDS, TITLES


def _capitalised_alternation(words: list[str]) -> str:
    return "(?:" + "|".join(word.capitalize() for word in words) + ")"


_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"

# Possessive quantifiers and lookbehinds keep time and stack use linear on very long runs without changing matches.
BASE_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL_PART})|\G){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_PATTERNS = {
    "name": rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}})(?!{_capitalised_alternation(FUNCTION_WORDS + TITLES)} )"
    rf"{_CAPITALISED_WORD}(?: {_CAPITALISED_WORD}){{1,2}}(?!\p{{L}})",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    "number": r"[(0-9](?<![\w-].)(?:[0-9]{3}\) ?[0-9]{3}|[0-9]{2}[.-][0-9]{2,3})[.-][0-9]{4}(?![0-9])",
    "birthdate": r"[0-9](?<![0-9]{2})(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
    "address": rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{1,3}} {_capitalised_alternation(STREET_WORDS)}(?!\p{{L}})",
}
PATTERNS = BASE_PATTERNS | LEARNED_PATTERNS

_CONTEXT_CHARACTERS = 48
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_candidate_spans(texts: DataFrame) -> DataFrame:
    """Extract the leftmost regex matches for each PII kind.

    Each row has ``doc_id``, ``kind``, ``start``, ``end``, ``value`` and the preceding context in ``before``.
    Offsets are in code points. They are running sums of match and gap lengths, which avoids rescanning the text
    to locate each match. ``text_key`` distinguishes different texts that share a ``doc_id``.
    """
    matches = texts.withColumn("has_digits", explode(array(col("text").rlike("[0-9]"))))
    by_kind = array(
        *(
            struct(lit(kind).alias("kind"), _extract_matches(kind).alias("values"))
            for kind in PATTERNS
        )
    )
    matches = matches.select("doc_id", "text", inline(by_kind)).filter(
        size("values") > 0
    )
    gaps = reduce(
        lambda acc, kind: acc.when(col("kind") == kind, split("text", PATTERNS[kind])),
        PATTERNS,
        F,
    )
    matches_with_gaps = matches.select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        "kind",
        "values",
        gaps.alias("gaps"),
    )
    gap = col("gaps")[col("place")]
    spans = matches_with_gaps.select(
        "*", posexplode("values").alias("place", "value")
    ).select(
        *("doc_id", "text_key", "kind", "place", "value"),
        (length(gap) + length("value")).alias("advance"),
        right(gap, lit(_CONTEXT_CHARACTERS)).alias("before"),
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("doc_id", "text_key", "kind").orderBy("place")
    )
    spans_with_end = (
        spans.repartition("doc_id", "text_key").distinct().withColumn("end", end_offset)
    )
    return spans_with_end.withColumn("start", col("end") - length("value")).drop(
        "place", "advance"
    )


def is_well_formed(kind: Column, value: Column) -> Column:
    """Return whether a base pattern match is well-formed, or null for other kinds."""
    digits = regexp_replace(value, "[^0-9]+", "")
    return (
        when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(
            kind == "card",
            when(length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(9, 15))
    )


def _extract_matches(kind: str) -> Column:
    prefilter = {"email": col("text").contains("@"), "name": lit(True)}.get(
        kind, col("has_digits")
    )
    return when(prefilter, regexp_extract_all("text", lit(PATTERNS[kind]), 0))


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    weighted = transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    return (
        aggregate(weighted, lit(0), lambda acc, x: acc + x - 9 * (x > 9).cast("int"))
        % 10
        == 0
    )
