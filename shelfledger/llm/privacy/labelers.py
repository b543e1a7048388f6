"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 for non-PII, and 0 to abstain."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    element_at,
    lit,
    lower,
    size,
    split,
    when,
)

from shelfledger.llm.privacy import gazetteers
from shelfledger.llm.privacy.candidates import is_well_formed

_KEYWORD_DISTANCE_WORDS = 2


def build_vote_columns() -> dict[str, Column]:
    """Build each labeler's vote expression from the ``kind``, ``value`` and ``before`` columns."""
    kind = col("kind")
    value = col("value")
    left_context = lower("before")
    words = split(lower(value), " ")
    is_name = kind == "name"
    is_secret = kind == "secret"
    has_context_keyword = coalesce(
        *(
            when(kind == pii_kind, _follows_keyword(left_context, keywords))
            for pii_kind, keywords in gazetteers.CONTEXT_KEYWORDS.items()
        )
    )
    non_name_words = lit(gazetteers.FUNCTION_WORDS + gazetteers.INSTITUTION_WORDS)
    return {
        "regex_check": _vote(is_well_formed(kind, value), ~is_well_formed(kind, value)),
        "regex_number": _vote(
            (kind == "number")
            & value.rlike(r"^(?!000|666|9)\d{3}-\d\d-|^\(?[2-9]\d\d\D+\d{3}")
        ),
        "regex_address": _vote(kind == "address"),
        "regex_random": _vote(
            is_secret & value.rlike(r"(?:[0-9][A-Za-z]++[0-9]*?){4}"),
            value.rlike(r"(.)\1{7}"),
        ),
        "regex_stutter": _vote(
            against=is_name & (size(array_distinct(words)) < size(words))
        ),
        "gazetteer_given_name": _vote(is_name & words[0].isin(gazetteers.GIVEN_NAMES)),
        "gazetteer_surname": _vote(
            is_name & element_at(words, -1).isin(gazetteers.SURNAMES)
        ),
        "gazetteer_ordinary_word": _vote(
            against=is_name & arrays_overlap(words, non_name_words)
        ),
        "gazetteer_key_prefix": _vote(
            is_secret & lower(value).rlike(f"^(?:{'|'.join(gazetteers.KEY_PREFIXES)})")
        ),
        "context_cue": _vote(has_context_keyword),
        "context_assignment": _vote(is_secret & left_context.rlike("[=:] ?[\"']?\\z")),
        "context_impersonal": _vote(
            against=_follows_keyword(left_context, gazetteers.NON_PII_KEYWORDS)
        ),
    }


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return when(lit(against), -1).when(lit(in_favour), 1).otherwise(0)


def _follows_keyword(left_context: Column, keywords: list[str]) -> Column:
    gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{_KEYWORD_DISTANCE_WORDS}}}"
    return left_context.rlike(
        rf"(?<!\p{{L}})(?:{'|'.join(keywords)}){gap_pattern}\P{{L}}*+\z"
    )
