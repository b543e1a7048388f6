"""PII detection with weak supervision. Row-level processing uses only built-in DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Expectation-maximisation
over the votes from the whole corpus estimates each labeler's accuracy, and the resulting soft labels train a
span classifier, which is applied as a column expression.

Well-formed email addresses, IP addresses, card numbers and international phone numbers are the *base* spans,
which are always reported. The classifier adds names, secrets, other numbers, birth dates and street addresses.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfledger.llm.corpus import select_texts
from shelfledger.llm.privacy.candidates import (
    LEARNED_PATTERNS,
    PATTERNS,
    is_well_formed,
    extract_candidate_spans,
)
from shelfledger.llm.privacy.label_model import estimate_accuracies, fit_classifier
from shelfledger.llm.privacy.labelers import build_vote_columns
from shelfledger.scratch import materialize_and_release_shuffles

PII_KINDS = list(PATTERNS)


@dataclass(frozen=True)
class SpanModel:
    """The labelers' estimated accuracies, and the classifier's intercept and weights."""

    accuracies: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, span_signals: DataFrame) -> "SpanModel":
        """Fit the model on the full output of ``compute_span_signals``.

        At most five labelers vote on each kind, so there are few distinct signal combinations to collect.
        """
        labelers = list(build_vote_columns())
        signal_counts = sorted(span_signals.groupBy("signals").count().collect())
        signals = np.array([row["signals"] for row in signal_counts]).reshape(
            -1, len(labelers) + len(_feature_columns())
        )
        votes, features = np.hsplit(signals, [len(labelers)])
        counts = np.array([row["count"] for row in signal_counts], float)
        accuracies = estimate_accuracies(votes, counts)
        weights = fit_classifier(votes, features, counts, accuracies)
        return cls(dict(zip(labelers, accuracies.tolist())), weights.tolist())

    def probability(self) -> Column:
        """Return the probability that a span is PII, computed from its ``signals`` column."""
        intercept, *weights = self.weights
        log_odds = sum(
            (col("signals")[index] * weight for index, weight in enumerate(weights)),
            lit(intercept),
        )
        return 1 / (1 + exp(-log_odds))


def compute_span_signals(docs: DataFrame) -> DataFrame:
    """Return every candidate span with its labeler votes and features in ``signals``."""
    is_base = coalesce(is_well_formed(col("kind"), col("value")), lit(False)).alias(
        "is_base"
    )
    signals = array(*build_vote_columns().values(), *_feature_columns()).alias(
        "signals"
    )
    return materialize_and_release_shuffles(
        extract_candidate_spans(select_texts(docs)).select(
            "doc_id", "text_key", "kind", "start", "end", is_base, signals
        )
    )


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.6
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``, ``probability``).

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by ``PII_KINDS`` and then by start. Texts
    without PII get an empty list, and duplicate rows get identical lists. Spans added by the classifier never
    overlap a base span. If no ``model`` is given, one is fitted on ``docs``.
    """
    span_signals = compute_span_signals(docs)
    scored = span_signals.withColumn(
        "probability", (model or SpanModel.fit(span_signals)).probability()
    )
    is_predicted_pii = col("kind").isin(*LEARNED_PATTERNS) & (
        col("probability") >= threshold
    )
    detected_spans = scored.filter(col("is_base") | is_predicted_pii)
    resolved_spans = detected_spans.withColumn("covered", _overlaps_base_span()).filter(
        col("is_base") | ~col("covered")
    )

    span = struct("kind", "start", "end", "is_base", "probability").alias("span")
    sorted_spans = sort_array(
        collect_list(struct(array_position(lit(PII_KINDS), col("kind")), span))
    )
    spans_by_text = resolved_spans.groupBy("doc_id", "text_key").agg(
        sorted_spans["span"].alias("spans")
    )
    doc_keys = select_texts(docs).select("doc_id", xxhash64("text").alias("text_key"))
    spans = coalesce("spans", array()).alias("spans")
    return doc_keys.join(spans_by_text, ["doc_id", "text_key"], "left").select(
        "doc_id", spans
    )


def _feature_columns() -> list[Column]:
    """Return the binary features that the classifier uses in addition to the labeler votes."""
    kind, value = col("kind"), col("value")
    shape_features = (
        (kind == "name") & value.rlike(" .+ "),
        (kind == "name") & col("before").rlike(r"(?:^|[.!?\n]) ?\z"),
        (kind == "secret") & value.rlike("^[0-9a-f]+$"),
        (kind == "secret") & value.contains("-"),
    )
    return [
        feature.cast("int")
        for feature in (*(kind == pii_kind for pii_kind in PII_KINDS), *shape_features)
    ]


def _overlaps_base_span() -> Column:
    text_window = Window.partitionBy("doc_id", "text_key")
    prev_base_end = F.max(when(col("is_base"), col("end"))).over(
        text_window.orderBy("start")
    )
    next_base_start = F.min(when(col("is_base"), col("start"))).over(
        text_window.orderBy(desc("start"))
    )
    return ((prev_base_end > col("start")) | (next_base_start < col("end"))).eqNullSafe(
        True
    )
