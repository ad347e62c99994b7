"""Detect PII by weak supervision, using only built-in Spark functions.

Regex detectors propose candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts how often
each vote pattern occurs in the corpus. From these counts, expectation-maximisation estimates each labeler's accuracy,
and the resulting soft labels train a span classifier. It is applied as a column expression, so no Python runs on the
executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadledger.llm.frames import deduplicate_by_id, materialise, select_id_and_text
from loadledger.llm.pii_labelers import PII_DETECTORS, KINDS, is_valid, labeler_votes
from loadledger.llm.weak_supervision import fit_label_model, fit_logistic

MIN_PROBABILITY = 0.5

_CONTEXT_CHARS = 40
_LENGTH_CLASSES = 4
_LEFT_CONTEXT_PATTERNS = (r"\p{Ll} $", r"[:=] ?$", r"(^|[.!?\n])\s*$")
_SPAN_SHAPE_CLASSES = _LENGTH_CLASSES * (len(_LEFT_CONTEXT_PATTERNS) + 1)
_HIDDEN_FAMILY_WEIGHT = 0.1


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over a candidate's votes, detector and span shape, with the labeler accuracies used to fit it."""

    reliabilities: dict[str, float]
    vote_weights: dict[str, float]
    look_weights: list[float]

    def probability(self) -> Column:
        """Return the probability that a row of :func:`candidate_spans` is PII."""
        shape_weight = F.lit(self.look_weights)[
            F.col("finder") * _SPAN_SHAPE_CLASSES + F.col("look")
        ]
        return 1 / (
            1
            + F.exp(
                -sum(
                    (
                        F.col(name) * weight
                        for name, weight in self.vote_weights.items()
                    ),
                    shape_weight,
                )
            )
        )


def _span_shape() -> Column:
    """Bucket a span by its length and left context. No labeler uses this feature."""
    length_class = F.least(F.floor(F.length("value") / 7), F.lit(_LENGTH_CLASSES - 1))
    context_classes = (
        F.when(F.col("before").rlike(pattern), index)
        for index, pattern in enumerate(_LEFT_CONTEXT_PATTERNS, 1)
    )
    return (
        length_class + _LENGTH_CLASSES * F.coalesce(*context_classes, F.lit(0))
    ).cast("int")


def candidate_spans(docs: DataFrame) -> DataFrame:
    """Return each detector's leftmost non-overlapping matches in ``(doc_id, text)``, with code point offsets and votes.

    Spark's regex functions do not return offsets for all matches. Splitting on the same pattern gives the gaps between
    matches, and offsets are computed as a running sum of gap and match lengths.
    """
    text = F.col("text")
    prefilters = list(dict.fromkeys(detector.clue for detector in PII_DETECTORS))
    match_exprs = [
        F.when(
            F.col("has_clue")[prefilters.index(detector.clue)]
            & text.rlike(detector.pattern),
            F.struct(
                F.lit(detector_id).alias("finder"),
                F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("values"),
                F.split(text, detector.pattern).alias("gaps"),
            ),
        )
        for detector_id, detector in enumerate(PII_DETECTORS)
    ]

    def with_context(value: Column, index: Column) -> Column:
        gap = F.col("gaps")[index]
        next_gap = F.col("gaps")[index + 1]
        before = F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before")
        after = F.left(next_gap, F.lit(1)).alias("after")
        return F.struct(
            index.alias("place"),
            value.alias("value"),
            F.length(gap).alias("gap"),
            before,
            after,
        )

    matches = (
        docs.withColumn(
            "has_clue", F.array(*(text.rlike(prefilter) for prefilter in prefilters))
        )
        .select("doc_id", F.inline_outer(F.array(*match_exprs)))
        .filter("finder IS NOT NULL")
        .select("doc_id", "finder", F.inline_outer(F.transform("values", with_context)))
    )
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("doc_id", "finder").orderBy("place")
    )
    kind = F.lit([detector.kind for detector in PII_DETECTORS])[F.col("finder")]
    is_base = F.lit([detector.is_base for detector in PII_DETECTORS])[F.col("finder")]
    return (
        matches.withColumns({"end": end, "kind": kind})
        .withColumn("valid", is_valid())
        .select(
            "doc_id",
            "finder",
            "kind",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            is_base.alias("is_base"),
            "valid",
            _span_shape().alias("look"),
            *(vote.alias(name) for name, vote in labeler_votes().items()),
        )
    )


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit a span classifier on all ``candidates``.

    Only the distinct feature patterns and their counts are collected to the driver. Their number is bounded by the
    labelers rather than by the corpus size.
    """
    labeler_names = list(labeler_votes())
    pattern_counts = sorted(
        candidates.groupBy(*labeler_names, "finder", "look").count().collect()
    )
    matrix = np.array(pattern_counts, int).reshape(-1, len(labeler_names) + 3)
    votes, (detector_ids, shape_ids, counts) = (
        matrix[:, : len(labeler_names)],
        matrix[:, len(labeler_names) :].T,
    )
    detector_one_hot = np.eye(len(PII_DETECTORS))[detector_ids]
    shape_one_hot = np.eye(len(PII_DETECTORS) * _SPAN_SHAPE_CLASSES)[
        detector_ids * _SPAN_SHAPE_CLASSES + shape_ids
    ]
    label_model = fit_label_model(votes, detector_one_hot, counts)

    # Also train on copies with one labeler family masked at a time, so the classifier learns to handle abstentions.
    families = np.array([name.partition("_")[0] for name in labeler_names])
    vote_variants = [
        votes,
        *(votes * (families != family) for family in np.unique(families)),
    ]
    weights = fit_logistic(
        features=np.vstack(
            [
                np.hstack([variant, detector_one_hot, shape_one_hot])
                for variant in vote_variants
            ]
        ),
        targets=np.tile(
            label_model.posterior(votes, detector_one_hot), len(vote_variants)
        ),
        counts=np.concatenate(
            [counts, *[_HIDDEN_FAMILY_WEIGHT * counts] * (len(vote_variants) - 1)]
        ),
        start=np.concatenate([label_model.weights(), np.zeros(shape_one_hot.shape[1])]),
    )
    vote_weights, detector_weights, shape_weights = np.split(
        weights, [len(labeler_names), len(labeler_names) + len(PII_DETECTORS)]
    )
    return SpanClassifier(
        dict(zip(labeler_names, label_model.accuracies.tolist())),
        dict(zip(labeler_names, vote_weights.tolist())),
        (np.repeat(detector_weights, _SPAN_SHAPE_CLASSES) + shape_weights).tolist(),
    )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return each document's ``doc_id`` and its PII ``spans`` of ``(kind, start, end, is_base, probability)``.

    Spans are sorted by start and then kind. Offsets are in code points, and ``end`` is exclusive. *Base* spans are
    e-mail addresses, IPv4 addresses, card numbers that pass the Luhn check and international phone numbers; they are
    always reported, and base matches that fail validation never are. The classifier adds the other detectors' spans
    that reach ``min_probability`` and overlap no base span. If no classifier is given, one is trained on ``docs``.

    A null or empty text has no spans, and long texts are not truncated. Null and duplicate ids are handled by
    :func:`deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    candidates = materialise(candidate_spans(docs), "pii-candidates")
    scored = candidates.withColumn(
        "probability", (classifier or fit_span_classifier(candidates)).probability()
    )
    is_base = F.col("is_base")
    start = F.col("start")
    end = F.col("end")
    accepted = scored.filter(
        F.when(is_base, F.col("valid")).otherwise(
            F.col("probability") >= min_probability
        )
    )

    doc_window = Window.partitionBy("doc_id")
    max_base_end = F.max(F.when(is_base, end)).over(doc_window.orderBy(start))
    next_base_start = F.min(F.when(is_base, start)).over(
        doc_window.orderBy(start.desc())
    )
    no_base_overlap = (F.coalesce(max_base_end, start) <= start) & (
        F.coalesce(next_base_start, end) >= end
    )
    span = F.struct("kind", "start", "end", "is_base", "probability").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(start, F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        )
    )
    spans = accepted.withColumn("is_clear", no_base_overlap).filter(
        "is_base OR is_clear"
    )
    spans_by_doc = spans.groupBy("doc_id").agg(sorted_spans.span.alias("spans"))
    return docs.join(spans_by_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
