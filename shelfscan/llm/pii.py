"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall patterns generate overlapping candidate spans. Matches of the strict base patterns that pass validation
are always accepted. Every other candidate is scored by boosted trees on its format and context, and is accepted if
its calibrated probability reaches the threshold for its kind. The trees are compiled to column expressions, so a
corpus is processed in one pass inside the JVM, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfscan.functions.columns import let, or_empty, switch
from shelfscan.llm.boosting import BoostedTrees
from shelfscan.llm.pii_candidates import (
    KINDS,
    find_candidates,
    extract_features,
    is_base,
)
from shelfscan.llm.pii_examples import generate_synthetic_examples
from shelfscan.llm.spans import replace_spans, with_running_max_end

STARTER_EXAMPLES = 4000
CALIBRATION_ONE_IN = 4
THRESHOLDS = np.arange(0.25, 0.96, 0.05)


@dataclass(frozen=True)
class Detector:
    """A candidate classifier with a probability threshold for each kind of PII."""

    trees: BoostedTrees
    feature_count: int
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the PII spans (``kind``, ``start``, ``end``, ``base``), sorted by start and then longest first."""

        def to_span_if_accepted(candidate: Column) -> Column:
            # Structs sort field by field, so the field order defines the sort order.
            span = struct(
                candidate["match"]["start"].alias("start"),
                (-candidate["match"]["end"]).alias("shortness"),
                (~is_base(candidate)).alias("added"),
                candidate["kind"].alias("kind"),
                candidate["match"]["end"].alias("end"),
            )
            return let(span, lambda s: when(~s["added"] | self._accepts(candidate), s))

        def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: ~span["added"] | (span["end"] > max_ends[i])
            )

        def to_output_span(span: Column) -> Column:
            return struct(
                *(span[name].alias(name) for name in ("kind", "start", "end")),
                (~span["added"]).alias("base"),
            )

        accepted = sort_array(
            F.filter(
                transform(find_candidates(text), to_span_if_accepted),
                lambda span: span.isNotNull(),
            )
        )
        return transform(
            with_running_max_end(accepted, drop_nested_spans), to_output_span
        )

    def _accepts(self, candidate: Column) -> Column:
        probability = let(
            extract_features(candidate),
            lambda row: self.trees.column([row[i] for i in range(self.feature_count)]),
        )
        return probability >= switch(candidate["kind"], self.thresholds)


def find_pii(
    documents: DataFrame,
    detector: Detector,
    output_col: str = "spans",
    text_col: str = "text",
) -> DataFrame:
    """Add ``output_col`` with the ``Detector.spans`` of each full text, replacing any column of that name.

    Offsets are in code points. Base spans may overlap each other; a non-base span nested in another span is dropped.
    Null or empty text yields an empty array. Each row is processed independently, regardless of its other columns.
    """
    return documents.withColumn(output_col, detector.spans(col(text_col)))


def redact_pii(
    documents: DataFrame, detector: Detector, text_col: str = "text"
) -> DataFrame:
    """Replace each ``find_pii`` span with its kind, such as ``[EMAIL]``. Nulls and texts without PII are unchanged."""

    def placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    return documents.withColumn(
        text_col,
        replace_spans(col(text_col), detector.spans(col(text_col)), placeholder),
    )


def starter_detector(spark: SparkSession) -> Detector:
    """Train a detector on synthetic sentences, for corpora without annotations."""
    return train_detector(generate_synthetic_examples(spark, STARTER_EXAMPLES))


def train_detector(
    labelled_df: DataFrame,
    max_samples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 5,
    learning_rate: float = 0.5,
    false_negative_cost: float = 2.0,
) -> Detector:
    """Fit a detector to rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``), treating null spans as empty.

    Training uses at most ``max_samples`` candidates, sampled by a hash of their text. A candidate is positive if it
    exactly matches a labelled span. A quarter of the texts is held out to calibrate the probabilities and to tune
    each kind's threshold, where one false negative costs as much as ``false_negative_cost`` false positives.
    """
    candidates_df = labelled_df.select(
        xxhash64("text").alias("lot"),
        "spans",
        explode(find_candidates(col("text"))).alias("it"),
    )
    candidate, match = col("it"), col("it.match")

    def is_exact_match(span: Column) -> Column:
        return (
            (span["kind"] == candidate["kind"])
            & (span["start"] == match["start"])
            & (span["end"] == match["end"])
        )

    is_positive = coalesce(exists(or_empty("spans"), is_exact_match), lit(False))
    features_df = candidates_df.select(
        "lot",
        extract_features(candidate).alias("features"),
        is_positive.alias("right"),
        "it.kind",
    )
    rows = features_df.orderBy("lot", "features", "right").limit(max_samples).collect()
    if not rows:
        raise ValueError("the labelled texts hold no candidate to learn from")
    text_hashes, features, labels, kinds = map(np.array, zip(*rows))
    held_out, labels = text_hashes % CALIBRATION_ONE_IN == 0, labels.astype(int)
    model = BoostedTrees.fit(
        features[~held_out], labels[~held_out], num_trees, max_depth, learning_rate
    )
    model = model.calibrated(features[held_out], labels[held_out])

    def tune_threshold(mask: np.ndarray) -> float:
        accepted = model.predict(features[mask]) >= THRESHOLDS[:, None]
        costs = np.where(
            labels[mask] == 1, false_negative_cost * ~accepted, accepted
        ).sum(axis=1)
        return float(np.median(THRESHOLDS[costs == costs.min()]))

    return Detector(
        model,
        features.shape[1],
        {kind: tune_threshold(held_out & (kinds == kind)) for kind in KINDS},
    )
