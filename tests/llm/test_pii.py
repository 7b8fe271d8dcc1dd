"""Test base PII spans against Python regexes, and model-detected spans on handwritten sentences.

All addresses and numbers here are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfscan.llm.boosting import BoostedTrees
from shelfscan.llm.pii import find_pii, redact_pii, starter_detector
from shelfscan.llm.pii_examples import generate_synthetic_examples
from shelfscan.llm.queries import detect_document_pii
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_rows
from tests.support import get_initial_plan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def detector(spark):
    return starter_detector(spark)


def redact_texts(spark, detector, texts: list[str | None]) -> list[str | None]:
    return [
        row["text"]
        for row in collect_rows(redact_pii(documents(spark, texts), detector))
    ]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        ".",
        ".",
        "1",
        "0025",
        "256",
        "1.2.3",
        "-",
        " ",
        "+",
        "+49 30",
        "(",
        "😀",
        "4111111111111111",
    ]
    texts = (
        [row["text"] for row in corpus.read_shared_table("sf0.01", "documents")]
        + EDGE_CASE_TEXTS
        + ["a@b.c_d@e.f"]
    )
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(1500)]
    result_df = detect_document_pii(
        spark,
        corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
    )
    actual = collect_rows(result_df)
    assert len(actual) == len(texts) and "Python" not in get_initial_plan(result_df)
    for row in actual:
        expected_spans = []
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items():
            matches = [
                match
                for match in re.finditer(pattern, texts[row["doc_id"]] or "")
                if is_valid(match[0])
            ]
            expected_spans += [
                f"{kind}:{match.start()}:{match.end()}" for match in matches
            ]
            assert row[f"n_{kind}"] == len(matches)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans


def test_detects_additional_spans_from_format_and_context(spark, detector):
    cases = {
        "Write to jane.doe [at] example [dot] org today.": "Write to [EMAIL] today.",
        "We are at (415) 555-0132, come by.": "We are at [PHONE], come by.",
        "😀 Tel: 4155550132": "😀 Tel: [PHONE]",
        "Paid by Amex 3782 822463 10005.": "Paid by Amex [CARD].",
        "Use 4111 1111 1111 1111 12 29 please": "Use [CARD] 12 29 please",
        "It came from 2001:db8::8a2e:370:7334 twice": "It came from [IP] twice",
        "\ufeffa@example.org\ufeff via 192.0.2.1": "\ufeff[EMAIL]\ufeff via [IP]",
        "192.0.2.1@example.org and +1 (415) 555-0132!": "[EMAIL] and [PHONE]!",
    }
    clean_texts = [
        "Order 4155550132 has shipped.",
        "On 2024-03-15 at 12:30:45.",
        "It costs 1 250 000 EUR.",
        "ISBN 978-3-16-148410-0",
    ]
    assert redact_texts(spark, detector, [*cases, *clean_texts, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *clean_texts,
        *EDGE_CASE_TEXTS,
    ]


def test_precision_and_recall_on_held_out_examples(spark, detector):
    rows = collect_rows(
        find_pii(generate_synthetic_examples(spark, 1500, seed=99), detector, "found")
    )
    expected, actual = (
        {
            (i, *list(span.values())[:3])
            for i, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("spans", "found")
    )
    assert len(expected & actual) > 0.97 * len(expected) and len(
        expected & actual
    ) > 0.95 * len(actual)


def test_handles_long_runs_and_many_spans(spark, detector):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1." * 100_000,
        "x@y" + ".z" * 100_000,
        "é a@example.org " * 20_000,
    ]
    assert redact_texts(spark, detector, texts) == [
        *texts[:2],
        "[IP]." * 25_000,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_edge_case_tables(spark, detector):
    df = corpus.with_conflicting_columns(
        documents(spark, ["a@b.c", "a@b.c", None], doc_id=[1, 1, None])
    )
    span = {"kind": "email", "start": 0, "end": 5, "base": True}
    assert [
        (row["spans"], row["start"]) for row in collect_rows(find_pii(df, detector))
    ] == [*[([span], "extra")] * 2, ([], "extra")]
    assert find_pii(documents(spark, []), detector).count() == 0


def test_boosted_trees_learn_feature_interaction_and_score_in_spark(spark):
    features = np.random.default_rng(0).integers(0, 10, (600, 2))
    labels = ((features[:, 0] > 2) != (features[:, 1] > 6)).astype(int)
    trees = BoostedTrees.fit(features[:400], labels[:400], 10, 3, 0.5).calibrated(
        features[400:], labels[400:]
    )
    assert ((trees.predict(features) > 0.5) == labels).all()
    scored_df = spark.createDataFrame(features.tolist(), "a int, b int").select(
        trees.column([col("a"), col("b")])
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx(
        trees.predict(features)
    )
