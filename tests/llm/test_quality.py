"""Test repetition metrics against a pure-Python reference implementation."""

from __future__ import annotations

import random
from collections import Counter

from shelfscan.llm.quality import MAX_DUP_NGRAM_FRACTIONS, QualityRules, assess_quality
from shelfscan.llm.queries import assess_repetition_quality
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD, documents, random_text, collect_rows
from tests.support import get_initial_plan


def reference_metrics(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(
            len(word) for line in duplicate_lines for word in WORD.findall(line)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }
    for n in MAX_DUP_NGRAM_FRACTIONS:
        seen, covered_positions = set(), set()
        for i in range(len(words) - n + 1):
            if (ngram := tuple(words[i : i + n])) in seen:
                covered_positions.update(range(i, i + n))
            seen.add(ngram)
        metrics[f"dup_{n}gram_chars"] = sum(len(words[i]) for i in covered_positions)
    return metrics


def test_metrics_match_reference(spark, tmp_path):
    rng = random.Random(1)
    texts = (
        [row["text"] for row in corpus.read_shared_table("sf0.001", "documents")]
        + EDGE_CASE_TEXTS
        + ["a a a a", "a a a"]
    )
    texts += [
        "".join(rng.choices(["a", "é#", " ", " ", "\n", "\r"], k=rng.randint(0, 300)))
        for _ in range(200)
    ]
    texts.append(random_text(1, 40_000) + " " + random_text(1, 10))
    actual = collect_rows(
        assess_repetition_quality(
            spark,
            corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
        )
    )
    assert sorted(row["doc_id"] for row in actual) == list(range(len(texts)))
    for row in actual:
        assert reference_metrics(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_each_rule_rejects_violating_text(spark):
    cases = {
        None: random_text(1, 200),
        "min_words": random_text(2, 49),
        "repeat_words": " ".join([random_text(3, 40)] * 2),
        "dup_lines": random_text(4, 200) + "\nmore" * 5,
        "dup_line_chars": "\n".join(
            [random_text(5, 60), "a", "b", "x" * 300, "x" * 300]
        ),
        "dup_5grams": " ".join(
            [random_text(6, 40), random_text(7, 120), random_text(6, 40)]
        ),
    }
    actual = collect_rows(assess_quality(documents(spark, list(cases.values()))))
    assert [(row["failed_rule"], row["kept"]) for row in actual] == [
        (rule, rule is None) for rule in cases
    ]
    assert (
        assess_quality(
            documents(spark, [cases["min_words"]]), QualityRules(min_words=10)
        )
        .first()
        .kept
    )


def test_handles_edge_case_tables(spark):
    df = corpus.with_conflicting_columns(
        documents(spark, [random_text(1, 60)] * 3, doc_id=[None, 1, 1])
    )
    actual = collect_rows(assess_quality(df))
    assert [(row["kept"], row["n_words"], row["row"]) for row in actual] == [
        (True, 60, "extra")
    ] * 3
    assert assess_quality(documents(spark, [])).count() == 0


def test_plan_has_one_udf_call_and_no_shuffle(spark):
    plan = get_initial_plan(assess_quality(documents(spark, ["a"])))
    assert plan.count("on_batch(") == 1 and "Exchange" not in plan
