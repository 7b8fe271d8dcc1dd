"""Test maximal repeats and removed bytes against brute-force substring enumeration."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscan.llm.queries import summarize_repeated_passages
from shelfscan.llm.repeats import remove_repeats, find_repeat_groups
from shelfscan.llm.suffix_array import EnhancedSuffixArray
from shelfscan.llm.texts import Texts
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD, documents, random_text, collect_rows


def reference_removals(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(content[i : i + window])
        for content in encoded_texts
        for i in range(len(content) - window + 1)
    )
    results = []
    for content in encoded_texts:
        mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if window_counts[hash(content[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], retained_bytes)
        )
    return results


def reference_word_spans(texts: list[str | None], window: int) -> list[list]:
    tokenized_texts = [tuple(WORD.findall(text or "")) for text in texts]
    window_counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    results = []
    for words in tokenized_texts:
        mask = bytearray(len(words))
        for i in range(len(words) - window + 1):
            if window_counts[words[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("ab", min_size=3, max_size=25), st.integers(1, 2)),
        min_size=1,
        max_size=4,
    )
)
def test_maximal_repeats_match_brute_force(entries):
    texts, copy_counts = zip(*entries)
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for doc_id, copy_id in (
        (doc_id, copy_id)
        for doc_id, count in enumerate(copy_counts)
        for copy_id in range(count)
    ):
        text = texts[doc_id]
        for start, end in (
            (start, end)
            for start in range(len(text))
            for end in range(start + 3, len(text) + 1)
        ):
            occurrences[text[start:end]].add((doc_id, start))
            left_contexts[text[start:end]].add(
                text[start - 1 : start] or (doc_id, copy_id)
            )
            right_contexts[text[start:end]].add(
                text[end : end + 1] or (doc_id, copy_id)
            )
    expected = [
        (len(substring), sorted(positions))
        for substring, positions in occurrences.items()
        if len(left_contexts[substring]) > 1 < len(right_contexts[substring])
    ]
    index = EnhancedSuffixArray(Texts.of(pa.array(texts)), 3)
    actual = [
        (length, sorted(zip(index.owners[first:last], index.offsets[first:last])))
        for length, first, last in index.maximal_repeats(np.array(copy_counts))
    ]
    assert sorted(actual) == sorted(expected)


def test_removed_bytes_match_brute_force(spark, tmp_path):
    passage = random_text(1, 90).replace("é", "e")
    texts = [
        row["text"] for row in corpus.read_shared_table("sf0.001", "documents")
    ] + EDGE_CASE_TEXTS
    texts += [
        f"1{passage[:399]}2",
        f"3{passage[:399]}4",
        f"5{passage[100:500]}",
        f"{passage[100:500]}6",
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        "ab" * 40_000,
        f"é{random_text(2, 80)}à ©{random_text(2, 80)}è",
        random_text(3, 30_000) + random_text(2, 80),
    ]
    # The last two texts concatenate to the first, but a repeat must not span a document boundary.
    texts += [random_text(4, 70), random_text(4, 70)[:200], random_text(4, 70)[200:]]
    actual = collect_rows(
        summarize_repeated_passages(
            spark,
            corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
        )
    )
    word_spans = reference_word_spans(texts, 51)
    expected = [
        (
            doc_id,
            size := len((texts[doc_id] or "").encode()),
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            sum(end - start for start, end in word_spans[doc_id]),
        )
        for doc_id, (spans, retained_bytes) in enumerate(reference_removals(texts, 400))
    ]
    assert sorted(tuple(row.values()) for row in actual) == expected


def test_word_repeat_below_byte_threshold_is_counted_but_not_removed(spark, tmp_path):
    long_passage, short_passage = (
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"{random_text(7, 90)} {long_passage}",
        f"{long_passage} {random_text(8, 90)}",
        f"{random_text(9, 90)} {short_passage}",
        short_passage,
    ]
    result_df = summarize_repeated_passages(
        spark,
        corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
    )
    counts = [
        (row["n_repeated_words"], row["n_removed"])
        for row in collect_rows(result_df.orderBy("doc_id"))
    ]
    assert counts == [(51, 0), (51, 0), (0, 0), (0, 0)]


def test_word_spans_match_brute_force_with_mixed_whitespace(spark):
    rng = random.Random(4)
    shared_words = random_text(10, 40).split()
    passages = [
        shared_words[rng.randrange(9) : rng.randrange(18, 40)] for _ in range(60)
    ]
    passages += [rng.choices("ab", [9, 1], k=80) for _ in range(10)] + [
        ["c"] * 13,
        ["d"] * 14,
        ["e", "f"] * 500,
    ]
    texts = EDGE_CASE_TEXTS + [
        f"{random_text(seed, 5)} "
        + "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for seed, words in enumerate(passages, 11)
    ]
    actual = collect_rows(
        remove_repeats(
            documents(spark, texts), 4000, segments_per_anchor=3, report_words=13
        )
    )
    spans = {
        row["doc_id"]: [tuple(span.values()) for span in row["word_spans"]]
        for row in actual
    }
    assert spans == dict(enumerate(reference_word_spans(texts, 13)))


@pytest.mark.parametrize("window", [1, 40])
def test_splitting_skewed_anchors_preserves_results(spark, window):
    rng = random.Random(3)
    shared_text = random_text(5, 30)
    texts = [
        random_text(seed, 6)
        + shared_text[rng.randrange(9) : rng.randrange(30, 70)]
        + random_text(-seed, 7)
        for seed in range(10, 130)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(20)]
    actual = collect_rows(
        remove_repeats(documents(spark, texts), window, segments_per_anchor=3).orderBy(
            "doc_id"
        )
    )
    removals = [
        ([tuple(span.values()) for span in row["spans"]], row["kept"]) for row in actual
    ]
    assert removals == reference_removals(texts, window)


def test_repeat_group_lists_every_occurrence(spark):
    passage = random_text(6, 20).replace("é", "e")
    texts = [
        f"{doc_id}{passage[doc_id % 3 : 100 - doc_id]}{doc_id}" for doc_id in range(9)
    ]
    texts += [f"{passage}|{passage}"] * 2
    groups = defaultdict(set)
    for row in collect_rows(find_repeat_groups(documents(spark, texts), 30)):
        groups[
            row["repeat_id"], texts[row["doc_id"]][row["start"] :][: row["length"]]
        ].add((row["doc_id"], row["start"]))
    assert (
        len({repeat_id for repeat_id, _ in groups}) == len(groups)
        and max(map(len, groups.values())) == 13
    )
    for (_, substring), occurrences in groups.items():
        assert occurrences == {
            (doc_id, match.start())
            for doc_id, text in enumerate(texts)
            for match in re.finditer(re.escape(substring), text)
        }


def test_handles_edge_case_tables(spark):
    df = documents(
        spark,
        ["repeated row", "repeated row", "other text", "no id here"],
        doc_id=[1, 1, 1, None],
    )
    actual = collect_rows(remove_repeats(corpus.with_conflicting_columns(df), 5))
    assert Counter((row["doc_id"], row["kept"]) for row in actual) == {
        (1, b""): 2,
        (1, b"other text"): 1,
        (None, b"no id here"): 1,
    }
    assert remove_repeats(documents(spark, []), 5).count() == 0
