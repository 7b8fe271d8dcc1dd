"""Repetition-based quality rules: how much of a text is covered by repeated word n-grams and lines.

A rolling hash extends the n-grams from one length to the next. An n-gram can only repeat if its first n - 1 words
do, so each length is hashed and sorted at fewer positions than the previous one. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscan.functions.columns import case_when
from shelfscan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash64,
    offsets_to_segment_ids,
    segment_sums,
)
from shelfscan.llm.texts import Texts, Words, map_blocks, to_struct_array

SYMBOL_BYTES = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_BYTES = np.arange(256) != ord("\n")
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)

# The maximum allowed fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
MAX_DUP_NGRAM_FRACTIONS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy. The first two are the base rules."""

    min_words: int = 50
    repeat_words_percent: int = 50
    dup_lines_share: float = 0.30
    dup_line_chars_share: float = 0.20
    dup_ngram_chars_shares: Mapping[int, float] = field(
        default_factory=MAX_DUP_NGRAM_FRACTIONS.copy
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and quality check results for each text.

    The added columns replace any of the same name. They are ``COUNT_COLUMNS``, ``dup_<n>gram_chars`` for each n in
    the rules, ``base_failed``, ``failed_rule`` (the first rule violated, or null) and ``kept``. Character counts
    are the code points in words. A line or n-gram is a duplicate if an identical one starts earlier in the text,
    and only lines containing a word are counted; ``n_repeat_words`` also includes first occurrences.

    Each row is evaluated independently on its full text, so duplicate rows get identical results. Null or empty
    text has all counts 0 and fails the minimum word count.
    """
    lengths = sorted(rules.dup_ngram_chars_shares)
    metric_cols = [*COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths)]
    metrics = map_blocks(
        partial(_compute_metrics, lengths=lengths),
        ", ".join(f"{name} long" for name in metric_cols),
        text_col,
    )
    metrics_df = documents.withColumns({name: metrics[name] for name in metric_cols})

    n_words = col("n_words")
    n_chars = col("word_chars")
    too_short = n_words < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.repeat_words_percent * n_words
    failed_rule = case_when(
        [
            (too_short, "min_words"),
            (too_repetitive, "repeat_words"),
            (col("n_dup_lines") > rules.dup_lines_share * col("n_lines"), "dup_lines"),
            (
                col("dup_line_chars") > rules.dup_line_chars_share * n_chars,
                "dup_line_chars",
            ),
            *[
                (
                    col(f"dup_{n}gram_chars")
                    > rules.dup_ngram_chars_shares[n] * n_chars,
                    f"dup_{n}grams",
                )
                for n in lengths
            ],
        ]
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "failed_rule": failed_rule,
            "kept": failed_rule.isNull(),
        }
    )


def _compute_metrics(block: pa.Array, lengths: list[int]) -> pa.StructArray:
    texts = Texts.of(block)
    words = texts.words()
    vocab = Texts.of(words.vocabulary)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[words.ids]
    )
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": segment_sums(
            segment_sums(SYMBOL_BYTES[vocab.data], vocab.bounds)[words.ids],
            words.bounds,
        ),
        **_line_counts(texts.words(LINE_BYTES), words, char_offsets),
    }
    coverage = {}
    for n, starts, is_first in _repeated_ngrams(words, max([REPEAT_WINDOW, *lengths])):
        if n == REPEAT_WINDOW:
            counts["n_repeat_words"] = _ngram_coverage(
                starts, n, np.arange(len(char_offsets)), words.bounds
            )
        if n in lengths:
            coverage[f"dup_{n}gram_chars"] = _ngram_coverage(
                starts[~is_first], n, char_offsets, words.bounds
            )
    return to_struct_array(**counts, **coverage)


def _line_counts(
    lines: Words, words: Words, char_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    word_offsets = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.ids)
    )
    has_word = np.diff(word_offsets) > 0
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(
            offsets_to_segment_ids(lines.bounds) * len(lines.vocabulary) + lines.ids,
            return_index=True,
        )[1]
    ] = False
    return {
        "n_lines": segment_sums(has_word, lines.bounds),
        "n_dup_lines": segment_sums(is_duplicate, lines.bounds),
        "dup_line_chars": segment_sums(
            np.diff(char_offsets[word_offsets]) * is_duplicate, lines.bounds
        ),
    }


def _repeated_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of n-grams that repeat within their text, and a first-occurrence mask."""
    word_hashes = hash64(words.ids)
    text_idx = offsets_to_segment_ids(words.bounds)
    starts = np.arange(len(word_hashes))
    text_ends = words.bounds[text_idx + 1]
    hashes = hash64(~text_idx)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        first_starts = np.full(len(counts), len(word_hashes))
        np.minimum.at(first_starts, ngram_ids, starts)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, first_starts[ngram_ids[is_repeated]] == starts


def _ngram_coverage(
    starts: np.ndarray, n: int, cumulative_weights: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum, per text, the weights of the words covered by n-grams at the sorted ``starts``, counting each word once."""
    stops = starts + n
    stops[:-1] = np.minimum(stops[:-1], starts[1:])
    return segment_sums(
        cumulative_weights[stops] - cumulative_weights[starts],
        np.searchsorted(starts, bounds),
    )
