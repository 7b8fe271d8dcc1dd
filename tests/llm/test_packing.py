"""Tests for sequence packing: tokenizer parity, optimal cutting-stock patterns, and round-trip decoding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscan.llm.cutting_stock import choose_patterns, price_patterns
from shelfscan.llm.packing import assemble, pack, tokenize
from shelfscan.llm.queries import default_tokenizer, pack_documents
from shelfscan.llm.tokens import Encoder
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u3000",
    "'",
    "s",
    "ll",
    "a",
    "É",
    "1",
    ".",
    "😀",
    "<|endoftext|>",
]


def plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(Path(path).read_text("utf-8"))
    tokenizer = plain_tokenizer(path)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=8,
        )
    )
    def assert_token_ids_match(texts):
        token_ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(token_ids, bounds[1:-1])] == expected

    assert_token_ids_match()


def test_pricing_finds_the_best_pattern_for_each_length():
    lengths = np.array([9, 7, 4, 3])
    prices = np.array([0.5, 0.33, 0.21, 0.14])
    feasible = np.array(
        [pattern for pattern in product(range(8), repeat=4) if pattern @ lengths <= 23]
    )
    for length_idx, pattern in enumerate(price_patterns(lengths, prices, 23)):
        assert pattern[length_idx] and pattern @ lengths <= 23
        assert pattern @ prices == pytest.approx(
            (feasible[feasible[:, length_idx] > 0] @ prices).max()
        )


def test_column_generation_outperforms_greedy_packing():
    # Greedy longest-first packing needs 11,000 sequences for this input.
    lengths = np.array([51, 27, 26, 23])
    counts = np.array([6000, 6000, 6000, 12_000])
    pattern_counts = choose_patterns(lengths, counts, 100)
    assert sum(count for _, count in pattern_counts) == 9000
    assert (
        sum(pattern * count for pattern, count in pattern_counts).tolist()
        == counts.tolist()
    )


@pytest.mark.parametrize("varied", [True, False])
def test_packs_every_token_once_with_high_utilization(spark, tmp_path, varied):
    """Mixed-length texts split only at the sequence length; texts all just over half that length need extra splits."""
    texts = [random_text(seed, 370) for seed in range(400)]
    if varied:
        texts = [
            row["text"] for row in corpus.read_shared_table("sf0.01", "documents")
        ] + EDGE_CASE_TEXTS
        texts += [random_text(1, 50_000), " a" * 2047, " a" * 2048] + [
            random_text(2, 100)
        ] * 300
    chunks = collect_rows(
        pack_documents(
            spark,
            corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
        )
    )
    encodings = plain_tokenizer(default_tokenizer()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    token_ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row["start"]):
        doc_token_ids = token_ids[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(doc_token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            doc_token_ids[row["start"] : row["start"] + row["length"]]
        )
        doc_offsets[row["doc_id"]] += row["length"]
    for row in sorted(chunks, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert doc_offsets == dict(enumerate(map(len, token_ids)))
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sum(sequence_lengths.values()) > (0.99 if varied else 0.975) * 2048 * len(
        sequence_lengths
    )
    assert all(row["start"] % 2048 == 0 for row in chunks) == varied


def test_sequences_decode_to_original_documents(spark):
    texts = [random_text(seed % 9, seed % 9) for seed in range(30)]
    df = corpus.with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 1] * 10)
    )
    chunks_df = corpus.with_conflicting_columns(
        tokenize(df, default_tokenizer(), 50, end_id=1, id_bytes=2)
    )
    tokenizer = plain_tokenizer(default_tokenizer())
    decoded = []
    for row in collect_rows(
        assemble(
            pack(chunks_df, 50, max_padding=1, classes=4), 50, pad_id=300, id_bytes=2
        )
    ):
        *chunks, padding = np.split(
            np.frombuffer(row["ids"], "<u2"), np.cumsum(row["lengths"])
        )
        num_tokens = sum(row["lengths"])
        assert padding.tolist() == [300] * (
            0 if num_tokens.bit_count() == 1 else 50 - num_tokens
        )
        decoded += [tokenizer.decode(chunk[:-1].tolist()) for chunk in chunks]
    assert sorted(decoded) == sorted(texts)


def test_pack_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack(tokenize(documents(spark, []), default_tokenizer(), 8, 1), 8).count() == 0
    )
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8)
