"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from shelfscan.llm.queries import default_tokenizer
from shelfscan.sources.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, random_text, collect_rows
from tests.llm.test_toxicity import make_toxic_text

LABELS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path, monkeypatch):
    texts = [random_text(seed, 150) for seed in range(150)] + [
        make_toxic_text(seed) for seed in range(150, 220)
    ]
    # Add a near-duplicate of the first text, a synthetic email address, and null and empty texts.
    texts += [f"{texts[0]} more", f"{random_text(300, 80)} a@example.org", None, ""]
    rows = corpus.make_document_rows(
        texts, source=[("a", "b", None)[doc_id % 3] for doc_id in range(len(texts))]
    )
    rows += [rows[5], {"doc_id": None, "text": random_text(301, 60), "source": "a"}]
    schema = pa.schema(
        [
            *DOCUMENTS_SCHEMA,
            *((name, pa.string()) for name in corpus.CONFLICTING_COLUMNS),
        ]
    )
    input_dir = corpus.write_table(tmp_path, "documents", rows, schema)
    output_dir = str(tmp_path / "output")
    corpus.write_table(
        tmp_path,
        "labels",
        [{"doc_id": doc_id, "toxic": int(doc_id >= 150)} for doc_id in range(210)],
        LABELS_SCHEMA,
    )

    chunks = collect_rows(corpus_pipeline.run(spark, input_dir, output_dir))
    filtered, deduplicated, redacted, mixed = (
        collect_rows(read_table(spark, output_dir, name))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        list(table[0]) == schema.names
        for table in (filtered, deduplicated, redacted, mixed)
    )
    assert Counter(row["doc_id"] for row in filtered) == Counter(
        [*range(150), 5, 220, 221, 222, 223, None]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [*range(150), 221, 222, 223, None]
    )
    redacted_texts = {row["doc_id"]: row["text"] for row in redacted}
    assert redacted_texts == {row["doc_id"]: row["text"] for row in deduplicated} | {
        221: f"{random_text(300, 80)} [EMAIL]"
    }
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    word_counts = [
        sum(len((row["text"] or "").split()) for row in table)
        for table in (redacted, mixed)
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 3 * 75
    tokenizer = Tokenizer.from_file(default_tokenizer())
    decoded = [
        (
            row["doc_id"],
            tokenizer.decode(np.frombuffer(row["ids"], "<u2")[:-1].tolist()),
        )
        for row in chunks
    ]
    assert Counter(decoded) == Counter((row["doc_id"], row["text"]) for row in mixed)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == len(chunks)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    corpus.write_table(tmp_path, "labels", [], LABELS_SCHEMA)
    assert (
        corpus_pipeline.run(
            spark, corpus.write_table(tmp_path, "documents", [])
        ).count()
        == 0
    )
