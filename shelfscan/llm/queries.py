"""Run each operator on its full table in a data directory, returning one verifiable row per document or chunk."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from shelfscan.llm.html_text import extract_main_text
from shelfscan.llm.mixing import Weights, plan_mix, word_count
from shelfscan.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from shelfscan.llm.neighbours import nearest_neighbours
from shelfscan.llm.packing import pack, tokenize
from shelfscan.llm.pii import find_pii, starter_detector
from shelfscan.llm.pii_candidates import KINDS
from shelfscan.llm.quality import assess_quality
from shelfscan.llm.repeats import remove_repeats
from shelfscan.llm.sharding import assign_shards
from shelfscan.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from shelfscan.sources.scratch import materialize
from shelfscan.sources.workspace import Workspace

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
RECORD_OVERHEAD_BYTES = 16


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    documents = Workspace(spark, data_dir).read_spread("documents")
    chunks = tokenize(
        documents, tokenizer_file or default_tokenizer(), sequence_length, EOS_TOKEN_ID
    )
    columns = "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    return pack(chunks, sequence_length, carry=lambda df: df.select(*columns))


def find_embedding_neighbours(
    spark: SparkSession, data_dir: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_stride``."""
    embeddings = Workspace(spark, data_dir).read("embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_stride == 0), k
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(Workspace(spark, data_dir).read_spread("pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def detect_document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those found by the base patterns."""
    documents = Workspace(spark, data_dir).read_spread("documents")
    pii_df = find_pii(documents.select("doc_id", "text"), starter_detector(spark))
    base_spans = F.filter("spans", lambda span: span["base"])
    return pii_df.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(base_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def summarize_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Return repeated-passage statistics for each document, with a digest of the deduplicated text.

    Repeated passages of at least ``min_bytes`` are removed. ``n_repeated_words`` counts the words in repeated
    passages of at least ``min_words``, including those too short to be removed.
    """
    deduped_df = remove_repeats(
        Workspace(spark, data_dir).read_spread("documents"),
        min_bytes,
        report_words=min_words,
    )
    n_words = aggregate(
        "word_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_words.alias("n_repeated_words"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 40, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count, so adding a row may move any other."""
    text = coalesce("text", lit("")).cast("binary")
    size = (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    records = (
        Workspace(spark, data_dir)
        .read("documents")
        .select("doc_id", size, crc32(text).alias("text_crc32"))
    )
    return assign_shards(records, num_shards, seed).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def score_document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    workspace = Workspace(spark, data_dir)
    model = fit_toxicity_model(workspace.read("documents"), workspace.read("labels"))
    return score_toxicity(workspace.read_spread("documents"), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def find_near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicates(
        Workspace(spark, data_dir).read_spread("documents"),
        SimilarityConfig(shingle_words),
    )


def assess_repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return assess_quality(
        Workspace(spark, data_dir).read_spread("documents").select("doc_id", "text")
    ).drop("text")


def compute_source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = SOURCE_WEIGHTS,
    volume: float = MIX_VOLUME,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    documents = Workspace(spark, data_dir).read_spread("documents")
    sizes_df = documents.select("doc_id", "source", word_count("text").alias("size"))
    plan_df = plan_mix(materialize(sizes_df), weights, volume, max_copies)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a quarter of the labels for evaluation."""
    return train_toxicity(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by kind and then by start."""
    by_kind = concat(*(_filter_spans_by_kind(spans, kind) for kind in KINDS))
    return array_join(
        transform(
            by_kind,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )
