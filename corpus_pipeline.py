"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's output and
is published as a Parquet table, so a rerun on the same input resumes after the last completed stage. All stages
except the last return the columns of ``documents`` and pass through any extra columns. Null and empty texts are
retained until the mixing stage, which drops them. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfscan import build_session
from shelfscan.llm import queries
from shelfscan.llm.mixing import mix_sources
from shelfscan.llm.near_duplicates import drop_near_duplicates
from shelfscan.llm.packing import pack, tokenize
from shelfscan.llm.pii import redact_pii, starter_detector
from shelfscan.llm.toxicity import drop_toxic
from shelfscan.sources.workspace import Workspace

ID_BYTES = 2


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    model = queries.fit_toxicity_model(docs, Workspace(spark, sf_dir).read("labels"))
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and documents sharing 80% of their five-word shingles, keeping the first per group."""
    return drop_near_duplicates(docs)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``."""
    return redact_pii(docs, starter_detector(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target volume. Copies keep their ``doc_id``."""
    return mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_VOLUME, queries.MAX_COPIES
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its sequence position and 16-bit token ``ids``."""
    chunks = tokenize(
        docs,
        queries.default_tokenizer(),
        queries.SEQUENCE_LENGTH,
        queries.EOS_TOKEN_ID,
        ID_BYTES,
    )
    return pack(chunks, queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents. Without ``output_dir`` tables go to ``spark.checkpoint.dir``."""
    workspace = Workspace(spark, sf_dir, output_dir, run=[name for name, _ in STAGES])
    workspace.locate("labels")
    docs = workspace.read_spread("documents")
    for name, stage in STAGES:
        published_df = workspace.published(name)
        docs = (
            workspace.publish(name, stage(spark, docs, sf_dir))
            if published_df is None
            else published_df
        )
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
