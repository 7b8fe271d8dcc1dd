"""Synthetic texts and small tables for testing the training-data operators."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Émile à Zürich 😀 e\u0301",
    "a\x00b",
    "\n\n",
    "one two",
    "\ufeffbom",
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "count",
    "score",
    "kept",
    "spans",
    "shard",
    "number",
    "root",
    "start",
    "length",
    "copies",
    "rank",
    "offset",
    "host",
    "tokens",
    "bytes",
    "toxic",
    "lot",
    "n_words",
    "_part",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words, which repeat only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def make_document_rows(texts: list[str | None], **columns: list) -> list[dict]:
    """Build rows for the ``documents`` table, numbered from 0 unless ``doc_id`` is given."""
    column_values = {"doc_id": range(len(texts)), "text": texts} | columns
    return [dict(zip(column_values, values)) for values in zip(*column_values.values())]


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Return the rows from ``make_document_rows`` as a DataFrame."""
    return spark.createDataFrame(
        pa.Table.from_pylist(make_document_rows(texts, **columns), DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def write_table(
    data_dir: os.PathLike,
    name: str,
    rows: list[dict],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
) -> str:
    """Write the rows as a Parquet table in ``data_dir`` and return the directory path."""
    pq.write_table(
        pa.Table.from_pylist(rows, schema), os.path.join(data_dir, f"{name}.parquet")
    )
    return str(data_dir)


def read_shared_table(scale: str, name: str) -> list[dict]:
    """Read a shared test table as a list of dictionaries."""
    return pq.read_table(
        os.path.join(shared_folder(scale), f"{name}.parquet")
    ).to_pylist()


def shared_folder(scale: str) -> str:
    """Return the directory of the shared test tables for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()
