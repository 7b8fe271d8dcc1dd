"""Extract the main text of web pages by inferring each host's template.

Pages are tokenized into blocks and compressed before the shuffle. Each host's pages are then hash-partitioned into
cohorts of bounded size, spreading large hosts across many tasks. Each cohort yields a ``Template`` and its articles.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
    zeroifnull,
)

from shelfscan.llm.arrays import sizes_to_offsets, chunk_ranges
from shelfscan.llm.articles import ArticleExtractor
from shelfscan.llm.groups import Columns, map_groups
from shelfscan.llm.markup import tokenize_html
from shelfscan.llm.templates import Template
from shelfscan.llm.texts import map_blocks
from shelfscan.operators.skew import broadcast_if_small

COHORT_PAGES = 128
# Cohorts of very large pages are processed in chunks of this uncompressed size.
COHORT_BYTES = 16 * 2**20
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*+)"


def extract_main_text(
    pages_df: DataFrame, cohort_pages: int = COHORT_PAGES
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` extracted from its ``html``, one block per line.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Null or
    empty pages yield empty text. Pages without a URL are grouped as one host, and a host's only page is extracted
    from its markup alone. Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    host_hash = xxhash64(lower(regexp_extract("url", HOST_PATTERN, 1))).alias("host")
    cohort_counts_df = (
        pages_df.groupBy(host_hash)
        .agg(ceil(count("*") / cohort_pages).alias("cohorts"))
        .filter("cohorts > 1")
    )
    tokenized_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        host_hash,
        map_blocks(_read, "binary", "html").alias("tokens"),
    )
    cohort_id = zeroifnull(pmod(xxhash64("page_id", "url"), col("cohorts")))
    salted_df = (
        tokenized_df.join(broadcast_if_small(cohort_counts_df), "host", "left")
        .withColumn("cohort", cohort_id)
        .drop("cohorts")
    )
    return map_groups(
        salted_df,
        ["host", "cohort"],
        ["page_id", "url"],
        _extract_cohorts,
        "page_id long, url string, text string",
    )


def _read(block: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    pages = (
        tokenize_html(html.decode(errors="replace"))
        for html in block.cast(pa.binary()).to_pylist()
    )
    return pa.array(
        [
            compressor.compress(json.dumps(page, ensure_ascii=False).encode())
            for page in pages
        ]
    )


def _extract_cohorts(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor()
    for cohort in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
        compressed_pages = cohort["tokens"].to_pylist()
        for start, end in chunk_ranges(
            sizes_to_offsets(
                [zstandard.frame_content_size(page) for page in compressed_pages]
            ),
            COHORT_BYTES,
        ):
            extractor = ArticleExtractor(
                Template(
                    [
                        json.loads(decompressor.decompress(page))
                        for page in compressed_pages[start:end]
                    ]
                )
            )
            chunk = cohort[start:end]
            yield chunk["page_id"], chunk["url"], [
                extractor.text(page_index) for page_index in range(len(chunk))
            ]
