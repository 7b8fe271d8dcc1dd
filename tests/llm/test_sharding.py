"""Test the row permutation and the resulting shard assignments."""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscan.llm.queries import shard_documents
from shelfscan.llm.sharding import assign_shards, permute, write_shards
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_rows
from tests.support import get_initial_plan


def test_permutation_is_bijective_and_uncorrelated(spark):
    counts = [1, 2, 3, 5, 10, 17, 101, 4097, 10_001]
    dfs = [
        spark.range(count).select(
            lit(count).alias("n"), permute(col("id"), count).alias("to")
        )
        for count in counts
    ]
    actual = collect_rows(reduce(DataFrame.union, dfs))
    for count in counts:
        assert sorted(row["to"] for row in actual if row["n"] == count) == list(
            range(count)
        )
    shuffled = [row["to"] for row in actual if row["n"] == counts[-1]]
    assert abs(np.corrcoef(shuffled, range(len(shuffled)))[0, 1]) < 0.05
    assert abs(np.corrcoef(shuffled[1:], shuffled[:-1])[0, 1]) < 0.05


def test_permutation_has_no_collisions_beyond_32_bits(spark):
    count = 10**13 + 7
    permuted = [
        row.to
        for row in spark.range(count - 1000, count)
        .select(permute(col("id"), count).alias("to"))
        .collect()
    ]
    assert len(set(permuted)) == 1000 and 0 <= min(permuted) and max(permuted) < count


def test_shards_are_balanced_with_contiguous_slots(spark, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        + ["copy"] * 100
        + [random_text(seed, 5) for seed in range(100)]
        + ["é" * 2_000_000]
    )
    result_df = shard_documents(
        spark,
        corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
    )
    actual = collect_rows(result_df)
    assert sorted(row["slot"] * 40 + row["shard"] for row in actual) == list(
        range(len(texts))
    )
    for row in actual:
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)
    assert "Python" not in get_initial_plan(result_df)


def test_assignment_depends_on_seed_not_partitioning(spark):
    docs_df = documents(
        spark, [random_text(seed, 2) for seed in range(60)], doc_id=[None, 7, 7] * 20
    )

    def get_assignments(df: DataFrame, seed: int) -> dict:
        return {
            row["text"]: (row["shard"], row["slot"])
            for row in collect_rows(assign_shards(df, 7, seed))
        }

    assert (
        get_assignments(docs_df.repartition(5), 1)
        == get_assignments(docs_df, 1)
        != get_assignments(docs_df, 2)
    )


def test_handles_edge_case_tables(spark):
    actual = collect_rows(
        assign_shards(
            corpus.with_conflicting_columns(
                documents(spark, ["a"] * 4, doc_id=[1] * 4)
            ),
            3,
        )
    )
    assert sorted((row["shard"], row["slot"], row["row"]) for row in actual) == [
        (0, 0, "extra"),
        (0, 1, "extra"),
        (1, 0, "extra"),
        (2, 0, "extra"),
    ]
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["a"] * 50), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(25))
