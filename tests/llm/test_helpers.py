"""Tests for helpers shared by several operators."""

from __future__ import annotations

import numpy as np

from shelfscan.llm import masks
from shelfscan.llm.groups import map_groups
from tests.support import settings


def test_groups_are_not_split_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        yield batch["key"].take(bounds[:-1]), np.diff(bounds)

    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        actual = sorted(
            map_groups(
                df, ["key"], [], compute_group_sizes, "key long, size long"
            ).collect()
        )
    assert actual == [(key, 2 * key + 1) for key in range(10)]


def test_prefilter_has_no_false_negatives_with_undersized_bitmask(spark, monkeypatch):
    monkeypatch.setattr(masks, "MASK_WORDS", 4)
    candidate_ids = {
        row.id
        for row in masks.prefilter_by_keys(
            spark.range(2000), spark.range(0, 2000, 10), "id"
        ).collect()
    }
    assert set(range(0, 2000, 10)) < candidate_ids < set(range(2000))
