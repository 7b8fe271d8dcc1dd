"""Check job results on the test datasets."""

from __future__ import annotations

import pytest
from tests.expectations import learned_agreement


@pytest.mark.parametrize("dataset", ["sf0.1"])
@pytest.mark.parametrize("job", ["learn_to_rank"])
def test_ranking_model_beats_word_count_baseline_on_holdout_searches(job, rows, tables):
    metrics = learned_agreement(rows, tables)
    assert metrics["couples"] >= 1000 and metrics["model"] > metrics["words"]
