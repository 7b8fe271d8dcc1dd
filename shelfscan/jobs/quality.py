"""Jobs that evaluate and tune ranking quality against relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfscan.operators import evaluation, learning
from shelfscan.operators.evaluation import PAIR_KEY
from shelfscan.sources.scratch import materialize
from shelfscan.sources.tables import read_table
from shelfscan.sources.workspace import Workspace


def _graded_pairs(workspace: Workspace) -> DataFrame:
    return evaluation.build_graded_pairs(
        workspace.read("judgments"),
        workspace.read_calls("text_searches"),
        workspace.read_spread("stored_docs"),
    )


def _body_evidence(workspace: Workspace) -> DataFrame:
    return evaluation.compute_bm25_inputs(
        _graded_pairs(workspace), workspace.read_spread("stored_docs"), ["body"]
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nDCG@10 for the default ranking of each search's graded documents."""
    bm25_inputs = _body_evidence(Workspace(spark, data_dir))
    return evaluation.ndcg(
        materialize(
            bm25_inputs.groupBy(*PAIR_KEY, "gain").agg(
                F.sum(evaluation.bm25()).alias("score")
            )
        )
    )


def tune_scoring_parameters(
    spark: SparkSession,
    data_dir: str,
    k1_values: Sequence[float] = (0.6, 1.2, 2.0),
    b_values: Sequence[float] = (0.0, 0.25, 0.5, 0.75, 1.0),
) -> DataFrame:
    """Grid search BM25 parameters, scoring all graded pairs under every combination at once, and flag the best."""
    param_grid = sorted(product(map(float, k1_values), map(float, b_values)))
    results = evaluation.compare_parameters(
        _body_evidence(Workspace(spark, data_dir)), param_grid
    )
    return results.withColumns(
        {name: col(name).cast("decimal(3, 2)") for name in ("k1", "b")}
    )


def learn_to_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: str = "2025-03-22",
    model_dir: str = "",
) -> DataFrame:
    """Train a ``model`` on searches before ``split`` and score the graded pairs of the held-out searches.

    ``report`` compares its held-out pairwise agreement with a baseline that counts query terms in the title.
    Set ``model_dir`` to the output directory of a previous run to reuse its model and skip training.
    """
    workspace = Workspace(spark, data_dir, output_dir, run=("learn", split, model_dir))
    examples = materialize(
        learning.extract_features(
            _graded_pairs(workspace), workspace.read_spread("stored_docs")
        )
    )
    is_train = col("sent_at") < lit(split).cast("timestamp_ntz")
    trained_model = (
        read_table(spark, model_dir, "model")
        if model_dir
        else learning.train_ranker(examples.filter(is_train))
    )
    model = workspace.publish("model", trained_model)

    predictions = learning.with_learned_score(examples.filter(~is_train), model)
    report = evaluation.pairwise_agreement(
        predictions.select(
            "search_id", "gain", array("score", "title_words").alias("scores")
        )
    )
    workspace.publish(
        "report",
        report.withColumn("ranker", lit(["model", "words_in_title"])[col("ranker")]),
    )
    return predictions.select(*PAIR_KEY, "gain", "score")
