"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998).

A source's target implies a fractional number of copies of each of its documents. Each pivotal step pairs two
documents with fractional counts and shifts mass (in words) between them, in a random direction, until one fraction
is 0 or 1. This preserves both expected values and the total word count. The document that is still fractional
moves on to the next step of a distributed tree reduction, until each source has a single fraction left.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfscan.functions.columns import case_when
from shelfscan.llm.arrays import hash64, offsets_to_segment_ids, run_starts
from shelfscan.llm.groups import Columns, map_groups
from shelfscan.llm.texts import WORD_PATTERN
from shelfscan.operators.sequences import number_rows
from shelfscan.operators.skew import lookup_join
from shelfscan.sources.scratch import materialize

FAN_IN = 128

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    volume: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Repeat each document, unchanged, as many times as ``plan_mix`` assigns, sized by its ``text`` word count."""
    sized = documents.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        struct("*").alias("document"),
    )
    planned = plan_mix(sized, weights, volume, max_copies, seed)
    return planned.select(inline(array_repeat("document", col("copies"))))


def plan_mix(
    df: DataFrame,
    weights: Weights,
    volume: float,
    max_copies: int,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign an integer number of ``copies`` to each row (``doc_id``, ``source``, ``size``).

    A budget of ``volume`` times the total size is split across sources by weight. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed. ``weights`` maps sources to weights
    (default 0), or is a list that is cycled over the sources in code point order. A source's sampled word count
    differs from its target by at most half of one document. The result depends only on the rows and the seed.

    Adds or replaces ``source_size``, ``target`` and ``copies``. A null source is a separate source that sorts
    last, and a null size counts as 0. Rows of a source that share a ``doc_id``, including null, are summed and
    sampled as one document. A document of size 0 gets no copies. Empty input produces empty output.
    """
    if volume < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "volume must not be negative, max_copies must be 1 or more and fan_in 2 or more"
        )
    # Struct join keys are null-safe: structs compare equal even when their fields are null.
    source_key = struct("source").alias("source_key")
    key = struct("source", "doc_id").alias("key")
    doc_sizes = materialize(
        df.groupBy(source_key, key).agg(zeroifnull(F.sum("size")).alias("size"))
    )
    sources = _source_targets(doc_sizes, weights, volume, max_copies)
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    expected_copies = lookup_join(doc_sizes, sources, ["source_key"]).select(
        struct("key", "source_size", "target").alias("unit"),
        "source_no",
        "size",
        floor(rate).cast("int").alias("copies"),
        (rate % 1).alias("fraction"),
        xxhash64("key", lit(seed)).alias("lot"),
        col("documents").alias("width"),
    )
    rounded_copies = _dependent_round(expected_copies, fan_in).select(
        "unit.*", "copies"
    )
    joined = df.select(key, struct("*").alias("row")).join(rounded_copies, "key")
    row = reduce(
        lambda acc, name: acc.withField(name, col(name)),
        ("source_size", "target", "copies"),
        col("row"),
    )
    return joined.select(row.alias("row")).select("row.*")


def _source_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_copies: int
) -> DataFrame:
    sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    numbered = number_rows(
        sizes, [col("source_key.source").asc_nulls_last()], "source_no"
    )
    sources = materialize(numbered.withColumn("weight", _weight(weights)))
    size = col("source_size")
    weight = col("weight")

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    scale, prev_num_capped = 0.0, None
    while True:
        capped = weight * scale >= size * max_copies
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(capped),
            F.sum(size),
            F.sum(when(capped, size).otherwise(0)),
            F.sum(when(~capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * scale, size * max_copies).cast("double")
            )
        next_scale = (
            Fraction(volume) * total_size - max_copies * capped_size
        ) / Fraction(uncapped_weight)
        scale = max(scale, float(next_scale))
        prev_num_capped = num_capped


def _weight(weights: Weights) -> Column:
    """Return each source's weight as a decimal, so that sums do not depend on task completion order."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        source = col("source_key.source")
        weight = case_when(
            (source.eqNullSafe(name), value) for name, value in weights.items()
        ).otherwise(0)
    else:
        weight = lit([float(value) for value in values])[
            ((col("source_no") - 1) % len(values)).cast("int")
        ]
    return weight.cast("decimal(28, 12)")


def _dependent_round(pending: DataFrame, fan_in: int) -> DataFrame:
    """Round copy counts by tree reduction, one shuffle per level. ``width`` is a source's node count on a level."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in pending.dtypes)
    levels = []
    while True:
        nodes = pending.withColumn("width", ceil(col("width") / fan_in))
        nodes = nodes.withColumn(
            "node", pmod(xxhash64("lot", lit(len(levels))), col("width"))
        )
        level = materialize(
            map_groups(nodes, ["source_no", "node"], ["lot"], _round_nodes, schema)
        )
        levels.append(level.filter("fraction = 0"))
        pending = level.filter("fraction > 0")
        if not pending.count():
            return reduce(DataFrame.unionByName, levels)


def _round_nodes(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
    """Reduce each node to at most one fractional count. At a root, round that count to the nearest integer."""
    fractions = round_pairwise(
        batch["fraction"].to_numpy(),
        batch["size"].to_numpy(),
        batch["lot"].to_numpy(),
        offsets_to_segment_ids(bounds),
    )
    fractions = np.where(
        batch["width"].to_numpy() == 1, np.floor(fractions + 0.5), fractions
    )
    updates = {
        "copies": batch["copies"].to_numpy() + (fractions == 1),
        "fraction": fractions % 1,
    }
    yield [
        updates.get(name, batch[name]) for name in batch.column_names if name != "node"
    ]


def round_pairwise(
    fractions: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    """Apply seeded pivotal steps to adjacent pairs within each node until it has at most one fraction left."""
    mass, seeds = fractions * sizes, hash64(seeds)
    pending = np.arange(len(mass))
    while True:
        pending = pending[(mass[pending] > 0) & (mass[pending] < sizes[pending])]
        is_node_start = run_starts(node_ids[pending])
        positions = np.arange(len(pending))
        right_positions = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_node_start)) % 2
        )
        if not len(right_positions):
            return mass / np.maximum(sizes, 1)
        left = pending[right_positions - 1]
        right = pending[right_positions]
        gain = np.minimum(sizes[left] - mass[left], mass[right])
        loss = np.minimum(sizes[right] - mass[right], mass[left])
        left_receives = (
            hash64(seeds[left] + hash64(seeds[right])) / 2.0**64 * (gain + loss) < loss
        )
        receiver = np.where(left_receives, left, right)
        donor = np.where(left_receives, right, left)
        pair_mass = mass[left] + mass[right]
        mass[receiver] = np.minimum(pair_mass, sizes[receiver])
        mass[donor] = pair_mass - mass[receiver]
