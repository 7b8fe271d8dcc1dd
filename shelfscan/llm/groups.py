"""Apply NumPy functions to bounded groups of rows, processing many groups per call."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscan.llm.arrays import run_starts
from shelfscan.llm.memory import release_memory

Columns = Sequence[object]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch; it must yield output batches as columns in ``schema`` order."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete, sorted groups and ``func`` also receives their offsets.

    The caller must ensure that group sizes are bounded and keys are non-null. Unlike ``applyInArrow``, this has
    no per-group overhead, which matters when most groups have only two or three rows.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in _iter_complete_groups(batches, keys):
            yield from func(batch, offsets)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_partition,
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but ``func`` receives an iterator over all non-empty batches in a partition."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_changes = [
            run_starts(batch[key].to_numpy(zero_copy_only=False)) for key in keys
        ]
        group_starts = np.flatnonzero(np.any(key_changes, axis=0))
        if len(group_starts) > 1:
            yield batch[: group_starts[-1]], group_starts
        pending_group = batch[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, pending_group.num_rows])
