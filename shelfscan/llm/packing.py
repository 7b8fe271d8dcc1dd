"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length or if unsplit pieces would leave too much padding.
``cutting_stock`` turns a histogram of piece lengths into packing patterns. Pieces are ranked by length, and each
slot in a pattern is assigned a contiguous range of ranks. A piece's rank therefore determines its sequence, and only
the histogram is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from shelfscan.llm.arrays import sizes_to_offsets, chunk_ranges, concat_ranges
from shelfscan.llm.cutting_stock import Plan, cut_histogram, plan_with_cuts
from shelfscan.llm.groups import Columns, map_partitions
from shelfscan.llm.texts import BLOCK_BYTES, Texts
from shelfscan.llm.tokens import Encoder
from shelfscan.operators.sequences import number_rows
from shelfscan.sources.scratch import materialize

LENGTH_CLASSES = 384
MAX_PADDING = 0.02
RUN_COLUMNS = ("length", "first_rank", "last_rank", "per_sequence", "first_sequence")


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens (the last may be shorter).

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``,
    encoded as little-endian unsigned integers of ``id_bytes`` bytes; an id that overflows raises an error. A null or
    empty text yields only ``end_id``. Every row is a separate document, even if its id is null or duplicated. Other
    columns are ignored.
    """
    tokenizer_config = Path(tokenizer_file).read_text("utf-8")

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(tokenizer_config)
        for batch in batches:
            yield from tokenize_batch(encoder, batch)

    def tokenize_batch(encoder: Encoder, batch: pa.RecordBatch) -> Iterator[Columns]:
        for first, last in chunk_ranges(Texts.of(batch["text"]).bounds, BLOCK_BYTES):
            ids, bounds = encoder.encode(batch["text"][first:last])
            ids = np.insert(ids, bounds[1:], end_id)
            token_counts = np.diff(bounds) + 1
            if int(ids.max()) >= 256**id_bytes:
                raise ValueError(f"id {ids.max()} does not fit into {id_bytes} bytes")
            piece_counts = -(-token_counts // capacity)
            rows = np.repeat(np.arange(last - first), piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[rows] - starts, capacity)
            serialized = Texts(
                ids.astype(f"<u{id_bytes}").view(np.uint8),
                sizes_to_offsets(lengths) * id_bytes,
            )
            yield batch["doc_id"].take(first + rows), starts, lengths, token_counts[
                rows
            ], serialized.to_arrow()

    df = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_partitions(
        df,
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    carry: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
    max_padding: float = MAX_PADDING,
    classes: int = LENGTH_CLASSES,
) -> DataFrame:
    """Assign ``tokenize`` pieces to sequences, adding or replacing ``sequence_id`` and ``offset`` (contiguous from 0).

    ``carry`` transforms the pieces once the splits are final, for example to reduce ``ids`` to what the caller needs;
    all other columns it returns are preserved. If unsplit pieces would exceed ``max_padding`` in extra sequences, those
    whose lengths pack poorly are split, which recomputes ``pieces``. Pieces of equal length are ranked by ``doc_id``,
    nulls first, then ``start``; duplicate pieces are all assigned. ``classes`` bounds the rows of the linear program:
    beyond it, similar lengths are bucketed and reserve the same space. Empty input produces empty output.
    """
    materialized, metadata = _materialize_pieces(carry(pieces))
    histogram = dict(metadata.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    runs = []
    if histogram:
        plan, cuts = plan_with_cuts(histogram, capacity, classes, max_padding)
        runs = list(_iter_assignment_runs(cut_histogram(histogram, cuts), plan))
        materialized, metadata = (
            _materialize_pieces(carry(_split_pieces(pieces, cuts)))
            if cuts
            else (materialized, metadata)
        )

    ranked = number_rows(
        metadata, [desc("length"), col("doc_id"), col("start"), col("piece_id")], "rank"
    )
    assigned = _join_plan_rows(ranked, runs, RUN_COLUMNS, "inner").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    ) - col("length")
    positions = assigned.select("piece_id", "sequence_id", offset.alias("offset"))

    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        materialized.join(positions, "piece_id")
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def assemble(
    packed: DataFrame, capacity: int, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its pieces' ``doc_ids`` and ``lengths``, and its ``ids``.

    The ids are padded to ``capacity``, unless the token count is a power of two.
    """
    pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("tokens")
    )
    pad_length = (
        when(bit_count("tokens") == 1, 0)
        .otherwise(capacity - col("tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(id_bytes, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        concat(
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            padding,
        ).alias("ids"),
    )


def _materialize_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the pieces with a ``piece_id``, plus a narrow projection that planning reads repeatedly."""
    keyed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("piece_id"), struct("*").alias("piece")
        )
    )
    return keyed, materialize(
        keyed.select("piece_id", "piece.doc_id", "piece.start", "piece.length")
    )


def _split_pieces(pieces: DataFrame, cuts: dict[int, list[int]]) -> DataFrame:
    parts = [
        (length, offset, size)
        for length, cut in cuts.items()
        for offset, size in zip(sizes_to_offsets(cut), cut)
    ]
    wrapped = pieces.select("length", struct("*").alias("piece"))
    offset = zeroifnull("skip")
    length = coalesce("part", "length")
    width = expr("length(piece.ids) div length")
    ids = substring(
        "piece.ids", (offset * width + 1).cast("int"), (length * width).cast("int")
    )
    piece = (
        col("piece")
        .withField("start", col("piece.start") + offset)
        .withField("length", length)
    )
    joined = _join_plan_rows(wrapped, parts, ("length", "skip", "part"), "left")
    return joined.select(piece.withField("ids", ids).alias("piece")).select("piece.*")


def _join_plan_rows(
    pieces: DataFrame, rows: list[tuple], column_names: tuple[str, ...], how: str
) -> DataFrame:
    """Broadcast-join the plan rows to the pieces on ``length``.

    The plan stays small regardless of input size: a few rows per length and pattern, and a few patterns per class.
    """
    table = pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
    return pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(table)), "length", how
    )


def _iter_assignment_runs(histogram: dict[int, int], plan: Plan) -> Iterator[tuple]:
    """Yield ``RUN_COLUMNS`` rows that map each length's rank ranges to sequences, ``per_sequence`` pieces to each."""
    lengths, counts = np.array(sorted(histogram.items(), reverse=True)).T
    length_ranks, next_ranks, seq_id = (
        sizes_to_offsets(counts) + 1,
        sizes_to_offsets(plan.counts) + 1,
        0,
    )
    for pattern, num_sequences in plan.patterns:
        for class_id in np.flatnonzero(pattern):
            first, last = (
                next_ranks[class_id],
                next_ranks[class_id] + num_sequences * pattern[class_id] - 1,
            )
            longest, shortest = (
                np.searchsorted(length_ranks, [first, last], "right") - 1
            )
            yield from (
                (length, first, last, pattern[class_id], seq_id)
                for length in lengths[longest : shortest + 1]
            )
            next_ranks[class_id] = last + 1
        seq_id += num_sequences
