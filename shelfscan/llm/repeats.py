"""Distributed exact substring deduplication using suffix arrays and content-based partitioning.

Every window of ``min_bytes`` has an anchor (its minimizer): the minimum hash over its substrings of a fixed, shorter
length. Identical windows have the same anchor. A segment is a run of consecutive windows that share an anchor, so
one suffix array over an anchor's segments finds every occurrence of its windows.

Only hashes and positions are shuffled until an anchor is known to occur more than once. Identical segments are
deduplicated before their bytes are fetched, so a million copies cost the same as two. If a skewed anchor still has
too many distinct segments, they are searched recursively as separate texts, using longer substrings. Once the
substring length reaches the window size, each anchor has a single segment.

The same search finds word-level repeats by using words as symbols instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    substring,
    xxhash64,
)

from shelfscan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    merge_spans,
    hash64,
    offsets_to_segment_ids,
    chunk_ranges,
    concat_ranges,
    run_starts,
)
from shelfscan.llm.groups import Columns, map_batches, map_groups
from shelfscan.llm.masks import prefilter_by_keys
from shelfscan.llm.suffix_array import EnhancedSuffixArray
from shelfscan.llm.texts import BLOCK_BYTES, Texts, hash_slices, to_struct_array
from shelfscan.operators.skew import lookup_join
from shelfscan.sources.scratch import materialize

SEGMENTS_PER_ANCHOR = 1024
HASH_BATCH_SIZE = 2**16
INDEX_BATCH_SIZE = 2**17
OCCURRENCE_BATCH_SIZE = 2**18

# A segment is identified by its anchor and a 64-bit hash of its symbols.
SEGMENT_KEY = ("anchor", "content")
SPANS_TYPE = "array<struct<start long, end long>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int,
    segments_per_anchor: int = SEGMENTS_PER_ANCHOR,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a repeated substring of at least ``min_bytes`` bytes.

    Occurrences may be in the same document and may overlap. Repeats are detected on the original input, and all
    occurrences are removed. Each output row has ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    ``start``, ``end``) and ``kept``, which is binary because a span may end inside a multi-byte character.

    A repeated passage of many short words can fall below ``min_bytes``. If ``report_words`` is set, each row also has
    ``word_spans``: the maximal word ranges covered by a repeated sequence of that many words, ignoring differences
    in whitespace. These use zero-based word offsets and do not affect what is removed.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Every row is a separate document,
    even if its id is null or duplicated, so duplicate rows count as repeats of each other. Other columns are ignored,
    and empty input gives empty output. ``segments_per_anchor`` limits task memory and does not affect the result.
    """
    texts = _to_keyed_bytes(documents)

    def find_repeated_spans(unit: _Unit, window: int, output_col: str) -> DataFrame:
        spans_df = _RepeatSearch(
            unit, window, segments_per_anchor, _iter_covered_spans
        ).run(texts)
        return spans_df.groupBy("key").agg(
            collect_list(struct("start", "length")).alias(output_col)
        )

    joined_df = _repartition_by_key(texts).join(
        find_repeated_spans(_ByteTexts, min_bytes, "spans"), "key", "left"
    )
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    if report_words is not None:
        joined_df = joined_df.join(
            find_repeated_spans(_WordTexts, report_words, "word_spans"), "key", "left"
        )
        schema += f", word_spans {SPANS_TYPE}"
    return map_batches(joined_df, _remove_spans, schema)


def find_repeat_groups(
    documents: DataFrame, min_bytes: int, segments_per_anchor: int = SEGMENTS_PER_ANCHOR
) -> DataFrame:
    """Return ``repeat_id``, ``length``, ``doc_id`` and ``start`` for each occurrence ``remove_repeats`` removes.

    ``repeat_id`` is a hash of the repeated bytes. Repeats are maximal within their segments, so a passage that spans
    several anchors is reported as a chain of overlapping groups.
    """
    search = _RepeatSearch(
        _ByteTexts,
        min_bytes,
        segments_per_anchor,
        _iter_occurrences,
        ", repeat_id string",
    )
    return (
        search.run(_to_keyed_bytes(documents))
        .select("repeat_id", "length", "key.doc_id", "start")
        .distinct()
    )


def _to_keyed_bytes(documents: DataFrame) -> DataFrame:
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )
    # Keys returned from Python have nullable fields. Casting the join key later would shuffle the texts again.
    key = key.cast("struct<doc_id long, text_hash long>")
    return documents.select(
        key.alias("key"), coalesce(col("text").cast("binary"), lit(b"")).alias("bytes")
    )


def _repartition_by_key(texts: DataFrame) -> DataFrame:
    """Repartition by ``key`` so the segment lookup and span removal joins reuse one exchange within a plan."""
    return texts.repartition("key")


class _ByteTexts:
    """Byte-level view of texts, where each symbol is a byte."""

    def __init__(self, texts: Texts):
        self.symbols = texts

    def numbered(self) -> Texts:
        return self.symbols

    def in_bytes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, lengths


class _WordTexts:
    """Word-level view of texts, where each symbol is the 64-bit hash of a word."""

    def __init__(self, texts: Texts):
        self._starts, self._ends = texts.word_edges()
        hashes = hash_slices(texts.data, self._starts, self._ends - self._starts)
        self.symbols = Texts(hashes, np.searchsorted(self._starts, texts.bounds))

    def numbered(self) -> Texts:
        """Dictionary-encode the symbols into the small integers that a suffix array requires."""
        return Texts(
            pa.array(self.symbols.data).dictionary_encode().indices.to_numpy(),
            self.symbols.bounds,
        )

    def in_bytes(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word offsets and lengths to byte offsets and lengths."""
        return (
            self._starts[starts],
            self._ends[starts + lengths - 1] - self._starts[starts],
        )


_Unit = type[_ByteTexts] | type[_WordTexts]


@dataclass(frozen=True)
class _RepeatSearch:
    """Distributed search for repeated substrings.

    ``report`` extracts the results from each suffix array: segment index, ``start``, ``length`` and ``more_columns``.
    The window size and the results are measured in the symbols of ``unit``.
    """

    unit: _Unit
    window: int
    segments_per_anchor: int
    report: Callable[[Texts, EnhancedSuffixArray, np.ndarray], Iterator[Columns]]
    more_columns: str = ""

    def run(self, texts: DataFrame) -> DataFrame:
        """Search rows of ``key`` and ``bytes``, and return the matches located by ``key`` and ``start``."""
        return self._in_texts(texts, lit(1).cast("long"), 2 * self.window // 3)

    def _in_texts(self, texts: DataFrame, copies: Column, slack: int) -> DataFrame:
        locations = self._shared_places(texts.withColumn("copies", copies), slack)
        first_location = F.min(struct("key", "start", "length")).alias("place")
        segments = locations.groupBy(*SEGMENT_KEY).agg(
            F.sum("copies").alias("copies"), first_location
        )
        segments = materialize(segments.select(*SEGMENT_KEY, "copies", "place.*"))
        skewed_anchors = (
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > self.segments_per_anchor)
            .select("anchor")
        )
        if slack and skewed_anchors.count():
            skewed_segments = materialize(
                lookup_join(segments, skewed_anchors, ["anchor"])
            )
            skewed_segments = _join_segment_bytes(
                skewed_segments, prefilter_by_keys(texts, skewed_segments, "key")
            )
            skewed_segments = materialize(
                skewed_segments.select(
                    struct(*SEGMENT_KEY).alias("key"), "copies", "bytes"
                )
            )
            skewed_matches = (
                self._in_texts(skewed_segments, col("copies"), slack // 8)
                .select("key.*", "*")
                .drop("key")
            )
            matches = self._in_segments(
                lookup_join(segments, skewed_anchors, ["anchor"], "left_anti"), texts
            )
            matches = matches.unionByName(skewed_matches)
        else:
            matches = self._in_segments(segments, texts)
        occurrences = locations.select(*SEGMENT_KEY, "key", "origin").join(
            matches, list(SEGMENT_KEY)
        )
        return occurrences.withColumn("start", col("origin") + col("start")).drop(
            *SEGMENT_KEY, "origin"
        )

    def _shared_places(self, texts: DataFrame, slack: int) -> DataFrame:
        """Return the locations of segments whose anchor occurs more than once.

        Most anchors are unique, so computing the segments twice is cheaper than materializing them all.
        ``origin`` is a segment's offset in symbols; ``start`` and ``length`` are in bytes.
        """
        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, copies long, anchor long, content long, origin long, start long, length int"
        locations = map_batches(
            texts,
            partial(_split_segments, unit=self.unit, window=self.window, slack=slack),
            schema,
        )
        anchor_counts = locations.groupBy("anchor").agg(F.sum("copies").alias("copies"))
        shared_anchors = materialize(
            anchor_counts.filter("copies > 1").select("anchor")
        )
        return materialize(
            lookup_join(
                prefilter_by_keys(locations, shared_anchors, "anchor"),
                shared_anchors,
                ["anchor"],
            )
        )

    def _in_segments(self, segments: DataFrame, texts: DataFrame) -> DataFrame:
        schema = (
            f"anchor long, content long, start long, length long{self.more_columns}"
        )
        return map_groups(
            _join_segment_bytes(segments, texts), ["anchor"], [], self._scan, schema
        )

    def _scan(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        """Find repeats in a batch. Anchors can share a suffix array because they have no windows in common."""
        for first, last in chunk_ranges(
            Texts.of(batch["bytes"]).bounds[bounds], INDEX_BATCH_SIZE
        ):
            segments = batch[bounds[first] : bounds[last]]
            texts = self.unit(Texts.of(segments["bytes"])).numbered()
            index = EnhancedSuffixArray(texts, self.window)
            for segment_ids, *columns in self.report(
                texts, index, index.maximal_repeats(segments["copies"].to_numpy())
            ):
                yield *segments.select(SEGMENT_KEY).take(segment_ids).columns, *columns


def _join_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    segment_bytes = substring("bytes", (col("start") + 1).cast("int"), "length").alias(
        "bytes"
    )
    return segments.join(
        _repartition_by_key(texts.select("key", "bytes")), "key"
    ).select(*SEGMENT_KEY, "copies", segment_bytes)


def _split_segments(
    batch: pa.RecordBatch, unit: _Unit, window: int, slack: int
) -> Iterator[Columns]:
    """Split each row into segments. Anchors are hashes of substrings ``slack`` symbols shorter than the window.

    A new segment starts where the anchor changes and where its substring first recurs. A run of windows that
    overlaps a copy of itself therefore produces two segments, so its anchor counts as shared.
    """
    texts = Texts.of(batch["bytes"])
    compute_anchors = _make_anchor_function(window, slack)
    for first, last in chunk_ranges(texts.bounds, BLOCK_BYTES):
        raw_texts = Texts.of(batch["bytes"][first:last])
        tokenized = unit(raw_texts)
        block = tokenized.symbols
        if len(block.data) < window:
            continue
        anchor_positions, anchors = compute_anchors(block.data)
        window_start_limits = np.maximum(
            block.bounds[1:] - window + 1, block.bounds[:-1]
        )
        boundaries = np.concatenate([block.bounds, window_start_limits])
        splits = np.union1d(anchor_positions, boundaries)
        anchors = anchors[np.searchsorted(anchor_positions, splits, "right") - 1]
        is_run_start = run_starts(anchors) | np.isin(splits, boundaries)
        is_first_or_second = is_run_start | np.roll(is_run_start, 1)
        splits = splits[is_first_or_second]
        anchors = anchors[is_first_or_second]
        text_ids = np.searchsorted(block.bounds, splits[:-1], "right") - 1
        # Periodic text can keep one anchor indefinitely, so split runs at the maximum length for non-periodic text.
        segment_counts = np.where(
            splits[:-1] < window_start_limits[text_ids],
            -(-np.diff(splits) // (slack + 1)),
            0,
        )
        run_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = splits[run_ids] + concat_ranges(0, segment_counts) * (slack + 1)
        lengths = np.minimum(splits[run_ids + 1] - starts, slack + 1) + window - 1
        content_hashes = map(
            xxhash.xxh3_64_intdigest, _iter_slices(block.data, starts, lengths)
        )
        byte_starts, byte_lengths = tokenized.in_bytes(starts, lengths)
        yield (
            *batch.select(["key", "copies"]).take(first + text_ids[run_ids]).columns,
            anchors[run_ids].view(np.int64),
            np.fromiter(content_hashes, np.uint64).view(np.int64),
            starts - block.bounds[text_ids[run_ids]],
            byte_starts - raw_texts.bounds[text_ids[run_ids]],
            byte_lengths,
        )


def _make_anchor_function(
    window: int, slack: int
) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the window positions where the anchor changes or recurs, and their anchors."""
    size = HASH_BATCH_SIZE + window
    width = window - slack
    byte_hashes = hash64(np.arange(256))
    powers = np.cumprod(np.full(size, GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(size, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )

    def compute_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        results, prev_anchor = [], None
        for first in range(0, len(data) - window + 1, HASH_BATCH_SIZE):
            chunk = data[first : first + size - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            symbol_hashes = (
                byte_hashes.take(chunk) if chunk.dtype == np.uint8 else chunk
            )
            np.cumsum(symbol_hashes * powers[: len(chunk)], out=prefix_sums[1:])
            hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers[
                : len(prefix_sums) - width
            ]
            min_hashes, covered = hashes, 1
            while step := min(covered, slack + 1 - covered):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            changed = run_starts(min_hashes)
            changed[0], prev_anchor = min_hashes[0] != prev_anchor, min_hashes[-1]
            positions = np.flatnonzero(changed | (hashes[slack:] == min_hashes))
            results.append((first + positions, min_hashes[positions]))
        return tuple(map(np.concatenate, zip(*results)))

    return compute_anchors


def _iter_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[memoryview]:
    view = memoryview(data)
    return (
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _members(repeats: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the repeat index and suffix index of every occurrence, in batches of bounded size."""
    sizes = repeats[:, 2] - repeats[:, 1]
    for first, last in chunk_ranges(sizes_to_offsets(sizes), OCCURRENCE_BATCH_SIZE):
        yield np.repeat(np.arange(first, last), sizes[first:last]), concat_ranges(
            repeats[first:last, 1], sizes[first:last]
        )


def _iter_occurrences(
    texts: Texts, index: EnhancedSuffixArray, repeats: np.ndarray
) -> Iterator[Columns]:
    lengths = repeats[:, 0]
    first_suffixes = repeats[:, 1]
    starts = texts.bounds[index.owners[first_suffixes]] + index.offsets[first_suffixes]
    repeat_ids = pa.array(
        map(xxhash.xxh3_128_hexdigest, _iter_slices(texts.data, starts, lengths)),
        pa.string(),
    )
    for repeat_indices, suffixes in _members(repeats):
        yield index.owners[suffixes], index.offsets[suffixes], lengths[
            repeat_indices
        ], repeat_ids.take(repeat_indices)


def _iter_covered_spans(
    texts: Texts, index: EnhancedSuffixArray, repeats: np.ndarray
) -> Iterator[Columns]:
    """Yield the merged spans covered by repeats within each segment."""
    max_lengths = np.zeros(len(index.owners), np.int64)
    for repeat_indices, suffixes in _members(repeats):
        np.maximum.at(max_lengths, suffixes, repeats[repeat_indices, 0])
    is_repeat = max_lengths > 0
    text_ids, starts, ends = _merge_by_text(
        texts, index.owners[is_repeat], index.offsets[is_repeat], max_lengths[is_repeat]
    )
    yield text_ids, starts, ends - starts


def _merge_by_text(
    texts: Texts, text_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_offsets = texts.bounds + np.arange(len(texts.bounds))
    starts, ends = merge_spans(
        text_offsets[text_ids] + starts, text_offsets[text_ids] + starts + lengths
    )
    text_ids = np.searchsorted(text_offsets, starts, "right") - 1
    return text_ids, starts - text_offsets[text_ids], ends - text_offsets[text_ids]


def _merge_span_lists(texts: Texts, span_lists: pa.Array) -> pa.ListArray:
    """Merge each text's (``start``, ``length``) pairs, in bytes or words, into maximal (``start``, ``end``) spans."""
    text_ids = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    text_ids, starts, ends = _merge_by_text(
        texts, text_ids, *(field.to_numpy() for field in span_lists.flatten().flatten())
    )
    bounds = np.searchsorted(text_ids, np.arange(len(span_lists) + 1))
    return pa.ListArray.from_arrays(bounds, to_struct_array(start=starts, end=ends))


def _remove_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    for first, last in chunk_ranges(Texts.of(batch["bytes"]).bounds, BLOCK_BYTES):
        rows = batch[first:last]
        texts = Texts.of(rows["bytes"])
        spans, *word_span_columns = (
            _merge_span_lists(texts, column)
            for column in rows.drop_columns(["key", "bytes"]).columns
        )
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        span_bounds = spans.offsets.to_numpy()
        splits = (
            np.column_stack([starts, ends])
            + texts.bounds[offsets_to_segment_ids(span_bounds), None]
        )
        remaining = np.concatenate(np.split(texts.data, splits.ravel())[::2])
        yield (
            rows["key"].field("doc_id"),
            np.diff(texts.bounds),
            spans,
            Texts(
                remaining, texts.bounds - sizes_to_offsets(ends - starts)[span_bounds]
            ).to_arrow(),
            *word_span_columns,
        )
