"""Process Arrow text columns as NumPy byte and word arrays, in blocks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from shelfscan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash64,
    chunk_ranges,
    concat_ranges,
)
from shelfscan.llm.memory import release_memory

BLOCK_BYTES = 2**21

# Lookup table of bytes that can be part of a word: all except ASCII whitespace (space, tab through carriage return).
WORD_BYTES = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous array of UTF-8 bytes; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def words(self, word_bytes: np.ndarray = WORD_BYTES) -> Words:
        """Tokenize each text into maximal runs of the bytes allowed by ``word_bytes``."""
        is_word_byte = word_bytes.take(self.data)
        follows_word_byte = np.concatenate([[False], is_word_byte])
        follows_word_byte[self.bounds] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        starts = np.flatnonzero(is_word_start)
        word_data = self.data[is_word_byte]
        tokens = Texts(
            word_data,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
        )
        encoded = tokens.to_arrow().dictionary_encode()
        return Words(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            starts,
            np.searchsorted(starts, self.bounds),
        )

    def word_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of each ``WORD_BYTES`` run, without building a vocabulary."""
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        return (
            np.flatnonzero(is_word_byte & ~continues_word[:-1]),
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as indices into ``vocabulary``; text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def hash_each(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte slice, stable across processes. Optimized for short slices."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return hash64(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, tail_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[slice_ids] + chunk_offsets, lengths[slice_ids] - chunk_offsets
    )
    hashes[long_slices] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_chunk_counts)[:-1]
    )
    return hashes


def iter_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes to limit task memory. Individual texts are never split."""
    return (
        column[first:last]
        for first, last in chunk_ranges(Texts.of(column).bounds, size)
    )


def map_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column block by block in an Arrow UDF, returning one value per text."""

    def process_batch(column: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(block) for block in iter_blocks(column)])
        release_memory()
        return results

    return arrow_udf(process_batch, return_type)(coalesce(text, lit("")))


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
