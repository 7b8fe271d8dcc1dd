"""Near-duplicate detection using fast similarity sketches, LSH banding, and verification on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are hashed into LSH buckets, and buckets with
the same smallest member (the pivot) form that pivot's neighbourhood. A neighbourhood is verified in blocks of bounded
size that each include the pivot. Each block emits a spanning forest of its matches rather than every matching pair.

If a neighbourhood spans several blocks and is still disconnected, the documents outside its largest component are
outliers. Counting shingles unique to each member proves that most outliers cannot match any member, or at least each
other. The remaining outliers are compared with the members, two blocks per task. A candidate pair is therefore skipped
only if it cannot match or is already in one component, and the cost of a cluster of duplicates is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscan.functions.columns import switch
from shelfscan.llm.arrays import offsets_to_segment_ids, chunk_ranges, run_starts
from shelfscan.llm.components import connected_components
from shelfscan.llm.groups import Columns, map_batches, map_groups
from shelfscan.llm.masks import prefilter_by_keys
from shelfscan.llm.sketches import ShingleSets, band_keys, deduplicate_hashes
from shelfscan.llm.texts import BLOCK_BYTES, Texts, map_blocks, to_struct_array
from shelfscan.operators.skew import lookup_join
from shelfscan.sources.scratch import materialize

SKETCH_BATCH_SIZE = 128
# A document uses one block slot (the ``seats`` column) per this many shingles, bounding a block's rows and bytes.
SHINGLES_PER_SLOT = 1000
SEATS_PER_SLICE = 2000
KINDS = ("near", "far", "settled")


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity criteria and the LSH parameters for candidate generation.

    A pair with similarity ``s`` shares no band with probability about ``(1 - s ** band_bins) ** bands``: with the
    defaults, 3 in a million at 0.8 and 2 in a billion at 0.85. A lower threshold needs fewer ``band_bins``.
    ``block_seats``, the number of slots per block, bounds a task's memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_bins: int = 6
    block_seats: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_bins, self.block_seats) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes at least 1"
            )

    def describe(self, block: pa.Array) -> pa.StructArray:
        """Compute the size, fingerprint and LSH band keys of each text's shingle set."""
        sets = ShingleSets.of(block, self.shingle_words)
        chunks = (
            sets[start : start + SKETCH_BATCH_SIZE]
            for start in range(0, len(block), SKETCH_BATCH_SIZE)
        )
        keys = np.concatenate(
            [
                band_keys(chunk.sketch(self.bands * self.band_bins), self.bands)
                for chunk in chunks
            ]
        )
        buckets = pa.ListArray.from_arrays(
            np.arange(len(block) + 1) * self.bands, keys.ravel()
        )
        return to_struct_array(
            n_shingles=np.diff(sets.bounds),
            fingerprint=sets.fingerprints(),
            buckets=buckets,
        )

    def verify(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        """Yield an edge from each non-root document to the root of its connected component within the block."""
        ids = batch["doc_id"].to_numpy()
        roots = np.empty(len(ids), np.int64)
        for first, last in chunk_ranges(
            Texts.of(batch["text"]).bounds[bounds], BLOCK_BYTES
        ):
            offset = bounds[first]
            sets = ShingleSets.of(
                batch["text"][offset : bounds[last]], self.shingle_words
            )
            for start, end in zip(bounds[first:last], bounds[first + 1 : last + 1]):
                roots[start:end] = start + sets[
                    start - offset : end - offset
                ].components(Fraction(str(self.threshold)))
        is_duplicate = ids != ids[roots]
        yield ids[is_duplicate], ids[roots][is_duplicate]


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    The full ``text`` is split on whitespace, with A-Z lower-cased. A text shorter than one shingle becomes a single
    shingle. A null or blank text has no shingles and matches nothing. Rows that share an id form one node with all
    of their edges. A row with a null id is not compared: it has no component and is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    signatures = _compute_signatures(documents, similarity)
    roots = _find_component_roots(documents, signatures, similarity)
    component = coalesce("root", "doc_id")
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by non-null id."""
    duplicates = _find_component_roots(
        documents, _compute_signatures(documents, similarity), similarity
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        duplicates, "doc_id", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        rows.withColumn("number", row_number)
        .filter("number = 1 OR doc_id IS NULL")
        .select("row.*")
    )


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    signature_col = map_blocks(
        similarity.describe,
        "n_shingles long, fingerprint binary, buckets array<long>",
        "text",
    )
    signatures = documents.select(
        col("doc_id").cast("long"), signature_col.alias("description")
    )
    return materialize(signatures.select("doc_id", "description.*"))


def _find_component_roots(
    documents: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``root`` for every document that is not the root of its connected component."""
    signatures = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("root"), F.count("*").alias("rows")
    )
    canonical_ids = canonical_ids.filter("rows > 1").drop("rows")
    duplicates = lookup_join(
        signatures.select("doc_id", "fingerprint"), canonical_ids, ["fingerprint"]
    )
    duplicates = materialize(duplicates.filter("doc_id > root"))
    members = _candidate_neighbourhoods(
        signatures.join(duplicates, ["doc_id", "fingerprint"], "left_anti"), similarity
    )
    texts = prefilter_by_keys(
        documents.select(col("doc_id").cast("long"), "text"), members, "doc_id"
    )
    texts = materialize(texts.join(members, "doc_id", "left_semi").distinct())

    def find_edges(tiles: DataFrame) -> DataFrame:
        keys = [name for name in tiles.columns if name != "doc_id"]
        return map_groups(
            tiles.join(texts, "doc_id"),
            keys,
            ["doc_id"],
            similarity.verify,
            "node long, root long",
        )

    block_ids = when(col("doc_id") == col("pivot"), _index_range(col("blocks")))
    block_ids = block_ids.otherwise(
        array(pmod(xxhash64("doc_id", "pivot"), col("blocks")))
    )
    edges = find_edges(
        members.select("doc_id", "pivot", explode(block_ids).alias("block"))
    )
    roots = connected_components(edges.union(duplicates.select("doc_id", "root")))

    multi_block_members = members.filter("blocks > 1")
    if (
        multi_block_members.count()
        and (crowds := _clusters_with_outliers(multi_block_members, roots)).count()
    ):
        tiles = _stray_tiles(
            crowds.join(_unique_shingle_ratios(crowds, texts, similarity), "doc_id"),
            similarity,
        )
        roots = connected_components(roots.union(find_edges(tiles)))
    return roots.toDF("doc_id", "root")


def _candidate_neighbourhoods(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each pivot's buckets: ``pivot``, ``doc_id``, ``seats`` (slots) and ``blocks`` per pivot."""
    slots = ceil(col("n_shingles") / SHINGLES_PER_SLOT).alias("seats")
    banded = signatures.select("doc_id", slots, explode("buckets").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    members = lookup_join(
        banded, buckets.filter("pivot < last").drop("last"), ["bucket"]
    )
    members = materialize(
        members.groupBy("pivot", "doc_id").agg(F.max("seats").alias("seats"))
    )
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("seats") / similarity.block_seats).alias("blocks")
    )
    return materialize(lookup_join(members, block_counts, ["pivot"]))


def _clusters_with_outliers(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Cluster disconnected neighbourhoods by their largest component (``crowd``) and flag outliers (``stray``)."""
    labelled = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    components = (
        labelled.groupBy("pivot", "root")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("pivot")
    )
    largest = components.agg(
        max_by("root", struct("seats", "root")).alias("crowd"),
        F.count("*").alias("groups"),
    )
    disconnected = lookup_join(labelled, largest.filter("groups > 1"), ["pivot"])
    return materialize(
        disconnected.selectExpr(
            "crowd", "doc_id", "seats", "root != crowd AS stray"
        ).distinct()
    )


def _unique_shingle_ratios(
    crowds: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute each member's ``ratio`` of unique shingles to shingles shared with another member of any cluster.

    Each task deduplicates its shingle hashes map-side, then they are partitioned by hash range and counted.
    """
    num_slices = -(-crowds.agg(F.sum("seats")).first()[0] // SEATS_PER_SLICE)

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in chunk_ranges(Texts.of(batch["text"]).bounds, BLOCK_BYTES):
            sets = ShingleSets.of(batch["text"][start:end], similarity.shingle_words)
            set_ids = offsets_to_segment_ids(sets.bounds)
            hashes, rows, weights = deduplicate_hashes(
                sets.hashes, start + set_ids, 1 / np.diff(sets.bounds)[set_ids]
            )
            slice_ids = (hashes >> np.uint64(32)) * np.uint64(num_slices) >> np.uint64(
                32
            )
            starts = np.flatnonzero(run_starts(slice_ids))
            entries = to_struct_array(
                hash=hashes.view(np.int64),
                doc_id=batch["doc_id"].take(rows),
                share=weights,
            )
            yield slice_ids[starts].view(np.int64), pa.ListArray.from_arrays(
                np.append(starts, len(hashes)), entries
            )

    def sum_unique_shares(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        for start, end in zip(bounds, bounds[1:]):
            _, doc_ids, weights = deduplicate_hashes(
                *map(np.asarray, batch["entries"][start:end].flatten().flatten())
            )
            unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
            yield unique_ids, np.bincount(inverse, weights)

    dtype = "array<struct<hash long, doc_id long, share double>>"
    slices = map_batches(
        texts.join(crowds, "doc_id", "left_semi"),
        partition_shingles,
        f"slice long, entries {dtype}",
    )
    shares = map_groups(
        slices, ["slice"], [], sum_unique_shares, "doc_id long, share double"
    ).union(crowds.select("doc_id", lit(0)))
    ratios = shares.groupBy("doc_id").agg(
        expr("sum(share) / greatest(1 - sum(share), 1e-9) AS ratio")
    )
    # Shares are conflated when an id has several texts, so set its ratio to 0 to exempt it from pruning.
    single_text_flags = texts.groupBy("doc_id").agg((F.count("*") == 1).alias("single"))
    return ratios.join(single_text_flags, "doc_id").selectExpr(
        "doc_id", "if(single, ratio, 0) AS ratio"
    )


def _stray_tiles(crowds: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build block pairs so that every outlier is compared with every member it could match.

    The unique-shingle ratios of two matching documents sum to at most ``1 / threshold - 1``. A document above that
    limit therefore matches nothing, and two documents above half of it (kind ``far``) cannot match each other.
    """
    max_ratio = 1 / similarity.threshold - 1 + 1e-9
    kind = (
        when(~col("stray"), "settled")
        .when(col("ratio") > max_ratio / 2, "far")
        .otherwise("near")
    )
    members = materialize(
        crowds.filter(col("ratio") <= max_ratio).withColumn("kind", kind)
    )
    slots = {
        name: F.sum(when(col("kind") == name, col("seats")).otherwise(0))
        for name in KINDS
    }
    blocks = members.groupBy("crowd").agg(
        *(ceil(slots[name] / similarity.block_seats).alias(name) for name in KINDS)
    )

    def get_candidate_blocks(name: str) -> Column:
        num_blocks = when(
            (col("kind") != name) | lit(name == "near"), col(name)
        ).otherwise(0)
        return transform(
            _index_range(num_blocks), lambda index: concat(lit(name), index)
        )

    own = concat(
        "kind",
        pmod(
            xxhash64("doc_id"), switch(col("kind"), {name: col(name) for name in KINDS})
        ),
    )
    other = explode(concat(*map(get_candidate_blocks, KINDS)))
    paired = lookup_join(members, blocks, ["crowd"]).select(
        "doc_id", "crowd", own.alias("own"), other.alias("other")
    )
    return paired.selectExpr(
        "doc_id", "crowd", "least(own, other) AS low", "greatest(own, other) AS high"
    )


def _index_range(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
