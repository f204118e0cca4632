"""Detect near-duplicate documents by the Hamming distance between their 64-bit SimHash fingerprints.

Fingerprints are deduplicated before comparison, and their bits are split into ``radius + 2`` bands.
Fingerprints within the radius match on at least two bands, so bucketing by every pair of bands has no
false negatives. Buckets are compared using bit planes; large buckets are split into tiles, and tile pairs
are distributed across tasks. Each task emits only the spanning edges needed to connect its matches.
"""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from fraudlens.llm.arrays import bounded_slices, lengths_to_offsets, ranges, run_offsets
from fraudlens.llm.bit_planes import LANES, find_pairs_within_radius, to_bit_planes
from fraudlens.llm.components import assign_component_ids, find_spanning_edges
from fraudlens.llm.corpus import (
    deduplicate_by_id,
    get_document_texts,
    spread,
    exclude_documents,
)
from fraudlens.llm.execution import (
    choose_num_groups,
    map_batches,
    map_groups,
    checkpoint_rows,
)
from fraudlens.llm.skew import join_back
from fraudlens.llm.words import Words

SHINGLE_SEED = 42
TILE_SIZE = 8192
_ROWS_PER_GROUP = 200_000
_COMPARISONS_PER_BATCH = 1 << 21


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    words.data[words.data - np.uint8(ord("A")) < 26] |= 0x20
    nonempty_indices = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_indices], shingle_words)
    shingle_counts = words.counts[nonempty_indices] - widths + 1
    starts = ranges(words.firsts[nonempty_indices], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(widths, shingle_counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        np.uint64,
        len(starts),
    )

    doc_offsets = lengths_to_offsets(shingle_counts)[:-1]
    vote_thresholds = (shingle_counts // 2).astype(np.uint64)
    fingerprints = np.zeros(len(batch), np.uint64)
    for bit in range(32):
        # Count two bit positions per sum, using its low and high 32 bits as separate counters.
        votes = np.add.reduceat(hashes >> bit & (1 << 32 | 1), doc_offsets)
        low_bits = votes & 0xFFFFFFFF > vote_thresholds
        high_bits = votes >> 32 > vote_thresholds
        fingerprints[nonempty_indices] |= (
            low_bits.astype(np.uint64) | high_bits.astype(np.uint64) << 32
        ) << bit
    return {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a ``fingerprint`` of the bits set in more than half of the shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased, and duplicates are counted. A text shorter
    than ``shingle_words`` is a single shingle, and a text with no words has fingerprint 0.
    """
    texts = spread(get_document_texts(docs), "doc_id")
    return map_batches(
        texts,
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, fingerprint long",
        "text",
    )


def _bucket_masks(radius: int) -> list[int]:
    boundaries = [64 * band // (radius + 2) for band in range(radius + 3)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return (
        np.array(
            [left | right for left, right in combinations(band_masks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _compare_tile_pairs(radius: int, rows: pa.Table) -> dict:
    """Compare fingerprints across each tile pair, including self-pairs, and return spanning edges of the matches."""
    keys = ["mask", "bucket", "first_tile", "second_tile"]
    rows = rows.sort_by([(key, "ascending") for key in [*keys, "tile"]])
    key_arrays = [rows[key].to_numpy() for key in keys]
    tiles = rows["tile"].to_numpy()
    fingerprints = rows["node"].to_numpy().view(np.uint64)
    pair_ends, tile_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(*key_arrays), run_offsets(*key_arrays, tiles))
    )
    search_starts = np.where(
        key_arrays[2] == key_arrays[3], np.arange(1, len(rows) + 1), tile_ends
    )
    query_indices = np.flatnonzero(search_starts < pair_ends)

    planes = to_bit_planes(fingerprints)
    edge_batches = [(fingerprints[:0], fingerprints[:0])]
    for batch_slice in bounded_slices(
        pair_ends[query_indices] - search_starts[query_indices] + LANES,
        _COMPARISONS_PER_BATCH,
    ):
        batch = query_indices[batch_slice]
        query_hits, matches = find_pairs_within_radius(
            planes, fingerprints[batch], search_starts[batch], pair_ends[batch], radius
        )
        edge_batches.append(
            find_spanning_edges(fingerprints[batch[query_hits]], fingerprints[matches])
        )
    src, dst = find_spanning_edges(*map(np.concatenate, zip(*edge_batches)))
    return {"a": src.view(np.int64), "b": dst.view(np.int64)}


def build_fingerprint_edges(
    nodes: DataFrame, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs of distinct ``node`` values within ``radius``."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be between 0 and 62 bits")
    node_masks = nodes.select(
        "node", explode(lit(_bucket_masks(radius)).cast("array<long>")).alias("mask")
    )
    bucketed_df = node_masks.withColumn("bucket", col("node").bitwiseAND(col("mask")))
    bucket_sizes = bucketed_df.groupBy("mask", "bucket").count().filter("count > 1")
    candidate_buckets = checkpoint_rows(
        bucket_sizes.withColumn("tiles", ceil(col("count") / tile_size))
    )
    total_rows = (
        candidate_buckets.agg(F.sum(col("count") * col("tiles"))).first()[0] or 0
    )
    tile_pairs = (
        join_back(
            bucketed_df,
            candidate_buckets,
            ["mask", "bucket"],
            size="count",
            salt_by=["node"],
        )
        .withColumn("tile", pmod(xxhash64("node"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {
                "first_tile": least("tile", "partner"),
                "second_tile": greatest("tile", "partner"),
            }
        )
    )
    pair_keys = ["mask", "bucket", "first_tile", "second_tile"]
    group_id = pmod(
        xxhash64(*pair_keys),
        choose_num_groups(nodes.sparkSession, total_rows, _ROWS_PER_GROUP),
    )
    keyed_df = tile_pairs.select(*pair_keys, "tile", "node", group_id.alias("group"))
    return map_groups(
        keyed_df, ["group"], partial(_compare_tile_pairs, radius), "a long, b long"
    )


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Each connected
    component is labelled with its minimum id, so no tie-breaking is needed. Null, empty and
    whitespace-only texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Rows with a null id are dropped and the rest are deduplicated by id (see
    ``corpus.deduplicate_by_id``). Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = checkpoint_rows(
        compute_fingerprints(docs, shingle_words).withColumnRenamed(
            "fingerprint", "node"
        )
    )
    nodes = checkpoint_rows(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        )
    )
    connected_nodes = assign_component_ids(
        nodes, build_fingerprint_edges(nodes, radius, tile_size)
    )
    component_id = coalesce("component_id", "id").alias("component_id")
    components = checkpoint_rows(
        nodes.join(connected_nodes, "node", "left").select(
            "node", "copies", component_id
        )
    )
    fingerprint_hex = lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    doc_components = join_back(
        fingerprints, components, ["node"], size="copies", salt_by=["doc_id"]
    )
    return doc_components.select("doc_id", fingerprint_hex, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_copies`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_copies(docs, shingle_words, radius).filter(
        "doc_id != component_id"
    )
    return exclude_documents(docs, checkpoint_rows(duplicates.select("doc_id")))
