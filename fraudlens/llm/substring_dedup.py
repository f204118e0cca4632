"""Remove duplicate passages using a compacted word-level De Bruijn graph.

Each window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a document
is a walk along these edges. An edge is a *junction* if the walks through it do not all share the same
predecessor and successor edges. The graph does not branch between junctions, so every walk that enters
such a path follows it to the end: a window is repeated if and only if its whole path is.

1. Each block of documents shuffles its distinct edges, with their neighbours, to the edges' buckets. Even
   a passage that occurs in a third of the corpus therefore produces only one record per edge per block.
2. Junctions are detected in each bucket and joined back to the blocks that contain them.
3. Each walk is compacted into nonbranching paths, which keep their document id and word offsets.
4. Each path is keyed by the SHA-256 of the words at those offsets. Joining the paths to the keys that
   occur more than once verifies the duplicates and yields the spans to remove.

Edge hash collisions only add junctions, which does not affect the result. A duplicate is missed only if
all the distinct neighbours of a junction collide on the same 32-bit hash.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, pmod, struct, xxhash64

from fraudlens.llm.arrays import (
    bounded_slices,
    from_binary,
    lengths_to_offsets,
    ranges,
    run_offsets,
    mix64,
    to_binary,
)
from fraudlens.llm.corpus import get_document_texts
from fraudlens.llm.execution import (
    SLICE_BYTES,
    choose_num_groups,
    join_groups,
    map_batches,
    map_groups,
    checkpoint_rows,
)
from fraudlens.llm.skew import join_back
from fraudlens.llm.words import Words

BLOCK_BYTES = 8 << 20

# Each edge is packed into 64 bits: the high 32 identify it within its bucket, and the low 32 hash its neighbours.
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MULTIPLE_NEIGHBOURS = 0
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class _Walks:
    """The ordered edges of a batch of documents, each with its document index and starting word index."""

    words: Words
    window: int
    owners: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray, window: int) -> "_Walks":
        words = Words.of(texts)
        edge_counts = np.maximum(words.counts - window + 1, 0)
        doc_indices = np.repeat(np.arange(len(edge_counts)), edge_counts)
        return cls(
            words,
            window,
            doc_indices,
            ranges(words.firsts[:-1], edge_counts),
            words.hashes(),
        )

    def edges(self, bucket_bits: int) -> np.ndarray:
        """Return a rolling hash of each window: ``bucket_bits`` bits of bucket id followed by 32 more bits."""
        powers, inverse_powers = (
            np.cumprod(np.full_like(self.hashes, base))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers))
        rolling_hashes = (
            prefix_sums[self.starts + self.window] - prefix_sums[self.starts]
        ) * inverse_powers[self.starts]
        return mix64(rolling_hashes) >> (32 - bucket_bits)

    def neighbours(self) -> np.ndarray:
        """Hash the words before and after each window, using a sentinel at document boundaries."""
        doc_offsets = run_offsets(self.owners)
        prev_hashes = self.hashes.take(self.starts - 1, mode="clip")
        next_hashes = self.hashes.take(self.starts + self.window, mode="clip")
        prev_hashes[doc_offsets[:-1]] = next_hashes[doc_offsets[1:] - 1] = 1
        return np.maximum(
            (prev_hashes * _HASH_BASE + next_hashes) >> 32, _MULTIPLE_NEIGHBOURS + 1
        )


def _slice_block(block: pa.Table) -> list[pa.Table]:
    byte_lengths = pc.binary_length(block["text"]).to_numpy()
    return [block[row_slice] for row_slice in bounded_slices(byte_lengths, SLICE_BYTES)]


def _extract_distinct_edges(window: int, bucket_bits: int, block: pa.Table) -> dict:
    walk_batches = (_Walks.of(docs["text"], window) for docs in _slice_block(block))
    edge_batches = [
        (walks.edges(bucket_bits), walks.neighbours()) for walks in walk_batches
    ]
    edges, neighbours = map(np.concatenate, zip(*edge_batches))
    order = np.argsort(edges)
    edges = edges[order]
    neighbours = neighbours[order]
    run_starts = run_offsets(edges)[:-1]
    branch_indices = np.flatnonzero(
        (edges[1:] == edges[:-1]) & (neighbours[1:] != neighbours[:-1])
    )
    edges = edges[run_starts]
    neighbours = neighbours[run_starts]
    neighbours[np.searchsorted(run_starts, branch_indices, "right") - 1] = (
        _MULTIPLE_NEIGHBOURS
    )
    buckets = (edges >> 32).view(np.int64)
    bucket_offsets = run_offsets(buckets)
    return {
        "bucket": buckets[bucket_offsets[:-1]],
        "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
        "edges": to_binary(edges << 32 | neighbours, bucket_offsets),
    }


def _find_junctions(bucket: pa.Table) -> dict:
    records, offsets = from_binary(bucket["edges"], np.uint64)
    sorted_records = np.sort(records)
    is_junction = sorted_records & _LOW_32_BITS_MASK == _MULTIPLE_NEIGHBOURS
    is_junction[1:] |= (sorted_records[1:] != sorted_records[:-1]) & (
        sorted_records[1:] ^ sorted_records[:-1] <= _LOW_32_BITS_MASK
    )
    junction_indices = np.flatnonzero(
        _is_in(records >> 32, sorted_records[is_junction] >> 32)
    )
    source_rows = np.searchsorted(offsets, junction_indices, "right") - 1
    block_offsets = run_offsets(source_rows)
    edges = records[junction_indices] >> 32 | np.uint64(
        bucket["bucket"][0].as_py() << 32
    )
    return {
        "block": bucket["block"].take(source_rows[block_offsets[:-1]]),
        "edges": to_binary(edges, block_offsets),
    }


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _compact_paths(
    window: int, bucket_bits: int, block: pa.Table, junctions: pa.Table
) -> dict:
    """Split the walks before and after each junction, and key each path by a hash of its words."""
    junction_edges = from_binary(junctions["edges"], np.uint64)[0]
    paths = []
    for docs in _slice_block(block):
        walks = _Walks.of(docs["text"], window)
        is_junction = _is_in(walks.edges(bucket_bits), junction_edges)
        offsets = run_offsets(walks.owners, np.where(is_junction, walks.starts, -1))
        doc_indices, starts, ends = (
            walks.owners[offsets[:-1]],
            walks.starts[offsets[:-1]],
            walks.starts[offsets[1:] - 1] + window,
        )
        digests = b"".join(
            hashlib.sha256(phrase).digest()
            for phrase in walks.words.phrases(starts, ends)
        )
        keys = np.frombuffer(digests, "<i8").reshape(-1, 4)
        doc_starts = walks.words.firsts[doc_indices]
        paths.append(
            (
                keys[:, 0],
                keys[:, 1],
                docs["doc_id"].to_numpy()[doc_indices],
                starts - doc_starts,
                ends - doc_starts,
            )
        )
    return dict(
        zip(
            ("name_high", "name_low", "doc_id", "start", "end"),
            map(np.concatenate, zip(*paths)),
        )
    )


def _find_repeated_paths(texts: DataFrame, window: int, block_bytes: int) -> DataFrame:
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    num_blocks = choose_num_groups(texts.sparkSession, total_bytes, block_bytes)
    bucket_bits = (num_blocks - 1).bit_length()
    keyed_df = texts.withColumn("block", pmod(xxhash64("doc_id"), num_blocks))
    edges = map_groups(
        keyed_df,
        ["block"],
        partial(_extract_distinct_edges, window, bucket_bits),
        "bucket long, block long, edges binary",
    )
    junctions = map_groups(
        edges, ["bucket"], _find_junctions, "block long, edges binary"
    )
    schema = "name_high long, name_low long, doc_id long, start int, end int"
    paths = checkpoint_rows(
        join_groups(
            keyed_df,
            junctions,
            "block",
            partial(_compact_paths, window, bucket_bits),
            schema,
        )
    )
    join_keys = ["name_high", "name_low"]
    duplicate_keys = checkpoint_rows(
        paths.groupBy(join_keys).count().filter("count > 1")
    )
    duplicate_paths = join_back(
        paths,
        duplicate_keys,
        join_keys,
        "left_semi",
        size="count",
        salt_by=["doc_id", "start"],
    )
    return duplicate_paths.select("doc_id", "start", "end")


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = Words.of(batch["text"])
    paths = batch["paths"].flatten()
    doc_starts = np.repeat(
        words.firsts[:-1], batch["paths"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            doc_starts + paths.field(field).to_numpy(), minlength=len(words.offsets)
        )
        for field in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    doc_indices = np.repeat(np.arange(len(batch)), words.counts)
    offsets = run_offsets(doc_indices, is_removed)
    kept_phrases = [[] for _ in range(len(batch))]
    removed_spans = [[] for _ in range(len(batch))]
    for start, end, phrase in zip(
        offsets[:-1], offsets[1:], words.phrases(offsets[:-1], offsets[1:])
    ):
        doc_index = doc_indices[start]
        if is_removed[start]:
            removed_spans[doc_index].append(
                (start - words.firsts[doc_index], end - words.firsts[doc_index])
            )
        else:
            kept_phrases[doc_index].append(phrase)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(is_removed)[words.firsts]),
        "removed": removed_spans,
        "text": [b" ".join(phrases) for phrases in kept_phrases],
    }


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (spans as word offsets, end exclusive)
    and ``text`` (the remaining words, joined by single spaces). All occurrences are removed, including
    repeats within a document, so no tie-breaking is needed. Null and empty texts have no words, texts
    shorter than the window keep all their words, and long texts are not truncated. Rows with a null id
    are dropped and the rest are deduplicated by id before matching (see ``corpus.deduplicate_by_id``).
    Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts = get_document_texts(docs)
    paths = _find_repeated_paths(texts, window, block_bytes)
    paths_by_doc = checkpoint_rows(
        paths.groupBy("doc_id").agg(collect_list(struct("start", "end")).alias("paths"))
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start long, end long>>, text binary"
    cleaned_df = map_batches(
        texts.join(paths_by_doc, "doc_id", "left"), _remove_spans, schema, "text"
    )
    return cleaned_df.withColumn("text", col("text").cast("string"))
