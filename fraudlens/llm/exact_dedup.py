"""Exact deduplication by merging sorted runs of digests in a binomial tree reduction.

Each partition is assigned a rank and sorts its digests into runs. In round ``k``, each rank with
bit ``k`` set sends its runs to the rank with that bit cleared, which merges them and keeps one
entry per text. A text with a billion duplicates therefore takes only one entry per run from the
start. Digests are range-partitioned and each range is reduced separately, bounding each root's size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from fraudlens.llm.arrays import from_binary, run_offsets, to_binary
from fraudlens.llm.corpus import (
    WHITESPACE_CHARS,
    deduplicate_by_id,
    text_or_empty,
    exclude_documents,
)
from fraudlens.llm.execution import (
    choose_num_groups,
    map_batches,
    map_groups,
    checkpoint_rows,
)
from fraudlens.llm.skew import join_back

DIGESTS_PER_RANGE = 1_000_000

# Guard against digest collisions: the text size and a second, independent hash must also match.
_CONTENT_KEY_FIELDS = [("digest", "V32"), ("size", "<i8"), ("checksum", "<i8")]
_SURVIVOR_FIELDS = [("chars", "<i8"), ("doc_id", "<i8"), ("copies", "<i8")]
ENTRY_DTYPE = np.dtype(_CONTENT_KEY_FIELDS + _SURVIVOR_FIELDS)
_SORT_KEY_DTYPE = np.dtype(
    [("identity", f"S{np.dtype(_CONTENT_KEY_FIELDS).itemsize}"), *_SURVIVOR_FIELDS]
)

_RUNS_SCHEMA = "digest_range long, rank long, run binary"
_GROUPS_SCHEMA = (
    "digest binary, size long, checksum long, keep_id long, group_size long"
)


def merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated sorted runs into a single run with one entry per text.

    Each entry holds the total copy count and the id of the longest copy (lowest id on ties).
    """
    # NumPy's stable sort on byte strings is a natural merge sort, so it exploits the existing runs.
    entries = entries[
        np.argsort(entries.view(_SORT_KEY_DTYPE)["identity"], kind="stable")
    ]
    offsets = run_offsets(entries.view(_SORT_KEY_DTYPE)["identity"])
    group_starts = offsets[:-1]
    merged = entries[group_starts]
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    merged["chars"] = np.maximum.reduceat(entries["chars"], group_starts)
    is_longest = entries["chars"] == np.repeat(merged["chars"], np.diff(offsets))
    merged["doc_id"] = np.minimum.reduceat(
        np.where(is_longest, entries["doc_id"], np.iinfo(np.int64).max), group_starts
    )
    return merged


def _build_initial_runs(digest_ranges: int, batch: pa.RecordBatch) -> dict:
    """Sort each rank's digests and split them into one run per digest range."""
    entries = np.empty(len(batch), ENTRY_DTYPE)
    entries["digest"], entries["copies"] = (
        from_binary(batch["digest"], ENTRY_DTYPE["digest"])[0],
        1,
    )
    for field in ("size", "checksum", "chars", "doc_id"):
        entries[field] = batch[field].to_numpy()
    ranks = batch["rank"].to_numpy()
    rank_starts = run_offsets(ranks)[:-1]
    runs = [
        merge_runs(rank_entries) for rank_entries in np.split(entries, rank_starts[1:])
    ]
    entries, ranks = np.concatenate(runs), np.repeat(
        ranks[rank_starts], [len(run) for run in runs]
    )
    digest_prefixes = (
        entries.view(">u4").reshape(len(entries), -1)[:, 0].astype(np.int64)
    )
    range_ids = digest_prefixes * digest_ranges >> 32
    offsets = run_offsets(ranks, range_ids)
    return {
        "digest_range": range_ids[offsets[:-1]],
        "rank": ranks[offsets[:-1]],
        "run": to_binary(entries, offsets),
    }


def _merge_run_group(runs: pa.Table) -> dict:
    merged = merge_runs(from_binary(runs["run"], ENTRY_DTYPE)[0])
    return {
        "digest_range": runs["digest_range"][:1],
        "rank": runs["rank"][:1],
        "run": [merged.tobytes()],
    }


def _find_duplicate_groups(runs: pa.Table) -> dict:
    merged = merge_runs(from_binary(runs["run"], ENTRY_DTYPE)[0])
    groups = merged[merged["copies"] > 1]
    return {
        "digest": to_binary(groups["digest"], np.arange(len(groups) + 1)),
        "size": groups["size"],
        "checksum": groups["checksum"],
        "keep_id": groups["doc_id"],
        "group_size": groups["copies"],
    }


def _compute_digests(docs: DataFrame, ranks: int) -> DataFrame:
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    )
    normalized_text = regexp_replace("text", f"[{WHITESPACE_CHARS}]", "").cast("binary")
    return texts.select(
        "doc_id", length("text").alias("chars"), normalized_text.alias("bare")
    ).select(
        "doc_id",
        "chars",
        unhex(sha2("bare", 256)).alias("digest"),
        length("bare").cast("long").alias("size"),
        xxhash64("bare").alias("checksum"),
        (spark_partition_id() % ranks).alias("rank"),
    )


def find_exact_copies(
    docs: DataFrame, ranks: int = 16, digests_per_range: int = DIGESTS_PER_RANGE
) -> DataFrame:
    """Group documents whose ``text`` is identical after removing all whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every
    document. Each group keeps the text with the most code points, breaking ties by lowest id.
    Partitions share ranks when they outnumber ``ranks``, which limits the depth of the merge tree.

    Null, empty and whitespace-only texts are duplicates of each other. Long texts are not truncated.
    Rows with a null id are dropped and rows with the same id count once (see
    ``corpus.deduplicate_by_id``). Other columns are ignored, and empty input yields an empty result.
    """
    digests = checkpoint_rows(_compute_digests(docs, ranks))
    num_docs, max_rank = digests.agg(count("*"), F.max("rank")).first()
    digest_ranges = choose_num_groups(docs.sparkSession, num_docs, digests_per_range)
    runs = map_batches(
        digests, partial(_build_initial_runs, digest_ranges), _RUNS_SCHEMA
    )
    for bit in range((max_rank or 0).bit_length() - 1):
        reassigned_runs = runs.withColumn("rank", col("rank").bitwiseAND(~(1 << bit)))
        runs = map_groups(
            reassigned_runs, ["digest_range", "rank"], _merge_run_group, _RUNS_SCHEMA
        )
    groups = checkpoint_rows(
        map_groups(runs, ["digest_range"], _find_duplicate_groups, _GROUPS_SCHEMA)
    )
    keep_id = coalesce("keep_id", "doc_id")
    joined = join_back(
        digests,
        groups,
        ["digest", "size", "checksum"],
        "left",
        size="group_size",
        salt_by=["doc_id"],
    )
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_copies`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        checkpoint_rows(find_exact_copies(docs).filter("NOT kept").select("doc_id")),
    )
