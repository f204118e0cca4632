"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces are
hash-partitioned into shards of bounded size, so each shard reflects the corpus's length distribution and
needs little padding. Packing shuffles only lengths; token ids are shuffled once, to assemble sequences.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fraudlens.llm.execution import choose_num_groups, map_groups, checkpoint_rows
from fraudlens.llm.tokenization import TOKEN_ID_DTYPE, tokenize

PIECES_PER_SHARD = 100_000


class BestFitIndex:
    """A segment tree of open bins, indexed by remaining capacity.

    Leaf ``r`` stores ``r`` if some bin has exactly that much capacity left, and 0 otherwise. Each
    internal node stores the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self._by_room[room].append(bin_id)
        self._update(room)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        room = node - self._leaves
        bin_id = self._by_room[room].pop()
        self._update(room)
        return bin_id, room

    def _update(self, room: int) -> None:
        node = self._leaves + room
        max_room = room if self._by_room[room] else 0
        while node and self._most[node] != max_room:
            self._most[node] = max_room
            node, max_room = node // 2, max(max_room, self._most[node ^ 1])


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign pieces to their best-fit bins in input order, and return each piece's bin id and offset."""
    open_bins = BestFitIndex(capacity)
    num_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        bin_id, room = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids.append(bin_id)
        offsets.append(capacity - room)
        if room > length:
            open_bins.add(bin_id, room - length)
    return bin_ids, offsets


def _pack_shard(capacity: int, shard: pa.Table) -> dict:
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    bin_ids, offsets = pack_best_fit(shard["length"].to_numpy().tolist(), capacity)
    sequence_ids = np.array(bin_ids, np.int64) + (shard["shard"][0].as_py() << 32)
    return {
        "doc_id": shard["doc_id"],
        "start": shard["start"],
        "sequence_id": sequence_ids,
        "offset": offsets,
    }


@dataclass(frozen=True)
class PackingResult:
    """The ``pieces`` produced by ``tokenization.tokenize`` and their sequence assignments.

    ``places`` maps each (``doc_id``, ``start``) to a ``sequence_id`` and ``offset``. Sequence ids
    are unique but not consecutive.
    """

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``sequence_id``, ``n_tokens``, ``segments`` (each piece's source and offset) and padded ``ids``.

        Sequences are padded to the capacity, except those whose length is a power of two, which
        stay unpadded so they can be batched with others of the same length.
        """
        piece_struct = struct("offset", "doc_id", "start", "length", "ids")
        grouped_df = (
            self.pieces.join(self.places, ["doc_id", "start"])
            .groupBy("sequence_id")
            .agg(
                F.sum("length").alias("n_tokens"),
                sort_array(collect_list(piece_struct)).alias("pieces"),
            )
        )
        padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
            self.capacity
        )
        token_ids = aggregate(
            "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
        )
        padding = lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
        return grouped_df.select(
            "sequence_id",
            "n_tokens",
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
            rpad(
                token_ids,
                (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
                padding,
            ).alias("ids"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> PackingResult:
    """Tokenise documents (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` tokens.

    A null or empty text produces only ``end_id``. A long text fills as many full sequences as possible,
    and its remainder is packed like a short text. Pieces of equal length are ordered by document id.
    Rows with a null id are dropped and the rest are deduplicated by id (see
    ``corpus.deduplicate_by_id``). Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    pieces = checkpoint_rows(
        tokenize(docs, tokenizer_path, end_id, piece_length=capacity)
    )
    num_shards = choose_num_groups(
        docs.sparkSession, pieces.count(), pieces_per_shard, least_per_group=2_000
    )
    lengths_df = pieces.select(
        "doc_id",
        "start",
        "length",
        pmod(xxhash64("doc_id", "start"), num_shards).alias("shard"),
    )
    schema = "doc_id long, start long, sequence_id long, offset long"
    return PackingResult(
        pieces,
        map_groups(lengths_df, ["shard"], partial(_pack_shard, capacity), schema),
        capacity,
    )
