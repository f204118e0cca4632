"""A canonical, length-limited Huffman code for token ids."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from fraudlens.llm.arrays import lengths_to_offsets, ranges, run_offsets

# Number of ids between checkpoints. Part of the file format.
BLOCK_IDS = 256
# A code starting at any bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 25
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_length`` bits using the package-merge algorithm."""
    num_symbols = len(counts)
    if not 1 <= max_length <= MAX_CODE_LENGTH or num_symbols > 1 << max_length:
        raise ValueError(
            f"{num_symbols} ids cannot have codes of at most {max_length} bits (1 to {MAX_CODE_LENGTH})"
        )
    if num_symbols < 2:
        return np.ones(num_symbols, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    leaves = counts[frequency_order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_length):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < num_symbols)
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(num_symbols, np.int64)
    num_selected = 2 * num_symbols - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[frequency_order[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class EncodedLists(NamedTuple):
    """Huffman-encoded id lists. Each list is byte-aligned and starts at its entry in ``offsets``.

    ``checkpoints`` holds each block's bit offset from the start of its list.
    """

    data: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    checkpoints: np.ndarray

    @property
    def blocks(self) -> np.ndarray:
        """The number of blocks in each list."""
        return -(-self.sizes // BLOCK_IDS)


@dataclass(frozen=True)
class HuffmanCode:
    """A canonical codebook of ids and their code lengths. Codes are assigned in order of length, then id."""

    ids: np.ndarray
    lengths: np.ndarray

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedLists:
        """Encode the id lists delimited by ``offsets``, most significant bit first."""
        code_by_id, length_by_id = self._encoding_tables
        ids, sizes = ids.astype(np.intp), np.diff(offsets)
        code_lengths = length_by_id.take(ids, mode="clip")
        if not code_lengths.all():
            raise ValueError(f"id {ids[code_lengths == 0][0]} has no code")
        bit_offsets = lengths_to_offsets(code_lengths)
        byte_offsets = lengths_to_offsets(-(-np.diff(bit_offsets[offsets]) // 8))
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], sizes
        )

        # Pack codes that start in the same 32-bit word into 64 bits; the low half overflows into the next word.
        word_indices = bit_positions >> 5
        word_starts = run_offsets(word_indices)[:-1]
        packed = np.bitwise_or.reduceat(
            code_by_id.take(ids) >> (bit_positions & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_indices[word_starts]] = packed >> 32
        words[word_indices[word_starts] + 1] |= packed.astype(np.uint32)

        block_counts = -(-sizes // BLOCK_IDS)
        list_starts = np.repeat(offsets[:-1], block_counts)
        block_starts = list_starts + BLOCK_IDS * ranges(
            np.zeros_like(block_counts), block_counts
        )
        data = words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return EncodedLists(
            data,
            byte_offsets,
            sizes,
            bit_offsets[block_starts] - bit_offsets[list_starts],
        )

    def decode(self, encoded: EncodedLists) -> np.ndarray:
        """Decode all lists into a flat id array. Vectorized across blocks, with one table lookup per step."""
        table, max_length = self._decoding_table
        padded = np.append(encoded.data, np.zeros(4, np.uint8))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        block_counts = encoded.blocks
        bit_positions = (
            8 * np.repeat(encoded.offsets[:-1], block_counts) + encoded.checkpoints
        )
        num_remaining = np.repeat(encoded.sizes, block_counts) - BLOCK_IDS * ranges(
            np.zeros_like(block_counts), block_counts
        )
        entries = np.empty(
            (min(num_remaining.max(initial=0), BLOCK_IDS), len(bit_positions)),
            np.uint32,
        )
        for step_entries in entries:
            bits = windows.take(bit_positions >> 3, mode="clip") << (
                bit_positions.astype(np.uint32) & 7
            )
            table.take(bits >> (32 - max_length), out=step_entries, mode="clip")
            bit_positions += step_entries & (1 << _LENGTH_BITS) - 1
        return (
            entries.T[np.arange(len(entries)) < num_remaining[:, None]] >> _LENGTH_BITS
        )

    @cached_property
    def _canonical(self) -> tuple[np.ndarray, np.ndarray, int]:
        order = np.lexsort((self.ids, self.lengths))
        return self.ids[order], self.lengths[order], int(self.lengths.max(initial=1))

    @cached_property
    def _encoding_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes (left-aligned in 64 bits) and code lengths indexed by id, ending in a zero-length sentinel."""
        ids, lengths, max_length = self._canonical
        table_size = ids.max(initial=0) + 2
        code_by_id = np.zeros(table_size, np.uint64)
        length_by_id = np.zeros(table_size, np.int64)
        code_by_id[ids] = lengths_to_offsets(1 << (max_length - lengths))[:-1].view(
            np.uint64
        ) << (64 - max_length)
        length_by_id[ids] = lengths
        return code_by_id, length_by_id

    @cached_property
    def _decoding_table(self) -> tuple[np.ndarray, int]:
        """A lookup table from the next ``max_length`` bits to the packed id and code length, plus ``max_length``."""
        ids, lengths, max_length = self._canonical
        return (
            np.repeat(
                (ids << _LENGTH_BITS | lengths).astype(np.uint32),
                1 << (max_length - lengths),
            ),
            max_length,
        )
