"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine operation."""

import numpy as np

from fraudlens.llm.arrays import ranges

LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 4


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes: ``planes[bit, block]`` packs that bit from 64 fingerprints."""
    padded = np.append(
        fingerprints, np.zeros(-len(fingerprints) % LANES, np.uint64)
    ).astype("<u8")
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the stored fingerprints in its ``[start, end)`` range.

    Returns the query indices and stored fingerprint indices of pairs within Hamming distance ``radius``.
    """
    block_counts = (ends - 1) // LANES - starts // LANES + 1
    query_indices, blocks = np.repeat(np.arange(len(queries)), block_counts), ranges(
        starts // LANES, block_counts
    )
    values = queries[query_indices]
    # Mask out lanes outside a query's range by marking them as already exceeding the radius.
    low = np.clip(starts[query_indices] - blocks * LANES, 0, LANES).astype(np.uint64)
    high = np.clip(ends[query_indices] - blocks * LANES, 0, LANES).astype(np.uint64)
    exceeded = ~(_ALL_LANES_MASK << low) | (_ALL_LANES_MASK << high)
    # Bias each lane's counter so that it overflows as soon as the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(counter_bits)
    ]

    for step in range(32):
        # Pair planes 32 bits apart so that the caller's bucket key bits are not checked consecutively.
        low_diff, high_diff = (
            planes[bit].take(blocks) ^ -(values >> bit & 1) for bit in (step, step + 32)
        )
        partial_sum = low_diff ^ high_diff
        carry, counters[0] = (
            low_diff & high_diff | counters[0] & partial_sum,
            counters[0] ^ partial_sum,
        )
        for digit in range(1, counter_bits):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        exceeded |= carry
        if 2 * (step + 1) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(exceeded != _ALL_LANES_MASK)
            query_indices, blocks, values, exceeded = (
                query_indices[active],
                blocks[active],
                values[active],
                exceeded[active],
            )
            counters = [counter[active] for counter in counters]

    match_mask = np.unpackbits(
        (~exceeded).astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )
    match_rows, lanes = np.nonzero(match_mask)
    return query_indices[match_rows], blocks[match_rows] * LANES + lanes
