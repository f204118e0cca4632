"""Split a batch of texts into whitespace-delimited words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fraudlens.llm.arrays import from_binary, to_binary

SPACE = np.uint8(0x20)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively, each followed by one space in ``data``.

    Word ``w`` starts at ``offsets[w]``, and text ``t`` contains the words from ``firsts[t]`` to
    ``firsts[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split a binary column of UTF-8 texts on whitespace."""
        empty, space = (pa.scalar(value, texts.type) for value in (b"", b" "))
        data, text_offsets = from_binary(
            pc.binary_join_element_wise(texts, empty, space)
        )
        is_space = is_whitespace(data)
        is_word_end = np.zeros_like(is_space)
        is_word_end[1:] = is_space[1:] & ~is_space[:-1]
        keep_mask = ~is_space | is_word_end
        data = data[keep_mask]
        space_indices = np.flatnonzero(is_word_end[keep_mask])
        data[space_indices] = SPACE
        return cls(
            data,
            np.append(0, space_indices + 1),
            np.searchsorted(np.flatnonzero(is_word_end), text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words of each non-empty range, joined by single spaces."""
        slices = map(
            slice, self.offsets[starts].tolist(), (self.offsets[ends] - 1).tolist()
        )
        return map(self.data.tobytes().__getitem__, slices)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = to_binary(self.data, self.offsets).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return word_hashes.take(encoded.indices.to_numpy())
