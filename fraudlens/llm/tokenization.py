"""Tokenise texts using a tokenizer file from the ``tokenizers`` library.

Per-word overhead dominates the library's run time, and words repeat. When the tokenizer is known
to encode words independently, each worker therefore caches the token ids of the words it has
already encoded. The result is identical to encoding the full texts.
"""

import json
import os
from array import array
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fraudlens.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    ranges,
    mix64,
    to_binary,
)
from fraudlens.llm.corpus import get_document_texts, spread
from fraudlens.llm.execution import map_batches
from fraudlens.llm.words import is_whitespace

# Storage type of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# A slot holds a word of up to 23 bytes and up to 9 token ids. The default cache uses 64 MB per worker.
_CACHE_SLOT_DTYPE = np.dtype([("word", np.uint64, 3), ("ids", TOKEN_ID_DTYPE, 10)])
WORD_CACHE_SIZE = 1 << 20
TEXT_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 256

# Pre-tokenizers and normalizers under which no token spans a boundary from `_word_offsets`.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_PRE_TOKENIZERS = [
    _BYTE_LEVEL,
    {
        "type": "Sequence",
        "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
    },
]
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_wordwise(definition: dict) -> bool:
    normalizer = definition.get("normalizer") or {"normalizers": []}
    return (
        definition.get("pre_tokenizer") in _WORDWISE_PRE_TOKENIZERS
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between a visible character and whitespace, or a letter and a period or comma."""
    is_visible = data - np.uint8(0x21) <= 0x7E - 0x21
    # These are the UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) <= 0xDF - 0xC3
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace(data[1:]) | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _pad_values(items: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad each value to a fixed-width row ending in its length. Oversized values become all zeros."""
    lengths = np.diff(offsets)
    lengths[lengths >= width] = 0
    padded = np.zeros((len(lengths), width), items.dtype)
    padded[np.arange(width) < lengths[:, None]] = items[ranges(offsets[:-1], lengths)]
    padded[:, -1] = lengths
    return padded


class CachingEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache of token ids for short words."""

    def __init__(
        self, definition: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        self._wordwise = _is_wordwise(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = np.zeros(remembered_words, _CACHE_SLOT_DTYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for a binary column of UTF-8 texts, appending ``end_id`` to each."""
        data, text_offsets = from_binary(texts)
        boundaries = (
            _word_offsets(data, text_offsets)
            if self._wordwise
            else np.unique(text_offsets)
        )
        words = to_binary(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of each distinct word, calling the tokenizer on a cache miss."""
        keys = _pad_values(
            *from_binary(words), _CACHE_SLOT_DTYPE["word"].itemsize
        ).view(np.uint64)
        slots = reduce(lambda acc, part: mix64(acc ^ part), keys.T, 0) % len(
            self._memory
        )
        entries = self._memory.take(slots.view(np.int64))
        is_hit = (entries["word"] == keys).all(axis=1) & (entries["ids"][:, -1] > 0)
        hits = entries["ids"][is_hit]
        miss_indices = np.flatnonzero(~is_hit)
        cached_ids = to_binary(
            hits[np.arange(hits.shape[1]) < hits[:, -1:]],
            lengths_to_offsets(hits[:, -1]),
        )

        encoded = self._tokenized(words.take(miss_indices))
        new_entries = np.empty(len(miss_indices), _CACHE_SLOT_DTYPE)
        new_entries["word"], new_entries["ids"] = keys[miss_indices], _pad_values(
            *encoded, hits.shape[1]
        )
        is_cacheable = new_entries["word"].any(axis=1)
        self._memory[slots[miss_indices[is_cacheable]]] = new_entries[is_cacheable]
        result_indices = (
            np.where(is_hit, np.cumsum(is_hit), len(hits) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached_ids, to_binary(*encoded)]).take(result_indices)

    def _tokenized(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [word.decode(errors="replace") for word in batch]
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, piece_length: int | None = None
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and optionally split into chunks of ``piece_length``.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields just ``end_id``,
    and special-token strings in a text are treated as ordinary text. Only the driver reads the
    tokenizer file; its content is broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = _get_worker_encoder(definition.value).encode(
            batch["text"], end_id
        )
        doc_lengths = np.diff(offsets)
        chunk_size = piece_length or len(ids)
        chunk_counts = -(-doc_lengths // chunk_size)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        starts = ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
        chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": to_binary(ids, chunk_offsets),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(
        spread(get_document_texts(docs), "doc_id"),
        encode_batch,
        schema,
        "text",
        TEXT_SLICE_BYTES,
    )
