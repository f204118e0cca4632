"""Test best-fit packing against a brute-force search, and packed sequences against reference token ids."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from fraudlens.llm import plans
from fraudlens.llm.packing import pack_best_fit, pack_documents
from fraudlens.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_fullest_bin_that_fits(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= capacity),
                default=0,
            )
        )
        bin_loads[bin_id] += length


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    capacity, pad_id = 48, 49_999
    exact_fit_text = "a " * (capacity - 1)
    docs, texts = make_edge_case_documents(
        spark,
        [
            exact_fit_text,
            f"{exact_fit_text} a",
            *(generate_text(n, n % 9) for n in range(4000)),
        ],
    )
    chunks_by_doc, padding = defaultdict(dict), 0
    sequences = (
        pack_documents(docs, resolve_tokenizer_path(WORD_BPE), 2, capacity)
        .sequences(pad_id)
        .collect()
    )
    for sequence in sequences:
        ids, token_count = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist(), 0
        for offset, doc_id, start, length in sequence.segments:
            assert (
                offset == token_count
                and start % capacity == 0
                and start not in chunks_by_doc[doc_id]
            )
            chunks_by_doc[doc_id][start] = ids[offset : offset + length]
            token_count += length
        assert token_count == sequence.n_tokens <= capacity
        assert ids[token_count:] == [pad_id] * (
            0 if token_count.bit_count() == 1 else capacity - token_count
        )
        padding += capacity - token_count
    reassembled = {
        doc_id: [n for _, ids in sorted(chunks.items()) for n in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert reassembled == reference_token_ids(WORD_BPE, texts, 2)
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 1
    assert padding < 0.02 * capacity * len(sequences)


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16)])
def test_power_of_two_length_is_not_padded(spark, words, padded):
    sequence = (
        pack_documents(
            documents(spark, ["a " * words]), resolve_tokenizer_path(WORD_BPE), 2, 16
        )
        .sequences()
        .first()
    )
    assert len(sequence.ids) == padded * TOKEN_ID_DTYPE.itemsize


def test_breaks_length_ties_by_doc_id(spark):
    packing = pack_documents(
        documents(spark, [(doc_id, "a") for doc_id in (5, 3, 9, 1)]),
        resolve_tokenizer_path(WORD_BPE),
        2,
        4,
    )
    assert sorted(packing.places.collect()) == [
        (1, 0, 0, 0),
        (3, 0, 0, 2),
        (5, 0, 1, 0),
        (9, 0, 1, 2),
    ]


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), resolve_tokenizer_path(WORD_BPE), 2)
        .sequences()
        .collect()
        == []
    )


def test_report_matches_reference(spark, corpus_dir, corpus_texts):
    chunks = (
        plans.report_packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (
            doc_id,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(np.array(ids[start : start + 4096], TOKEN_ID_DTYPE)),
            len(ids),
        )
        for doc_id, ids in reference_token_ids(WORD_BPE, corpus_texts, 2).items()
        for start in range(0, len(ids), 4096)
    )
    sequence_lengths = Counter()
    for chunk in chunks:
        assert (
            chunk.offset == sequence_lengths[chunk.sequence_id] <= 4096 - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert len(sequence_lengths) <= sequence_lengths.total() / 4096 + 2
