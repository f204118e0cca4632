"""Test per-word tokenization, Huffman coding and token file round trips."""

import heapq
import json
import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fraudlens.llm import plans
from fraudlens.llm.arrays import lengths_to_offsets
from fraudlens.llm.huffman import (
    BLOCK_IDS,
    HuffmanCode,
    EncodedLists,
    compute_code_lengths,
)
from fraudlens.llm.token_files import TokenFileReader, write_token_files
from fraudlens.llm.tokenization import (
    TOKEN_ID_DTYPE,
    CachingEncoder,
    resolve_tokenizer_path,
)
from fraudlens.session import session_settings
from tests.llm.samples import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,'!7éßΣİ́漢😀\x00",
    "  ",
    "'s",
    "'LL",
    "word",
    "A",
    "<|endoftext|>",
]


def encode_texts(encoder: CachingEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary()), 2
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(), remembered_words=500
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(6000)]
    actual = [
        ids
        for start in range(0, len(texts), 200)
        for ids in encode_texts(encoder, texts[start : start + 200])
    ]
    assert actual == list(reference_token_ids(name, dict(enumerate(texts)), 2).values())


def test_other_tokenizers_fall_back_to_full_text_encoding():
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two\nthree."
    assert encode_texts(CachingEncoder(config_json), [text, ""]) == [
        [*Tokenizer.from_str(config_json).encode(text).ids, 2],
        [2],
    ]


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, limit):
    lengths = compute_code_lengths(np.array(counts), limit)
    feasible_lengths = [
        c
        for c in product(range(1, limit + 1), repeat=len(counts))
        if sum(2.0**-bits for bits in c) <= 1
    ]
    assert tuple(lengths) in feasible_lengths
    assert lengths @ counts == (np.array(feasible_lengths) @ counts).min()


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 10_000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        cost += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert compute_code_lengths(counts, 25) @ counts == cost


def test_rejects_infeasible_length_limit_and_unknown_token_id():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, np.int64), 2)
    with pytest.raises(ValueError, match="id 9 has no code"):
        HuffmanCode(np.array([1, 2]), np.array([1, 1])).encode(
            np.array([1, 9]), np.array([0, 2])
        )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 3, 5, 9]), np.array([3, 3, 2, 1]))
    encoded = code.encode(np.array([9, 5, 3, 7]), np.array([0, 4]))
    assert encoded.data.tolist() == [0b0_10_110_11, 0b1_0000000]


@pytest.mark.parametrize(("symbols", "limit"), [(1, 5), (2, 1), (40, 6), (40, 25)])
def test_round_trip_and_independent_block_decoding(symbols, limit):
    code = HuffmanCode(
        np.arange(symbols) * 3, compute_code_lengths(2 ** np.arange(symbols), limit)
    )
    sizes = np.array([3 * BLOCK_IDS + 5, 0, 1, BLOCK_IDS - 1, BLOCK_IDS, BLOCK_IDS + 1])
    ids = np.random.default_rng(0).choice(code.ids, sizes.sum())
    encoded = code.encode(ids, lengths_to_offsets(sizes))
    assert code.decode(encoded).tolist() == ids.tolist()
    # Corrupt all bytes before the third checkpoint to verify that the third block decodes independently.
    corrupted_data = encoded.data.copy()
    corrupted_data[: encoded.checkpoints[2] // 8] = 0xFF
    third_block = EncodedLists(
        corrupted_data,
        encoded.offsets[:2],
        np.array([BLOCK_IDS]),
        encoded.checkpoints[2:3],
    )
    assert (
        code.decode(third_block).tolist() == ids[2 * BLOCK_IDS : 3 * BLOCK_IDS].tolist()
    )


def test_edge_case_rows_round_trip_through_sorted_files(spark, tmp_path):
    docs, texts = make_edge_case_documents(
        spark, [generate_text(seed, seed) for seed in range(60)]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs, str(tmp_path), resolve_tokenizer_path(BYTE_BPE), max_code_bits=12
        )
    reader = TokenFileReader(spark, str(tmp_path))
    expected = dict(sorted(reference_token_ids(BYTE_BPE, texts, 0).items()))
    assert {
        key: np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for key, (ids,) in collect_by_id(reader.documents()).items()
    } == expected
    sizes = [len(ids) for ids in expected.values()]
    assert collect_by_id(reader.index()) == dict(
        zip(expected, zip(accumulate(sizes, initial=0), sizes))
    )
    assert collect_by_id(reader.documents(3, 5)).keys() == {3, 4, 5}
    assert reader.code().lengths.max() == 12
    part_files = sorted(tmp_path.glob("blocks/*.parquet"))
    assert len(part_files) > 1
    assert [
        doc_id
        for path in part_files
        for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_tables_without_text(spark, tmp_path, texts):
    reader = write_token_files(
        documents(spark, texts), str(tmp_path), resolve_tokenizer_path(BYTE_BPE)
    )
    assert reader.documents().collect() == [(0, bytes(4))] * len(texts)
    assert reader.index().collect() == [(0, 0, 1)] * len(texts)


def test_report_matches_reference(spark, corpus_dir, corpus_texts):
    expected, start = {}, 0
    for doc_id, ids in sorted(reference_token_ids(BYTE_BPE, corpus_texts, 0).items()):
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, TOKEN_ID_DTYPE)))
        start += len(ids)
    assert (
        collect_by_id(plans.report_token_file_contents(spark, corpus_dir)) == expected
    )
