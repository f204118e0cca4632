"""Store a tokenised corpus as Huffman-encoded files, sorted by ascending ``doc_id``.

The output directory holds three Parquet tables, so it works on any file system Spark supports:

``code``
    ``token_id`` and ``code_length``, which define the canonical Huffman code.
``blocks``
    ``doc_id``, ``n_tokens``, ``bits`` (the encoded ids, padded to a byte boundary) and
    ``checkpoints`` (the bit offset of every 256th id). Decoding can start at any checkpoint.
``index``
    ``doc_id``, ``start`` (the document's global token offset) and ``n_tokens``. It is written last,
    so its presence marks the output as complete.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fraudlens.llm.arrays import from_binary, lengths_to_offsets, to_binary
from fraudlens.llm.execution import SHUFFLE_CLEANUP_CONF, map_batches, checkpoint_rows
from fraudlens.llm.huffman import HuffmanCode, EncodedLists, compute_code_lengths
from fraudlens.llm.tokenization import TOKEN_ID_DTYPE, tokenize
from fraudlens.session import intermediate_results, new_scratch_folder, session_settings

_CODE_SCHEMA = "token_id long, code_length long"
_BLOCKS_SCHEMA = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
_INDEX_SCHEMA = "doc_id long, start long, n_tokens long"


@dataclass(frozen=True)
class TokenFileReader:
    """Reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    path: str

    def code(self) -> HuffmanCode:
        """Load the Huffman code, which has at most one entry per token id in the vocabulary."""
        table = self._read("code", _CODE_SCHEMA).toArrow()
        return HuffmanCode(
            table["token_id"].to_numpy(), table["code_length"].to_numpy()
        )

    def blocks(self) -> DataFrame:
        """Return the encoded documents."""
        return self._read("blocks", _BLOCKS_SCHEMA)

    def index(self) -> DataFrame:
        """Return each document's offset and length in the global token stream."""
        return self._read("index", _INDEX_SCHEMA)

    def documents(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Decode documents into ``doc_id`` and ``ids`` (little-endian uint32).

        The optional id bounds are inclusive. Files outside them are skipped using Parquet statistics.
        """
        code, blocks = self.code(), self.blocks()
        if first_id is not None:
            blocks = blocks.filter(col("doc_id") >= first_id)
        if last_id is not None:
            blocks = blocks.filter(col("doc_id") <= last_id)

        def decode_batch(batch: pa.RecordBatch) -> dict:
            token_counts = batch["n_tokens"].to_numpy()
            encoded = EncodedLists(
                *from_binary(batch["bits"]),
                token_counts,
                batch["checkpoints"].flatten().to_numpy(),
            )
            ids = code.decode(encoded).astype(TOKEN_ID_DTYPE, copy=False)
            return {
                "doc_id": batch["doc_id"],
                "ids": to_binary(ids, lengths_to_offsets(token_counts)),
            }

        return map_batches(blocks, decode_batch, "doc_id long, ids binary", "bits")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    max_code_bits: int = 18,
) -> TokenFileReader:
    """Tokenise ``docs``, build one Huffman code from the token frequencies, and write the files.

    ``path`` must not already contain token files. A null or empty text is stored as just ``end_id``,
    and long texts are not truncated. Frequency ties are broken by token id. Rows with a null
    ``doc_id`` are dropped and the rest are deduplicated on it (see ``corpus.deduplicate_by_id``).
    Only ``doc_id`` and ``text`` are read, and empty input produces empty files.
    """
    spark = docs.sparkSession
    reader = TokenFileReader(spark, path)
    staging_dir = new_scratch_folder(spark, "coded")
    try:
        # Encode before sorting, so the shuffle moves only a quarter of the bytes.
        with intermediate_results():
            tokens = checkpoint_rows(
                tokenize(docs, tokenizer_path, end_id).select("doc_id", "ids")
            )
            code = _build_huffman_code(tokens, max_code_bits)
            _encode_tokens(tokens, code).write.parquet(staging_dir.path)
        code_table = pa.table({"token_id": code.ids, "code_length": code.lengths})
        spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
            f"{path}/code"
        )
        with session_settings(spark, SHUFFLE_CLEANUP_CONF):
            spark.read.schema(_BLOCKS_SCHEMA).parquet(staging_dir.path).orderBy(
                "doc_id"
            ).write.parquet(f"{path}/blocks")
    finally:
        staging_dir.remove()
    _build_index(reader.blocks()).write.parquet(f"{path}/index")
    return reader


def _build_huffman_code(tokens: DataFrame, max_code_bits: int) -> HuffmanCode:
    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(from_binary(batch["ids"], TOKEN_ID_DTYPE)[0])
        return {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        tokens.select("ids"), count_tokens, "token_id long, uses long", "ids", 16 << 20
    )
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("token_id")
    )
    return HuffmanCode(
        totals["token_id"].to_numpy(),
        compute_code_lengths(totals["uses"].to_numpy(), max_code_bits),
    )


def _encode_tokens(tokens: DataFrame, code: HuffmanCode) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        encoded = code.encode(*from_binary(batch["ids"], TOKEN_ID_DTYPE))
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": encoded.sizes,
            "checkpoints": pa.ListArray.from_arrays(
                lengths_to_offsets(encoded.blocks), encoded.checkpoints
            ),
            "bits": to_binary(encoded.data, encoded.offsets),
        }

    return map_batches(tokens, encode_batch, _BLOCKS_SCHEMA, "ids")


def _build_index(blocks: DataFrame) -> DataFrame:
    """Compute token offsets with a two-level prefix sum: within each file, then over the few file totals."""
    doc_sizes = blocks.select(
        "doc_id", "n_tokens", col("_metadata.file_name").alias("file")
    )
    file_totals = doc_sizes.groupBy("file").agg(
        F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total")
    )
    file_offset = F.sum("total").over(Window.orderBy("first_id")) - col("total")
    offset_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id")
    ) - col("n_tokens")
    joined = doc_sizes.join(
        file_totals.select("file", file_offset.alias("file_start")), "file"
    )
    return joined.select(
        "doc_id", (col("file_start") + offset_in_file).alias("start"), "n_tokens"
    )
