"""Predefined pipelines that run each corpus operator with production settings on a directory of Parquet tables.

Large outputs, such as token ids and cleaned texts, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fraudlens.llm.corpus import read_table
from fraudlens.llm.embedding_dedup import find_similar_vectors
from fraudlens.llm.exact_dedup import find_exact_copies
from fraudlens.llm.html_text import extract_main_text
from fraudlens.llm.language import fit_language_model, identify_languages
from fraudlens.llm.mixing import Margin, Mixture, calibrate, infer_topic
from fraudlens.llm.packing import pack_documents
from fraudlens.llm.secret_scan import SECRET_PATTERNS, find_secrets
from fraudlens.llm.simhash import find_near_copies
from fraudlens.llm.substring_dedup import remove_repeated_passages
from fraudlens.llm.token_files import write_token_files
from fraudlens.llm.tokenization import TOKEN_ID_DTYPE, resolve_tokenizer_path
from fraudlens.session import new_scratch_folder


def report_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 20% ``held_out`` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def report_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))


def report_token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as Huffman-coded token files, then read them back and summarise the contents."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "tokens")
    token_files = write_token_files(
        docs, scratch_dir.path, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    decoded_df = token_files.documents().select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )
    return token_files.index().select("doc_id", "start").join(decoded_df, "doc_id")


def build_balanced_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture that keeps half of the tokens and downweights the largest sources, languages and topics."""
    margins = {
        "topic": Margin(infer_topic(), exponent=0.9),
        "lang": Margin(col("lang"), exponent=0.7),
        "source": Margin(col("source"), exponent=0.5),
    }
    return calibrate(docs, margins, token_share=0.5)


def report_mixture_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability under the balanced mixture, and whether it was sampled."""
    docs = read_table(spark, data_dir, "documents")
    return build_balanced_mixture(docs).decisions(docs)


def report_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's edges and connected component within its label, at a cosine similarity threshold of 0.98."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def report_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main text of each web page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack the documents into 4096-token sequences and return each piece with its sequence id and offset."""
    packing = pack_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), end_id=2, capacity=4096
    )
    pieces = packing.pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pieces.join(packing.places, ["doc_id", "start"])


def report_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern matches, plus all spans."""
    kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    return find_near_copies(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages and report each document's word counts and cleaned-text digest."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
