"""Corpus table readers and the id and text handling shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

# Word delimiters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def utf8_bytes_or_empty(column: str) -> Column:
    """Encode the column as UTF-8 bytes, treating nulls as empty strings."""
    return text_or_empty(column).cast("binary")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    greatest ``content_col`` value is kept. Ids are usually unique, so a check that reads only the
    id column runs first, which avoids shuffling the text when there are no duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).agg(count("*").alias("rows")).filter("rows > 1").isEmpty():
        return df
    row_struct = struct("*")
    ranked = df.select(
        id_col,
        row_struct.alias("row"),
        struct(content_col, row_struct.cast("string")).alias("rank"),
    )
    return (
        ranked.groupBy(id_col).agg(max_by("row", "rank").alias("row")).select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and UTF-8 encoded ``text``, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long"), utf8_bytes_or_empty("text").alias("text")
        )
    )


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table of a few small files across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        0 < len(df.inputFiles()) < parallelism / 2
        and df.rdd.getNumPartitions() < parallelism
    )
    return df.repartition(parallelism, partition_key) if needs_repartition else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, preserving column order."""
    excluded_ids = excluded.select(col("doc_id").alias("dropped_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )
