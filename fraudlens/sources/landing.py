"""The watchlist's landing folder of JSON entries, and the CSV sheet that feeds it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    format_string,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
    trim,
    when,
)

from fraudlens.operators.publishing import (
    SHEET_CSV_OPTIONS,
    SHEET_SCHEMA,
    drop_header_rows,
)
from fraudlens.schemas import WATCHLIST_FIELDS, to_ddl
from fraudlens.session import get_shuffle_partitions
from fraudlens.sources.files import build_file_stream_reader
from fraudlens.storage.folders import Folder

_WHOLE_FILE_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}

# Subfolder of JSON Lines bundles, one entry per line. Each is read whole, so it is limited to a few megabytes.
_BUNDLE_DIR = "entry-bundles"
_ENTRIES_PER_BUNDLE = 10_000


def _to_file_records(text_df: DataFrame) -> DataFrame:
    path, text = col("file_path"), col("value")
    files_df = text_df.select(
        "_metadata.file_path",
        col("_metadata.file_modification_time").alias("modified_at"),
        text,
    )
    entries = when(col("bundled"), array_remove(split(text, "\n"), "")).otherwise(
        array(text)
    )
    line_path = format_string("%s#%09d", path, col("line") + 1)
    return (
        files_df.withColumn("bundled", path.rlike(f"/{_BUNDLE_DIR}/part-[^/]+$"))
        .select(
            path,
            "modified_at",
            "bundled",
            posexplode(entries).alias("line", "file_text"),
        )
        .select(
            when(col("bundled"), line_path).otherwise(path).alias("file_path"),
            "modified_at",
            "file_text",
        )
    )


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder, read as one row per file: ``file_path``, ``modified_at`` and the full ``file_text``.

    Bundles created by ``write`` produce one row per entry, with the path ``<bundle>#<line>``.
    Spark does not list empty files, so they produce no rows.
    """

    path: str

    def read(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream each new file once, at most ``batch_limit`` files per micro-batch."""
        Folder(spark, self.path).create()
        return _to_file_records(
            build_file_stream_reader(spark, batch_limit).text(
                self.path, **_WHOLE_FILE_OPTIONS
            )
        )

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read the files currently in the folder as a batch DataFrame."""
        Folder(spark, self.path).create()
        return _to_file_records(spark.read.text(self.path, **_WHOLE_FILE_OPTIONS))

    def write(self, entries_df: DataFrame) -> None:
        """Append the entries as new JSON Lines files, leaving existing files untouched.

        Entries are bundled to reduce the overhead of creating, listing and tracking small files.
        Readers order an id's entries by modification time and then by path. Both follow ``line_id``
        here, because a single task writes all entries for an id in that order.
        """
        watchlist_id = trim("watchlist_id")
        num_partitions = get_shuffle_partitions(entries_df.sparkSession)
        # Salt null ids with line_id: these records update no other entry, so they need not share a partition.
        keyed_df = entries_df.withColumn(
            "entry", struct(watchlist_id, when(watchlist_id.isNull(), col("line_id")))
        )
        sorted_df = (
            keyed_df.repartition(num_partitions, "entry")
            .sortWithinPartitions("line_id")
            .select(*WATCHLIST_FIELDS)
        )
        writer = sorted_df.write.mode("append").options(
            ignoreNullFields="false", maxRecordsPerFile=_ENTRIES_PER_BUNDLE
        )
        writer.json(Folder(entries_df.sparkSession, self.path) / _BUNDLE_DIR)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the analysts' CSV files with all fields as strings, preserving leading zeros in card numbers.

    ``line_id`` orders the records by file path and then by position within the file.
    """
    sheet_df = (
        spark.read.schema(to_ddl(SHEET_SCHEMA)).options(**SHEET_CSV_OPTIONS).csv(path)
    )
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return drop_header_rows(
        sheet_df.select(sort_key.alias("line_id"), *WATCHLIST_FIELDS)
    )
