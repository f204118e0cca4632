"""Streaming file sources that ingest new files from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fraudlens.schemas import Columns, to_ddl

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, batch_limit: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes each new file once, at most ``batch_limit`` per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader
        if batch_limit is None
        else reader.option("maxFilesPerTrigger", batch_limit)
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Columns, batch_limit: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` with an explicit schema."""
    return (
        build_file_stream_reader(spark, batch_limit)
        .schema(to_ddl(schema))
        .parquet(path)
    )
