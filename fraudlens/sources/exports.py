"""Reader for raw tables exported as Parquet, each a file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schemas
from fraudlens.sources.files import stream_parquet

EXPORT_SCHEMAS = {
    "card_transactions": schemas.LOGGED_TRANSACTION_SCHEMA,
    "transaction_messages": schemas.MESSAGE_SCHEMA,
    "customer_versions": schemas.CUSTOMER_CHANGE_SCHEMA,
    "merchants": schemas.MERCHANT_SCHEMA,
    "watchlist_files": schemas.WATCHLIST_FILE_SCHEMA,
    "watchlist_sheet": schemas.SHEET_LINE_SCHEMA,
    "fraud_labels": schemas.FRAUD_LABEL_SCHEMA,
}


@dataclass(frozen=True)
class ExportReader:
    """Reads the exported tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        schema_ddl = schemas.to_ddl(EXPORT_SCHEMAS[table])
        return self.spark.read.schema(schema_ddl).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, batch_limit: int | None = None) -> DataFrame:
        """Stream the table, at most ``batch_limit`` files per micro-batch."""
        # Use a glob pattern, because the file source requires a plain path to be a directory.
        return stream_parquet(
            self.spark,
            f"{self.folder}/{{{table}.parquet}}",
            EXPORT_SCHEMAS[table],
            batch_limit,
        )

    def spread(self, table: str, df: DataFrame) -> DataFrame:
        """Repartition ``df`` before parsing if the table has fewer input splits than there are cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if self.read(table).rdd.getNumPartitions() < parallelism
            else df
        )
