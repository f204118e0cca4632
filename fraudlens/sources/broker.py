"""Source and sink for the Kafka transaction topic, with a file-based alternative.

Kafka reads and writes require the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fraudlens.schemas import MESSAGE_SCHEMA, to_ddl
from fraudlens.sources.files import stream_parquet

# The default limit suits a few messages per second; high-throughput topics need a much higher one.
MESSAGES_PER_BATCH = 100

# Maps each message schema column to its Kafka source column.
_KAFKA_COLUMN_MAP = dict(
    zip(MESSAGE_SCHEMA, ("key", "value", "topic", "partition", "offset", "timestamp"))
)


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class Broker:
    """A Kafka topic accessed over SASL_SSL with a caller-supplied username and password.

    ``starting_offsets`` applies only to a stream's first run; later runs resume from the checkpoint.
    """

    servers: str
    topic: str
    username: str
    password: str = field(repr=False)
    starting_offsets: str = "latest"

    def reader_options(self, batch_limit: int | None = None) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            **self._connection(),
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(batch_limit or MESSAGES_PER_BATCH),
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options, with acks from all in-sync replicas and idempotent retries."""
        return {
            **self._connection(),
            "topic": self.topic,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.retries": "5",
            "kafka.retry.backoff.ms": "500",
        }

    def read(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream messages from the topic, at most ``batch_limit`` per micro-batch."""
        options = self.reader_options(batch_limit)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def write(self, encoded_df: DataFrame) -> None:
        """Publish the output of ``encode_transactions`` to the topic."""
        encoded_df.select("key", "value").write.format("kafka").options(
            **self.writer_options()
        ).save()

    def _connection(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                f"org.apache.kafka.common.security.plain.PlainLoginModule required {credentials};"
            ),
        }


@dataclass(frozen=True)
class TopicFolder:
    """A folder of Parquet files with the message schema, used when no broker is available."""

    path: str
    topic: str = "transactions"

    def read(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream messages from the folder, at most ``batch_limit`` files per micro-batch."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, batch_limit)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Read all messages written so far as a batch DataFrame."""
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def write(self, encoded_df: DataFrame) -> None:
        """Append the output of ``encode_transactions`` as one topic partition, using record ids as offsets."""
        encoded_df.select(
            col("key").cast("binary").alias("msg_key"),
            col("value").cast("binary").alias("msg_value"),
            lit(self.topic).alias("topic"),
            lit(0).alias("msg_partition"),
            col("record_id").alias("msg_offset"),
            col("received_at").alias("msg_timestamp"),
        ).write.mode("append").parquet(self.path)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Select and rename Kafka source columns to match the message schema."""
    return kafka_df.select(
        [col(source).alias(target) for target, source in _KAFKA_COLUMN_MAP.items()]
    )
