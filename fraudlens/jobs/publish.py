"""Jobs that publish data to the topic, the landing folder and the card pre-screening filter."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import publishing, sketches
from fraudlens.session import materialize
from fraudlens.sources.broker import Broker, TopicFolder
from fraudlens.sources.landing import LandingFolder

_BLOOM_FILTER_SCHEMA = "block bigint, block_count bigint, bits string"


def publish_transactions(log: DataFrame, topic: Broker | TopicFolder) -> None:
    """Send every logged transaction to the topic as a keyed JSON message."""
    topic.write(publishing.encode_transactions(log))


def publish_new_entries(
    records: DataFrame, landing: LandingFolder, archive: DataFrame | None = None
) -> DataFrame:
    """Write the sheet's records above the highest published ID to the landing folder and return them.

    ``archive`` holds the ``file_text`` of files that were published but are no longer in the folder.
    """
    published_df = landing.snapshot(records.sparkSession).select("file_text")
    if archive is not None:
        published_df = published_df.union(archive.select("file_text"))
    high_water_mark = publishing.get_high_water_mark(
        publishing.extract_published_numbers(published_df)
    )
    new_records = materialize(
        publishing.filter_above_high_water_mark(records, high_water_mark)
    )
    if not new_records.isEmpty():
        landing.write(new_records)
    return new_records


def publish_card_filter(watchlist: DataFrame, path: str) -> None:
    """Write a Bloom filter of the watchlisted IDs to a new folder. It contains no card numbers."""
    sketches.build_card_bloom_filter(watchlist).write.csv(path)


def load_card_filter(spark: SparkSession, path: str) -> DataFrame:
    """Load a published Bloom filter for use with ``screen_cards``."""
    return spark.read.schema(_BLOOM_FILTER_SCHEMA).csv(path)
