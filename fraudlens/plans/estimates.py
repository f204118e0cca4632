"""Plans that compute approximate results from sketches."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs import publish
from fraudlens.operators import sketches
from fraudlens.plans.inputs import Inputs
from fraudlens.session import new_scratch_folder
from fraudlens.storage.tables import DAILY_SKETCHES
from fraudlens.storage.warehouse import Warehouse


def approx_rolling_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and cards over 1, 7 and 30 days from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        DAILY_SKETCHES, sketches.build_daily_sketches(Inputs(spark, data_dir).logged)
    )
    return sketches.estimate_rolling_distinct_counts(warehouse.read(DAILY_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category and currency to calibrate limits and thresholds."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).logged)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delays per payment channel to tune the streams' allowed lateness."""
    return sketches.estimate_arrival_delays(Inputs(spark, data_dir).logged)


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customers, cards, devices and merchants."""
    return sketches.estimate_frequent_entities(Inputs(spark, data_dir).logged)


def watchlist_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of the watchlist and return the logged cards that may match."""
    inputs = Inputs(spark, data_dir)
    filter_path = new_scratch_folder(spark, "card-filter").path
    publish.publish_card_filter(inputs.entries, filter_path)
    return sketches.screen_cards(
        inputs.logged, publish.load_card_filter(spark, filter_path)
    )
