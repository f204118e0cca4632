"""Plans for investigating limits, watchlist matches, spending and shared devices in the authorisation log."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import listings, network, spending, versions
from fraudlens.plans.inputs import Inputs


def high_value_alerts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions at or above the customer's limit as of the transaction time."""
    inputs = Inputs(spark, data_dir)
    return spending.find_limit_breaches_as_of(
        inputs.logged, versions.to_customer_changes(inputs.customers)
    )


def rolling_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect split payments that are each below the limit but together reach it within 24 hours."""
    inputs = Inputs(spark, data_dir)
    return spending.detect_split_payments(inputs.logged, inputs.current_customers)


def limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each segment's high-value alerts under lower and higher limits."""
    inputs = Inputs(spark, data_dir)
    return spending.simulate_limits(inputs.logged, inputs.current_customers)


def spending_preference_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each customer deviated from their recorded spending range, locations and device."""
    inputs = Inputs(spark, data_dir)
    return spending.compute_preference_deviation(
        inputs.logged, inputs.current_customers
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments more than three standard deviations above the mean of the customer's previous 50."""
    return spending.detect_amount_outliers(Inputs(spark, data_dir).logged)


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a customer's consecutive transactions in different countries within 20 minutes."""
    return spending.detect_country_hops(Inputs(spark, data_dir).logged)


def active_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card use while a watchlist entry was known and active, flagging approvals despite a block."""
    inputs = Inputs(spark, data_dir)
    return listings.match_active_listings(
        inputs.logged, versions.build_entry_history(inputs.entries)
    )


def watchlist_entity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions involving a currently watchlisted card, device or customer."""
    inputs = Inputs(spark, data_dir)
    return listings.match_listed_entities(
        inputs.logged, versions.latest_entries(inputs.entries)
    )


def watchlist_entry_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spending on each watchlisted card before and after its entry took effect."""
    inputs = Inputs(spark, data_dir)
    return listings.compute_entry_exposure(
        inputs.logged, versions.latest_entries(inputs.entries)
    )


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where many cards were used shortly before being watchlisted."""
    inputs = Inputs(spark, data_dir)
    return listings.find_points_of_compromise(inputs.logged, inputs.entries)


def _load_device_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return network.build_device_edges(inputs.logged, inputs.entries)


def device_sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of customers connected by shared devices and count watchlisted card users in each."""
    return network.find_device_sharing_rings(_load_device_edges(spark, data_dir))


def watchlist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each customer to the nearest user of a watchlisted card."""
    return network.compute_link_distances(_load_device_edges(spark, data_dir))


def watchlist_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from users of watchlisted cards to customers who share their devices."""
    return network.propagate_risk(_load_device_edges(spark, data_dir))
