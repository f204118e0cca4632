"""Plans that audit the feeds for late data, gaps, schema drift and referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import feed_audits, publishing
from fraudlens.plans.inputs import Inputs


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that arrived late enough to potentially miss a watchlist match."""
    return feed_audits.find_late_messages(Inputs(spark, data_dir).streamed)


def lateness_allowance_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how changing the allowed lateness affects the risk of missed watchlist matches."""
    inputs = Inputs(spark, data_dir)
    return feed_audits.simulate_allowed_lateness(inputs.streamed, inputs.entries)


def backdated_watchlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that the streaming match may drop as late, with the affected transactions."""
    inputs = Inputs(spark, data_dir)
    return feed_audits.find_backdated_entries(inputs.entries, inputs.streamed)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift between message payloads and the declared transaction schema."""
    return feed_audits.detect_schema_drift(Inputs(spark, data_dir).messages)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the captured topic is complete, partition by partition."""
    return feed_audits.audit_offsets(
        Inputs(spark, data_dir).read("transaction_messages")
    )


def transaction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate transaction ids. Review the result before deduplicating by id."""
    return feed_audits.find_id_collisions(Inputs(spark, data_dir).logged)


def reference_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, transactions that bypass checks because of missing reference data."""
    inputs = Inputs(spark, data_dir)
    return feed_audits.check_referential_integrity(
        inputs.logged, inputs.customers, inputs.merchants
    )


def watchlist_publish_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watchlist sheet entries that incremental publishing will always skip."""
    inputs = Inputs(spark, data_dir)
    records_df = publishing.parse_sheet_lines(inputs.read("watchlist_sheet"))
    return publishing.find_publish_gaps(
        records_df, publishing.extract_published_numbers(inputs.files)
    )
