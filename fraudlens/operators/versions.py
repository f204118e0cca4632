"""Current state and SCD Type 2 history for customers and watchlist entries.

Results are independent of input order and duplicate rows, so merging a batch into a stored
table is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lag, lead, lit, struct

from fraudlens.operators.sequences import Sequences, first_per_key
from fraudlens.schemas import WATCHLIST_FIELDS
from fraudlens.session import materialize

# Customer attributes tracked in the history table.
TRACKED_ATTRIBUTES = (
    "card_number",
    "trusted_device_id",
    "email",
    "city",
    "country",
    "customer_segment",
    "transaction_limit",
    "risk_score",
)

_FILE_ORDER = ("source_file_modified_time", "source_file_path")


def _with_version_periods(
    versions: DataFrame, key_col: str, order_cols: list[str], end_col: str
) -> DataFrame:
    """Number each key's versions and set ``end_col`` to the next version's ``order_cols[0]``."""
    sequences = Sequences.plan(versions, [key_col], order_cols, reach=1)
    periods_df = sequences.nearby(
        versions,
        lambda window: {
            end_col: lead(order_cols[0]).over(window),
            "is_current": lead(key_col).over(window).isNull(),
        },
    )
    numbered_df = sequences.running(periods_df, sums={"version_number": lit(1)})
    return numbered_df.withColumn("version_number", col("version_number").cast("int"))


def latest_customers(customers: DataFrame) -> DataFrame:
    """Return the latest version of each customer. Null update timestamps are treated as oldest."""
    latest_first = (desc_nulls_last("bronze_update_timestamp"), desc("change_id"))
    return first_per_key(customers, ["customer_id"], *latest_first)


def to_customer_changes(customers: DataFrame) -> DataFrame:
    """Project cleaned customer rows to the input schema of ``customer_history``."""
    valid_from = col("bronze_update_timestamp").alias("valid_from")
    return customers.select("change_id", "customer_id", valid_from, *TRACKED_ATTRIBUTES)


def customer_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one numbered version per change, valid until the next change."""
    versions_df = changes.select(
        "change_id", "customer_id", "valid_from", *TRACKED_ATTRIBUTES
    )
    return _with_version_periods(
        materialize(versions_df.distinct()),
        "customer_id",
        ["valid_from", "change_id"],
        "valid_to",
    ).select(
        "change_id",
        "customer_id",
        "version_number",
        "valid_from",
        "valid_to",
        "is_current",
        *TRACKED_ATTRIBUTES,
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return each watchlist entry's record from its most recent source file."""
    latest_first = [desc(name) for name in _FILE_ORDER]
    return first_per_key(entries, ["watchlist_id"], *latest_first)


def build_entry_history(entries: DataFrame) -> DataFrame:
    """Build watchlist history with one numbered version per change and its system-time period.

    Consecutive duplicate states are dropped; reverting to an earlier state creates a new version.
    """
    entries_df = materialize(entries.select(*WATCHLIST_FIELDS, *_FILE_ORDER))
    order_cols = list(_FILE_ORDER)
    state = struct(*WATCHLIST_FIELDS)
    changes_df = materialize(
        Sequences.plan(entries_df, ["watchlist_id"], order_cols, reach=1)
        .nearby(
            entries_df,
            lambda window: {"repeated": state.eqNullSafe(lag(state).over(window))},
        )
        .filter(~col("repeated"))
    )
    return _with_version_periods(
        changes_df, "watchlist_id", order_cols, "known_to"
    ).select(
        "watchlist_id",
        "version_number",
        col("source_file_modified_time").alias("known_from"),
        "known_to",
        "is_current",
        "entity_id",
        "watch_type",
        "effective_from",
        "action",
        "status",
        "risk_level",
        "reason_code",
    )
