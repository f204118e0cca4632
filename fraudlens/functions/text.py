"""Text helpers for cleaning, identifiers and customer-facing messages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    md5,
    regexp_extract,
    replace,
    struct,
    translate,
    trim,
    upper,
    when,
)

from fraudlens.functions.times import ColumnOrName, utc_text

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}

# A numbered watchlist id: a case-insensitive "WL" prefix followed by digits.
_WATCHLIST_ID_PATTERN = r"^ *[Ww][Ll]0*(\d+) *\z"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for malformed sequences."""
    return make_valid_utf8(raw_bytes.cast("string"))


def literal_map(mapping: Mapping[str, str]) -> Column:
    """Build a literal map column from a small string mapping. Looking up a missing key returns null."""
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to upper case. Tabs are treated as data and preserved."""
    return upper(trim(text))


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the non-null name parts with a space; return an empty string if both are null."""
    return concat_ws(" ", first_name, last_name)


def alert_id(transaction_id: ColumnOrName, instant: ColumnOrName) -> Column:
    """Build a deterministic alert id from the transaction id and timestamp."""
    return md5(concat(transaction_id, utc_text(instant)))


def watchlist_id_sort_key(watchlist_id: ColumnOrName) -> Column:
    """Return a sort key for the numeric part of a watchlist id, or null if it has none.

    The key is a (length, digits) struct, which sorts numerically and cannot overflow.
    """
    digits = regexp_extract(watchlist_id, _WATCHLIST_ID_PATTERN, 1)
    return when(
        digits != "", struct(length(digits).alias("length"), digits.alias("digits"))
    )


def money_text(amount: ColumnOrName) -> Column:
    """Format an amount with comma thousands separators and two decimals, rounding half to even."""
    return format_number(amount, 2)


def percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage with one decimal and a percent sign, rounding half to even."""
    return concat(translate(format_number(percent, 1), ",", ""), lit("%"))


def escape_html(text: ColumnOrName) -> Column:
    """Escape HTML special characters; null becomes an empty string."""
    escaped = coalesce(text, lit(""))
    for character, entity in _HTML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
