"""Strict JSON object parsing using Spark's built-in parser."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    md5,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, StructType

from fraudlens.functions.text import literal_map
from fraudlens.functions.times import parse_instant

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_SENTINEL_FIELD = "_seal"

# Maps the prefix of a variant's Spark type to its JSON type. All other types are numbers.
_JSON_TYPE_BY_PREFIX = {
    "VOID": "null",
    "STRI": "string",
    "BOOL": "boolean",
    "ARRA": "array",
    "OBJE": "object",
}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so that Spark evaluates it only once."""
    return get(transform(array(value), lambda x: func(x)), 0)


def parse_json_object(
    text: Column,
    schema: str,
    convert: Callable[[Column], Column] = lambda parsed: parsed,
) -> Column:
    """Parse ``text`` as a struct or map and apply ``convert`` to the result.

    Returns null unless the text is exactly one JSON object whose members all match ``schema``. Any value
    matches ``string``, which captures its JSON text, and ``variant``, which preserves its type.
    """
    # from_json ignores trailing text and unwraps arrays, so parse the text as an array element between
    # two sentinels that contain its hash. To forge a sentinel, the text would have to contain its own hash.
    is_struct = schema.startswith("struct")
    item_schema = (
        f"{schema.removesuffix('>')}, {_SENTINEL_FIELD} string>"
        if is_struct
        else schema
    )

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), digest, lit('"}'))
        envelope_json = concat(
            lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
        )

        def extract_payload(envelope: Column) -> Column:
            first, payload, last = (get(envelope["items"], i) for i in range(3))
            sentinels_match = (first[_SENTINEL_FIELD].cast("string") == digest) & (
                last[_SENTINEL_FIELD].cast("string") == digest
            )
            is_valid = (
                envelope["broken"].isNull()
                & (size(envelope["items"]) == 3)
                & sentinels_match
            )
            return when(
                is_valid,
                convert(payload.dropFields(_SENTINEL_FIELD) if is_struct else payload),
            )

        return evaluate_once(
            from_json(
                envelope_json,
                f"items array<{item_schema}>, broken string",
                _STRICT_JSON_OPTIONS,
            ),
            extract_payload,
        )

    return evaluate_once(md5(text), parse_with_sentinels)


def with_parsed_column(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add an expensive column while preventing Spark from inlining it into downstream filters.

    The generator blocks predicate pushdown, so the text is parsed once rather than once per filter.
    """
    return df.withColumn(name, explode(array(parsed)))


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Add ``parse_json_object(text, schema)`` as a column."""
    return with_parsed_column(df, name, parse_json_object(text, schema))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    type_prefix = coalesce(substring(schema_of_variant(value), 1, 4), lit("VOID"))
    return coalesce(literal_map(_JSON_TYPE_BY_PREFIX)[type_prefix], lit("number"))


def variant_to_double(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Numeric strings keep their quotes and yield null."""
    return to_json(value).try_cast("double")


def variant_to_boolean(value: Column) -> Column:
    """Cast a variant to boolean if it is an unquoted ``true`` or ``false``; otherwise return null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def to_json_string(text: Column) -> Column:
    """Encode text as a quoted, escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def format_json_member(key: Column, json: Column) -> Column:
    """Build a struct for one object member from its ``key`` and its serialized ``json`` value."""
    return struct(key.alias("key"), json.alias("json"))


def json_members(text: Column) -> Column:
    """Return an object's members in order, or null unless ``text`` is exactly one JSON object.

    Duplicate keys keep their last value. Non-string values keep their raw text, so numbers lose no precision.
    """
    map_schema = "map<string,string>"
    # Inserting a space after every quote keeps the JSON valid, and only string values then start with a space.
    marked_values = map_values(
        from_json(replace(text, lit('"'), lit('" ')), map_schema)
    )

    def to_member(entry: Column, marked_value: Column) -> Column:
        value = entry["value"]
        return format_json_member(
            entry["key"],
            when(~marked_value.startswith(" "), value).otherwise(to_json_string(value)),
        )

    def extract_members(parsed: Column) -> Column:
        keys = map_keys(parsed)
        members = zip_with(map_entries(parsed), marked_values, to_member)
        return F.filter(
            members,
            lambda member, i: array_position(reverse(keys), member["key"])
            == size(keys) - i,
        )

    return parse_json_object(text, map_schema, extract_members)


def format_json_object(members: Column) -> Column:
    """Serialize an array of members as a JSON object."""
    serialized = transform(
        members,
        lambda member: concat(to_json_string(member["key"]), lit(":"), member["json"]),
    )
    return concat(lit("{"), array_join(serialized, ","), lit("}"))


def _parse_json_string(json: Column) -> Column:
    return get(from_json(concat(lit("["), json, lit("]")), "array<string>"), 0)


# JSON value parsers, keyed by target Spark type. A type mismatch yields null.
_PARSERS_BY_TYPE: dict[str, Callable[[Column], Column]] = {
    "string": _parse_json_string,
    "bigint": lambda json: when(json.rlike(r"^-?\d+\z"), json.try_cast("bigint")),
    "double": lambda json: json.try_cast("double"),
    "boolean": lambda json: when(json.isin("true", "false"), json == "true"),
    "timestamp": lambda json: evaluate_once(_parse_json_string(json), parse_instant),
    "array<string>": lambda json: when(
        json.startswith("["), from_json(json, "array<string>")
    ),
}


def get_member_json(members: Column, key: str) -> Column:
    """Return the JSON text of the value for ``key``, or null if it is missing or a JSON null."""
    return get(
        F.filter(
            members, lambda member: (member["key"] == key) & (member["json"] != "null")
        ),
        0,
    )["json"]


def parse_json_value(json: Column, data_type: DataType) -> Column:
    """Parse JSON text as ``data_type``. ``string`` accepts any value; a type mismatch nulls only that field."""

    def parse_struct(members: Column) -> Column:
        values = [
            parse_json_value(
                get_member_json(members, field.name), field.dataType
            ).alias(field.name)
            for field in data_type
        ]
        return when(members.isNotNull(), struct(*values))

    if isinstance(data_type, StructType):
        return evaluate_once(evaluate_once(json, json_members), parse_struct)
    if data_type.simpleString() not in _PARSERS_BY_TYPE:
        raise ValueError(
            f"cannot read {data_type.simpleString()}; use a struct or one of {', '.join(_PARSERS_BY_TYPE)}"
        )
    return evaluate_once(json, _PARSERS_BY_TYPE[data_type.simpleString()])
