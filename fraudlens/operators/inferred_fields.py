"""Ingest watchlist files using a schema inferred from earlier files instead of a declared one."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    create_map,
    current_timestamp,
    desc,
    inline,
    lit,
    lower,
    size,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import DataType

from fraudlens.functions.json_text import (
    json_members,
    get_member_json,
    format_json_object,
    parse_json_value,
    with_parsed_column,
)
from fraudlens.operators.feed_audits import infer_entry_fields
from fraudlens.operators.sequences import first_per_key
from fraudlens.schemas import Columns, quoted

MAX_FIELDS = 1000

# Column type for each inferred type. Nested values use variant because their structure may vary.
_COLUMN_TYPES = {
    "string": "string",
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "array": "variant",
    "struct": "variant",
}
_FIELD_VALUE_TYPE = (
    "struct<field_name string, field_type string, rescued boolean, value_text string>"
)
_OPENING_BRACKETS = {"array": "[", "struct": "{"}
_METADATA_COLUMNS = {
    "_rescued_data": "string",
    "source_file_path": "string",
    "source_file_modified_time": "timestamp",
    "ingestion_timestamp": "timestamp",
}


def _parse_as_type(json: Column, inferred_type: str) -> Column:
    if bracket := _OPENING_BRACKETS.get(inferred_type):
        return when(json.startswith(bracket), try_parse_json(json))
    return parse_json_value(json, DataType.fromDDL(_COLUMN_TYPES[inferred_type]))


@dataclass(frozen=True)
class InferredFields:
    """A frozen schema that maps each key to string, long, double, boolean, array or struct."""

    types: Mapping[str, str]

    @classmethod
    def of(cls, files: DataFrame) -> "InferredFields":
        """Infer the schema from all files.

        Among keys that differ only in case, keep the most frequent, or on a tie the one that sorts last.
        """
        fields = infer_entry_fields(files).withColumn("folded", lower("field_name"))
        deduplicated = first_per_key(
            fields, ["folded"], desc("file_count"), desc("field_name")
        )
        types = dict(
            deduplicated.orderBy("field_name")
            .select("field_name", "inferred_type")
            .head(MAX_FIELDS + 1)
        )
        if len(types) > MAX_FIELDS:
            raise ValueError(
                f"the files have over {MAX_FIELDS} keys, so these are data rather than a schema"
            )
        return cls(types)

    @cached_property
    def column_names(self) -> Mapping[str, str]:
        """Column name for each key. Keys that are empty or collide with a metadata column are prefixed."""
        used_names = {name.lower() for name in (*_METADATA_COLUMNS, *self.types)}
        names = {}
        for key in self.types:
            names[key] = key
            if key.lower() in ("", *_METADATA_COLUMNS):
                while names[key].lower() in used_names:
                    names[key] = f"field_{names[key]}"
        return names

    @property
    def columns(self) -> Columns:
        """Output schema of ``capture``."""
        return {
            **{
                self.column_names[key]: _COLUMN_TYPES[dtype]
                for key, dtype in self.types.items()
            },
            **_METADATA_COLUMNS,
        }

    def capture(self, files: DataFrame) -> DataFrame:
        """Parse each file into one row, with a typed column per schema field plus lineage metadata.

        Unknown keys and values with a type mismatch go to ``_rescued_data`` as a JSON object.
        If a file is not a single JSON object, its full text goes there instead.
        """
        members, keys = col("members"), list(self.types)
        values = [
            _parse_as_type(get_member_json(members, key), self.types[key]).alias(
                f"_{i}"
            )
            for i, key in enumerate(keys)
        ]
        parsed = with_parsed_column(files, "members", json_members(col("file_text")))
        parsed = with_parsed_column(parsed, "typed", struct(*values))
        typed_cols = {key: col("typed")[f"_{i}"] for i, key in enumerate(keys)}
        valid_keys = array_compact(
            array(*[when(value.isNotNull(), key) for key, value in typed_cols.items()])
        )

        def matches_schema(member: Column) -> Column:
            is_explicit_null = (member["json"] == "null") & member["key"].isin(keys)
            return (
                array_contains(valid_keys.cast("array<string>"), member["key"])
                | is_explicit_null
            )

        parsed = parsed.withColumn(
            "surplus", F.filter(members, lambda m: ~matches_schema(m))
        )
        unmatched = col("surplus")
        rescued = when(members.isNull(), col("file_text")).when(
            size(unmatched) > 0, format_json_object(unmatched)
        )
        return parsed.select(
            *typed_cols.values(),
            rescued,
            "file_path",
            "modified_at",
            current_timestamp(),
        ).toDF(*self.columns)

    def listed(self, captured: DataFrame) -> DataFrame:
        """Unpivot the output of ``capture`` to one row per non-null value, with a ``rescued`` flag.

        ``value_text`` is populated for string, long and boolean columns. A malformed file yields one
        row with an empty ``field_name`` and its full text.
        """
        null_string = lit(None).cast("string")
        rescued = col("_rescued_data")
        members = col("members")
        type_map = create_map(
            *[lit(text) for pair in self.types.items() for text in pair]
        )

        def build_row(*cols: Column) -> Column:
            return struct(*cols).cast(_FIELD_VALUE_TYPE)

        def build_typed_row(key: str, dtype: str) -> Column:
            value = col(quoted(self.column_names[key]))
            value_text = (
                value if dtype in ("string", "long", "boolean") else null_string
            )
            return when(
                value.isNotNull(),
                build_row(lit(key), lit(dtype), lit(False), value_text),
            )

        def build_rescued_row(member: Column) -> Column:
            return build_row(
                member["key"],
                type_map.cast("map<string,string>")[member["key"]],
                lit(True),
                null_string,
            )

        malformed_row = when(
            members.isNull() & rescued.isNotNull(),
            build_row(lit(""), null_string, lit(True), rescued),
        )
        files = captured.select(
            "source_file_path",
            rescued,
            array(*map(build_typed_row, self.types, self.types.values())).alias(
                "stored"
            ),
        )
        rescued_rows = coalesce(
            transform(
                F.filter(members, lambda m: m["json"] != "null"), build_rescued_row
            ),
            array(malformed_row),
        )
        parsed = with_parsed_column(files, "members", json_members(rescued))
        return parsed.select(
            "source_file_path", inline(array_compact(concat("stored", rescued_rows)))
        )
