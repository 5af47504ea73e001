"""Strict JSON parsing and lossless JSON serialisation.

Spark's parsers stop after the first value and ignore trailing content. These helpers parse
``[<text>,<sentinel>]`` instead: the sentinel is the second element only if the text is exactly one
complete value, so a single pass both parses and validates it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StructField,
    StructType,
)

_SENTINEL_KEY = "__end_of_text__"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrap_with_sentinel(json_col: str) -> Column:
    return F.concat(F.lit("["), json_col, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))


def _with_evaluated_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column via a single-row explode so the optimizer can't inline it into later filters."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def with_json_object(
    df: DataFrame, json_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse a JSON object into a struct column; null unless the input is one complete object.

    A missing or mistyped field becomes null without affecting the other fields.
    """
    schema_with_sentinel = StructType(
        [*schema, StructField(_SENTINEL_KEY, BooleanType())]
    )
    parsed = F.from_json(
        _wrap_with_sentinel(json_col),
        ArrayType(schema_with_sentinel),
        _STRICT_JSON_OPTIONS,
    )
    validated = F.when(F.get(output_col, 1)[_SENTINEL_KEY], F.get(output_col, 0))
    return _with_evaluated_once(df, output_col, parsed).withColumn(
        output_col, validated
    )


def with_json_array(
    df: DataFrame, json_col: str, element_schema: StructType, output_col: str
) -> DataFrame:
    """Parse a JSON array of objects into a column; null unless the input is one complete array.

    Non-object elements become null. Variant fields distinguish a missing key (SQL null) from a
    JSON null. Duplicate keys resolve to the last value. Spark's variant parser supports this only
    through a session config, which it may read as late as execution time, so it is left enabled.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    parsed = F.try_parse_json(_wrap_with_sentinel(json_col))
    validated = F.when(
        F.try_variant_get(output_col, f"$[1].{_SENTINEL_KEY}", "boolean"),
        F.try_variant_get(output_col, "$[0]", ArrayType(element_schema).simpleString()),
    )
    return _with_evaluated_once(
        _with_evaluated_once(df, output_col, parsed), output_col, validated
    )


def try_cast_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant, returning null on failure. Integral types accept only JSON integers."""
    cast_value = F.try_variant_get(variant, "$", data_type.simpleString())
    if isinstance(data_type, IntegralType):
        return F.when(F.schema_of_variant(variant) == "BIGINT", cast_value)
    return cast_value


def parse_object_entries(json_col: Column) -> Column:
    """Parse a JSON object into an array of (key, variant) entries, keeping each key's last value."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        unique_entries = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(unique_entries)

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(json_col, "map<string,variant>"))
    )
    return F.transform(F.array(reversed_entries), deduplicate_keys)[0]


def to_json_object(*columns: Column | str) -> Column:
    """Serialise columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
