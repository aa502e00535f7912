"""Strict, typed access to JSON text.

Text is parsed as a variant, which preserves distinctions that validation needs and `from_json`
loses: a missing key versus a null value, and `"5"` versus `5`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import matches_fully

# Accepted date, time and offset formats. These check syntax only; the cast validates the values.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "[0-9]{2}:[0-9]{2}"
_SECOND_PATTERN = ":[0-9]{2}"
_OFFSET_PATTERN = "Z|[+-][0-9]{2}(:?[0-9]{2})?"
_DATETIME_PATTERNS = {
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}",
    "timestamp": f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}({_SECOND_PATTERN}([.,][0-9]+)?)?({_OFFSET_PATTERN})",
}


def with_json_fields(
    df: DataFrame, text: Column | str, paths: Mapping[str, str]
) -> DataFrame:
    """Add `is_json`, `is_object`, and one variant column per path, which is null if the path is missing.

    Duplicate keys resolve to the last value. Spark only supports this through a session config, which this enables.
    Spark's parser also ignores trailing content after the first value. To detect it, the text is parsed
    as `[text, sentinel]`: the sentinel is the second and last element only if the text is exactly one value.
    The sentinel is a hash of the text, so the input cannot spoof it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    has_no_extra_elements = F.try_variant_get("_json", "$[2]", "variant").isNull()
    is_json = (
        F.try_variant_get("_json", "$[1]", "bigint").eqNullSafe(sentinel)
        & has_no_extra_elements
    )
    parsed_df = df.withColumn("_json", F.try_parse_json(wrapped_json)).withColumn(
        "is_json", is_json
    )
    is_valid = F.col("is_json")
    fields = {
        name: F.when(is_valid, F.try_variant_get("_json", f"$[0].{path}", "variant"))
        for name, path in paths.items()
    }
    is_object = is_valid & F.regexp_like(text, F.lit(r"\A\s*\{"))
    return parsed_df.withColumns({"is_object": is_object, **fields}).drop("_json")


def is_number(value: Column | str) -> Column:
    """Return whether a variant is a JSON number."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a non-missing variant: string, number, boolean, null, array or object."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_non_null(value: Column | str) -> Column:
    """Return whether a variant is present and not JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def strict_cast(value: Column | str, data_type: str) -> Column:
    """Cast a variant to `data_type` without coercion, returning null if the JSON type or format does not match."""
    schema = F.schema_of_variant(value)
    if data_type in ("int", "bigint"):
        return F.when(schema == "BIGINT", F.try_variant_get(value, "$", data_type))
    text = F.when(schema == "STRING", F.try_variant_get(value, "$", "string"))
    if data_type == "string":
        return text
    has_valid_format = matches_fully(text, _DATETIME_PATTERNS[data_type])
    if data_type == "timestamp":
        # Spark's cast does not support a decimal comma or an offset directly after the minutes.
        text = F.regexp_replace(
            F.translate(text, ",", "."), f"(T{_HOUR_MINUTE_PATTERN})(?!:)", "$1:00"
        )
    return F.when(has_valid_format, text.try_cast(data_type))
