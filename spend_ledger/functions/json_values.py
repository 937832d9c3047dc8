"""Strict, typed parsing of JSON that may be truncated, mistyped or malformed.

Spark can read any JSON value as a string, but that makes `"7"` and `7` indistinguishable. Every string in the
input is therefore prefixed with a tag before parsing. Tagged values are strings; all others are raw JSON.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    contains,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
)
from pyspark.sql.types import DataType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_TAG = "s"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def with_json_object(
    df: DataFrame, text: Column | str, keys: Sequence[str], output_col: str = "json"
) -> DataFrame:
    """Parse the top-level `keys` of `text` into the struct `output_col`, for use with this module's accessors.

    The struct is null unless the text is exactly one well-formed JSON object. A field is null if its key is
    missing or its value is JSON null. Keys are case-sensitive, and duplicate keys resolve to the last value.
    """
    # Spark's parser ignores content after the first value. Wrap the input in an array with a sentinel to detect it.
    # The wrapper's keys are untagged, so the input cannot spoof them.
    tagged = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1')
    wrapped = concat(lit('{"items":['), tagged, lit(',{"end":true}]}'))
    fields = "".join(f"`{_STRING_TAG}{key}` string, " for key in keys)
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields}`end` boolean>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )

    payload = get(f"{output_col}.items", 0)
    sentinel = get(f"{output_col}.items", 1)
    is_valid = isnull(f"{output_col}.unparsed") & payload.isNotNull() & sentinel["end"]
    extracted = when(
        is_valid, struct(*(payload[_STRING_TAG + key].alias(key) for key in keys))
    )
    # Spark does not inline generator output into downstream filters, so explode ensures each row is parsed once.
    return df.withColumn(output_col, parsed).withColumn(
        output_col, explode(array(extracted))
    )


def may_contain_field(text_col: str, key: str) -> Column:
    """Build a cheap prefilter that matches any JSON containing `key`, even if the key uses Unicode escapes."""
    return contains(text_col, lit(key)) | contains(text_col, lit("\\u"))


def is_mistyped(value: str, data_type: DataType) -> Column:
    """Check whether a field is non-null but not of type `data_type`."""
    return isnotnull(value) & json_value(value, data_type).isNull()


def json_value(value: str, data_type: DataType) -> Column:
    """Return a field as a string, boolean or long, or null if it does not match `data_type`."""
    return {"string": json_string, "boolean": json_boolean, "bigint": json_integer}[
        data_type.simpleString()
    ](value)


def json_string(value: str) -> Column:
    """Return a field as a decoded string, or null if it is not a JSON string."""
    return when(
        col(value).startswith(_STRING_TAG), substr(value, lit(len(_STRING_TAG) + 1))
    )


def json_boolean(value: str) -> Column:
    """Return a field as a boolean, or null if it is not `true` or `false`."""
    return when(col(value).isin("true", "false"), col(value) == "true")


def json_integer(value: str) -> Column:
    """Return a field as a long, or null unless it is a 64-bit integer with no fraction or exponent."""
    return when(col(value).rlike("^-?[0-9]+$"), col(value).try_cast("bigint"))


def is_zero(value: str) -> Column:
    """Check whether a field is the number 0 in any notation. Returns null if the field is missing."""
    return col(value).try_cast("double") == 0


def is_truthy(value: str) -> Column:
    """Check whether a field is present and not null, false, zero or empty."""
    is_false_or_empty = col(value).rlike(
        rf"\A(?:false|{_STRING_TAG}|[\[{{]\s*+[\]}}])\z"
    )
    return coalesce(~is_false_or_empty, lit(False)) & ~coalesce(
        is_zero(value), lit(False)
    )
