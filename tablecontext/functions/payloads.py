"""Parse and serialise a model's JSON payloads: record batches in requests and forecasts in responses.

Only strict JSON is accepted, and values such as "4.1" and true are not coerced to numbers.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    rlike,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tablecontext.functions.numeric import finite_or_null, is_finite
from tablecontext.functions.sql_text import identifier
from tablecontext.signature import Signature

# JSON field names used in the wire format.
RECORDS = "dataframe_records"
PREDICTIONS = "predictions"
FORECAST = "forecast"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_seal"
_ESCAPE_OR_CONTROL = r"[\x00-\x1F\\]"


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Build the JSON array [text, sentinel] to detect trailing content, which Spark's parsers silently ignore.

    The sentinel is the second element only if the text is exactly one JSON value. It contains a hash of the
    text, so the input cannot spoof it.
    """
    return concat(
        lit("["),
        text,
        lit(f',{{"{_SENTINEL}":'),
        xxhash64(text).cast("string"),
        lit("}]"),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which can reference it repeatedly."""
    return transform(array(value), func)[0]


def _parse_json_path(text: Column | str, path: str, ddl: str) -> Column:
    """Extract the value at a JSON path. Return null if the JSON is malformed or the value does not match ``ddl``."""

    def extract_value(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(
            parsed, f"$[1].{_SENTINEL}", "long"
        ) == xxhash64(text)
        return when(sentinel_matches, try_variant_get(parsed, f"$[0]{path}", ddl))

    return _let(try_parse_json(_wrap_with_sentinel(text)), extract_value)


def _parse_json_member_fast(text: Column | str, member: str, ddl: str) -> Column:
    """Extract a JSON member about twice as fast as ``_parse_json_path``, but return null for some valid input.

    An array is null if any element does not match the schema. Input with escapes or control characters also
    returns null, because this parser misses invalid ones in a string that appears where it expects a number.
    """

    def extract_value(parsed: Column) -> Column:
        return when(get(parsed, 1)[_SENTINEL] == xxhash64(text), get(parsed, 0)[member])

    parsed = from_json(
        _wrap_with_sentinel(text),
        f"array<struct<{member}: {ddl}, {_SENTINEL}: long>>",
        _STRICT_JSON_OPTIONS,
    )
    return when(~rlike(text, lit(_ESCAPE_OR_CONTROL)), _let(parsed, extract_value))


def _struct_ddl(names: Iterable[str], ddl: str) -> str:
    return "struct<" + ", ".join(f"{identifier(name)}: {ddl}" for name in names) + ">"


def json_number(value: Column) -> Column:
    """Cast a VARIANT to double if it is a JSON number, otherwise return null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _numbers(record: Column, keys: Iterable[str]) -> Column:
    return struct(*[json_number(record[key]).alias(key) for key in keys])


def parse_record(text: Column | str, signature: Signature) -> Column:
    """Parse a JSON object into a struct of features. A feature is null unless its exact key holds a number."""
    record = _parse_json_path(text, "", _struct_ddl(signature.keys, "variant"))
    return _let(record, lambda values: _numbers(values, signature.keys)).cast(
        _struct_ddl(signature.columns, "double")
    )


def parse_request(body: Column | str, signature: Signature) -> Column:
    """Parse a request into an array of ``parse_record`` structs. Return null if it is malformed.

    Non-object elements keep their position. Only requests rejected by the fast path are parsed a second time.
    """
    keys = signature.keys
    fast_path = _parse_json_member_fast(
        body, RECORDS, f"array<{_struct_ddl(keys, 'double')}>"
    )
    records = _parse_json_path(
        body, f".{RECORDS}", f"array<{_struct_ddl(keys, 'variant')}>"
    )
    fallback = transform(records, lambda record: _numbers(record, keys))
    return coalesce(fast_path, fallback).cast(
        f"array<{_struct_ddl(signature.columns, 'double')}>"
    )


def parse_response(body: Column | str) -> Column:
    """Parse a response's predictions into an array of VARIANT values. Return null if it is malformed."""
    return _parse_json_path(body, f".{PREDICTIONS}", "array<variant>")


def array_length(body: Column | str, member: str) -> Column:
    """Return the length of the array in a JSON object's ``member``, or null if there is no such array."""
    # Boolean is the cheapest element type to build; elements that fail the cast are still counted.
    return array_size(_parse_json_path(body, f".{member}", "array<boolean>"))


def extract_wrapped_forecast(item: Column) -> Column:
    """The number in a VARIANT of the form {"forecast": number}, else null."""
    return json_number(try_variant_get(item, f"$.{FORECAST}", "variant"))


def extract_forecast(item: Column) -> Column:
    """Extract the forecast from a response item that is either a plain number or {"forecast": number}."""
    return coalesce(extract_wrapped_forecast(item), json_number(item))


def encode_forecast(prediction_col: str) -> Column:
    """{"forecast": number} with every digit kept; null for a prediction that is not finite."""
    return when(
        is_finite(prediction_col), to_json(struct(col(prediction_col).alias(FORECAST)))
    )


def decode_forecast(text: Column | str) -> Column:
    """Extract the forecast from JSON produced by ``encode_forecast`` or a published function."""
    return get_json_object(text, f"$.{FORECAST}").try_cast("double")


def build_request_record(signature: Signature) -> Column:
    """Build a struct of features as doubles, named by JSON key. NaN and infinity are invalid JSON and become null."""
    return struct(
        *[
            finite_or_null(col(feature.column).cast("double")).alias(feature.key)
            for feature in signature
        ]
    )


def encode_request(records: Column) -> Column:
    """Serialise an array of ``build_request_record`` structs as a JSON request body."""
    return to_json(struct(records.alias(RECORDS)), {"ignoreNullFields": "false"})
