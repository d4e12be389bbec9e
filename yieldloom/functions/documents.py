"""Parse semi-structured JSON into variants and serialise values as strict JSON.

Variants preserve distinctions that the feeds rely on and plain strings lose: an absent field versus
a null one, and the number 200 versus the string "200".
"""

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
)

from yieldloom.functions import json_text
from yieldloom.functions.json_text import NON_FINITE_PATTERN, QUOTED_PATTERN, bind_once
from yieldloom.functions.numbers import finite_or_null
from yieldloom.functions.times import iso_text


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark offers this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column, single_quotes: bool = False) -> Column:
    """Parse JSON text into a variant; null if it is not exactly one valid value.

    Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are accepted. Text that exceeds Spark's parser limits also
    returns null; see ``parse_with_placeholders``. Call ``allow_duplicate_keys`` first.
    """
    # Spark ignores anything after the first value. To detect trailing content, wrap the text in an array
    # with its hash as a sentinel: the sentinel is the second element only if nothing follows the value.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), short_numbers(text), F.lit(","), sentinel, F.lit("]")
    )
    parsed = F.from_json(
        wrapped, "array<variant>", {"allowSingleQuotes": str(single_quotes)}
    )
    verified = F.filter(
        F.array(parsed), lambda values: F.get(values, 1).try_cast("string") == sentinel
    )
    # Reject unquoted +INF, -INF and +Infinity, which Spark's parser would accept.
    needs_check = text.contains("INF") | text.contains("+Inf")
    has_invalid_inf = needs_check & F.regexp_replace(text, QUOTED_PATTERN, "").rlike(
        r"(?:\A|[\[:,])\s*(?:[+-]INF|\+Inf)"
    )
    return F.when(~has_invalid_inf, F.get(F.get(verified, 0), 0))


def short_numbers(text: Column) -> Column:
    """Replace each JSON number that has hundreds of digits with its nearest double.

    Spark's parser rejects the whole document if a number exceeds 1,000 digits, and reads shorter ones as doubles.
    """
    long_digits_pattern = r"(?<!\d)\d{330}"
    number_pattern = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"

    def shorten_number(token: Column) -> Column:
        double_text = F.replace(
            token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return F.when(
            token.rlike(number_pattern) & token.rlike(long_digits_pattern), double_text
        ).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(rf'{QUOTED_PATTERN}|[-+.\w]++|[^-+.\w"]++|"'), 0
    )
    return F.when(
        text.rlike(long_digits_pattern),
        F.array_join(F.transform(tokens, shorten_number), ""),
    ).otherwise(text)


def parse_valid(text: Column) -> Column:
    """Parse already validated JSON text into a variant; null if it exceeds the variant size limit."""
    return F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value variant")[
        "value"
    ]


def parse_with_placeholders(text: Column) -> Column:
    """Parse like ``parse``, but substitute placeholders for values and keys that exceed the parser's limits."""
    reduced_text = bind_once(
        bind_once(json_text.split_oversized_parts(text), json_text.with_stand_ins),
        short_numbers,
    )
    return F.coalesce(
        parse(text), F.when(json_text.is_valid(text), parse_valid(reduced_text))
    )


def members(value: Column, path: str = "$", kind: str = "variant") -> Column:
    """Extract the object at ``path`` as a map with values of type ``kind``; null if it is not an object."""
    return F.try_variant_get(value, path, f"map<string,{kind}>")


def elements(value: Column, path: str = "$", kind: str = "variant") -> Column:
    """Extract the array at ``path``; null if it is not an array. Elements that cannot be cast to ``kind`` are null."""
    return F.try_variant_get(value, path, f"array<{kind}>")


def ordered_members(text: Column, kind: str = "variant") -> Column:
    """Parse a valid JSON object into an array of ``(key, value)`` in source order, which variants do not preserve.

    A duplicate key keeps its first position and its last value.
    """

    def deduplicate_entries(listed: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(F.map_keys(listed))) < F.size(listed)
        last_values = F.map_zip_with(
            listed, members(parse_valid(text), kind=kind), lambda _, __, last: last
        )
        deduped = F.coalesce(last_values, without_repeated_keys(listed))
        return F.map_entries(F.when(has_duplicates, deduped).otherwise(listed))

    return bind_once(F.from_json(text, f"map<string,{kind}>"), deduplicate_entries)


def without_repeated_keys(listed: Column) -> Column:
    """Deduplicate a map parsed from JSON, keeping the last value per key. Used for objects too large for a variant."""
    keys = F.array_distinct(F.map_keys(listed))

    def keep_last_values(reversed_keys: Column) -> Column:
        positions = F.transform(
            keys, lambda key: -F.array_position(reversed_keys, key).cast("int")
        )
        return F.map_from_arrays(
            keys,
            F.transform(positions, lambda pos: F.element_at(F.map_values(listed), pos)),
        )

    return F.when(
        F.size(keys) < F.size(listed),
        bind_once(F.reverse(F.map_keys(listed)), keep_last_values),
    ).otherwise(listed)


def mark_non_finite(text: Column) -> Column:
    """Encode unquoted non-finite numbers in valid JSON as NUL-prefixed strings, which ``unmarked_json`` restores.

    Spark would otherwise serialise such a number in quotes, like "NaN", making it indistinguishable from a string.
    """
    return F.regexp_replace(
        text,
        rf'\G((?:{QUOTED_PATTERN}|[^"NI-]++|-(?!I))*+)({NON_FINITE_PATTERN})',
        r'$1"\\u0000$2"',
    )


def unmarked_json(value: Column | str) -> Column:
    """Serialise a value parsed from ``mark_non_finite`` output as JSON, restoring its unquoted non-finite numbers."""
    return F.regexp_replace(
        F.to_json(value), rf'(?<!\\)"\\u0000({NON_FINITE_PATTERN})"(?!:)', "$1"
    )


def unmarked_text(value: Column) -> Column:
    """Cast a variant of any type parsed from ``mark_non_finite`` output to a string; null for a non-finite number."""
    text = value.try_cast("string")
    return F.when(~text.rlike(rf"\A\x00(?:{NON_FINITE_PATTERN})\z"), text)


def text_at(value: Column, path: str) -> Column:
    """Extract the value at ``path`` as a string, regardless of its type; null if it is absent or null."""
    return F.try_variant_get(value, path, "string")


def is_object(value: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_list(value: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON array."""
    return elements(value, path, "struct<>").isNotNull()


def is_text(value: Column) -> Column:
    """Check whether a variant holds a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_truthy(value: Column) -> Column:
    """Check whether a variant is present and is not null, false, zero or empty."""
    text = value.try_cast("string")
    truthy = F.when(is_text(value), text != "").otherwise(
        ~text.isin("false", "0", "0.0", "-0.0", "[]", "{}")
    )
    return F.coalesce(truthy, F.lit(False))


def literal(value: dict | list, schema: str) -> Column:
    """Build a nested literal. It is sent to the JVM as JSON in a single call, and the optimiser parses it once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def to_strict_json(value: Column) -> Column:
    """Serialise a value as JSON, including null fields. Pass typed values through ``make_json_safe`` first."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def make_json_safe(value: Column, kind: DataType) -> Column:
    """Recursively convert non-finite floats to null, decimals to doubles and timestamps to ISO strings for strict JSON."""
    match kind:
        case DoubleType() | FloatType():
            return finite_or_null(value)
        case DecimalType():
            return value.cast("double")
        case TimestampType():
            return iso_text(value)
        case ArrayType():
            return F.transform(
                value, lambda item: make_json_safe(item, kind.elementType)
            )
        case MapType():
            return F.transform_values(
                value, lambda _, item: make_json_safe(item, kind.valueType)
            )
        case StructType():
            fields = (
                make_json_safe(value[field.name], field.dataType).alias(field.name)
                for field in kind
            )
            return F.when(value.isNotNull(), F.struct(*fields))
    return value


def record_to_json(schema: StructType, fields: dict[str, str]) -> Column:
    """Serialise a row of ``schema`` as a strict JSON object; ``fields`` maps JSON keys to column names."""
    values = (
        make_json_safe(F.col(column), schema[column].dataType).alias(name)
        for name, column in fields.items()
    )
    return to_strict_json(F.struct(*values))


def null_non_finite(text: Column) -> Column:
    """Replace non-finite and out-of-range numbers in valid JSON text with null, leaving everything else unchanged."""
    safe_number_pattern = r"-?\d{1,300}+(?:\.\d++)?+(?![\deE])"
    passthrough_pattern = rf'(?:{QUOTED_PATTERN}|{safe_number_pattern}|[^-\dNI"]++)++'
    tokens = F.regexp_extract_all(text, F.lit(rf"{passthrough_pattern}|[-+.\w]++"), 0)
    cleaned = F.transform(
        tokens,
        lambda token: F.when(json_text.is_unusable_number(token), "null").otherwise(
            token
        ),
    )
    return F.array_join(cleaned, "")


def json_skeleton(value: Column) -> Column:
    """Serialise a variant as compact JSON with every key and string replaced by ``s``, for counting tokens."""
    return F.regexp_replace(F.to_json(value), QUOTED_PATTERN, "s")
