"""Type-safe parsing of JSON with an untrusted schema.

Values are stored as ``variant``, which preserves their JSON type. Accessors return null on a type
mismatch, whereas a cast would coerce the number 7 to the string "7".
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Spark's parser fails at 1,000 nesting levels or digits, and at keys of 50,000 characters. These
# limits are well below that, and far above anything the accessors can reach or distinguish.
_LEVELS, _DIGITS, _NAME_LENGTH = 900, 300, 40_000
_MAX_RETAINED_DEPTH = 64

_TOKEN_PATTERN = r'(?s)"(?:[^"\\]|\\.)*+"(?:[ \t\n\r]*:)?|[^"\[\]{}]+|.'

# JSON allows duplicate keys. With this setting Spark keeps the last value instead of failing.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def extract_brace_span(text: Column | str) -> Column:
    """Extract the text from the first ``{`` to the last ``}``, or null if there is no such pair."""
    return F.nullif(F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1), F.lit(""))


def with_json_object(df: DataFrame, column: str) -> DataFrame:
    """Add the brace-delimited ``span`` of a text column and the ``object`` parsed from it.

    ``object`` is null unless the span is exactly one valid JSON object.

    This enables ``spark.sql.variant.allowDuplicateKeys`` for the whole session, because Spark has
    no per-call option for it.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the span in an
    # array followed by its own hash, which is at index 1 only if the span is exactly one value.
    span_hash = F.xxhash64("span")
    oversized_span = F.when(_may_exceed_limits(F.col("span")), F.col("span"))
    json_text = F.coalesce(F.arrow_udf(_shrink_all, "string")(oversized_span), "span")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(","), span_hash, F.lit("]"))
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "bigint") == span_hash
    return (
        df.withColumn("span", extract_brace_span(column))
        # The generator blocks predicate pushdown, which would make later filters re-parse the JSON.
        .withColumn("_sealed", F.explode(F.array(wrapped)))
        .withColumn(
            "object", F.when(is_valid, F.try_variant_get("_sealed", "$[0]", "variant"))
        )
        .drop("_sealed")
    )


def _may_exceed_limits(span: Column) -> Column:
    length = F.length(span)
    open_brackets = F.length(F.regexp_replace(span, r"[^\[{]+", ""))
    has_long_number = span.rlike(rf"(?<!\d)\d{{{_DIGITS}}}")
    return (length > _LEVELS) & (
        (length > _NAME_LENGTH) | (open_brackets > _LEVELS) | has_long_number
    )


def _shrink_all(spans: pa.Array) -> pa.Array:
    if spans.null_count == len(spans):
        return spans
    return pa.array(
        [span and _shrink_to_parser_limits(span) for span in spans.to_pylist()],
        pa.string(),
    )


def _shrink_to_parser_limits(span: str) -> str:
    """Return text within the parser's limits that is valid JSON if and only if ``span`` is.

    Long digit sequences are truncated. Long keys and deeply nested containers are validated here
    and then emptied. Containers are processed innermost first, so no recursion is needed at any
    depth.
    """
    stack = [[]]
    try:
        for token in re.findall(_TOKEN_PATTERN, span):
            if token in ("[", "{"):
                stack.append([])
            elif token in ("]", "}") and len(stack) > 1:
                token = "".join(stack.pop()) + token
                if len(stack) > _MAX_RETAINED_DEPTH:
                    json.loads(token, parse_constant=int)
                    token = token[0] + token[-1]
            elif token[0] != '"':
                token = re.sub(rf"([0-9]{{{_DIGITS}}})[0-9]+", r"\1", token)
            elif token[-1] == ":" and len(token) > _NAME_LENGTH // 2:
                json.loads(token[:-1])
                token = '"":'
            stack[-1].append(token)
    except ValueError:
        return ""
    return "".join(stack[0]) if len(stack) == 1 else ""


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other JSON type.

    Only JSON strings can be read as binary. Checking the type instead would traverse the whole
    value, and a deeply nested one would overflow the executor's stack.
    """
    return F.try_variant_get(value, "$", "binary").cast("string")


def get_string_field(value: Column | str, field_name: str) -> Column:
    """Return the string field ``field_name`` of a JSON object."""
    return as_string(F.try_variant_get(value, f"$.{field_name}", "variant"))


def is_field_true(value: Column | str, field_name: str) -> Column:
    """Return whether the field ``field_name`` of a JSON object is the JSON literal ``true``."""
    field = F.try_variant_get(value, f"$.{field_name}", "variant")
    casts_to_true = F.try_variant_get(field, "$", "boolean").eqNullSafe(True)
    return casts_to_true & (F.to_json(field) == "true")


def get_array_field(value: Column | str, field_name: str) -> Column:
    """Return the array field ``field_name`` of a JSON object as ``array<variant>``."""
    return F.try_variant_get(value, f"$.{field_name}", "array<variant>")


def get_string_array_field(value: Column | str, field_name: str) -> Column:
    """Return an array field as strings, replacing non-string elements with null."""
    return F.transform(get_array_field(value, field_name), as_string)


def get_array_length(value: Column | str, field_name: str) -> Column:
    """Return the length of an array field, or 0 if it is missing or not an array."""
    return F.coalesce(F.array_size(get_array_field(value, field_name)), F.lit(0))
