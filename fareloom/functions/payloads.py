"""Strict JSON object parsing with ``from_json``.

By default, ``from_json`` ignores trailing content, continues past malformed fields and parses
unquoted decimals through a double. These behaviors are unsafe for records with monetary amounts.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from fareloom.functions import ColumnOrName

_SENTINEL_FIELD = "_end_of_payload"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Skip string literals and other text up to the next field value that is an unquoted number with a
# fraction or exponent. Possessive quantifiers prevent backtracking, so matching takes linear time.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FRACTIONAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_FRACTIONAL_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+{_FRACTIONAL_PATTERN}))*+:\s*+)({_FRACTIONAL_PATTERN})'


def _parse_single_object(payload: ColumnOrName, object_type: str) -> Column:
    """Parse the payload as ``object_type``, returning null unless it is exactly one JSON object.

    The payload is wrapped in an array and followed by a sentinel. The sentinel only parses as the
    second element if the payload is complete and has no trailing content. It holds the payload's
    hash, so the payload cannot spoof it.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped_json = concat(
        lit('{"items":['),
        payload,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        sentinel,
        lit('"}]}'),
    )
    parsed = from_json(
        wrapped_json,
        f"items array<{object_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(envelope: Column) -> Column:
        is_valid = envelope["damaged"].isNull() & (
            get(envelope["items"], 1)[_SENTINEL_FIELD] == sentinel
        )
        return when(is_valid, get(envelope["items"], 0))

    # Transform a single-element array so that the JSON is parsed only once.
    return transform(array(parsed), extract_payload)[0]


def quote_fractional_numbers(payload: ColumnOrName) -> Column:
    """Wrap unquoted decimal field values in quotes to preserve their precision."""
    return regexp_replace(payload, _NEXT_FRACTIONAL_PATTERN, '$1"$2"')


def parse_payload_struct(payload: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse the named top-level fields into a struct of strings; null for a malformed payload."""
    fields = ", ".join(f"`{name}`: string" for name in [*field_names, _SENTINEL_FIELD])
    return _parse_single_object(payload, f"struct<{fields}>")


def parse_payload_map(payload: ColumnOrName) -> Column:
    """Parse all top-level fields into a map of strings; null for a malformed payload."""
    return _parse_single_object(payload, "map<string, string>")
