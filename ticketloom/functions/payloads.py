"""Column expressions that parse JSON payloads without raising on malformed input.

The parser accepts single quotes, trailing text, invalid bytes inside strings and duplicate keys (the last value
is used). Any other input that is not a JSON object returns null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketloom.functions.columns import as_column, map_lookup
from ticketloom.model import Lookup

_CORRUPT_RECORD_COLUMN = "_unparsed"
_PARSER_OPTIONS = {"allowNonNumericNumbers": "false"}

# Maps the markers returned by `extract_type_markers` to JSON types.
_JSON_TYPE_BY_MARKER = Lookup(
    {
        " ": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    },
    default="number",
)


def parse_fields(payload: Column | str, fields: Sequence[str]) -> Column:
    """Parse top-level `fields` into a struct of strings. Pass the result through `null_if_corrupt` before use."""
    schema = ", ".join(f"{name} string" for name in (*fields, _CORRUPT_RECORD_COLUMN))
    options = {**_PARSER_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    return F.from_json(as_column(payload).cast("string"), schema, options)


def null_if_corrupt(parsed: Column) -> Column:
    """Return the result of `parse_fields`, or null if the payload was corrupt and only partially parsed."""
    return F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed)


def extract_json_keys(payload: Column | str) -> Column:
    """Return the payload's top-level keys in order, including duplicates."""
    return F.map_keys(_parse_json_map(as_column(payload).cast("string")))


def extract_type_markers(payload: Column | str) -> Column:
    """Return a one-character marker of the value's JSON type for each key from `extract_json_keys`.

    Spark parses 12 and "12" to the same string. To distinguish them, a space is inserted after every quote before
    parsing. Whitespace between tokens is ignored, so a value starts with a space if and only if it is a string.
    """
    json_text = as_column(payload).cast("string")
    for quote in ('"', "'"):
        json_text = F.replace(json_text, F.lit(quote), F.lit(f"{quote} "))
    return F.transform(
        F.map_values(_parse_json_map(json_text)),
        lambda value: F.substring(F.ifnull(value, F.lit("null")), 1, 1),
    )


def infer_field_types(keys: Column, type_markers: Column) -> Column:
    """Return an array of (field_name, json_type), one per distinct key, based on the key's last value."""

    def infer_field_type(key: Column) -> Column:
        last_marker = F.element_at(
            type_markers, -F.array_position(F.reverse(keys), key).cast("int")
        )
        return F.struct(
            key.alias("field_name"),
            map_lookup(_JSON_TYPE_BY_MARKER, last_marker).alias("json_type"),
        )

    return F.transform(F.array_distinct(keys), infer_field_type)


def _parse_json_map(json_text: Column) -> Column:
    return F.from_json(json_text, "map<string, string>", _PARSER_OPTIONS)
