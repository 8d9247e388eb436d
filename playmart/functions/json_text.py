"""Strict JSON Lines parsing, where each line must be exactly one JSON object.

Spark's parser stops after the first value and ignores trailing content, so it would silently drop
the second of two concatenated records. Each line is therefore parsed as the first element of an
array whose second element is a marker, which is found only if the line was one complete value. The
marker holds the line's own hash, so the input cannot spoof it.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from playmart.schema import to_ddl

_END_OF_LINE_MARKER = "_end_of_line_"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_UNICODE_QUOTE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\u0022"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the start of a number that Spark may have reformatted, such as 1.50 read as "1.5".
_REFORMATTED_NUMBER_PATTERN = r'\A(?:-?[0-9]++\.|0\z|"?-?Infinity)'
# Maps each type code in a `shape` signature to its JSON type.
_JSON_TYPES = {
    "n": "null",
    "t": "boolean",
    "0": "number",
    " ": "string",
    "[": "array",
    "{": "object",
}


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def _parse_single_value(
    line: Column, item_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    line_hash = xxhash64(line).cast("string")
    wrapped_json = concat(
        lit('{"items":['),
        line,
        lit(f',{{"{_END_OF_LINE_MARKER}":"'),
        line_hash,
        lit('"}]}'),
    )
    envelope = from_json(
        wrapped_json, f"items array<{item_type}>, unparsed string", _STRICT_JSON_OPTIONS
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed["items"]
        is_well_formed = parsed["unparsed"].isNull() & (size(items) == 2)
        return when(
            is_well_formed & (get(items, 1)[_END_OF_LINE_MARKER] == line_hash),
            postprocess(get(items, 0)),
        )

    # Bind the result to a lambda argument so the line is parsed once, however often it is used.
    return transform(array(envelope), unwrap)[0]


def parse_object(line: Column, fields: Mapping[str, str]) -> Column:
    """Parse a line into a struct of `fields`, or null unless it is one object matching the schema.

    Missing fields are null, unknown fields are ignored, and numbers in string fields keep their
    original formatting. A line is parsed twice only if Spark may have reformatted such a number.
    """
    record_type = f"struct<{to_ddl({**fields, _END_OF_LINE_MARKER: 'string'})}>"
    string_fields = [
        name for name, data_type in fields.items() if data_type == "string"
    ]
    if not string_fields:
        return _parse_single_value(line, record_type, lambda record: record)

    def preserve_number_format(record: Column) -> Column:
        needs_reparse = reduce(
            or_,
            (record[name].rlike(_REFORMATTED_NUMBER_PATTERN) for name in string_fields),
        )
        reparsed = _parse_single_value(
            _quote_numeric_fields(line, string_fields), record_type, lambda x: x
        )
        return when(needs_reparse, reparsed).otherwise(record)

    return _parse_single_value(line, record_type, preserve_number_format)


def _quote_numeric_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Quote the numeric values of the given fields, even if their names use Unicode escapes."""
    name_patterns = (
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in field_names
    )
    pattern = (
        rf'("(?:{"|".join(name_patterns)})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])'
    )
    return regexp_replace(line, pattern, '$1"$2"')


def shape(line: Column) -> Column:
    """Return a line's schema signature, or null if the line is not a JSON object.

    Lines have the same signature if their top-level fields have the same names and types in the
    same order. Use `field_types` to decode a signature.
    """
    # Parsed as strings, "12" and 12 are identical. Adding a space after every quote does not affect
    # validity and makes each string start with a space, so a value's first character gives its type.
    normalized_quotes = regexp_replace(line, _UNICODE_QUOTE_PATTERN, r'$1\\"')
    normalized_line = when(line.contains(r"\u0022"), normalized_quotes).otherwise(line)
    padded_line = replace(normalized_line, lit('"'), lit('" '))

    def build_signature(fields: Column) -> Column:
        first_chars = transform(
            map_values(fields), lambda value: substring(value, 1, 1)
        )
        type_codes = translate(
            array_join(first_chars, "", "n"), "f-123456789", "t0000000000"
        )
        return struct(map_keys(fields).alias("names"), type_codes.alias("kinds"))

    return _parse_single_value(padded_line, "map<string,string>", build_signature)


def field_types(signature: Column) -> Column:
    """Decode a `shape` signature into (name, json_type) structs, keeping the last one per name."""
    names = signature["names"]
    json_types = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )

    def decode_field(padded_name: Column, index: Column) -> Column:
        name = replace(substr(padded_name, lit(2)), lit('" '), lit('"'))
        json_type = json_types[substring(signature["kinds"], index + 1, 1)]
        is_last = ~array_contains(F.slice(names, index + 2, size(names)), padded_name)
        return when(is_last, struct(name.alias("name"), json_type.alias("json_type")))

    return array_compact(transform(names, decode_field))
