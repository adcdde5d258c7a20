"""Parsing and serialization for the wire format: one UTF-8 JSON object per record."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from kerbflow.functions.expressions import map_literal_lookup
from kerbflow.functions.geo import is_number_array

# Serialized event time: UTC, microsecond precision, no zone suffix.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Field of a parsed payload that is non-null if the payload, or any value in it, failed to parse.
CORRUPT_RECORD_COLUMN = "_kerbflow_fault"
# Prefix that marks strings; no other JSON value starts with this letter.
STRING_TAG = "s"
_JSON_TYPE_BY_FIRST_CHAR = {
    STRING_TAG: "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}

# By default, the parser treats payloads with very long strings or numbers, or deep nesting, as malformed.
_UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {
    "timestampFormat": WIRE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}
_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_TIME_WITHOUT_SECONDS_PATTERN = rf"\A(.{{10}}[T ]\d\d:\d\d)({_ZONE_OFFSET_PATTERN}?)\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# A number at the end of the input may be truncated, so it only matches if a comma follows.
_COMPLETE_MEMBER_PATTERN = rf"\s*+{_JSON_STRING_PATTERN}\s*+:\s*+(?:{_JSON_STRING_PATTERN}|\[[^\[\]\"]*+\]|[\w.+-]++(?=\s*+,))\s*+"
_COMPLETE_MEMBERS_PATTERN = (
    rf"\A\s*+\{{{_COMPLETE_MEMBER_PATTERN}(?:,{_COMPLETE_MEMBER_PATTERN})*+"
)


def parse_json(text: Column, schema: DataType | str, **options: str) -> Column:
    """Call `from_json` with the parser's size and nesting limits lifted."""
    return F.from_json(text, schema, _UNLIMITED_JSON_OPTIONS | options)


def parse_fields(payload: Column, field_types: Mapping[str, DataType]) -> Column:
    """Parse payload bytes into a struct of the given fields and CORRUPT_RECORD_COLUMN. Null for null or blank input."""
    schema = StructType(
        [
            StructField(name, data_type)
            for name, data_type in {
                **field_types,
                CORRUPT_RECORD_COLUMN: StringType(),
            }.items()
        ]
    )
    return parse_json(payload.cast("string"), schema, **_READ_OPTIONS)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 date-time string as a timestamp, assuming UTC if it has no offset. Null if invalid.

    A plain cast would use the session time zone, and would fill in today's date for "12:30".
    """

    def ensure_zone_offset(time_str: Column) -> Column:
        with_utc_suffix = F.when(
            time_str.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(time_str, F.lit("Z"))
        )
        return with_utc_suffix.when(
            time_str.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), time_str
        )

    with_seconds = F.regexp_replace(text, _TIME_WITHOUT_SECONDS_PATTERN, "$1:00$2")
    return F.coalesce(
        ensure_zone_offset(text), ensure_zone_offset(with_seconds)
    ).try_cast("timestamp")


def parse_complete_members(text: Column) -> Column:
    """Parse a JSON object into a string map. If it is truncated, recover the leading complete, flat members."""
    repaired = F.concat(
        F.regexp_extract(text, _COMPLETE_MEMBERS_PATTERN, 0), F.lit("}")
    )
    return F.coalesce(
        parse_json(text, "map<string,string>"),
        parse_json(repaired, "map<string,string>"),
    )


def _tag_strings(payload: Column) -> Column:
    """Prefix every string in the payload, including keys, with STRING_TAG.

    Parsing a value as a string never fails, but loses the distinction between 12 and "12". The tag preserves it.
    """
    return F.regexp_replace(
        payload.cast("string"), _JSON_STRING_PATTERN, f'"{STRING_TAG}$1"'
    )


def parse_tagged_members(payload: Column) -> Column:
    """Parse a payload into a map of tagged keys and values, keeping duplicate keys. Null if not a JSON object."""
    return parse_json(
        _tag_strings(payload), "map<string,string>", allowSingleQuotes="false"
    )


def parse_tagged_fields(payload: Column, names: Sequence[str]) -> Column:
    """Parse the named fields of a payload into a struct of tagged values, keeping the last value of a duplicate key.

    Any value can be parsed as a string, so CORRUPT_RECORD_COLUMN is set only if the payload is not a JSON object.
    """
    fields = parse_fields(
        _tag_strings(payload), {STRING_TAG + name: StringType() for name in names}
    )
    return fields.cast(
        StructType(
            [
                StructField(name, StringType())
                for name in (*names, CORRUPT_RECORD_COLUMN)
            ]
        )
    )


def longest_string_bytes(payload: Column) -> Column:
    """Return the UTF-8 byte length of the payload's longest top-level string value, or null if there is none."""
    strings = F.filter(
        F.map_values(parse_tagged_members(payload)),
        lambda text: _first_char(text) == STRING_TAG,
    )
    return F.array_max(
        F.transform(strings, lambda text: F.octet_length(text) - len(STRING_TAG))
    )


def json_type(tagged_value: Column) -> Column:
    """Return the JSON type name of a tagged value."""
    type_name = map_literal_lookup(_first_char(tagged_value), _JSON_TYPE_BY_FIRST_CHAR)
    return F.when(tagged_value.isNull(), "null").otherwise(
        F.coalesce(type_name, F.lit("number"))
    )


def is_type_mismatch(tagged_value: Column, data_type: NumericType) -> Column:
    """Check whether a value is present but incompatible with the given numeric type. Never null."""
    if isinstance(data_type, IntegerType):
        return tagged_value.isNotNull() & tagged_value.try_cast("int").isNull()
    return _first_char(tagged_value).isin(*_JSON_TYPE_BY_FIRST_CHAR).eqNullSafe(True)


def _first_char(text: Column) -> Column:
    return F.substring(text, 1, 1)


def _raw_json_member(name: str, json_text: Column) -> Column:
    return F.concat(F.lit(f'"{name}":'), json_text)


def array_location_member(location: Column) -> Column:
    """Serialize an array of doubles as the payload's `location` member."""
    elements = F.array_join(location.cast("array<string>"), ",", "null")
    return _raw_json_member("location", F.concat(F.lit("["), elements, F.lit("]")))


def text_location_member(location: Column) -> Column:
    """Serialize landed text as the payload's `location` member: numeric arrays as is, anything else as a string."""
    as_string = F.btrim(F.to_json(F.array(location)), F.lit("[]"))
    json_text = F.when(is_number_array(location), location).when(
        location.isNotNull(), as_string
    )
    return _raw_json_member("location", json_text)


def to_payload(
    schema: StructType, overrides: Mapping[str, Column], location_member: Column
) -> Column:
    """Serialize a record's non-null fields as UTF-8 JSON. Fields not in `overrides` come from same-named columns.

    Numbers bypass `to_json`, which would quote NaN and so turn it into a string for other consumers.
    """
    quoted_fields, raw_members = {}, [location_member]
    for field in schema:
        value = overrides.get(field.name, F.col(field.name))
        if isinstance(field.dataType, NumericType):
            raw_members.append(_raw_json_member(field.name, value.cast("string")))
        elif field.name != "location":
            quoted_fields[field.name] = value

    # Strip the braces from the binary form to avoid scanning every character of the string.
    json_bytes = F.to_json(
        F.struct(*(value.alias(name) for name, value in quoted_fields.items())),
        _WRITE_OPTIONS,
    ).cast("binary")
    quoted_members = F.substr(json_bytes, F.lit(2), F.length(json_bytes) - 2).cast(
        "string"
    )
    members = F.concat_ws(",", F.nullif(quoted_members, F.lit("")), *raw_members)
    return F.concat(F.lit("{"), members, F.lit("}")).cast("binary")
