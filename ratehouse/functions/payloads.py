"""Strict parsing of a series file: one JSON array of ``{"data": ..., "valor": ...}`` objects.

Uses Spark's JSON parser with two workarounds. First, the parser stops after the first value and
accepts trailing text, so the payload is wrapped in an envelope ending in a checksum field (``seal``)
that must also be parsed. Second, it normalizes numbers (``0.350`` becomes ``0.35``) and drops the
quotes that distinguish strings from other values. Where that matters, scalars are type-tagged before
parsing: strings as ``"|text"`` and numbers as ``"literal|"``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source record fields: the date and the value.
RECORD_FIELDS = ("data", "valor")

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Match an unterminated string to the end of input to avoid rescanning from each quote inside it.
_SCALAR_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})(?:"|\\?\z)|({_NUMBER_PATTERN})(?!\s*+:)'
)
_TAGGED_SCALAR_PATTERN = rf'"({_NUMBER_PATTERN})\|"|(")\|({_STRING_BODY_PATTERN}")'
_UNQUOTED_FIELD_PATTERN = r':\s*+[^"]'
_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"


def parse_records(payload: Column) -> Column:
    """Extract ``data`` and ``valor`` as strings from each element; non-object elements become null.

    Returns null unless the payload is exactly one valid JSON array.
    """
    fast_path = F.when(_has_only_strings(payload), _parse_untagged_records(payload))
    return F.coalesce(
        fast_path, F.transform(_parse_tagged_elements(payload), _parse_tagged_record)
    )


def infer_element_schemas(payload: Column) -> Column:
    """Return each element's top-level field ``names`` and JSON ``types``, including duplicate keys.

    Both are null for non-object elements. Returns null unless the payload is exactly one valid
    JSON array.
    """

    def infer_untagged_schema(fields: Column) -> Column:
        types = F.array_repeat(F.lit("string"), F.size(fields))
        return F.struct(F.map_keys(fields).alias("names"), types.alias("types"))

    def infer_tagged_schema(fields: Column) -> Column:
        names = F.transform(F.map_keys(fields), lambda name: F.substr(name, F.lit(2)))
        types = F.transform(F.map_values(fields), _infer_json_type)
        return F.struct(names.alias("names"), types.alias("types"))

    def parse_as_map(element: Column) -> Column:
        return F.when(
            element.startswith("{"), F.from_json(element, "map<string,string>")
        )

    untagged = F.when(
        _has_only_strings(payload),
        _parse_strict_json(payload, "array<map<string,string>>"),
    )
    tagged = F.transform(_parse_tagged_elements(payload), parse_as_map)
    return F.coalesce(
        F.transform(untagged, infer_untagged_schema),
        F.transform(tagged, infer_tagged_schema),
    )


def shape(payload: Column) -> Column:
    """Validate the payload's structure.

    Returns a struct of ``verdict``, ``item_count``, ``bad_index`` and ``missing_fields``. Only
    payloads that fail the fast completeness check are validated element by element.
    """

    def accept_if_complete(records: Column) -> Column:
        return F.when(
            _has_required_fields(records),
            _build_validation_result(F.lit("ok"), F.size(records)),
        )

    def validate_array(items: Column) -> Column:
        errors = F.array_compact(
            F.transform(
                items, lambda item, index: _validate_element(item, index, items)
            )
        )
        verdict = F.when(F.size(items) == 0, "empty_list").otherwise("ok")
        result = F.coalesce(
            F.get(errors, 0), _build_validation_result(verdict, F.size(items))
        )
        return F.when(items.isNotNull(), result)

    parse_error = (
        F.when(payload.isNull(), "missing_file")
        .when(payload.rlike(_BLANK_PATTERN), "empty_file")
        .when(_parse_as_singleton_array(payload, "string").isNull(), "invalid_json")
        .otherwise("not_a_list")
    )
    return F.coalesce(
        _let(_parse_untagged_records(payload), accept_if_complete),
        _let(_parse_tagged_elements(payload), validate_array),
        _build_validation_result(parse_error),
    )


def _has_only_strings(payload: Column) -> Column:
    """Return whether all field values are guaranteed to be strings, so tagging can be skipped."""
    return ~payload.rlike(_UNQUOTED_FIELD_PATTERN)


def _parse_tagged_elements(payload: Column) -> Column:
    """Return each element as type-tagged JSON; null unless the payload is one valid JSON array."""
    return _parse_strict_json(
        F.regexp_replace(payload, _SCALAR_PATTERN, '"$2|$1"'), "array<string>"
    )


def _infer_json_type(tagged: Column) -> Column:
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith("|"), "string")
        .when(tagged.startswith("{"), "object")
        .when(tagged.startswith("["), "array")
        .when(tagged.endswith("|"), "number")
        .otherwise("boolean")
    )


def _has_required_fields(records: Column) -> Column:
    """Return whether the array is non-empty and both fields are non-null in every record."""
    all_complete = F.forall(
        records, lambda record: record.data.isNotNull() & record.valor.isNotNull()
    )
    return (F.size(records) > 0) & all_complete


def _validate_element(item: Column, index: Column, items: Column) -> Column:
    missing_keys = F.array_except(
        F.lit([f"|{name}" for name in RECORD_FIELDS]), F.json_object_keys(item)
    )
    missing_fields = F.translate(F.array_join(missing_keys, ","), "|", "")
    field_error = F.when(
        missing_fields != "",
        _build_validation_result(
            F.lit("missing_field"), F.size(items), index, missing_fields
        ),
    )
    type_error = _build_validation_result(
        F.lit("item_not_object"), F.size(items), index
    )
    return F.when(item.startswith("{"), field_error).otherwise(type_error)


def _build_validation_result(
    verdict: Column,
    item_count: Column | None = None,
    bad_index: Column | None = None,
    missing_fields: Column | None = None,
) -> Column:
    return F.struct(
        verdict, F.lit(item_count), F.lit(bad_index), F.lit(missing_fields)
    ).cast(
        "struct<verdict:string, item_count:int, bad_index:int, missing_fields:string>"
    )


def _parse_untagged_records(payload: Column) -> Column:
    return _parse_strict_json(payload, "array<struct<data:string, valor:string>>")


def _parse_tagged_record(element: Column) -> Column:
    def untag_fields(fields: Column) -> Column:
        return F.struct(
            *(
                _strip_type_tags(fields[f"|{name}"]).alias(name)
                for name in RECORD_FIELDS
            )
        )

    fields = F.from_json(element, "`|data` string, `|valor` string")
    return F.when(element.startswith("{"), _let(fields, untag_fields))


def _strip_type_tags(value: Column) -> Column:
    return (
        F.when(value.startswith("|"), F.substr(value, F.lit(2)))
        .when(value.endswith("|"), F.substring_index(value, "|", 1))
        .otherwise(F.regexp_replace(value, _TAGGED_SCALAR_PATTERN, "$1$2$3"))
    )


def _parse_strict_json(text: Column, data_type: str) -> Column:
    return _parse_as_singleton_array(text, data_type)[0]


def _parse_as_singleton_array(text: Column, data_type: str) -> Column:
    """Parse ``text`` into a one-element array; null unless it is exactly one ``data_type`` value."""
    checksum = F.xxhash64(text).cast("string")
    envelope_json = F.concat(
        F.lit('{"body":['), text, F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parsed = F.from_json(
        envelope_json,
        f"body array<{data_type}>, seal string, corrupt string",
        _JSON_OPTIONS,
    )

    def unwrap_if_valid(envelope: Column) -> Column:
        is_valid = envelope.corrupt.isNull() & (envelope.seal == checksum)
        return F.when(is_valid & (F.size(envelope.body) == 1), envelope.body)

    return _let(parsed, unwrap_if_valid)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if it is used repeatedly."""
    return F.transform(F.array(value), func)[0]
