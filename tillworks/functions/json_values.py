"""Lossless parsing of semi-structured JSON.

Most objects can be parsed once into a variant: see ``parse_object_variant`` and ``explode_object``. The rest of
this module handles arbitrary documents using ``from_json``.

By default ``from_json`` ignores text after the first value, round-trips numbers through a double
(10000000.5 becomes 1.00000005E7) and can't distinguish an object from a string that contains one. So a document
is first validated with ``is_object`` or ``is_array``, then passed through ``preserve_scalars``. After
that ``object_entries``, ``array_elements`` and ``object_fields`` extract values whose first character identifies
their type: a brace, a bracket, a quote, or else the original text of a number or literal.

The parser's limits on key length and nesting depth aren't configurable, so large documents that it rejects are
reparsed by ``json_fallback``. Only those documents leave the JVM: see ``parse_with_fallback``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.functions import json_fallback

_UNLIMITED_PARSER_OPTIONS = {
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
# The parser rejects more than 1,000 nesting levels, and keys longer than 50,000 characters.
_SAFE_LEVELS, _SAFE_BYTES = 950, 50_000

# A variant loses the sign of negative zero, exponent notation, and zeros after the second decimal place.
_LOSSY_NUMBER_PATTERN = r":\s*+(?:-0|-?[0-9]++(?:\.[0-9]{3}|(?:\.[0-9]++)?[eE]))"

# Possessive quantifiers keep matching linear and avoid stack overflows on long documents.
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_TAIL}\s*+:)*+")({_STRING_TAIL})'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_TAIL})*+)([0-9-][0-9.eE+-]*+)'


def starts_with_object(document: Column) -> Column:
    return document.rlike(r"\A\s*\{")


def may_exceed_limits(document: Column) -> Column:
    """Return whether a document's size or bracket count could make the parser reject it even if well-formed."""
    size = F.octet_length(document)
    return (size > _SAFE_BYTES) | (size > _SAFE_LEVELS) & (
        F.regexp_count(document, F.lit(r"[\[{]")) > _SAFE_LEVELS
    )


def parse_object_variant(document: Column) -> Column:
    """Parse a well-formed JSON object into a variant. Return null for other text, or if parsing would be lossy.

    Parsing is lossy for duplicate keys, for documents that exceed the parser's limits, and for numeric fields
    that would be read back as a different kind of number.
    """

    def unwrap_value(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _sentinel(
            document
        )
        return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))

    # Bind the variant to a lambda argument so that it is parsed only once.
    parsed = F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(document))), unwrap_value
    )[0]
    return F.when(
        starts_with_object(document) & ~document.rlike(_LOSSY_NUMBER_PATTERN), parsed
    )


def explode_object(
    rows: DataFrame, column: str, key_column: str, value_column: str
) -> DataFrame:
    """Explode a variant column into one key/value row per object entry. Non-object values produce no rows."""
    entries = rows.sparkSession.tvf.variant_explode(F.col(column).outer())
    exploded = rows.lateralJoin(entries).where(F.col("key").isNotNull())
    return exploded.select(
        *rows.drop(column).columns,
        F.col("key").alias(key_column),
        F.col("value").alias(value_column),
    )


def _sentinel(document: Column) -> Column:
    return F.xxhash64(document).cast("string")


def _wrap_with_sentinel(document: Column) -> Column:
    """Wrap text in a JSON array whose second element is the sentinel only if the text is one well-formed value."""
    return F.concat(F.lit("["), document, F.lit(","), _sentinel(document), F.lit("]"))


def _is_single_json_value(document: Column) -> Column:
    values = F.from_json(
        _wrap_with_sentinel(document), "array<string>", _STRICT_PARSER_OPTIONS
    )
    return F.slice(values, 2, 2).eqNullSafe(F.array(_sentinel(document)))


def _is_rejected_by_parser(document: Column) -> Column:
    return (
        document.isNotNull()
        & may_exceed_limits(document)
        & ~_is_single_json_value(document)
    )


def _rewrite_rejected_document(document: Column) -> Column:
    """Rewrite a well-formed but rejected document to fit the parser's limits; return null for any other."""
    rejected = F.when(_is_rejected_by_parser(document), document)
    return F.arrow_udf(json_fallback.within_limits, StringType())(
        F.make_valid_utf8(rejected)
    )


def parse_with_fallback(
    rows: DataFrame, column: str, parse: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply the row-wise ``parse(rows, within_limits)`` separately to rejected documents and the rest, then union.

    Only rows that need the fallback go through a Python UDF. If there are none, the plan omits the UDF.
    """
    is_rejected = _is_rejected_by_parser(F.col(column))
    if rows.where(is_rejected).isEmpty():
        return parse(rows, True)
    return parse(rows.where(~is_rejected), True).unionByName(
        parse(rows.where(is_rejected), False)
    )


def is_object(document: Column, *, within_limits: bool = False) -> Column:
    """Return whether the whole text is a valid JSON object; false for null. ``within_limits`` skips the Python UDF."""
    return starts_with_object(document) & _is_well_formed(document, within_limits)


def is_array(document: Column, *, within_limits: bool = False) -> Column:
    """Return whether the whole text is a valid JSON array; false for null. ``within_limits`` skips the Python UDF."""
    return document.rlike(r"\A\s*\[") & _is_well_formed(document, within_limits)


def _is_well_formed(document: Column, within_limits: bool) -> Column:
    is_valid_in_fallback = (
        F.lit(False)
        if within_limits
        else _rewrite_rejected_document(document).isNotNull()
    )
    return _is_single_json_value(document) | is_valid_in_fallback


def preserve_scalars(document: Column, *, within_limits: bool = False) -> Column:
    """Rewrite a well-formed document so that parsed strings keep their opening quote and numbers their exact text."""
    marked = F.regexp_replace(
        F.regexp_replace(document, _NEXT_STRING_VALUE, r'$1\\"$2'),
        _NEXT_NUMBER,
        '$1"$2"',
    )
    return (
        marked
        if within_limits
        else F.coalesce(_rewrite_rejected_document(document), marked)
    )


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, in order."""
    return F.from_json(value, "array<string>", _UNLIMITED_PARSER_OPTIONS)


def object_fields(value: Column, *names: str) -> Column:
    """Return the named fields of a JSON object as a struct; all fields are null for non-objects."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return F.from_json(
        F.when(value.startswith("{"), value), schema, _UNLIMITED_PARSER_OPTIONS
    )


def object_entries(value: Column) -> Column:
    """Return the (key, value) entries of a JSON object, or null for non-objects. Duplicate keys keep the last value."""

    def unbox_entry(entry: Column, index: Column) -> Column:
        is_boxed = entry["value"].startswith(json_fallback.BOXED_MEMBER)
        box = array_elements(entry["value"])
        key = F.when(is_boxed, box[1]).otherwise(entry["key"])
        return F.struct(
            key.alias("key"),
            index,
            F.when(is_boxed, box[2]).otherwise(entry["value"]).alias("value"),
        )

    sorted_entries = F.sort_array(
        F.transform(
            F.map_entries(
                F.from_json(value, "map<string,string>", _UNLIMITED_PARSER_OPTIONS)
            ),
            unbox_entry,
        )
    )

    def deduplicate_keys(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
        )
        return F.transform(
            deduplicated,
            lambda entry: F.struct(
                entry["key"].alias("key"), entry["value"].alias("value")
            ),
        )

    # Bind the sorted entries to a lambda argument to parse and sort once, not once per entry.
    return F.transform(F.array(sorted_entries), deduplicate_keys)[0]


def string_text(value: Column) -> Column:
    """Return the text of a string value, or null for any other type."""
    return F.when(value.startswith('"'), F.substr(value, F.lit(2)))


def scalar_matching(value: Column, pattern: str) -> Column:
    """Return the text of a string or number if it fully matches ``pattern``, otherwise null."""
    return F.when(
        value.rlike(rf'\A"?(?:{pattern})\z'), F.coalesce(string_text(value), value)
    )
