"""Column expressions for JSON variants and raw JSON text.

A missing value is SQL null, while JSON `null` is a distinct variant value; the `is_*` predicates never return
null. The `as_*` functions do not coerce types, whereas a cast would turn `300` into `"300"` and `true` into 1.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbridge.functions.scalars import finite_or_null, parse_decimal

_OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"

# Matches JSON text up to and including the next bracket or comma that is not inside a string.
_NEXT_DELIMITER_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++)*+[{}\[\],]'


def at(value: Column, path: str) -> Column:
    """Return the value at a case-sensitive path such as `imdb.rating` or `cast[0]`."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def members(value: Column) -> Column:
    """Return a JSON object's members as a map, or null for any other value."""
    return value.try_cast("map<string,variant>")


def array_elements(value: Column) -> Column:
    """Return a JSON array's elements, or null for any other value."""
    return value.try_cast("array<variant>")


def is_blank(value: Column) -> Column:
    """Check whether a value is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def as_string(value: Column) -> Column:
    """Read a JSON string, returning null for any other value."""
    return F.when(is_string(value), value.try_cast("string"))


def as_double(value: Column) -> Column:
    """Read any JSON number as a double."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_int(value: Column) -> Column:
    """Read an integer literal that fits in 32 bits; `1999.0` returns null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_bigint(value: Column) -> Column:
    """Read a whole number that fits in 64 bits, regardless of notation."""
    variant_type = F.schema_of_variant(value)
    double_value = value.try_cast("double")
    is_whole_double = (
        (variant_type == "DOUBLE") & (double_value % 1 == 0) & (double_value < 2.0**63)
    )
    is_whole_decimal = variant_type.endswith(",0)")
    return F.when(
        (variant_type == "BIGINT") | is_whole_decimal | is_whole_double,
        value.try_cast("bigint"),
    )


def as_type(value: Column, sql_type: str) -> Column:
    """Read a value as `string`, `double`, `int` or `bigint`."""
    readers = {
        "string": as_string,
        "double": as_double,
        "int": as_int,
        "bigint": as_bigint,
    }
    return readers[sql_type](value)


def object_id(document: Column) -> Column:
    """Return a document's `_id` as 24 hex digits, or null if it is not a valid ObjectId."""
    oid = as_string(at(document, "_id.$oid"))
    return F.when(oid.rlike(_OBJECT_ID_PATTERN), oid)


def coerce_number(value: Column) -> Column:
    """Read a JSON number or numeric string as a finite double."""
    parsed = parse_decimal(value.try_cast("string"))
    return F.when(is_string(value), parsed).otherwise(finite_or_null(as_double(value)))


def coerce_text(document: Column, text: Column, key: str) -> Column:
    """Read a member as text: strings unchanged, missing or null values as null, and others as compact JSON.

    Non-strings are extracted from the raw `text`, since a variant sorts keys and drops a trailing `.0`.
    """
    value = at(document, key)
    compact_json = F.get_json_object(text, f"$.{key}")
    return F.when(is_string(value), value.try_cast("string")).when(
        ~is_blank(value), compact_json
    )


def json_object(*columns: Column | str) -> Column:
    """Serialize columns as a single-line JSON object, preserving order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def to_single_line(text: Column) -> Column:
    """Replace line breaks in JSON text with tabs.

    A tab is legal exactly where a raw line break is, so valid JSON keeps its value and malformed JSON
    stays malformed.
    """
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )


def with_member(document: Column, text: Column, key: str, value: Column) -> Column:
    """Add or replace a top-level member in a JSON object's text.

    The text is edited directly, since reserializing the variant would reformat the other members, for
    example by dropping the `.0` of a double.
    """
    encoded = json_object(value.alias(key))
    member = F.substr(encoded, F.lit(2), F.length(encoded) - 2)
    unclosed_text = F.left(
        text, F.length(text) - F.length(F.substring_index(text, "}", -1)) - 1
    )
    appended = F.concat(
        unclosed_text, F.when(text.contains('"'), ",").otherwise(""), member, F.lit("}")
    )
    replaced = _splice_member(
        text, key, lambda prefix, suffix: F.concat(prefix, member, suffix)
    )
    return F.when(at(document, key).isNull(), appended).otherwise(replaced)


def without_member(text: Column, key: str) -> Column:
    """Remove a top-level member from a JSON object's text. The key must be present."""

    def concat_remaining(prefix: Column, suffix: Column) -> Column:
        return F.when(
            suffix.startswith(","), F.concat(prefix, F.substr(suffix, F.lit(2)))
        ).otherwise(F.concat(F.rtrim(prefix, F.lit(",")), suffix))

    return _splice_member(text, key, concat_remaining)


def _splice_member(
    text: Column, key: str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to the text before and after a top-level member; the suffix starts at the `,` or `}`."""
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )

    def consume_token(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        offset = state["read"] + F.length(token)
        is_top_level = state["depth"] == 1
        start = F.coalesce(
            state["start"],
            F.when(is_top_level & token.rlike(rf'^\s*"{key_pattern}"'), state["read"]),
        )
        stop = F.coalesce(
            state["stop"],
            F.when(is_top_level & delimiter.isin(",", "}") & start.isNotNull(), offset),
        )
        depth = state["depth"] + F.when(delimiter == ",", 0).when(
            delimiter.isin("{", "["), 1
        ).otherwise(-1)
        return F.struct(
            depth.alias("depth"),
            offset.alias("read"),
            start.alias("start"),
            stop.alias("stop"),
        )

    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_NEXT_DELIMITER_PATTERN), 0),
        F.expr("struct(0 AS depth, 0 AS read, int(NULL) AS start, int(NULL) AS stop)"),
        consume_token,
        lambda state: combine(
            F.left(text, state["start"]), F.substr(text, state["stop"])
        ),
    )
