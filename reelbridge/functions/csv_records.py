"""Strict parsing of individual CSV records, since `from_csv` repairs malformed input instead of rejecting it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelbridge.functions.scalars import parse_decimal, parse_integer

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and stopping at the first malformed field."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def is_fully_parsed(record: Column, fields: Column) -> Column:
    """Return whether `split_raw_fields` consumed the entire record."""
    return F.array_join(fields, ",") == record


def parse_field(raw: Column, sql_type: str) -> Column:
    """Parse a raw field as `string`, `bigint` or `double`; an unquoted empty field is null."""
    unquoted = F.replace(
        F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(raw.startswith('"'), unquoted).when(raw != "", raw)
    if sql_type == "string":
        return text
    return parse_integer(text) if sql_type == "bigint" else parse_decimal(text)


def is_empty(raw: Column) -> Column:
    """Return whether a raw field is empty, quoted or not."""
    return raw.isin("", '""')
