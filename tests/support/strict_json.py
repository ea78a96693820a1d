"""Strict JSON parsing and field extraction in pure Python, independent of Spark's parser."""

import json
import math
import re

MISSING = object()

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _reject_duplicate_keys(pairs):
    if len(dict(pairs)) != len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(constant):
    raise ValueError(constant)


def load(text):
    """Parse a string or bytes into a dict. Return None unless the entire input is a valid JSON object."""
    if isinstance(text, bytes):
        text = text.decode(errors="replace")
    try:
        value = json.loads(
            text or "",
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def at(value, path):
    for key in path.split("."):
        value = value.get(key, MISSING) if isinstance(value, dict) else MISSING
    return value


def is_null_or_missing(value):
    return value is None or value is MISSING


def string(value):
    return value if isinstance(value, str) else None


def double(value):
    return float(value) if type(value) in (int, float) else None


def bigint(value):
    is_integral = type(value) is int or (type(value) is float and value.is_integer())
    return int(value) if is_integral and -(2**63) <= value < 2**63 else None


def cast_value(value, sql_type):
    return {"string": string, "double": double, "bigint": bigint}[sql_type](value)


def coerce_number(value):
    number = (
        float(value)
        if isinstance(value, str) and DECIMAL.fullmatch(value)
        else double(value)
    )
    return number if number is not None and math.isfinite(number) else None


def coerce_text(value):
    if is_null_or_missing(value):
        return None
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def as_list(value):
    return (
        []
        if is_null_or_missing(value)
        else value if isinstance(value, list) else [value]
    )


def movie_id(doc):
    return string(at(doc, "_id.$oid"))


def hex_id(doc):
    return (
        movie_id(doc) if re.fullmatch("[0-9a-fA-F]{24}", movie_id(doc) or "") else None
    )


def title(doc):
    return string(at(doc, "title"))


def lead_actor(doc):
    cast = at(doc, "cast")
    return string(cast[0]) if isinstance(cast, list) and cast else None
