"""Column expressions for strings, numbers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def count_true(conditions: list[Column]) -> Column:
    """Count how many conditions are true for each row."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of a group's non-null values, or null if there are none."""
    weight = weight.cast("double")
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint; anything else, including whitespace padding, returns null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double; unlike a cast, return null for padded input, `NaN` and `1d`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def decode_utf8(payload: Column) -> Column:
    """Decode a message body as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def match_key(text: Column) -> Column:
    """Build a join key by normalizing Unicode form, case and whitespace, preserving accents and punctuation."""
    # Spark has no NFC function, but bundles ICU for its collations.
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    # The UNICODE collation lowercases using the root locale, regardless of the executor locale.
    lowercased = F.collate(F.lower(F.collate(nfc_text, "UNICODE")), "UTF8_BINARY")
    return F.when(
        text.isNotNull(), F.trim(F.regexp_replace(lowercased, r"[ \t\r\n]+", " "))
    )


def period_number(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_date(timestamp: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(period_number(timestamp, DAY_MICROS).cast("int"))
