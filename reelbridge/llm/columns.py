"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of a string or binary column."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1 that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element reevaluation inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in log n passes (Hillis and Steele, 1986); appending would copy O(n^2) values."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            add_shifted,
        )

    return bind(numbers, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
