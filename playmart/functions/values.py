"""Column expressions for strings, numbers and identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnan,
    lit,
    lower,
    md5,
    substring,
    trim,
    when,
)

from playmart.functions.instants import epoch_micros


def has_text(column: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def normalize_text(column: str) -> Column:
    """Trim and lowercase a string so comparisons ignore surrounding spaces and case."""
    return lower(trim(column))


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark treats NaN as equal to itself and greater than any number."""
    return when(~isnan(column), col(column))


def is_positive_finite(column: str) -> Column:
    """Return whether a number is positive and neither infinite nor NaN."""
    return (col(column) > 0) & (col(column) < float("inf"))


def parse_unsigned_bigint(column: str) -> Column:
    """Parse 1 to 18 ASCII digits, which always fit in a bigint; return null for other strings."""
    return when(col(column).rlike(r"\A[0-9]{1,18}\z"), col(column).try_cast("bigint"))


def key_to_string(column: str, data_type: str) -> Column:
    """Cast a key to a string: numbers in plain decimal and timestamps as epoch microseconds."""
    value = epoch_micros(column) if data_type == "timestamp_ntz" else col(column)
    return value.cast("string")


def deterministic_uuid(name: Column) -> Column:
    """Return a version 3 UUID derived only from `name`, so it is stable across task retries."""
    digest = md5(name)
    return concat_ws(
        "-",
        substring(digest, 1, 8),
        substring(digest, 9, 4),
        concat(lit("3"), substring(digest, 14, 3)),
        concat(lit("8"), substring(digest, 18, 3)),
        substring(digest, 21, 12),
    )
