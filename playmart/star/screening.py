"""Conform feed rows to the warehouse schema and split them into valid and quarantined rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from playmart.operators.constraints import first_violated_rule, row_rules
from playmart.schema import POSITION_COLUMNS, Feed, Table


def validate_rows(
    df: DataFrame, feed: Feed, columns: Mapping[str, Column], tables: Sequence[Table]
) -> DataFrame:
    """Compute the warehouse `columns` and validate them against the constraints of `tables`.

    A malformed or invalid row gets a `reason` and keeps its `raw_line` or `original` fields for
    `get_quarantine_rows`. All three are null for a valid row. Blank lines are dropped.
    """
    if "fault" not in df.columns:
        null_string = lit(None).cast("string")
        df = df.withColumns({"fault": null_string, "raw_line": null_string})
    conformed_df = df.filter(~col("fault").eqNullSafe("blank")).select(
        *POSITION_COLUMNS,
        *(expr.alias(name) for name, expr in columns.items()),
        "fault",
        "raw_line",
        struct(*(col(name.lower()).alias(name) for name in feed.fields)).alias(
            "original"
        ),
    )
    reason = coalesce("fault", first_violated_rule(row_rules(tables, list(columns))))
    original = when(isnotnull("reason"), col("original"))
    return conformed_df.withColumn("reason", reason).withColumn("original", original)


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated_df.filter(isnull("reason")).drop(
        "reason", "fault", "raw_line", "original"
    )


def get_quarantine_rows(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the invalid rows for the quarantine table, with `content` in the feed's format.

    JSON is serialized here rather than in `validate_rows` because Spark evaluates in-memory
    DataFrames during planning, and threads sharing a `to_json` expression would share its writer.
    """
    content = coalesce("raw_line", to_json("original")).alias("content")
    return validated_df.filter(isnotnull("reason")).select(
        lit(feed.name).alias("feed"), *POSITION_COLUMNS, "reason", content
    )
