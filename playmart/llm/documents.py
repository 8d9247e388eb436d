"""Helpers for joining documents without name collisions between document and operator columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, sha2, struct, substring


def wrap_documents(docs_df: DataFrame, **keys: Column) -> DataFrame:
    """Nest each row in a `document` struct and add the given key columns."""
    return docs_df.select(
        struct("*").alias("document"), *(c.alias(n) for n, c in keys.items())
    )


def unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    """Restore the original columns nested by `wrap_documents`."""
    return wrapped_df.select("document.*")


def text_digest() -> Column:
    """Return a 128-bit hash of the document text, so exact duplicates share one result."""
    return substring(sha2(coalesce("text", lit("")), 256), 1, 32)
