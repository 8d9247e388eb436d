"""Share-of-total calculations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from playmart.operators.joins import lookup_join
from playmart.scratch import materialize


def with_share(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `share`, each row's fraction of its group's `value_col` total. Null is a valid group key.

    Totals are aggregated and joined back, because a window would put an entire group in one task.
    """
    counts = materialize(counts).withColumn("_group", struct(*group_cols))
    totals = counts.groupBy("_group").agg(F.sum(value_col).alias("_total"))
    shares = lookup_join(counts, totals, ["_group"]).withColumn(
        "share", col(value_col) / col("_total")
    )
    return shares.drop("_group", "_total")
