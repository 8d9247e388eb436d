"""Export of the warehouse as a single denormalized table for analysts."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from playmart.folders import Folder
from playmart.functions.instants import month_start
from playmart.operators.joins import LookupTable, lookup_join
from playmart.schema import to_ddl
from playmart.sources.tables import sql_literal

_PARTITION_COLUMNS = ("year", "month")


def play_details(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich every fact with commonly used dimension columns; unmatched keys yield nulls.

    The time dimension grows with the fact table, so it uses a shuffle join. The other dimensions
    are broadcast if their measured size is within the limit; otherwise only their hot keys are.
    """
    time_dim = star_tables["time"].select(
        "start_time", *_PARTITION_COLUMNS, "weekday", "hour"
    )
    details = lookup_join(star_tables["songplays"], time_dim, ["start_time"])
    output_cols = [
        "id",
        "start_time",
        "user_id",
        "level",
        "location",
        *time_dim.columns[1:],
    ]
    for dimension in (
        star_tables["users"].select("user_id", "gender"),
        star_tables["songs"].select("song_id", "title", "duration"),
        star_tables["artists"].selectExpr("artist_id", "name AS artist_name"),
    ):
        join_key, *attribute_cols = dimension.columns
        details = LookupTable.of(dimension, [join_key]).add_to(
            details, like=star_tables["songplays"]
        )
        output_cols += attribute_cols
    return details.select(*output_cols)


def play_details_for_months(
    star_tables: Mapping[str, DataFrame], months: Collection[date]
) -> DataFrame:
    """Return the play details to republish for `months`, given as month start dates.

    Facts without a time dimension row are excluded. They all share the null partition, which must
    not be overwritten with only the selected months' rows.
    """
    month_filter = month_start("start_time").isin(*months)
    filtered_tables = {
        name: star_tables[name].filter(month_filter) for name in ("songplays", "time")
    }
    return play_details({**star_tables, **filtered_tables}).dropna(
        subset=_PARTITION_COLUMNS
    )


def publish_by_month(df: DataFrame, table_name: str, location: str) -> None:
    """Write `df` to the named table at `location`, partitioned by year and month.

    Dynamic partition overwrite replaces only the months present in `df`. Large partitions are
    rebalanced across multiple tasks and files.
    """
    spark = df.sparkSession
    location = Folder(spark, location).absolute().path
    writer = df.hint("rebalance", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
        location
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER({sql_literal(table_name)}) ({to_ddl(dict(df.dtypes))}) "
        f"USING parquet PARTITIONED BY ({', '.join(_PARTITION_COLUMNS)}) LOCATION {sql_literal(location)}"
    )
    spark.catalog.recoverPartitions(table_name)
