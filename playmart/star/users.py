"""User dimension and subscription level history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from playmart.functions.instants import from_epoch_ms, is_epoch_ms
from playmart.functions.values import has_text
from playmart.operators.merge import upsert
from playmart.operators.ranking import first_per_key
from playmart.operators.runs import runs
from playmart.schema import POSITION_COLUMNS, USERS

_DETAIL_COLUMNS = ("first_name", "last_name", "gender")


def first_play_per_file(plays: DataFrame) -> DataFrame:
    """Return each user's first valid play per file, as the change feed for the user dimension."""
    user_rows = plays.select(*POSITION_COLUMNS, *USERS.columns)
    return first_per_key(user_rows, ["src_file", "user_id"], ["src_seq"])


def _loaded_level() -> Column:
    """Return the level of the first play in the last file, matching a sequential file load."""
    return max_by("level", struct("src_file", bitwise_not("src_seq")))


def build_users(plays: DataFrame) -> DataFrame:
    """Build one row per user from valid plays, equivalent to loading their files sequentially.

    Only a user's first play in each file is used, and later files update only the level. Names and
    gender thus come from the first play overall, and the level from the first in the last file.
    """
    first_details = min_by(struct(*_DETAIL_COLUMNS), struct(*POSITION_COLUMNS))
    users = plays.groupBy("user_id").agg(
        first_details.alias("person"), _loaded_level().alias("level")
    )
    return users.select("user_id", "person.*", "level")


def merge_users(existing_users: DataFrame, plays: DataFrame) -> DataFrame:
    """Upsert users from valid plays and return all users with the `action` taken for each."""
    return upsert(existing_users, build_users(plays), USERS.key, USERS.updatable)


def find_stale_levels(plays: DataFrame) -> DataFrame:
    """Return the users whose loaded level differs from the level of their latest valid play."""
    levels = plays.groupBy("user_id").agg(
        _loaded_level().alias("loaded_level"),
        max_by("level", struct("start_time", *POSITION_COLUMNS)).alias("latest_level"),
        F.max("start_time").alias("latest_time"),
    )
    return levels.filter(~col("loaded_level").eqNullSafe(col("latest_level")))


def find_stale_details(plays: DataFrame) -> DataFrame:
    """Return each name or gender that has changed since the user's first valid play.

    Loads never update these columns, so the dimension does not reflect these changes. Later nulls
    are ignored: `latest_value` is the last non-null value, and `latest_time` is its event time.
    """
    comparisons = []
    for column in _DETAIL_COLUMNS:
        non_null_order = when(
            isnotnull(column), struct("start_time", *POSITION_COLUMNS)
        )
        comparisons.append(
            struct(
                lit(column).alias("attribute"),
                min_by(column, struct(*POSITION_COLUMNS)).alias("loaded_value"),
                max_by(column, non_null_order).alias("latest_value"),
                F.max(non_null_order["start_time"]).alias("latest_time"),
            )
        )
    details = plays.groupBy("user_id").agg(array(*comparisons).alias("details"))
    has_changed = ~col("loaded_value").eqNullSafe(col("latest_value"))
    return details.select("user_id", inline("details")).filter(has_changed)


def build_level_history(events: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of subscription levels by event time.

    Uses events from all pages. Each version is valid until the next starts; the last is open-ended.
    """
    valid_events = events.filter(
        has_text("userid") & isnotnull("level") & is_epoch_ms(col("ts"))
    )
    periods = runs(valid_events, ["userid"], ["ts", *POSITION_COLUMNS], "level")
    return periods.select(
        "userid",
        col("run").cast("int").alias("version"),
        "level",
        from_epoch_ms(col("start")).alias("valid_from"),
        from_epoch_ms(col("next_start")).alias("valid_to"),
        col("size").alias("event_count"),
    )
