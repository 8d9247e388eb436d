"""Extract song plays from the activity log and derive time dimension and fact rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    date_diff,
    expr,
    isnotnull,
    lit,
    replace,
    to_date,
)

from playmart.functions.instants import calendar_parts, from_epoch_ms, month_start
from playmart.functions.values import deterministic_uuid, parse_unsigned_bigint
from playmart.operators.bitsets import rare_matches, without_lines
from playmart.operators.joins import LookupTable, union_all
from playmart.schema import LOG_FEED, POSITION_COLUMNS, SONGPLAYS, USERS
from playmart.scratch import materialize_with_metrics
from playmart.star.screening import get_valid_rows, validate_rows

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """Return whether a log event is a song play."""
    return col("page") == PLAY_PAGE


def is_resolved() -> Column:
    """Return whether a fact was matched to a catalog song."""
    return isnotnull("song_id") & isnotnull("artist_id")


def play_columns() -> dict[str, Column]:
    """Return the fact, user and catalog lookup column expressions for a log event."""
    return {
        "start_time": from_epoch_ms(col("ts")),
        "user_id": parse_unsigned_bigint("userid"),
        "first_name": col("firstname"),
        "last_name": col("lastname"),
        "gender": col("gender"),
        "level": col("level"),
        "session_id": col("sessionid"),
        "location": col("location"),
        "user_agent": replace("useragent", lit('"'), lit("")),
        "song": col("song"),
        "artist": col("artist"),
        "length": col("length"),
    }


def play_events(events: DataFrame) -> DataFrame:
    """Return all plays, valid or not, with a parsed timestamp and a user agent without quotes."""
    cleaned_cols = {name: play_columns()[name] for name in ("start_time", "user_agent")}
    passthrough_cols = [
        "userid",
        "level",
        "song",
        "artist",
        "length",
        "sessionid",
        "location",
    ]
    plays = events.filter(is_play()).withColumns(cleaned_cols)
    return plays.select(
        *POSITION_COLUMNS, "start_time", *passthrough_cols, "user_agent"
    )


def filter_candidate_plays(events: DataFrame) -> DataFrame:
    """Filter out non-play events. Malformed lines are kept because they may have been plays."""
    if "fault" in events.columns:
        return events.filter(is_play() | isnotnull("fault"))
    return events.filter(is_play())


def validate_plays(events: DataFrame) -> DataFrame:
    """Conform plays and set `reason` on those with an invalid timestamp, user id or gender."""
    return validate_rows(
        filter_candidate_plays(events), LOG_FEED, play_columns(), [SONGPLAYS, USERS]
    )


def valid_plays(events: DataFrame) -> DataFrame:
    """Return the conformed plays that pass validation."""
    return get_valid_rows(validate_plays(events))


def fact_id(random: bool = False) -> Column:
    """Generate the UUID of a play.

    By default it is derived from the source position, so duplicate lines get distinct ids while a
    rerun produces the same ids. This allows an interrupted load to resume.
    """
    return (
        expr("uuid()")
        if random
        else deterministic_uuid(concat_ws(":", *POSITION_COLUMNS))
    )


def find_new_plays(plays: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the plays whose `fact_id` is not already in `facts`.

    Facts whose id derives from their own source position, as after an interrupted load, identify
    their source line directly. Only the remaining facts need a lookup by id. The loaded lines are
    then filtered out without shuffling the plays.
    """
    loaded_dfs = []
    if set(POSITION_COLUMNS) <= set(facts.columns):
        id_matches_position = col("id") == fact_id()
        loaded_dfs.append(facts.filter(id_matches_position))
        facts = facts.filter(~id_matches_position)
    existing_ids = LookupTable.of(facts.select("id"), ["id"])
    loaded_dfs.append(
        rare_matches(
            plays.select(*POSITION_COLUMNS, fact_id().alias("id")), existing_ids
        )
    )
    return without_lines(
        plays, union_all(df.select(*POSITION_COLUMNS) for df in loaded_dfs)
    )


def build_time_rows(plays: DataFrame) -> DataFrame:
    """Return each distinct play timestamp with its calendar attributes."""
    return new_time_rows(plays.select("start_time").distinct())


def new_time_rows(
    timestamps: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build time dimension rows for `timestamps` not in `existing_df`. Expects distinct input."""
    if existing_df is not None:
        timestamps = timestamps.join(
            existing_df.select("start_time"), "start_time", "left_anti"
        )
    return timestamps.withColumns(calendar_parts("start_time"))


def materialize_with_months(df: DataFrame) -> tuple[DataFrame, list[date]]:
    """Materialize `df` and collect its distinct `start_time` months in the same pass."""
    df, metrics = materialize_with_metrics(
        df, months=collect_set(month_start("start_time"))
    )
    return df, sorted(metrics["months"])


def latest_date(facts: DataFrame) -> DataFrame:
    """Return one row with the date of the latest fact, for use as a scalar subquery."""
    return facts.agg(to_date(F.max("start_time")))


def with_age(facts: DataFrame) -> DataFrame:
    """Add `age`, the number of days between each fact's date and the latest fact date."""
    max_date = lit(latest_date(facts).first()[0]).cast("date")
    return facts.withColumn("age", date_diff(max_date, to_date("start_time")))
