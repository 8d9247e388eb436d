"""Session analytics: summaries, page transitions, skip rates, upgrades and account sharing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    when,
)

from playmart.functions.instants import from_epoch_ms, is_epoch_ms
from playmart.functions.values import has_text, nan_to_null
from playmart.operators.joins import LookupTable, lookup_join
from playmart.operators.ordered import Sequences
from playmart.operators.ranking import first_per_key
from playmart.operators.shares import with_share
from playmart.schema import POSITION_COLUMNS
from playmart.scratch import materialize
from playmart.star.plays import is_play

# Session ids are reused across users, so sessions need a composite key.
_SESSION_KEYS = ("userid", "sessionid")


def _filter_user_events(events: DataFrame) -> DataFrame:
    return events.filter(has_text("userid") & is_epoch_ms(col("ts")))


def _filter_session_events(events: DataFrame) -> DataFrame:
    return _filter_user_events(events).filter(isnotnull("sessionid"))


def session_summary(events: DataFrame) -> DataFrame:
    """Summarise each session: time range, event, play and error counts, entry and exit pages."""
    sort_key = struct("ts", "iteminsession", *POSITION_COLUMNS)
    sessions = _filter_session_events(events).groupBy(*_SESSION_KEYS)
    return sessions.agg(
        from_epoch_ms(F.min("ts")).alias("started"),
        from_epoch_ms(F.max("ts")).alias("ended"),
        count("*").alias("event_count"),
        count_if(is_play()).alias("plays"),
        count_if(col("status") >= 400).alias("errors"),
        min_by("page", sort_key).alias("entry_page"),
        max_by("page", sort_key).alias("exit_page"),
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions; a null `next_page` marks a session exit.

    Events delivered more than once are deduplicated.
    """
    order_cols = ["ts", "iteminsession", "page"]
    page_views = (
        _filter_session_events(events)
        .filter(isnotnull("page"))
        .select(*_SESSION_KEYS, *order_cols)
        .distinct()
    )
    transitions = Sequences.evenly_sliced(
        page_views, _SESSION_KEYS, order_cols
    ).with_next("next_page", "page")
    counts = transitions.groupBy("page", "next_page").agg(
        count("*").alias("transitions")
    )
    return with_share(counts, ["page"], "transitions")


def skip_rates(events: DataFrame, skip_threshold: float = 0.5) -> DataFrame:
    """Estimate each song's skip rate.

    A play is a skip if the next one starts before `skip_threshold` of the song's length has elapsed.
    A session's last play has no successor and is excluded. Plays are deduplicated by session and
    timestamp.
    """
    plays = _filter_session_events(events).filter(is_play())
    play_cols = [*_SESSION_KEYS, "ts", "song", "artist", "length"]
    plays = first_per_key(
        plays.select(*play_cols, *POSITION_COLUMNS),
        [*_SESSION_KEYS, "ts"],
        POSITION_COLUMNS,
    )
    is_skipped = col("next_ts") - col("ts") < 1000 * skip_threshold * col("length")
    return (
        Sequences.evenly_sliced(plays.select(*play_cols), _SESSION_KEYS, ["ts"])
        .with_next("next_ts", "ts")
        .dropna(subset=["next_ts", "song", "artist"])
        .filter(nan_to_null("length") > 0)
        .groupBy("song", "artist")
        .agg(count("*").alias("judged"), count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", col("skipped") / col("judged"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Build each free user's conversion funnel, from first free play to first paid play.

    Each step is the user's earliest matching event at or after the previous step. It is computed
    with a join and a min aggregation, which avoids collecting or sorting a user's events.
    """
    events = _filter_user_events(events)
    steps = {
        "free_play_at": is_play() & (col("level") == "free"),
        "viewed_at": col("page") == "Upgrade",
        "submitted_at": col("page") == "Submit Upgrade",
        "paid_play_at": is_play() & (col("level") == "paid"),
    }
    funnel = step_lookup = None
    for name, condition in steps.items():
        matching_events = events.filter(condition)
        if step_lookup is not None:
            matching_events = lookup_join(
                matching_events, step_lookup.hinted, ["userid"], "inner"
            ).filter("ts >= reached_at")
        earliest_times = matching_events.groupBy("userid").agg(
            F.min("ts").alias("reached_at")
        )
        step_lookup = LookupTable.of(earliest_times, ["userid"])
        step = step_lookup.rows.select(
            "userid", from_epoch_ms(col("reached_at")).alias(name)
        )
        funnel = step if funnel is None else funnel.join(step, "userid", "left")
    return funnel


def shared_account_overlaps(plays: DataFrame) -> DataFrame:
    """Find users with overlapping sessions in different locations.

    A visit is a session's time interval in one location. A sweep line avoids pairwise comparisons:
    within a group, a visit's overlap count is the number of visits started by its end, minus those
    that ended before its start, both of which are running counts. Subtracting the same-session and
    same-location counts from the user-level count leaves the overlaps where both differ.
    """
    visit_keys = ["user_id", "session_id", "location"]
    valid_plays = plays.dropna(subset=visit_keys).filter(has_text("location"))
    visits = materialize(
        valid_plays.groupBy(*visit_keys).agg(
            F.min("start_time").alias("started"), F.max("start_time").alias("ended")
        )
    )
    multi_location_flags = visits.groupBy("user_id").agg(
        (F.min("location") < F.max("location")).alias("roams")
    )
    endpoints = (
        lookup_join(
            visits, multi_location_flags.filter("roams"), ["user_id"], "left_semi"
        )
        .selectExpr(
            "*",
            """stack(3,
                'all', 1, 'session ' || session_id, -1, 'location ' || location, -1
            ) AS (scope, sign)""",
        )
        .selectExpr(
            *visit_keys,
            "scope",
            "sign",
            "stack(2, started, 0, ended, 1) AS (instant, is_end)"
        )
    )
    is_end = col("is_end")
    order_cols = ["instant", "is_end", "session_id", "location"]
    sequences = Sequences.evenly_sliced(endpoints, ["user_id", "scope"], order_cols)
    overlap_term = when(is_end == 1, col("starts")).otherwise(-col("ends"))
    # Each visit overlaps itself in all three scopes (+1 - 1 - 1), so add 1 to correct the sum.
    has_overlap = col("balance") + 1 > 0
    return (
        sequences.with_running_sum(starts=1 - is_end, ends=is_end)
        .groupBy(*visit_keys)
        .agg(F.sum(col("sign") * overlap_term).alias("balance"))
        .groupBy("user_id")
        .agg(
            count("*").alias("visits"),
            count_if(has_overlap).alias("overlapping_visits"),
            count_distinct(when(has_overlap, col("location"))).alias("location_count"),
        )
        .filter(col("overlapping_visits") > 0)
    )
