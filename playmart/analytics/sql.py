"""DuckDB reference queries that tests use as expected results for the listening reports.

The queries favour readability over performance; their self-joins only suit small datasets.
"""

from playmart.star.sql import TS_IS_VALID, TS_AS_TIMESTAMP

_FACTS = """(
    SELECT *, start_time::DATE AS play_date, date_trunc('week', start_time)::DATE AS week_start
    FROM stored_songplays
)"""
_USER_EVENTS = f"(SELECT *, {TS_AS_TIMESTAMP} AS moment FROM log_events WHERE userid <> '' AND {TS_IS_VALID})"
_SESSION_EVENTS = f"(SELECT * FROM {_USER_EVENTS} WHERE sessionid IS NOT NULL)"
_SESSION_FACTS = """(
    SELECT *, dense_rank() OVER (ORDER BY user_id, session_id) AS session
    FROM stored_songplays WHERE user_id IS NOT NULL AND session_id IS NOT NULL
)"""

TOP_SONGS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, song_id)::INT AS position, song_id, title,
       name AS artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM stored_songplays JOIN stored_songs s USING (song_id)
LEFT JOIN stored_artists a ON a.artist_id = s.artist_id
GROUP BY song_id, title, name QUALIFY position <= 100
"""

WEEKLY_SONG_CHART = f"""
WITH chart AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INT
               AS position,
           song_id, count(*) AS plays
    FROM {_FACTS} WHERE song_id IS NOT NULL GROUP BY week_start, song_id QUALIFY position <= 20
)
SELECT c.*, max(e.position) FILTER (e.week_start = c.week_start - 7) AS last_position,
       count(*)::INT AS weeks_on_chart
FROM chart c JOIN chart e ON e.song_id = c.song_id AND e.week_start <= c.week_start GROUP BY ALL
"""

TOP_ARTISTS_BY_LOCATION = """
SELECT p.location,
       row_number() OVER (PARTITION BY p.location ORDER BY count(*) DESC, artist_id)::INT
           AS position,
       artist_id, name, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY p.location) AS share
FROM stored_songplays p JOIN stored_artists USING (artist_id) WHERE p.location <> ''
GROUP BY p.location, artist_id, name QUALIFY position <= 3
"""

TRENDING_SONGS = f"""
WITH weeks AS (
    SELECT week_start, song_id, count(DISTINCT user_id) AS listeners
    FROM {_FACTS} WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT w.*, coalesce(sum(b.listeners), 0) / 4 AS baseline
FROM weeks w LEFT JOIN weeks b
  ON b.song_id = w.song_id AND b.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
WHERE w.week_start >= (SELECT min(week_start) + 28 FROM {_FACTS})
GROUP BY ALL HAVING w.listeners >= 3 AND w.listeners >= 2 * baseline
"""

RELEASE_DECADE_SHARE = """
SELECT level, CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(*) AS plays,
       count(DISTINCT song_id) AS song_count,
       sum(CASE WHEN isnan(duration) THEN 0 ELSE duration END) AS total_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM stored_songplays JOIN stored_songs USING (song_id) GROUP BY level, decade
"""

PLAYS_BY_ARTIST_REGION = """
SELECT CASE WHEN placed THEN (floor(latitude / 5) * 5)::INT END AS cell_latitude,
       CASE WHEN placed THEN (floor(longitude / 5) * 5)::INT END AS cell_longitude,
       count(DISTINCT artist_id) AS artist_count, count(id) AS plays,
       count(DISTINCT user_id) AS listeners
FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS placed FROM stored_artists)
LEFT JOIN stored_songplays USING (artist_id) GROUP BY ALL
"""

USER_LISTENING_PROFILE = f"""
WITH favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM stored_songplays WHERE artist_id IS NOT NULL
    GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, u.level, count(id) AS plays, count(DISTINCT session_id) AS session_count,
       count(DISTINCT song_id) AS song_count, count(DISTINCT play_date) AS active_days,
       min(start_time) AS first_play, max(start_time) AS last_play, top_artist_id
FROM stored_users u LEFT JOIN {_FACTS} USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
"""

PLAY_ACTIVITY_CUBE = """
SELECT grouping(weekday, hour, p.level, gender)::INT AS rolled_up, weekday, hour, p.level, gender,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM stored_songplays p LEFT JOIN stored_time USING (start_time)
LEFT JOIN stored_users USING (user_id)
GROUP BY CUBE (weekday, hour, p.level, gender) HAVING count(*) > 0
"""

ACTIVE_USERS_ROLLING = f"""
WITH days AS (
    SELECT DISTINCT user_id, play_date AS day, min(play_date) OVER (PARTITION BY user_id) AS first
    FROM {_FACTS} WHERE user_id IS NOT NULL
)
SELECT play_date, count(*) FILTER (day = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, count(*) FILTER (first = play_date) AS new_users
FROM (SELECT DISTINCT day AS play_date FROM days)
JOIN days ON day BETWEEN play_date - 27 AND play_date GROUP BY play_date
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT user_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM {_FACTS} WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later,
       count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM members JOIN {_FACTS} USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size
"""

LISTENING_STREAKS = f"""
WITH days AS (
    SELECT user_id, play_date,
           play_date - dense_rank() OVER (PARTITION BY user_id ORDER BY play_date)::INT AS streak
    FROM {_FACTS} WHERE user_id IS NOT NULL
), streaks AS (
    SELECT user_id, count(DISTINCT play_date)::INT AS span, min(play_date) AS began,
           max(play_date) = (SELECT max(play_date) FROM {_FACTS}) AS ongoing
    FROM days GROUP BY user_id, streak
)
SELECT user_id, count(*) AS streak_count, max(span) AS longest_days,
       first(began ORDER BY span DESC, began) AS longest_start,
       coalesce(max(span) FILTER (ongoing), 0) AS current_days
FROM streaks GROUP BY user_id
"""

PEAK_CONCURRENT_PLAYS = """
WITH spans AS (
    SELECT start_time, start_time + to_seconds(ceil(duration)) AS end_time
    FROM stored_songplays JOIN stored_songs USING (song_id) WHERE duration > 0 AND duration <= 86400
), loads AS (
    SELECT instant, count(*) AS playing
    FROM (SELECT DISTINCT start_time AS instant FROM spans)
    JOIN spans ON start_time <= instant AND instant < end_time GROUP BY instant
)
SELECT instant::DATE AS play_date, max(playing) AS peak_plays,
       first(instant ORDER BY playing DESC, instant) AS peak_time
FROM loads GROUP BY play_date
"""

PLATFORM_SHARE = r"""
SELECT date_trunc('month', start_time)::DATE AS month_start,
       coalesce(nullif(regexp_extract(user_agent, '\(([^;)]*)[;)]', 1), ''), 'unknown') AS platform,
       count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (level = 'paid') AS paid_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM stored_songplays GROUP BY month_start, platform
"""

SESSION_SUMMARY = f"""
SELECT userid, sessionid, min(moment) AS started, max(moment) AS ended, count(*) AS event_count,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       first(page ORDER BY ts, iteminsession NULLS FIRST, src_file, src_seq) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, src_file, src_seq) AS exit_page
FROM {_SESSION_EVENTS} GROUP BY userid, sessionid
"""

PAGE_TRANSITIONS = f"""
WITH moves AS (
    SELECT page, lead(page) OVER (
               PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, page
           ) AS next_page
    FROM {_SESSION_EVENTS} WHERE page IS NOT NULL
    GROUP BY userid, sessionid, ts, iteminsession, page
)
SELECT page, next_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY page) AS share
FROM moves GROUP BY page, next_page
"""

SONG_SKIP_RATES = f"""
WITH plays AS (
    SELECT * FROM {_SESSION_EVENTS} WHERE page = 'NextSong'
    QUALIFY row_number() OVER (PARTITION BY userid, sessionid, ts ORDER BY src_file, src_seq) = 1
), timed AS (
    SELECT *, lead(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts) - ts AS heard FROM plays
)
SELECT song, artist, count(*) AS judged, count(*) FILTER (heard < 500 * length) AS skipped,
       skipped / judged AS skip_rate
FROM timed
WHERE heard IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL
  AND length > 0 AND NOT isnan(length)
GROUP BY song, artist
"""

UPGRADE_FUNNEL = f"""
WITH events AS {_USER_EVENTS}, played AS (
    SELECT userid, min(moment) AS free_play_at FROM events
    WHERE page = 'NextSong' AND level = 'free' GROUP BY userid
), viewed AS (
    SELECT *, (SELECT min(moment) FROM events WHERE userid = f.userid AND page = 'Upgrade'
               AND moment >= free_play_at) AS viewed_at
    FROM played f
), submitted AS (
    SELECT *, (SELECT min(moment) FROM events WHERE userid = f.userid AND page = 'Submit Upgrade'
               AND moment >= viewed_at) AS submitted_at
    FROM viewed f
)
SELECT *, (SELECT min(moment) FROM events WHERE userid = f.userid AND page = 'NextSong'
           AND level = 'paid' AND moment >= submitted_at) AS paid_play_at
FROM submitted f
"""

SHARED_ACCOUNT_OVERLAPS = f"""
WITH stays AS (
    SELECT user_id, session_id, location, min(start_time) AS began, max(start_time) AS ended
    FROM {_SESSION_FACTS} WHERE location <> '' GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (
        FROM stays o WHERE o.user_id = v.user_id AND o.session_id <> v.session_id
        AND o.location <> v.location AND o.began <= v.ended AND v.began <= o.ended
    ) AS shared
    FROM stays v
)
SELECT user_id, count(*) AS visits, count(*) FILTER (shared) AS overlapping_visits,
       count(DISTINCT location) FILTER (shared) AS location_count
FROM judged GROUP BY user_id HAVING overlapping_visits > 0
"""

SONG_CO_LISTENING = f"""
WITH members AS (
    SELECT session, song_id, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM {_SESSION_FACTS} WHERE song_id IS NOT NULL GROUP BY session, song_id
)
SELECT a.song_id,
       row_number() OVER (PARTITION BY a.song_id ORDER BY count(*) DESC, b.song_id)::INT
           AS position,
       b.song_id AS other_song_id, count(*) AS together,
       together * (SELECT count(DISTINCT session) FROM members) / (a.sessions * b.sessions) AS lift
FROM members a JOIN members b ON a.session = b.session AND a.song_id <> b.song_id
GROUP BY a.song_id, b.song_id, a.sessions, b.sessions HAVING together >= 3 QUALIFY position <= 10
"""

FREQUENT_ARTIST_SETS = f"""
WITH RECURSIVE members AS (
    SELECT session, artist_id FROM {_SESSION_FACTS} WHERE artist_id IS NOT NULL
    GROUP BY session, artist_id QUALIFY count(*) OVER (PARTITION BY artist_id) >= 10
), held AS (
    SELECT session, [artist_id] AS artist_ids FROM members
    UNION ALL
    SELECT session, list_append(artist_ids, artist_id) FROM held JOIN members USING (session)
    WHERE len(artist_ids) < 4 AND artist_id > artist_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY artist_ids, artist_id) >= 10
)
SELECT artist_ids, len(artist_ids)::INT AS set_size, count(*) AS session_count
FROM held WHERE len(artist_ids) > 1 GROUP BY artist_ids
"""

ARTIST_FLOW_RANK = f"""
WITH RECURSIVE moves AS (
    SELECT artist_id, lead(artist_id) OVER (PARTITION BY session ORDER BY start_time, id) AS target
    FROM {_SESSION_FACTS} WHERE artist_id IS NOT NULL
), artists AS (
    SELECT artist_id, count(*) OVER () AS n FROM moves GROUP BY artist_id
), links AS (
    SELECT artist_id, target, count(*) / sum(count(*)) OVER (PARTITION BY artist_id) AS part
    FROM moves WHERE artist_id <> target GROUP BY artist_id, target
), shares AS (
    SELECT a.artist_id, b.artist_id AS target, a.n,
           CASE WHEN a.artist_id IN (SELECT artist_id FROM links) THEN coalesce(part, 0)
                ELSE 1 / a.n END AS part
    FROM artists a JOIN artists b USING (n)
    LEFT JOIN links l ON l.artist_id = a.artist_id AND l.target = b.artist_id
), scores AS (
    SELECT 0 AS step, artist_id, 1 / n AS score FROM artists
    UNION ALL
    SELECT step + 1, target, 0.15 / n + 0.85 * sum(score * part)
    FROM scores JOIN shares USING (artist_id) WHERE step < 20 GROUP BY step, target, n
)
SELECT artist_id, score FROM scores WHERE step = 20
"""

SIMILAR_LISTENERS = """
WITH tastes AS (
    SELECT user_id, artist_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM stored_songplays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY user_id, artist_id QUALIFY size >= 5
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_artists,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM tastes a JOIN tastes b ON a.artist_id = b.artist_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.6
"""
