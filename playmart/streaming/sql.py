"""DuckDB queries that compute the expected final state of each stream from a full dataset."""

from playmart.plans.sql import ARCHIVED_CATALOGUE
from playmart.sql import (
    CANDIDATES,
    VALID_FOR_FACT,
    PLAY_IDENTITY,
    PLAYS,
    SONG_RECORDS,
    STAGED_LOGS,
    latest_users,
    with_ids,
)

STREAM_STAGE_LOGS = f"""
SELECT epoch_ms(ts)::DATE AS event_date, count(*) AS staged_rows, count(*) FILTER (page = 'NextSong') AS plays,
    count(DISTINCT userid) AS users, max(ts) AS last_ts
FROM {STAGED_LOGS} GROUP BY ALL"""

# Ids of streamed plays are omitted because they depend on arrival order.
STREAMED_PLAYS_WITHOUT_IDS = "FROM " + with_ids(
    f"(SELECT DISTINCT {PLAY_IDENTITY}, sessionid FROM {PLAYS} WHERE {VALID_FOR_FACT})",
    CANDIDATES,
)

STREAMED_STAR_WITHOUT_IDS = f"""
WITH {ARCHIVED_CATALOGUE},
plays AS MATERIALIZED (FROM {STAGED_LOGS} WHERE page = 'NextSong'),
fact AS {with_ids(f"(SELECT DISTINCT {PLAY_IDENTITY}, sessionid FROM plays WHERE {VALID_FOR_FACT})", "candidates")}
SELECT f.*, last_name, u.level AS user_level, title, name AS artist_name, week(start_time)::INT AS week,
    dayofweek(start_time)::INT AS weekday
FROM fact f
LEFT JOIN {latest_users("plays")} u ON f.user_id = u.user_id
LEFT JOIN songs s ON nullif(f.song_id, 'None') = s.song_id
LEFT JOIN artists a ON nullif(f.artist_id, 'None') = a.artist_id"""

STREAM_USER_LEVELS = (
    f"SELECT * EXCLUDE (ts), epoch_ms(ts) AS level_time FROM {latest_users(PLAYS)}"
)

STREAM_HOURLY_PLAYS = f"""
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(DISTINCT (userid, sessionid, ts)) AS plays,
    count(DISTINCT (userid, sessionid)) AS sessions, count(DISTINCT userid) AS listeners
FROM {PLAYS} GROUP BY ALL"""

STREAM_TRENDING_SONGS = f"""
WITH named AS (SELECT DISTINCT userid, ts, song, artist FROM {PLAYS} WHERE song IS NOT NULL AND artist IS NOT NULL),
counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(back) AS window_start, song, artist, count(*) AS plays
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM named) GROUP BY ALL)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY plays DESC, song, artist))::INT AS place,
    song, artist, plays
FROM counts QUALIFY place <= 5"""

STREAM_VISITS = """
WITH instants AS (
    SELECT userid, ts, bool_or(page = 'NextSong') AS played, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS gap
    FROM staging_logs WHERE userid IS NOT NULL AND ts IS NOT NULL GROUP BY userid, ts),
numbered AS (SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS visit FROM instants)
SELECT userid AS user_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended, count(*) AS instants,
    count(*) FILTER (played) AS plays
FROM numbered GROUP BY userid, visit"""

STREAM_LATE_CATALOGUE_MATCH = f"""
SELECT DISTINCT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, song_id, artist_id
FROM {PLAYS} JOIN {SONG_RECORDS} ON song = title AND artist = artist_name AND length = duration"""
