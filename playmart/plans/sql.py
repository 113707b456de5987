"""DuckDB queries that compute the expected result of each load job from a dataset's tables."""

from playmart.sql import (
    CANDIDATES,
    EVENTS,
    VALID_FOR_FACT,
    VALID_FOR_USERS,
    LATEST_FIRST,
    PARSED_LOGS,
    PARSED_SONGS,
    PLAY_IDENTITY,
    PLAYS,
    SONG_RECORDS,
    STAGED_LOGS,
    STAGED_SONGS,
    first_row_per_key,
    latest_users,
    with_ids,
)

_ID_ORDER = (
    "start_time, user_id, session_id, level, song_id, artist_id, location, user_agent"
)
_SONG_ORDER = "title, artist_id, year, duration"
_ARTIST_ORDER = "name, location, latitude, longitude"
_SAME_USER_ATTRIBUTES = (
    "u.first_name = l.first_name AND u.last_name = l.last_name AND u.gender = l.gender"
)


def _song_versions(records: str) -> str:
    return f"(SELECT DISTINCT song_id, title, artist_id, year, duration FROM {records})"


def _artist_versions(records: str) -> str:
    return f"""(
        SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
            artist_latitude AS latitude, artist_longitude AS longitude
        FROM {records})"""


def _deduplicated_songs(records: str) -> str:
    return first_row_per_key(_song_versions(records), "song_id", _SONG_ORDER)


def _deduplicated_artists(records: str) -> str:
    return first_row_per_key(_artist_versions(records), "artist_id", _ARTIST_ORDER)


def _match_candidates(songs: str, artists: str) -> str:
    return f"(SELECT song_id, artist_id, title, name, duration FROM {songs} JOIN {artists} USING (artist_id))"


def _distinct_plays(events: str) -> str:
    return f"(SELECT {PLAY_IDENTITY}, min(sessionid) AS sessionid FROM {events} WHERE {VALID_FOR_FACT} GROUP BY ALL)"


def _with_songplay_ids(plays: str, id_offset: str = "0") -> str:
    return f"(SELECT {id_offset} + row_number() OVER (ORDER BY {_ID_ORDER}) AS songplay_id, * FROM {plays})"


def _new_plays(plays: str) -> str:
    return (
        f"(FROM {plays} ANTI JOIN dw_songplays USING (start_time, user_id, session_id))"
    )


def _calendar(relation: str) -> str:
    return f"""(
        SELECT DISTINCT start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
            week(start_time)::INT AS week, month(start_time)::INT AS month, year(start_time)::INT AS year,
            dayofweek(start_time)::INT AS weekday
        FROM {relation})"""


def _users_after_batches(stored: str) -> str:
    """Return SQL for the users table after upserting each batch in order.

    Each user is initialised from their stored row or first batch. A batch updates the level only if
    the user's latest row as of that batch matches on name and gender.
    """
    return f"""(
        WITH latest AS (
            SELECT run, userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
            FROM {PLAYS} JOIN (SELECT DISTINCT batch_no AS run FROM staging_logs) ON batch_no <= run
            WHERE {VALID_FOR_USERS}
            QUALIFY row_number() OVER (PARTITION BY run, userid ORDER BY {LATEST_FIRST}) = 1),
        initial AS (
            FROM {stored} UNION ALL
            SELECT * EXCLUDE (run) FROM {first_row_per_key("latest", "user_id", "run")} ANTI JOIN {stored} USING (user_id)),
        steps AS (
            SELECT user_id, run, l.level, lag(l.level, 1, u.level) OVER (PARTITION BY user_id ORDER BY run) AS before
            FROM initial u JOIN latest l USING (user_id)
            WHERE {_SAME_USER_ATTRIBUTES} AND u.level IS NOT NULL AND l.level IS NOT NULL)
        SELECT user_id, first_name, last_name, gender, coalesce(arg_max(s.level, run), u.level) AS level,
            (count(*) FILTER (s.level <> before))::INT AS level_updates
        FROM initial u LEFT JOIN steps s USING (user_id)
        GROUP BY user_id, first_name, last_name, gender, u.level)"""


STAGE_LOGS = f"FROM {STAGED_LOGS}"
STAGE_SONGS = f"FROM {STAGED_SONGS}"

STAGE_REJECTS = f"""
SELECT 'logs' AS source, path, line_no, reason, bad_key, raw_text FROM {PARSED_LOGS} WHERE reason IS NOT NULL
UNION ALL
SELECT 'songs', path, line_no, reason, bad_key, raw_text FROM {PARSED_SONGS} WHERE reason IS NOT NULL"""

STAGE_STRICT_FILES = f"""
SELECT path, count(line_no) AS records, min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    count(reason) = 0 AS loaded,
    if(loaded, count(*) FILTER (userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL), 0) AS rows_staged
FROM (SELECT DISTINCT path FROM log_lines) LEFT JOIN {PARSED_LOGS} USING (path)
GROUP BY path"""

STAGING_NULL_KEY_CLEANUP = """
SELECT 1 AS step_no, 'staging_logs' AS table_name, 'userid' AS column_name,
    count(*) - count(userid) AS rows_deleted, count(userid) AS rows_left
FROM staging_logs
UNION ALL SELECT 2, 'staging_logs', 'sessionid', count(*) - count(sessionid), count(sessionid)
FROM staging_logs WHERE userid IS NOT NULL
UNION ALL SELECT 3, 'staging_logs', 'ts', count(*) - count(ts), count(ts)
FROM staging_logs WHERE userid IS NOT NULL AND sessionid IS NOT NULL
UNION ALL SELECT 4, 'staging_songs', 'song_id', count(*) - count(song_id), count(song_id)
FROM staging_songs
UNION ALL SELECT 5, 'staging_songs', 'artist_id', count(*) - count(artist_id), count(artist_id)
FROM staging_songs WHERE song_id IS NOT NULL"""

USERS_UPSERT = f"""
WITH latest AS {latest_users(PLAYS)}
SELECT u.* REPLACE (if({_SAME_USER_ATTRIBUTES} AND u.level <> l.level, l.level, u.level) AS level)
FROM dw_users u LEFT JOIN latest l ON u.user_id = l.user_id
UNION ALL
SELECT * EXCLUDE (ts) FROM latest ANTI JOIN dw_users USING (user_id)"""

USERS_BATCH_UPSERT = f"FROM {_users_after_batches('dw_users')}"

USERS_CHANGE_PREVIEW = f"""
SELECT l.user_id,
    CASE
        WHEN u.user_id IS NULL THEN 'insert'
        WHEN u.level IS NOT DISTINCT FROM l.level THEN 'same'
        WHEN {_SAME_USER_ATTRIBUTES} AND u.level <> l.level THEN 'update'
        ELSE 'blocked'
    END AS outcome,
    u.level AS old_level, l.level AS new_level
FROM {latest_users(PLAYS)} l LEFT JOIN dw_users u ON u.user_id = l.user_id"""

SONGS_LOAD = (
    f"FROM {_deduplicated_songs(SONG_RECORDS)} ANTI JOIN dw_songs USING (song_id)"
)
SONGS_ALL_VERSIONS_LOAD = (
    f"FROM {_song_versions(SONG_RECORDS)} ANTI JOIN dw_songs USING (song_id)"
)
ARTISTS_LOAD = (
    f"FROM {_deduplicated_artists(SONG_RECORDS)} ANTI JOIN dw_artists USING (artist_id)"
)
ARTISTS_ALL_VERSIONS_LOAD = (
    f"FROM {_artist_versions(SONG_RECORDS)} ANTI JOIN dw_artists USING (artist_id)"
)

_MAX_SONGPLAY_ID = "(SELECT coalesce(max(songplay_id), 0) FROM dw_songplays)"
SONGPLAYS_APPEND = f"FROM {_with_songplay_ids(_new_plays(with_ids(_distinct_plays(PLAYS), CANDIDATES)), _MAX_SONGPLAY_ID)}"

_ALL_VERSION_CANDIDATES = _match_candidates(
    _song_versions(SONG_RECORDS), _artist_versions(SONG_RECORDS)
)
SONGPLAYS_FIRST_LOAD = f"FROM {_with_songplay_ids(with_ids(_distinct_plays(PLAYS), _ALL_VERSION_CANDIDATES))}"

SONGPLAY_CONCAT_IDS = f"""
WITH plays AS (SELECT {PLAY_IDENTITY}, min(sessionid) AS sessionid FROM {PLAYS} WHERE ts >= 0 GROUP BY ALL)
SELECT row_no, concat(row_no, ts)::DECIMAL(38, 0) AS songplay_id, epoch_ms(ts) AS start_time,
    userid AS user_id, sessionid AS session_id
FROM (SELECT *, row_number() OVER (ORDER BY ts, userid, sessionid) AS row_no FROM plays)"""

TIME_LOAD = f"FROM {_calendar('dw_songplays')} ANTI JOIN dw_time USING (start_time)"

_EVENT_CALENDAR = _calendar(f"(SELECT epoch_ms(ts) AS start_time FROM {EVENTS})")
TIME_FROM_LOGS = f"FROM {_EVENT_CALENDAR} ANTI JOIN dw_time USING (start_time)"

_WRONG_FIELD_COUNT = " + ".join(
    f"(t.{field} IS DISTINCT FROM c.{field})::INT"
    for field in ("hour", "day", "week", "month", "year", "weekday")
)
TIME_REPAIR = f"""
SELECT c.*, {_WRONG_FIELD_COUNT} AS wrong_fields
FROM dw_time t JOIN {_calendar("dw_time")} c ON t.start_time = c.start_time
WHERE wrong_fields > 0"""

SONGPLAYS_REMOVE_REPEATS = "FROM " + first_row_per_key(
    "dw_songplays",
    "start_time, user_id, session_id",
    "songplay_id, level, song_id, artist_id, location, user_agent",
)
SONGS_REMOVE_REPEATS = "FROM " + first_row_per_key("dw_songs", "song_id", _SONG_ORDER)
ARTISTS_REMOVE_REPEATS = "FROM " + first_row_per_key(
    "dw_artists", "artist_id", _ARTIST_ORDER
)

SONGPLAYS_BACKFILL_IDS = f"""
WITH matches AS (
    SELECT epoch_ms(ts) AS start_time, userid AS user_id, sessionid AS session_id, song_id, artist_id
    FROM {PLAYS} JOIN {SONG_RECORDS} ON song = title AND artist = artist_name AND length = duration)
SELECT songplay_id, start_time, user_id, level, m.song_id, m.artist_id, session_id, location, user_agent
FROM dw_songplays f
JOIN {first_row_per_key("matches", "start_time, user_id, session_id", "song_id, artist_id")} m
    USING (start_time, user_id, session_id)
WHERE f.song_id IS NULL OR f.song_id = 'None'"""

SONGPLAYS_SORTED_REWRITE = """
SELECT start_time::DATE AS play_date, count(*) AS row_count, count(DISTINCT songplay_id) AS distinct_ids,
    min(songplay_id) AS min_id, max(songplay_id) AS max_id,
    sum(strlen(level || location || user_agent))::BIGINT AS text_bytes
FROM dw_songplays GROUP BY ALL"""

STAR_EXPORT = f"""
SELECT songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id,
    strftime(f.start_time, '%Y-%m') AS play_month, gender, u.level AS user_level, title, s.year AS release_year,
    duration, name AS artist_name, a.location AS artist_location, hour, week, weekday
FROM dw_songplays f
LEFT JOIN dw_users u ON f.user_id = u.user_id
LEFT JOIN {first_row_per_key("dw_songs", "song_id", _SONG_ORDER)} s ON nullif(f.song_id, 'None') = s.song_id
LEFT JOIN {first_row_per_key("dw_artists", "artist_id", _ARTIST_ORDER)} a ON nullif(f.artist_id, 'None') = a.artist_id
LEFT JOIN dw_time t ON f.start_time = t.start_time"""

WAREHOUSE_FULL_LOAD = f"""
WITH plays AS MATERIALIZED (FROM {STAGED_LOGS} WHERE page = 'NextSong'),
records AS MATERIALIZED {STAGED_SONGS},
songs AS {_deduplicated_songs("records")},
artists AS {_deduplicated_artists("records")},
fact AS {_with_songplay_ids(with_ids(_distinct_plays("plays"), _match_candidates("songs", "artists")))}
SELECT f.*, first_name, last_name, gender, u.level AS user_level, title, name AS artist_name, hour, week, weekday
FROM fact f
LEFT JOIN {latest_users("plays")} u ON f.user_id = u.user_id
LEFT JOIN songs s ON nullif(f.song_id, 'None') = s.song_id
LEFT JOIN artists a ON nullif(f.artist_id, 'None') = a.artist_id
LEFT JOIN {_calendar("fact")} t ON f.start_time = t.start_time"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH plays AS MATERIALIZED (FROM {STAGED_LOGS} WHERE page = 'NextSong'),
records AS MATERIALIZED {STAGED_SONGS},
latest AS {latest_users("plays")},
songs AS (FROM dw_songs UNION ALL FROM {_deduplicated_songs("records")} ANTI JOIN dw_songs USING (song_id)),
artists AS (FROM dw_artists UNION ALL FROM {_deduplicated_artists("records")} ANTI JOIN dw_artists USING (artist_id)),
added AS {_new_plays(with_ids(_distinct_plays("plays"), _match_candidates("songs", "artists")))},
fact AS (SELECT start_time FROM dw_songplays UNION ALL SELECT start_time FROM added)
SELECT 'users' AS table_name, (SELECT count(*) FROM dw_users) AS rows_before,
    (SELECT count(*) FROM dw_users FULL JOIN latest USING (user_id)) AS rows_after,
    (SELECT count(*) FROM dw_users u JOIN latest l USING (user_id)
        WHERE {_SAME_USER_ATTRIBUTES} AND u.level <> l.level) AS rows_updated,
    0::BIGINT AS new_unmatched
UNION ALL SELECT 'songs', (SELECT count(*) FROM dw_songs), (SELECT count(*) FROM songs), 0, 0
UNION ALL SELECT 'artists', (SELECT count(*) FROM dw_artists), (SELECT count(*) FROM artists), 0, 0
UNION ALL SELECT 'songplays', (SELECT count(*) FROM dw_songplays), (SELECT count(*) FROM fact), 0,
    (SELECT count(*) FROM added WHERE song_id = 'None')
UNION ALL SELECT 'time', (SELECT count(*) FROM dw_time),
    (SELECT count(*) FROM (SELECT start_time FROM dw_time UNION FROM fact)), 0, 0"""

WAREHOUSE_BATCH_REFRESH = f"""
WITH songs AS {first_row_per_key(SONG_RECORDS, "song_id", f"batch_no, {_SONG_ORDER}")},
artists AS {first_row_per_key(SONG_RECORDS, "artist_id", "batch_no, artist_name")},
candidates AS (
    SELECT s.song_id, artist_id, s.title, a.artist_name, s.duration, greatest(s.batch_no, a.batch_no) AS known_from
    FROM songs s JOIN artists a USING (artist_id)),
plays AS (
    FROM (SELECT batch_no, {PLAY_IDENTITY}, min(sessionid) AS sessionid FROM {PLAYS} WHERE {VALID_FOR_FACT} GROUP BY ALL)
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY ts, userid, sessionid)),
fact AS (
    SELECT epoch_ms(ts) AS start_time, userid AS user_id, level, coalesce(c.song_id, 'None') AS song_id,
        coalesce(c.artist_id, 'None') AS artist_id, sessionid AS session_id, location, useragent AS user_agent, batch_no
    FROM plays LEFT JOIN candidates c
        ON song = title AND artist = artist_name AND length = duration AND known_from <= batch_no
    QUALIFY row_number() OVER (PARTITION BY batch_no, {PLAY_IDENTITY} ORDER BY c.song_id, c.artist_id) = 1),
users AS (SELECT user_id, level AS user_level FROM {_users_after_batches("(FROM dw_users LIMIT 0)")})
SELECT row_number() OVER (ORDER BY batch_no, {_ID_ORDER}) AS songplay_id, * FROM fact LEFT JOIN users USING (user_id)"""

_DEDUPLICATED_CANDIDATES = _match_candidates(
    _deduplicated_songs(SONG_RECORDS), _deduplicated_artists(SONG_RECORDS)
)
WAREHOUSE_ALL_PAGES_LOAD = f"""
SELECT f.*, u.level AS user_level, day, weekday
FROM {_with_songplay_ids(with_ids(_distinct_plays(EVENTS), _DEDUPLICATED_CANDIDATES))} f
LEFT JOIN {latest_users(EVENTS)} u ON f.user_id = u.user_id
LEFT JOIN {_EVENT_CALENDAR} t ON f.start_time = t.start_time"""

# CTEs for the five star schema tables that an initial load builds from the staged rows.
REBUILT_TABLES = f"""
users AS (SELECT * EXCLUDE (ts) FROM {latest_users(PLAYS)}),
songs AS {_deduplicated_songs(SONG_RECORDS)},
artists AS {_deduplicated_artists(SONG_RECORDS)},
songplays AS MATERIALIZED {with_ids(_distinct_plays(PLAYS), _DEDUPLICATED_CANDIDATES)},
time AS {_calendar("songplays")}"""

# CTEs for the catalogue built from the archived song documents.
ARCHIVED_CATALOGUE = f"""
records AS MATERIALIZED {STAGED_SONGS},
songs AS {_deduplicated_songs("records")},
artists AS {_deduplicated_artists("records")},
candidates AS {_match_candidates("songs", "artists")}"""


def _within_length_limit(*columns: str) -> str:
    return " AND ".join(
        f"coalesce(strlen({column}) <= 256, true)" for column in columns
    )


WAREHOUSE_VALIDATED_LOAD = f"""
WITH plays AS (
    FROM {PLAYS}
    WHERE {VALID_FOR_FACT} AND {VALID_FOR_USERS} AND ts >= 0 AND ts < epoch_ms(TIMESTAMP '10000-01-01')
        AND {_within_length_limit(*"artist auth firstname iteminsession lastname location method song status useragent".split())}),
records AS (
    FROM {SONG_RECORDS}
    WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
        AND {_within_length_limit("artist_id", "artist_location", "artist_name", "song_id", "title")}),
winners AS {first_row_per_key(_distinct_plays("plays"), "ts, userid, sessionid", PLAY_IDENTITY)},
fact AS {_with_songplay_ids(with_ids("winners", _match_candidates(_deduplicated_songs("records"), _deduplicated_artists("records"))))}
SELECT f.* REPLACE (concat(songplay_id, epoch_ms(start_time))::DECIMAL(38, 0) AS songplay_id), u.level AS user_level
FROM fact f LEFT JOIN {latest_users("plays")} u ON f.user_id = u.user_id"""

WAREHOUSE_ERASE_LISTENERS = """
WITH personal AS (
    SELECT user_id, 'users' AS kind, false AS active FROM dw_users
    UNION ALL SELECT user_id, 'plays', start_time >= '2020-12-01' FROM dw_songplays
    UNION ALL SELECT userid, 'logs', ts >= epoch_ms(TIMESTAMP '2020-12-01') FROM staging_logs WHERE userid IS NOT NULL)
SELECT user_id, bool_or(active) IS NOT TRUE AS erased,
    if(erased, count(*) FILTER (kind = 'users'), 0) AS users_deleted,
    if(erased, count(*) FILTER (kind = 'plays'), 0) AS plays_deleted,
    if(erased, count(*) FILTER (kind = 'logs'), 0) AS logs_deleted,
    if(erased, 0, count(*)) AS rows_left
FROM personal GROUP BY user_id"""

WAREHOUSE_RESTART = f"""
SELECT 'users' AS table_name, count(*) AS rows_after_stop, count(*) AS rows_after_restart FROM {latest_users(PLAYS)}
UNION ALL SELECT 'songs', count(DISTINCT song_id), count(DISTINCT song_id) FROM {SONG_RECORDS}
UNION ALL SELECT 'artists', count(DISTINCT artist_id), count(DISTINCT artist_id) FROM {SONG_RECORDS}
UNION ALL SELECT 'songplays', 0, count(*) FROM {_distinct_plays(PLAYS)}
UNION ALL SELECT 'time', 0, count(DISTINCT ts) FROM {_distinct_plays(PLAYS)}"""

WAREHOUSE_RESET = """
WITH sizes AS (
    SELECT 'staging_logs' AS source, count(*) AS rows_before FROM staging_logs
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
    UNION ALL SELECT 'dw_songplays', count(*) FROM dw_songplays
    UNION ALL SELECT 'dw_users', count(*) FROM dw_users
    UNION ALL SELECT 'dw_songs', count(*) FROM dw_songs
    UNION ALL SELECT 'dw_artists', count(*) FROM dw_artists
    UNION ALL SELECT 'dw_time', count(*) FROM dw_time)
SELECT replace(source, 'dw_', '') AS table_name, column_name, ordinal_position::INT AS column_no,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    rows_before, 0::BIGINT AS rows_after
FROM sizes JOIN information_schema.columns c ON c.table_name = source
WHERE column_name <> 'batch_no'"""
