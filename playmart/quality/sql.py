"""DuckDB reference queries for the data quality checks and audits, run against a dataset's tables."""

from playmart.plans.sql import REBUILT_TABLES
from playmart.sql import (
    CANDIDATES,
    EVENTS,
    VALID_FOR_FACT,
    LOG_KEYS,
    LOG_NUMERIC_TYPES,
    PLAY_IDENTITY,
    PLAYS,
    SONG_KEYS,
    SONG_NUMERIC_TYPES,
    SONG_RECORDS,
    json_object_or_null,
)

_STAGING_SCHEMAS = (
    ("staging_logs", LOG_KEYS, LOG_NUMERIC_TYPES),
    ("staging_songs", SONG_KEYS, SONG_NUMERIC_TYPES),
)

CHECK_NOT_NULL = " UNION ALL ".join(
    [
        f"""SELECT 'songplays' AS target, '{target_column}' AS column_name, userid AS user_id, sessionid AS session_id,
            epoch_ms(ts) AS start_time, NULL::VARCHAR AS song_id, NULL::VARCHAR AS artist_id
        FROM {PLAYS} WHERE {source_column} IS NULL"""
        for target_column, source_column in (
            ("level", "level"),
            ("location", "location"),
            ("user_agent", "useragent"),
        )
    ]
    + [
        f"SELECT 'catalogue', '{column}', NULL, NULL, NULL, song_id, artist_id FROM {CANDIDATES} WHERE {column} IS NULL"
        for column in ("title", "name", "duration")
    ]
)

CHECK_LENGTHS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key.lower()}' AS column_name, {limit} AS limit_bytes,
        count(*) FILTER (strlen({key}) > {limit}) AS violations,
        count(*) FILTER (strlen({key}) > {limit} AND length({key}) <= {limit}) AS multibyte_only,
        max(strlen({key}))::INT AS max_bytes
    FROM {table}"""
    for table, keys, numeric_types in _STAGING_SCHEMAS
    for key, limit in ((key, {"level": 4, "gender": 1}.get(key, 256)) for key in keys)
    if key not in numeric_types
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key_name}' AS key_name, concat_ws('|', {key_expr}) AS key_value,
        count(*) AS copies, count(DISTINCT whole) AS versions
    FROM dw_{table} whole GROUP BY key_value HAVING count(*) > 1"""
    for table, key_name, key_expr in (
        ("songplays", "songplay_id", "songplay_id"),
        (
            "songplays",
            "start_time|user_id|session_id",
            "epoch_us(start_time), user_id, session_id",
        ),
        ("users", "user_id", "user_id"),
        ("songs", "song_id", "song_id"),
        ("artists", "artist_id", "artist_id"),
        ("time", "start_time", "epoch_us(start_time)"),
    )
)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {key_expr}::VARCHAR AS missing_value, count(*) AS plays,
        min(songplay_id) AS first_songplay_id
    FROM dw_songplays ANTI JOIN {dimension} USING ({column}) WHERE missing_value <> 'None' GROUP BY missing_value"""
    for column, dimension, key_expr in (
        ("user_id", "dw_users", "user_id"),
        ("song_id", "dw_songs", "song_id"),
        ("artist_id", "dw_artists", "artist_id"),
        ("start_time", "dw_time", "epoch_us(start_time)"),
    )
)

STAGING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key.lower()}' AS column_name, count(*) AS row_count,
        count(*) - count({key}) AS null_count, count(DISTINCT {key}) AS distinct_values,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key})) AS top_value_rows
    FROM {table}"""
    for table, keys, _ in _STAGING_SCHEMAS
    for key in [*keys, "batch_no"]
)

LOG_SCHEMA_DRIFT = f"""
WITH objects AS MATERIALIZED (
    FROM (SELECT path, {json_object_or_null("line")} AS document FROM log_lines) WHERE document IS NOT NULL),
keys AS (SELECT *, unnest(list_distinct(list_concat(json_keys(document), {LOG_KEYS}))) AS json_key FROM objects),
types AS (SELECT path, json_key, json_type(document, '$."' || json_key || '"') AS kind FROM keys)
SELECT json_key,
    CASE
        WHEN kind IS NULL THEN 'missing'
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number'
    END AS json_type,
    list_contains({LOG_KEYS}, json_key) AS declared,
    count(*) AS line_count, count(DISTINCT path) AS file_count, min(path) AS first_path
FROM types GROUP BY ALL"""

LOAD_RECONCILIATION = f"""
WITH screened AS (
    SELECT *,
        CASE
            WHEN userid IS NULL OR sessionid IS NULL OR ts IS NULL THEN 'null_key'
            WHEN page IS DISTINCT FROM 'NextSong' THEN 'other_page'
            WHEN NOT {VALID_FOR_FACT} THEN 'quarantined'
        END AS stopped
    FROM staging_logs),
classed AS (
    SELECT epoch_ms(ts)::DATE AS event_date,
        CASE
            WHEN stopped IS NOT NULL THEN stopped
            WHEN row_number() OVER (PARTITION BY stopped, {PLAY_IDENTITY} ORDER BY sessionid) > 1 THEN 'duplicates'
            WHEN user_id IS NOT NULL THEN 'already_stored'
            ELSE 'new_plays'
        END AS fate
    FROM screened LEFT JOIN (SELECT DISTINCT start_time, user_id, session_id FROM dw_songplays)
        ON start_time = epoch_ms(ts) AND user_id = userid AND session_id = sessionid)
SELECT event_date, count(*) AS staged,
    count(*) FILTER (fate = 'null_key') AS null_key, count(*) FILTER (fate = 'other_page') AS other_page,
    count(*) FILTER (fate = 'quarantined') AS quarantined, count(*) FILTER (fate = 'duplicates') AS duplicates,
    count(*) FILTER (fate = 'already_stored') AS already_stored, count(*) FILTER (fate = 'new_plays') AS new_plays
FROM classed GROUP BY event_date"""

DUPLICATE_PLAYS = f"""
SELECT epoch_ms(ts) AS start_time, userid AS user_id, level, song, artist, count(*) AS copies,
    count(DISTINCT sessionid) AS sessions, min(sessionid) AS kept_session_id,
    min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM {PLAYS} GROUP BY {PLAY_IDENTITY} HAVING count(*) > 1"""

LATE_ARRIVALS = """
WITH marks AS (
    SELECT batch_no, (SELECT max(ts) FROM staging_logs WHERE batch_no < b.batch_no) AS mark
    FROM (SELECT DISTINCT batch_no FROM staging_logs) b)
SELECT batch_no, count(ts) AS timed_rows, epoch_ms(mark) AS high_mark, count(*) FILTER (ts < mark) AS late_rows,
    count(*) FILTER (mark - ts > 7 * 86400000) AS late_over_week,
    count(DISTINCT epoch_ms(ts)::DATE) FILTER (ts < mark) AS late_dates,
    max(mark - ts) FILTER (ts < mark) AS max_late_ms
FROM staging_logs JOIN marks USING (batch_no) GROUP BY batch_no, mark"""

SONGS_IGNORED_CHANGES = f"""
SELECT song_id, title, artist_id, year, duration, min(batch_no) AS first_batch, stored_versions
FROM {SONG_RECORDS} r JOIN (SELECT song_id, count(*) AS stored_versions FROM dw_songs GROUP BY ALL) USING (song_id)
WHERE NOT EXISTS (
    FROM dw_songs s
    WHERE s.song_id = r.song_id AND s.artist_id = r.artist_id AND s.title IS NOT DISTINCT FROM r.title
        AND s.year IS NOT DISTINCT FROM r.year AND s.duration IS NOT DISTINCT FROM r.duration)
GROUP BY ALL"""

ARTISTS_IGNORED_CHANGES = f"""
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
    artist_longitude AS longitude, min(batch_no) AS first_batch, stored_versions
FROM {SONG_RECORDS} r
JOIN (SELECT artist_id, count(*) AS stored_versions FROM dw_artists GROUP BY ALL) USING (artist_id)
WHERE NOT EXISTS (
    FROM dw_artists a
    WHERE a.artist_id = r.artist_id AND a.name IS NOT DISTINCT FROM artist_name
        AND a.location IS NOT DISTINCT FROM artist_location AND a.latitude IS NOT DISTINCT FROM artist_latitude
        AND a.longitude IS NOT DISTINCT FROM artist_longitude)
GROUP BY ALL"""

LOST_EVENTS = f"""
WITH items AS (
    SELECT userid, sessionid, ts, try_cast(iteminsession AS INT)::BIGINT AS item,
        item - lag(item) OVER (PARTITION BY userid, sessionid ORDER BY item) - 1 AS skipped
    FROM {EVENTS}),
sessions AS (
    SELECT epoch_ms(min(ts))::DATE AS session_date, sum(greatest(skipped, 0)) AS missing
    FROM items GROUP BY userid, sessionid)
SELECT session_date, count(*) AS sessions, count(*) FILTER (missing > 0) AS incomplete_sessions,
    sum(missing)::BIGINT AS missing_events
FROM sessions GROUP BY ALL"""

# The join key and the columns to compare for each star schema table.
_COMPARED_TABLES = {
    "users": ("user_id", "first_name last_name gender level"),
    "songs": ("song_id", "title artist_id year duration"),
    "artists": ("artist_id", "name location latitude longitude"),
    "time": ("start_time", "hour day week month year weekday"),
    "songplays": (
        "start_time, user_id, session_id",
        "level song_id artist_id location user_agent",
    ),
}


def _column_comparison(table: str, key: str, column: str) -> str:
    def build_distinct_values_query(relation: str) -> str:
        return f"(SELECT {key}, list_sort(list(DISTINCT {column})) AS held FROM {relation} GROUP BY ALL)"

    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER (r.held IS NULL) AS only_stored,
            count(*) FILTER (s.held IS NULL) AS only_rebuilt, count(*) - only_stored - only_rebuilt AS shared_keys,
            count(*) FILTER (s.held IS DISTINCT FROM r.held) - only_stored - only_rebuilt AS differing_keys
        FROM {build_distinct_values_query(f"dw_{table}")} s FULL JOIN {build_distinct_values_query(table)} r USING ({key})"""


WAREHOUSE_COMPARE = f"WITH {REBUILT_TABLES}" + " UNION ALL ".join(
    _column_comparison(table, key, column)
    for table, (key, columns) in _COMPARED_TABLES.items()
    for column in columns.split()
)
