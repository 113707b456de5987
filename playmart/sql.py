"""Shared fragments of the DuckDB reference queries that define the expected output of the named jobs.

Each package has a ``sql`` module with such queries, and the tests compare the jobs against them. They
favour readability over speed and share no code with the Spark implementation.
"""

EVENTS = "(FROM staging_logs WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL)"
PLAYS = f"(FROM {EVENTS} WHERE page = 'NextSong')"
SONG_RECORDS = (
    "(FROM staging_songs WHERE song_id IS NOT NULL AND artist_id IS NOT NULL)"
)
CANDIDATES = "(SELECT song_id, artist_id, title, name, duration FROM dw_songs JOIN dw_artists USING (artist_id))"

PLAY_IDENTITY = "ts, userid, level, location, useragent, song, artist, length"
VALID_FOR_FACT = "coalesce(strlen(level) <= 4 AND location IS NOT NULL AND useragent IS NOT NULL, false)"
VALID_FOR_USERS = (
    "coalesce(strlen(level) <= 4, true) AND coalesce(strlen(gender) <= 1, true)"
)
LATEST_FIRST = "ts DESC, level DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST, gender DESC NULLS LAST"

# The JSON keys of log and song records, and the SQL types of the numeric ones.
LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page registration "
    "sessionId song status ts userAgent userId"
).split()
LOG_NUMERIC_TYPES = {
    "length": "DOUBLE",
    "registration": "DOUBLE",
    "sessionId": "BIGINT",
    "ts": "BIGINT",
    "userId": "BIGINT",
}
SONG_KEYS = (
    "artist_id artist_latitude artist_location artist_longitude artist_name duration num_songs song_id title year"
).split()
SONG_NUMERIC_TYPES = {
    "artist_latitude": "DOUBLE",
    "artist_longitude": "DOUBLE",
    "duration": "DOUBLE",
    "num_songs": "INTEGER",
    "year": "INTEGER",
}


def null_if_blank(expr: str) -> str:
    """Return SQL that yields ``expr``, or null if it is empty or only whitespace."""
    return f"CASE WHEN NOT regexp_full_match({expr}, '[[:space:]]*') THEN {expr} END"


def json_object_or_null(expr: str) -> str:
    """Return SQL that yields ``expr`` if it is a single JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _parsed_records(
    records: str, keys: list[str], numeric_types: dict[str, str]
) -> str:
    def extract_text(key: str) -> str:
        return null_if_blank(f"json_extract_string(document, '$.{key}')")

    def parse_value(key: str) -> str:
        if key not in numeric_types:
            return extract_text(key)
        pattern = "-?(0|[1-9][0-9]*)" + (
            "([.][0-9]+)?([eE][-+]?[0-9]+)?" if numeric_types[key] == "DOUBLE" else ""
        )
        cast_expr = f"try_cast({extract_text(key)} AS {numeric_types[key]})"
        return f"CASE WHEN regexp_full_match({extract_text(key)}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"

    bad_key_cases = " ".join(
        f"WHEN {extract_text(key)} IS NOT NULL AND {parse_value(key)} IS NULL THEN '{key}'"
        for key in sorted(numeric_types)
    )
    return f"""(
        SELECT path, line_no, raw_text, CASE {bad_key_cases} END AS bad_key,
            CASE WHEN document IS NULL THEN 'not_object' WHEN bad_key IS NOT NULL THEN 'bad_number' END AS reason,
            {", ".join(f"{parse_value(key)} AS {key.lower()}" for key in keys)}
        FROM (SELECT *, {json_object_or_null("raw_text")} AS document FROM {records})
        WHERE {null_if_blank("raw_text")} IS NOT NULL)"""


PARSED_LOGS = _parsed_records(
    "(SELECT path, line_no, line AS raw_text FROM log_lines)",
    LOG_KEYS,
    LOG_NUMERIC_TYPES,
)
PARSED_SONGS = _parsed_records(
    "(SELECT path, 1::BIGINT AS line_no, body AS raw_text FROM song_files)",
    SONG_KEYS,
    SONG_NUMERIC_TYPES,
)
STAGED_LOGS = f"""(
    SELECT {", ".join(LOG_KEYS).lower()} FROM {PARSED_LOGS}
    WHERE reason IS NULL AND userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL)"""
STAGED_SONGS = f"""(
    SELECT {", ".join(SONG_KEYS)} FROM {PARSED_SONGS}
    WHERE reason IS NULL AND song_id IS NOT NULL AND artist_id IS NOT NULL)"""


def first_row_per_key(relation: str, key: str, order_by: str) -> str:
    """Return SQL that selects the first row for each key. DuckDB sorts nulls last by default."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def latest_users(events: str) -> str:
    """Return SQL that selects each user's attributes from their latest event that is valid for the users table."""
    latest_events = first_row_per_key(
        f"(FROM {events} WHERE {VALID_FOR_USERS})", "userid", LATEST_FIRST
    )
    columns = "userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts"
    return f"(SELECT {columns} FROM {latest_events})"


def with_ids(plays: str, candidates: str) -> str:
    """Return SQL that looks up each play's song and artist IDs and selects all fact columns except songplay_id."""
    return f"""(
        SELECT epoch_ms(ts) AS start_time, userid AS user_id, level, coalesce(song_id, 'None') AS song_id,
            coalesce(artist_id, 'None') AS artist_id, sessionid AS session_id, location, useragent AS user_agent
        FROM {plays} LEFT JOIN {first_row_per_key(candidates, "title, name, duration", "song_id, artist_id")}
            ON song = title AND artist = name AND length = duration)"""
