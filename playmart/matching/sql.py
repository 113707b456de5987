"""DuckDB reference queries for the matching jobs, run against a dataset's tables."""

from playmart.sql import CANDIDATES, PLAYS

_TRACK_CTES = f"""
    candidates AS {CANDIDATES},
    tracks AS (
        SELECT song, artist, length, count(*) AS log_rows, count(DISTINCT (userid, ts)) AS plays,
            count(DISTINCT userid) AS listeners
        FROM {PLAYS} GROUP BY ALL),
    missed AS (FROM tracks ANTI JOIN candidates ON song = title AND artist = name AND length = duration)"""

SONG_CATALOGUE = f"""
SELECT title, name AS artist_name, duration, min(song_id) AS song_id,
    first(artist_id ORDER BY song_id, artist_id) AS artist_id, count(DISTINCT (song_id, artist_id)) AS id_pairs
FROM {CANDIDATES} WHERE title IS NOT NULL AND name IS NOT NULL AND duration IS NOT NULL GROUP BY ALL"""

PLAY_MATCH_DIAGNOSIS = f"""
WITH {_TRACK_CTES}
SELECT song, artist, length,
    CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
        WHEN EXISTS (FROM candidates WHERE title = song AND name = artist) THEN 'length_differs'
        WHEN EXISTS (FROM candidates WHERE name = artist) THEN 'title_unknown'
        ELSE 'artist_unknown'
    END AS reason,
    plays, listeners
FROM missed"""

CONCAT_KEY_MATCH = f"""
WITH {_TRACK_CTES}
SELECT song, artist, length, log_rows, coalesce(min(c.song_id), 'None') AS song_id,
    coalesce(first(c.artist_id ORDER BY c.song_id, c.artist_id), 'None') AS artist_id,
    coalesce(NOT bool_or(song = title AND artist = name AND length = duration), false) AS false_match
FROM tracks LEFT JOIN candidates c ON song || artist || length = title || name || duration
GROUP BY song, artist, length, log_rows"""


def _normalize_text_sql(column: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize({column})), '[[:space:]]+', ' ', 'g'), ' ')"


TOLERANT_SONG_MATCH = f"""
WITH {_TRACK_CTES}
SELECT song, artist, length, song_id, artist_id, log_rows
FROM missed JOIN candidates
    ON {_normalize_text_sql("song")} = {_normalize_text_sql("title")} AND {_normalize_text_sql("artist")} = {_normalize_text_sql("name")}
    AND abs(duration - length) <= 1
QUALIFY row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(duration - length), song_id, artist_id) = 1"""
