"""DuckDB reference queries for the exact graph jobs. These run brute-force pair comparisons on a dataset's tables."""

ARTIST_CO_LISTENING = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, artist_id FROM dw_songplays WHERE artist_id <> 'None'))
SELECT a.artist_id, b.artist_id AS other_artist_id,
    (row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id))::INT AS place,
    count(*) AS shared_sessions, count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
FROM heard a JOIN heard b USING (user_id, session_id) WHERE a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id, a.sessions, b.sessions QUALIFY place <= 10"""

APPROX_SIMILAR_LISTENERS = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS artists
    FROM (SELECT DISTINCT user_id, artist_id FROM dw_songplays WHERE artist_id <> 'None') QUALIFY artists >= 5)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_artists,
    count(*) / (a.artists + b.artists - count(*)) AS jaccard
FROM heard a JOIN heard b USING (artist_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.artists, b.artists HAVING jaccard >= 0.5"""

ARTIST_IDENTITY_GROUPS = """
WITH RECURSIVE names AS (
    SELECT artist_id, nullif(trim(lower(name), ' '), '') AS name
    FROM (SELECT artist_id, name FROM dw_artists UNION SELECT artist_id, artist_name FROM staging_songs)
    WHERE artist_id IS NOT NULL),
links AS (SELECT DISTINCT a.artist_id AS source, b.artist_id AS target FROM names a JOIN names b USING (name)),
reach AS (
    SELECT artist_id, artist_id AS reached FROM names
    UNION SELECT artist_id, target FROM reach JOIN links ON source = reached)
SELECT artist_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY artist_id"""
