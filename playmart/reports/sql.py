"""DuckDB reference queries that define the expected output of the exact reports for a dataset."""

from playmart.sql import EVENTS, PLAYS

TOP_SONGS = """
SELECT song_id, (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS place,
    (SELECT min(title) FROM dw_songs s WHERE s.song_id = f.song_id) AS title,
    (SELECT min(name) FROM dw_songs s JOIN dw_artists USING (artist_id) WHERE s.song_id = f.song_id) AS artist_name,
    count(*) AS plays, count(DISTINCT user_id) AS listeners, count(*) FILTER (level = 'paid') AS paid_plays
FROM dw_songplays f WHERE song_id <> 'None' GROUP BY song_id QUALIFY place <= 100"""

WEEKLY_ARTIST_CHART = """
WITH counts AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, artist_id, count(*) AS plays
    FROM dw_songplays WHERE artist_id <> 'None' GROUP BY ALL),
places AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id))::INT AS place FROM counts)
SELECT week_start, artist_id, place, (SELECT min(name) FROM dw_artists WHERE artist_id = p.artist_id) AS artist_name,
    plays, (SELECT place FROM places WHERE artist_id = p.artist_id AND week_start = p.week_start - 7) AS previous_place,
    count(*) OVER (PARTITION BY artist_id ORDER BY week_start) AS weeks_on_chart
FROM places p WHERE place <= 10"""

LOCATION_TOP_SONGS = """
SELECT location, song_id, (row_number() OVER (PARTITION BY location ORDER BY plays DESC, song_id))::INT AS place, plays,
    plays / sum(plays) OVER (PARTITION BY location) AS local_share,
    local_share / (sum(plays) OVER (PARTITION BY song_id) / sum(plays) OVER ()) AS lift
FROM (SELECT location, song_id, count(*) AS plays FROM dw_songplays WHERE song_id <> 'None' GROUP BY ALL)
QUALIFY place <= 3"""

PLAYS_BY_WEEKDAY_HOUR = """
SELECT coalesce(weekday, -1) AS weekday, coalesce(hour, -1) AS hour, count(*) AS plays,
    count(*) FILTER (level = 'paid') AS paid_plays, count(DISTINCT user_id) AS listeners,
    count(DISTINCT (user_id, session_id)) AS sessions
FROM dw_songplays LEFT JOIN dw_time USING (start_time) GROUP BY ALL"""

AUDIENCE_CUBE = """
SELECT play_month, level, gender, grouping(play_month, level, gender)::INT AS rolled_up, count(*) AS plays,
    count(DISTINCT user_id) AS listeners, count(DISTINCT nullif(song_id, 'None')) AS songs
FROM (SELECT *, strftime(start_time, '%Y-%m') AS play_month FROM dw_songplays)
LEFT JOIN (SELECT user_id, gender FROM dw_users) USING (user_id)
GROUP BY CUBE (play_month, level, gender) HAVING count(*) > 0"""

USER_LISTENING_PROFILE = """
SELECT u.user_id, count(start_time) AS plays, count(DISTINCT session_id) AS sessions,
    count(DISTINCT start_time::DATE) AS active_days, min(start_time) AS first_play, max(start_time) AS last_play,
    coalesce(sum(duration), 0) AS song_seconds,
    (SELECT artist_id FROM dw_songplays WHERE user_id = u.user_id AND artist_id <> 'None'
        GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1) AS top_artist_id
FROM dw_users u LEFT JOIN dw_songplays f ON f.user_id = u.user_id
LEFT JOIN (SELECT song_id, min(duration) AS duration FROM dw_songs WHERE song_id <> 'None' GROUP BY ALL) USING (song_id)
GROUP BY u.user_id"""

ACTIVE_USERS_ROLLING = """
WITH days AS (
    SELECT DISTINCT user_id, start_time::DATE AS active, min(start_time::DATE) OVER (PARTITION BY user_id) AS debut
    FROM dw_songplays),
dates AS (SELECT unnest(generate_series(min(active), max(active), INTERVAL 1 DAY))::DATE AS play_date FROM days)
SELECT play_date, count(DISTINCT user_id) FILTER (active = play_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (debut = play_date) AS new_users
FROM dates LEFT JOIN days ON active BETWEEN play_date - 27 AND play_date GROUP BY play_date"""

COHORT_RETENTION = """
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS active FROM dw_songplays),
members AS (SELECT user_id, min(active) AS cohort_week FROM weeks GROUP BY ALL),
grid AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(active) FROM weeks) - cohort_week) // 7))::INT AS weeks_later
    FROM members)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(active) AS active_users,
    count(active) / count(*) AS retention
FROM grid g LEFT JOIN weeks w ON w.user_id = g.user_id AND active = cohort_week + 7 * weeks_later GROUP BY ALL"""

SESSION_SUMMARY = f"""
WITH paced AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY userid, sessionid ORDER BY ts) AS pause
    FROM (SELECT DISTINCT userid, sessionid, ts, page FROM {EVENTS}))
SELECT userid AS user_id, sessionid AS session_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
    count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays, first(page ORDER BY ts, page) AS entry_page,
    first(page ORDER BY ts DESC, page) AS exit_page, coalesce(max(pause), 0) AS longest_pause_ms
FROM paced GROUP BY userid, sessionid"""

USER_LEVEL_HISTORY = f"""
WITH instants AS (
    SELECT userid AS user_id, ts, max(level) AS level FROM {PLAYS} WHERE level IN ('free', 'paid') GROUP BY ALL),
changes AS (SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS opens FROM instants),
numbered AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts))::INT AS period_no FROM changes)
SELECT user_id, period_no, level, epoch_ms(min(ts)) AS valid_from,
    epoch_ms(lead(min(ts)) OVER (PARTITION BY user_id ORDER BY period_no)) AS valid_to, count(*) AS instants
FROM numbered GROUP BY user_id, period_no, level"""

UPGRADE_FUNNEL = f"""
WITH visits AS {EVENTS},
entries AS (SELECT userid, min(ts) AS entry FROM visits WHERE page = 'NextSong' AND level = 'free' GROUP BY ALL),
looks AS (
    SELECT *, (SELECT min(ts) FROM visits WHERE userid = e.userid AND page = 'Upgrade' AND ts > entry) AS look
    FROM entries e),
payments AS (
    SELECT *, (SELECT min(ts) FROM visits WHERE userid = l.userid AND page = 'SubmitUpgrade' AND ts > look) AS payment
    FROM looks l)
SELECT date_trunc('week', epoch_ms(entry))::DATE AS entry_week, count(*) AS entered, count(look) AS looked,
    count(payment) AS subscribed, avg((payment - entry) / 3600000) AS mean_hours
FROM payments GROUP BY ALL"""

SONG_TRANSITIONS = """
WITH plays AS (
    SELECT user_id, session_id, start_time, min(nullif(song_id, 'None')) AS to_song_id FROM dw_songplays GROUP BY ALL),
steps AS (
    SELECT *, lag(to_song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time) AS from_song_id FROM plays)
SELECT from_song_id, to_song_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability
FROM steps WHERE from_song_id IS NOT NULL AND to_song_id IS NOT NULL GROUP BY from_song_id, to_song_id"""

PEAK_CONCURRENT_PLAYS = f"""
WITH spans AS (
    SELECT ts, ts + ceil(max(length))::BIGINT * 1000 AS ends
    FROM {PLAYS} WHERE length > 0 AND length <= 86400 GROUP BY userid, ts),
steps AS (SELECT ts, 1 AS step FROM spans UNION ALL SELECT ends, -1 FROM spans),
starts AS (SELECT ts, (sum(step) OVER (ORDER BY ts))::BIGINT AS running FROM steps QUALIFY step = 1)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS plays_started, max(running) AS peak,
    epoch_ms(first(ts ORDER BY running DESC, ts)) AS peak_time
FROM starts GROUP BY play_date"""
