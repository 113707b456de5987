"""Tests for jobs with no reference SQL, validated against brute-force results, error bounds or holdout data."""

import itertools
import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from playmart.functions.instants import DAY_MS
from playmart.jobs import JOBS
from playmart.mining import forecasts, recommendations
from playmart.mining.artists import compute_artist_pagerank
from playmart.mining.jobs import FORECAST_CUTOFF, RECOMMENDATION_CUTOFF
from playmart.mining.listeners import cluster_listeners_by_habits
from playmart.mining.recommendations import recommend_songs
from playmart.model import SONGPLAYS, STAGING_LOGS
from playmart.reports import sketches
from playmart.sources.dataset import Dataset
from playmart.sql import CANDIDATES, PLAYS
from tests import brute_force
from tests.awkward import write_edge_case_dataset
from tests.support import (
    to_multiset,
    make_event,
    create_df,
    run_sql,
    statement_for,
    make_songplay,
    values,
    write_dataset,
)

CUTOFF_MS = int((FORECAST_CUTOFF - datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def dataset(request, large, tmp_path_factory) -> str:
    return (
        large
        if request.param == "ordinary"
        else write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=2)
    )


@pytest.mark.parametrize("name", list(itertools.filterfalse(statement_for, JOBS)))
def test_empty_input_returns_empty_result(spark, tmp_path, name):
    assert JOBS[name](spark, write_dataset(tmp_path)).collect() == []


def test_misspelt_titles_match_closest_song_by_edit_distance(spark, dataset):
    entries = run_sql(
        dataset, f"SELECT name, title, duration, song_id, artist_id FROM {CANDIDATES}"
    )
    songs_by_artist = brute_force.group_into_sets(
        (entry[0], entry[1:]) for entry in entries if None not in entry
    )
    expected = Counter()
    for song, artist, length in run_sql(
        dataset, f"SELECT DISTINCT song, artist, length FROM {PLAYS}"
    ):
        if None in (song, artist, length) or any(
            entry[:2] == (song, length) for entry in songs_by_artist[artist]
        ):
            continue
        candidates = [
            (title, ids)
            for title, duration, *ids in songs_by_artist[artist]
            if abs(duration - length) <= 1
        ]
        scored = [
            (brute_force.edit_distance(song, title), *ids, title)
            for title, ids in candidates
            if title != song
        ]
        best_match = min(scored, default=(3,))
        if best_match[0] <= 2:
            expected[song, artist, length, *best_match] += 1
    assert expected
    assert to_multiset(JOBS["misspelt_title_match"](spark, dataset)) == expected


def test_approx_artist_listeners_are_within_error_bounds(spark, dataset):
    exact = run_sql(
        dataset,
        """SELECT artist_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period FROM dw_songplays)
        WHERE artist_id <> 'None' GROUP BY ALL""",
    )
    estimated, exact = sorted(
        map(tuple, JOBS["approx_artist_listeners"](spark, dataset).collect())
    ), sorted(exact)
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    errors = [
        (abs(estimated_row[3] - exact_row[3]), exact_row[3])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert (
        np.mean([error <= max(0.05 * exact_count, 1) for error, exact_count in errors])
        >= 0.95
    )


def test_high_cardinality_sketches_stay_small_and_deduplicate_across_days(spark):
    plays_df = spark.range(600_000).selectExpr(
        "'A1' AS artist_id",
        "id div 2 AS user_id",
        "make_timestamp_ntz(2020, 1, int(id % 3) + 1, 0, 0, 0) AS start_time",
    )
    daily_df = sketches.daily_audiences(plays_df)
    assert max(len(row.audience) for row in daily_df.collect()) < 10_000
    assert values(
        sketches.estimate_audience_by_period(daily_df), "listeners"
    ) == pytest.approx([300_000] * 2, rel=0.05)


def test_length_quantiles_are_observed_values_within_rank_error(spark, dataset):
    lengths_by_level = dict(
        run_sql(
            dataset,
            f"""SELECT level, list(length ORDER BY length) FROM {PLAYS}
            WHERE level IS NOT NULL AND length IS NOT NULL GROUP BY ALL""",
        )
    )
    rows = JOBS["approx_length_quantiles"](spark, dataset).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(lengths_by_level, [1, 25, 50, 75, 90, 99])
    )
    for level, pct, play_count, length in rows:
        ranks = [
            rank
            for rank, value in enumerate(lengths_by_level[level], start=1)
            if value == length
        ]
        assert play_count == len(lengths_by_level[level])
        assert (
            min(abs(rank - play_count * pct / 100) for rank in ranks)
            <= 0.001 * play_count + 1
        )


def assert_heavy_hitter_songs(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row.total_plays for row in rows} == {total}
    assert {row[:2] for row in rows} >= {
        song_key for song_key, count in exact_counts.items() if count >= 0.002 * total
    }
    assert all(
        abs(row.plays - exact_counts[row[:2]]) <= 0.001 * total <= exact_counts[row[:2]]
        for row in rows
    )


def test_finds_all_heavy_hitter_songs(spark, dataset):
    song_keys = run_sql(
        dataset,
        f"SELECT song, artist FROM {PLAYS} WHERE song IS NOT NULL AND artist IS NOT NULL",
    )
    assert_heavy_hitter_songs(
        JOBS["approx_heavy_songs"](spark, dataset).collect(), Counter(song_keys)
    )


def test_finds_heavy_hitters_at_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    song_expr = "CASE WHEN id % 500 < 100 THEN '1:' || id % 500 WHEN id % 2000 = 100 THEN 'rare' ELSE string(id) END"
    plays_df = spark.range(0, 300_000, 1, 20).selectExpr(
        f"{song_expr} AS song", "'😀:' AS artist"
    )
    assert_heavy_hitter_songs(
        sketches.find_frequent_songs(plays_df).collect(), to_multiset(plays_df)
    )


def test_flow_rank_matches_pagerank_of_artist_transitions(spark, dataset):
    plays = run_sql(
        dataset,
        """SELECT user_id, session_id, start_time, min(artist_id) FROM dw_songplays
        WHERE artist_id <> 'None' GROUP BY ALL ORDER BY ALL""",
    )
    edge_weights = Counter(
        (a[3], b[3])
        for a, b in zip(plays, plays[1:])
        if a[:2] == b[:2] and a[3] != b[3]
    )
    expected = brute_force.pagerank({play[3] for play in plays}, edge_weights)
    assert dict(JOBS["artist_flow_rank"](spark, dataset).collect()) == pytest.approx(
        expected, rel=1e-10
    )


def test_pagerank_excludes_artist_dropped_by_timestamp_tiebreak(spark):
    plays_df = create_df(
        spark, SONGPLAYS, [make_songplay(artist_id="A1"), make_songplay(artist_id="A2")]
    )
    assert compute_artist_pagerank(plays_df, iterations=2).collect() == [("A1", 1.0)]


def test_communities_partition_all_artists_with_high_modularity(spark, dataset, large):
    plays = run_sql(
        dataset,
        "SELECT user_id, session_id, artist_id FROM dw_songplays WHERE artist_id <> 'None'",
    )
    rows = JOBS["artist_communities"](spark, dataset).collect()
    community_by_artist = {row.artist_id: row.community_id for row in rows}
    sizes = Counter(community_by_artist.values())
    assert Counter({row.artist_id: row.plays for row in rows}) == Counter(
        play[2] for play in plays
    )
    assert len(rows) == len(community_by_artist)
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(
        community_by_artist[community_id] == community_id for community_id in sizes
    )
    if dataset == large:
        sessions = brute_force.group_into_sets((play[:2], play[2]) for play in plays)
        cooccurrences = Counter(
            pair
            for artists in sessions.values()
            for pair in itertools.permutations(artists, 2)
        )
        assert brute_force.modularity(cooccurrences, community_by_artist) > 0.5


def test_segments_form_compact_clusters(spark, large):
    rows = JOBS["listener_segments"](spark, large).collect()
    features = np.array([row[1:7] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        distances[np.arange(len(rows)), segments].sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_listener_profiles_map_one_to_one_to_segments(spark, kinds):
    profiles = [(0, "free"), (6, "paid"), (12, "free"), (18, "paid"), (18, "free")]
    plays = [
        make_songplay(
            user_id=10 * profile_id + i,
            start_time=datetime(2020, 11, 9, hour),
            level=level,
        )
        for profile_id, (hour, level) in enumerate(profiles[:kinds])
        for i in range(4)
    ]
    assignments = {
        (row.user_id // 10, row.segment)
        for row in cluster_listeners_by_habits(
            create_df(spark, SONGPLAYS, plays)
        ).collect()
    }
    assert sorted(segment for _, segment in assignments) == list(range(kinds))


def test_segment_features_are_fractions_of_listener_plays(spark, dataset):
    daypart_exprs = ", ".join(
        f"avg((hour(start_time) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    expected = run_sql(
        dataset,
        f"""SELECT user_id, {daypart_exprs}, avg((isodow(start_time) > 5)::INT), avg((level = 'paid')::INT)
        FROM dw_songplays GROUP BY ALL ORDER BY ALL""",
    )
    features = sorted(
        row[:7] for row in JOBS["listener_segments"](spark, dataset).collect()
    )
    assert np.array(features) == pytest.approx(np.array(expected))


def assert_complete_unheard_recommendations(rows, history_by_user):
    catalogue = set().union(*history_by_user.values())
    recs_by_user = brute_force.group_into_sets(
        (row.user_id, tuple(row[1:])) for row in rows
    )
    assert set(recs_by_user) <= set(history_by_user)
    for user, history in history_by_user.items():
        recs = sorted(recs_by_user[user])
        assert [rank for rank, _, _ in recs] == list(
            range(1, min(10, len(catalogue) - len(history)) + 1)
        )
        assert len(
            {song for _, song, _ in recs if song in catalogue and song not in history}
        ) == len(recs)
        scores = [score for _, _, score in recs]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large):
    def get_songs_by_user(comparison_op):
        query = f"SELECT user_id, song_id FROM dw_songplays WHERE song_id <> 'None' AND start_time {comparison_op}"
        return brute_force.group_into_sets(
            run_sql(large, f"{query} '{RECOMMENDATION_CUTOFF}'")
        )

    history_by_user = get_songs_by_user("<")
    holdout = get_songs_by_user(">=")
    rows = JOBS["song_recommendations"](spark, large).collect()
    assert_complete_unheard_recommendations(rows, history_by_user)

    listener_counts = Counter(
        song for history in history_by_user.values() for song in history
    )
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_recs = {
        user: [
            song for song in ranked_songs[: len(history) + 10] if song not in history
        ][:10]
        for user, history in history_by_user.items()
    }
    baseline_hits = sum(
        bool(holdout[user].intersection(songs)) for user, songs in baseline_recs.items()
    )
    assert (
        len({row.user_id for row in rows if row.song_id in holdout[row.user_id]})
        >= 1.4 * baseline_hits
    )


def test_recommendations_are_complete_when_few_unheard_songs_remain(spark):
    rng = random.Random(3)
    catalogue = [f"S{i}" for i in range(60)]
    history_by_user = {
        user: set(rng.sample(catalogue, size))
        for user, size in enumerate([60, 59, 52, 50, 45, 30, 5, 1])
    }
    plays = [
        make_songplay(
            user_id=user, song_id=song, artist_id=rng.choice([None, "None", "A1"])
        )
        for user, history in history_by_user.items()
        for song in sorted(history)
    ]
    assert_complete_unheard_recommendations(
        recommend_songs(create_df(spark, SONGPLAYS, plays)).collect(), history_by_user
    )


def test_recommendations_match_brute_force_top_scores(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "STRETCH", 7)
    rng = random.Random(6)
    smoothing = recommendations.SMOOTHING
    artist_by_song = {
        f"S{i}": rng.choice(["A1", "A1", "A1", "A2", "A3", None]) for i in range(90)
    }
    plays = [
        (user, song)
        for user in range(12)
        for song in rng.choices(list(artist_by_song), k=user**2 + 1)
    ]
    listener_counts = Counter(song for _, song in set(plays))

    def compute_score(user, song):
        artist = artist_by_song[song]
        played_artists = [
            artist_by_song[played] for listener, played in plays if listener == user
        ]
        affinity = (
            played_artists.count(artist) / (len(played_artists) + smoothing)
            if artist
            else 0
        )
        artist_total = (
            sum(
                count
                for other, count in listener_counts.items()
                if artist_by_song[other] == artist
            )
            + smoothing
        )
        return (
            affinity * listener_counts[song] / artist_total
            + listener_counts[song] / listener_counts.total()
        )

    songplays = [
        make_songplay(user_id=user, song_id=song, artist_id=artist_by_song[song])
        for user, song in plays
    ]
    rows = sorted(recommend_songs(create_df(spark, SONGPLAYS, songplays)).collect())
    for user in range(12):
        top_scores = sorted(
            (
                compute_score(user, song)
                for song in listener_counts
                if (user, song) not in plays
            ),
            reverse=True,
        )[:10]
        recs = [row for row in rows if row.user_id == user]
        assert (
            [row.score for row in recs]
            == pytest.approx(top_scores)
            == [compute_score(user, row.song_id) for row in recs]
        )


@pytest.mark.parametrize(
    "name, audience, outcome, least_area",
    [
        ("churn_prediction", "true", "NOT IN (SELECT userid FROM later)", 0.65),
        (
            "upgrade_propensity",
            "is_free",
            "IN (SELECT userid FROM later WHERE page = 'SubmitUpgrade')",
            0.6,
        ),
    ],
    ids=["churn", "upgrade"],
)
def test_forecasts_score_eligible_listeners_and_meet_minimum_auc(
    spark, dataset, large, name, audience, outcome, least_area
):
    # The edge-case rows cluster around a few timestamps, so the cutoff must fall between two of them.
    cutoff = FORECAST_CUTOFF if dataset == large else datetime(2020, 11, 16)
    expected = run_sql(
        dataset,
        f"""WITH timed AS (
            SELECT *, (ts - epoch_ms(TIMESTAMP '{cutoff}')) / {DAY_MS} AS days
            FROM staging_logs WHERE userid IS NOT NULL),
        later AS (FROM timed WHERE days >= 0 AND days < 14),
        latest AS (FROM timed WHERE days >= -28 AND days < 0 QUALIFY ts = max(ts) OVER (PARTITION BY userid))
        SELECT userid, userid {outcome}
        FROM (SELECT userid, bool_and(level IS NOT DISTINCT FROM 'free') AS is_free FROM latest GROUP BY ALL)
        WHERE {audience}""",
    )
    rows = JOBS[name](spark, dataset, cutoff).collect()
    assert expected
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.score <= 1 for row in rows)
    if dataset == large:
        assert brute_force.area_under_roc(row[1:] for row in rows) >= least_area


@pytest.mark.parametrize(
    "forecast", [forecasts.CHURN, forecasts.UPGRADE], ids=lambda forecast: forecast.name
)
def test_events_at_or_after_cutoff_do_not_leak_into_scores(spark, large, forecast):
    def collect_scores(logs_df):
        return dict(
            forecasts.score_listeners(logs_df, forecast, FORECAST_CUTOFF)
            .select("user_id", "score")
            .collect()
        )

    logs_df = Dataset(spark, large).read(STAGING_LOGS)
    assert collect_scores(logs_df.filter(f"ts < {CUTOFF_MS}")) == pytest.approx(
        collect_scores(logs_df), rel=1e-9
    )


def test_scores_all_listeners_with_single_class_training_data(spark):
    events = [
        make_event(userid=user, ts=CUTOFF_MS - days * DAY_MS)
        for user in range(3)
        for days in (1, 20)
    ]
    scored_df = forecasts.score_listeners(
        create_df(spark, STAGING_LOGS, events), forecasts.UPGRADE, FORECAST_CUTOFF
    )
    assert sorted(to_multiset(scored_df)) == [(user, False, 0.2) for user in range(3)]
