"""Compare operators with brute-force implementations on small random inputs with many ties."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.functions.instants import DAY_MS, period_no
from playmart.operators import constraints, graphs, sequences
from playmart.operators.cooccurrence import find_top_partners
from playmart.operators.fuzzy import join_nearest_neighbours, join_within_edit_distance
from playmart.operators.joins import lookup
from playmart.operators.merge import (
    classify_changes,
    filter_new_keys,
    filter_new_rows,
    upsert,
)
from playmart.operators.pruning import MAX_RANGES, TimeRanges
from playmart.operators.ranking import max_row_per_key, add_row_numbers, min_row_per_key
from playmart.operators.set_similarity import find_similar_sets
from tests import brute_force
from tests.support import to_multiset, settings, table, values


@pytest.fixture(params=[1, 2])
def rng(request):
    return random.Random(request.param)


@pytest.fixture
def timelines(rng):
    """Return a time-ordered list of (timestamp, value) pairs for each key."""
    sizes = {"busy": 150, "sparse": 6, "single": 1}
    choices = ["a", "a", "a", "b", None]
    return {
        key: [
            (ts, rng.choice(choices))
            for ts in sorted(rng.sample(range(-90, 300), size))
        ]
        for key, size in sizes.items()
    }


def create_timeline_df(spark, timelines):
    return table(
        spark,
        "k string, t bigint, v string",
        [(k, *row) for k, rows in timelines.items() for row in rows],
    )


def test_lookup_does_not_match_null_keys(spark):
    df = table(spark, "k int", [(1,), (1,), (2,), (None,)])
    lookup_df = table(spark, "k int, v string", [(1, "one"), (None, "null")])
    assert to_multiset(lookup(df, lookup_df, ["k"])) == Counter(
        [(1, "one"), (1, "one"), (2, None), (None, None)]
    )
    assert values(filter_new_keys(df, lookup_df, ["k"]), "k") == [None, 2]
    assert values(filter_new_rows(df, lookup_df.select("k")), "k") == [2]


def test_min_and_max_row_per_key_select_one_whole_row(spark):
    df = table(
        spark,
        "k int, a string, b int",
        [(1, None, 0), (1, "x", None), (1, "x", 7), (1, "y", None)],
    )
    assert min_row_per_key(df, ["k"]).collect() == [(1, "x", 7)]
    assert max_row_per_key(df.filter("NOT a <=> 'y'"), ["k"], ["a", "b"]).collect() == [
        (1, "x", 7)
    ]


def test_upsert_applies_only_inserts_and_unblocked_updates(spark):
    cases = [
        (("Ada", "free"), None, "keep"),
        (None, ("Ada", None), "insert"),
        (("Ada", "free"), ("Ada", "paid"), "update"),
        (("Ada", None), ("Eva", None), "same"),
        (("Ada", "free"), ("Eva", "paid"), "blocked"),
        ((None, "free"), (None, "paid"), "blocked"),
        (("Ada", None), ("Ada", "paid"), "blocked"),
        (("Ada", "free"), ("Ada", None), "blocked"),
    ]
    rows_by_side = (
        [(k, *case[side]) for k, case in enumerate(cases) if case[side]]
        for side in (0, 1)
    )
    existing_df, incoming_df = (
        table(spark, "k int, name string, level string", rows) for rows in rows_by_side
    )
    merge_args = incoming_df, existing_df, ["k"], ["name"], ["level"]
    assert sorted(to_multiset(classify_changes(*merge_args), "k", "outcome")) == [
        (k, case[2]) for k, case in enumerate(cases)
    ]
    assert sorted(to_multiset(upsert(*merge_args))) == [
        (k, *(new if outcome in ("insert", "update") else old))
        for k, (old, new, outcome) in enumerate(cases)
    ]


def test_constraints_split_rows_and_report_all_violations(spark):
    rules = [*constraints.not_null("a"), *constraints.max_bytes({"b": 1})]
    df = table(spark, "a string, b string", [("", None), ("x", "y"), (None, "Ø")])
    assert constraints.passing(df, rules).collect() == [("", None), ("x", "y")]
    assert constraints.find_violations(df, rules).collect() == [
        (None, "Ø", ["a:null", "b:too_long"])
    ]


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_row_numbers_are_contiguous_across_partitions(spark, size):
    df = spark.range(0, size, 1, 5).selectExpr("pmod(hash(id), 3) AS tie", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = add_row_numbers(
            df.orderBy("tie", "id"), "n", after=2**40
        ).collect()
    assert [row.n for row in numbered_rows] == list(range(2**40 + 1, 2**40 + 1 + size))
    assert [(row.tie, row.id) for row in numbered_rows] == sorted(to_multiset(df))


@given(st.sets(st.integers(-200, 200)))
def test_time_ranges_cover_every_day_within_max_ranges(days):
    ranges = TimeRanges.covering(
        (day * DAY_MS, (day + 1) * DAY_MS - 1) for day in days
    ).ranges
    covered_days = {
        day
        for start, end in ranges
        for day in range(start // DAY_MS, (end + 1) // DAY_MS)
    }
    assert len(ranges) <= MAX_RANGES
    assert covered_days >= days if len(ranges) == MAX_RANGES else covered_days == days


def test_time_ranges_cover_outlier_timestamps_but_not_gaps(spark):
    timestamps = [-(2**63), -1, 5 * DAY_MS, 2**63 - 1]
    ranges = TimeRanges.of(
        table(spark, "ts bigint", [(ts,) for ts in [*timestamps, None]]), "ts"
    )
    history_df = table(
        spark, "ts bigint", [(ts,) for ts in [*timestamps, 0, 5 * DAY_MS + 1]]
    )
    assert values(history_df.filter(ranges.hold("ts")), "ts") == timestamps
    assert history_df.filter(ranges.widened(1).hold("ts")).count() == 6
    assert values(spark.range(-3, 200).filter(ranges.hold_hour("id")), "id") == [
        -1,
        120,
    ]


def test_time_ranges_align_to_period_boundaries_and_merge_when_adjacent():
    assert TimeRanges([(-1, 3), (12, 20), (41, 41)]).in_whole(10).ranges == [
        (-10, 29),
        (40, 49),
    ]


def test_previous_values_carry_across_time_buckets(spark, timelines):
    result_df = sequences.with_previous(
        create_timeline_df(spark, timelines), ["k"], "t", period_no("t", 10), "v"
    )
    assert to_multiset(result_df) == Counter(
        (key, *row, prev_row[1])
        for key, rows in timelines.items()
        for row, prev_row in zip(rows, [(None, None), *rows])
    )


def test_positions_continue_across_time_buckets(spark, timelines):
    result_df = sequences.with_position(
        create_timeline_df(spark, timelines), ["k"], ["t"], period_no("t", 10)
    )
    assert to_multiset(result_df, "k", "t", "position") == Counter(
        (key, row[0], position)
        for key, rows in timelines.items()
        for position, row in enumerate(rows, start=1)
    )


def test_periods_span_time_buckets(spark, timelines):
    expected = Counter()
    for key, rows in timelines.items():
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[1])]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [(None, None)]]), start=1
        ):
            expected[
                key, run_number, run[0][1], len(run), run[0][0], next_run[0][0]
            ] += 1
    assert (
        to_multiset(
            sequences.compute_periods(
                create_timeline_df(spark, timelines),
                ["k"],
                "t",
                period_no("t", 10),
                "v",
            )
        )
        == expected
    )


def test_intervals_merge_within_max_gap(spark, rng):
    intervals = sorted(
        (start, start + rng.choice([0, 0, 3, 40]))
        for start in rng.choices(range(-500, 1500), k=120)
    )
    expected = []
    for start, end in intervals:
        if expected and start - expected[-1][2] <= 10:
            expected[-1] = (
                1,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((1, start, end, 1))
    df = table(
        spark,
        "k int, first_ms bigint, last_ms bigint, n bigint",
        [(1, *interval, 1) for interval in intervals],
    )
    assert (
        sorted(to_multiset(sequences.merge_intervals(df, ["k"], 10, ["n"]))) == expected
    )


def test_concurrent_intervals_are_counted_across_time_buckets(spark, rng):
    intervals = [
        (start, start + rng.choice([0, 1, 9, 10, 35]))
        for start in rng.choices(range(-50, 100), k=150)
    ]
    result_df = sequences.count_concurrent_intervals(
        table(spark, "first_ms bigint, last_ms bigint", intervals), 10
    )
    assert to_multiset(result_df) == Counter(
        (ts, start_count, sum(start <= ts <= end for start, end in intervals))
        for ts, start_count in Counter(start for start, _ in intervals).items()
    )


def test_nearest_neighbour_join_includes_closest_target(spark, rng):
    probes = [(n, rng.choice("ab"), rng.randrange(-40, 120) / 4) for n in range(80)]
    targets = [(rng.choice("ab"), rng.randrange(-20, 60) / 2, n) for n in range(60)]
    neighbours_df = join_nearest_neighbours(
        table(spark, "n int, k string, x double", probes),
        table(spark, "k string, x double, payload int", targets),
        ["k"],
        "x",
        1.0,
    )
    nearest_by_probe = {
        n: min(
            (abs(x - y), payload)
            for target_key, y, payload in targets
            if target_key == key
        )
        for n, key, x in probes
    }
    actual = (
        neighbours_df.groupBy("n").agg(F.min(F.struct("distance", "payload"))).collect()
    )
    assert dict(actual) == {
        n: nearest for n, nearest in nearest_by_probe.items() if nearest[0] <= 1
    }


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, rng, limit):
    left, right = (
        {"".join(rng.choices("aé😀", k=rng.randrange(9))) for _ in range(150)}
        for _ in range(2)
    )
    probes_df = table(spark, "k int, a string", [(1, text) for text in left])
    targets_df = table(
        spark, "k int, b string", [(1, text) for text in right] + [(2, "a")]
    )
    distances = ((a, b, brute_force.edit_distance(a, b)) for a in left for b in right)
    pairs_df = join_within_edit_distance(probes_df, targets_df, ["k"], "a", "b", limit)
    assert set(to_multiset(pairs_df, "a", "b", "edits")) == {
        pair for pair in distances if pair[2] <= limit
    }


@pytest.mark.parametrize("large_group", [5, 1_000])
def test_top_partners_are_exact_with_and_without_large_groups(spark, rng, large_group):
    sizes = [110, 70, 60, 25, 8, 8, *rng.choices(range(1, 6), k=40)]
    memberships = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(120), size)
    ]
    groups_by_item = brute_force.group_into_sets(
        (item, group) for group, item in memberships
    )
    expected = Counter()
    for item, item_groups in groups_by_item.items():
        cooccurrences = {
            partner: len(item_groups & partner_groups)
            for partner, partner_groups in groups_by_item.items()
            if partner != item
        }
        ranked = sorted(
            (-count, partner) for partner, count in cooccurrences.items() if count
        )
        for rank, (neg_count, partner) in enumerate(ranked[:3], start=1):
            expected[
                item,
                partner,
                rank,
                -neg_count,
                -neg_count / len(item_groups | groups_by_item[partner]),
            ] += 1
    assert (
        to_multiset(
            find_top_partners(
                table(spark, "g int, i int", memberships * 2),
                ["g"],
                "i",
                3,
                large_group,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "threshold, block_rows", [(Fraction(1, 2), 4), (Fraction(2, 3), 1_000)]
)
def test_similar_sets_match_brute_force_jaccard(spark, rng, threshold, block_rows):
    small_set_rows = [
        (set_id, element)
        for set_id in range(90)
        for element in [0, *rng.sample(range(16), rng.randrange(12))]
    ]
    large_set_rows = [
        (set_id, element)
        for set_id in range(90, 96)
        for element in rng.sample(range(600), rng.randrange(350, 550))
    ]
    sets = {
        set_id: elements
        for set_id, elements in brute_force.group_into_sets(
            small_set_rows + large_set_rows
        ).items()
        if len(elements) >= 3
    }
    expected = Counter(
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    )
    assert expected
    df = table(spark, "o int, e int", small_set_rows + large_set_rows)
    assert (
        to_multiset(find_similar_sets(df, "o", "e", threshold, 3, block_rows))
        == expected
    )


def test_pagerank_redistributes_dangling_node_scores(spark, rng):
    weights = Counter((rng.randrange(8), rng.randrange(2, 14)) for _ in range(50))
    edges_df = table(
        spark,
        "source bigint, target bigint, weight bigint",
        [(*edge, w) for edge, w in weights.items()],
    )
    scores_df = graphs.pagerank(spark.range(16).toDF("node"), edges_df, 7, 0.85)
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(range(16), weights, 7), rel=1e-12
    )


def test_connected_components_handle_long_chains_and_hubs(spark, rng):
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(200, 240)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    roots_df = graphs.connected_components(
        table(spark, "source int, target int", edges)
    )
    assert to_multiset(roots_df) == Counter(
        pair
        for pair in brute_force.connected_components(edges).items()
        if pair[0] != pair[1]
    )


def test_multilevel_community_detection_does_not_merge_distinct_cliques(spark):
    cliques = [range(0, 6), range(6, 12)]
    edges = [
        (a, b, 4) for clique in cliques for a, b in itertools.permutations(clique, 2)
    ]
    edges += [
        edge for a, b in itertools.product(*cliques) for edge in [(a, b, 2), (b, a, 2)]
    ]
    communities_df = graphs.detect_communities(
        table(spark, "source int, target int, weight int", edges)
    )
    members = brute_force.group_into_sets(
        to_multiset(communities_df, "community", "node")
    )
    assert sorted(map(sorted, members.values())) == list(map(list, cliques))


def test_communities_sharing_a_hub_are_not_merged(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in itertools.permutations(clique, 2)
    ]
    edges += [edge for node in range(40) for edge in [(node, 99, 4), (99, node, 4)]]
    communities_df = graphs.detect_communities(
        table(spark, "source int, target int, weight int", edges)
    ).filter("node <> 99")
    members = brute_force.group_into_sets(
        to_multiset(communities_df, "community", "node")
    )
    assert sorted(map(sorted, members.values())) == list(map(list, cliques))
