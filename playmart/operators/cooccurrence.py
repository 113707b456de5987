"""Exact top-N co-occurrence per item, without generating every pair in large groups.

Counting every pair in a group of n items takes n^2 rows. That is cheap for small groups, but infeasible for one that
contains much of the catalogue. In large groups, each item is therefore first paired with a few likely *seed* partners.
Its Nth-best partner so far sets a *threshold* that every true top-N partner must meet. An item's large-group count
(``reach``) is an upper bound on the large groups it can share, so pairs that cannot meet the threshold are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import repartition_for_join, lookup, union_all
from playmart.operators.ranking import top_n_per_group
from playmart.runtime import materialize

# Groups with more items than this are treated as large and use candidate pruning.
LARGE_GROUP_THRESHOLD = 64


def find_top_partners(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    size: int,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return each item's top ``size`` co-occurring items, ranked by shared groups descending and then by partner.

    The columns are item, partner, place, shared, and jaccard (shared groups / groups containing either item).
    """
    members = materialize(df.selectExpr(*keys, f"{item_col} AS item").distinct())
    top_pairs = _select_top_pairs(
        generate_candidate_pairs(members, keys, size, large_group), size
    )
    totals = members.groupBy("item").agg(F.count("*").alias("item_groups"))
    with_totals = lookup(
        lookup(top_pairs, totals, ["item"]),
        totals.toDF("partner", "partner_groups"),
        ["partner"],
    )
    return with_totals.selectExpr(
        "item",
        "partner",
        "place",
        "shared",
        "shared / (item_groups + partner_groups - shared) AS jaccard",
    )


def generate_candidate_pairs(
    members: DataFrame, keys: Sequence[str], size: int, large_group: int
) -> DataFrame:
    """Return (item, partner, shared) rows that include each item's top partners. Other pairs may be undercounted."""
    large_keys = materialize(
        members.groupBy(*keys).count().filter(f"count > {large_group}").select(*keys)
    )
    if large_keys.isEmpty():
        return _count_pairs(members, members, keys)

    small_members, large_members = (
        lookup(members, large_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    small_pairs = materialize(_count_pairs(small_members, small_members, keys))
    frequencies = large_members.groupBy("item").agg(F.count("*").alias("reach"))
    large_members = materialize(lookup(large_members, frequencies, ["item"]))

    # Seed with the most frequent items, which raise the threshold, and the lowest-sorting items, which win ties.
    seeds = top_n_per_group(large_members, keys, [F.desc("reach"), "item"], 4 * size)
    seeds = (
        seeds.union(top_n_per_group(large_members, keys, ["item"], 2 * size))
        .select(*keys, "item")
        .distinct()
    )
    nth_best = _select_top_pairs(
        _sum_pair_counts(small_pairs, _count_pairs(large_members, seeds, keys)), size
    ).filter(f"place = {size}")
    thresholds = nth_best.selectExpr(
        "item", "shared AS bar_shared", "partner AS bar_partner"
    )
    bounds = materialize(frequencies.join(thresholds, "item", "left"))
    return _sum_pair_counts(
        small_pairs,
        _count_large_group_pairs(large_members, bounds, keys),
        _complete_pair_counts(small_pairs, large_members, bounds, keys),
    )


def _count_large_group_pairs(
    large_members: DataFrame, bounds: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the pairs that could meet the threshold through large groups alone.

    Each group's members are bucketed by frequency (``reach``) and rank, and an item is joined only with the
    buckets whose upper bound meets its threshold.
    """
    tiered = large_members.selectExpr(
        *keys,
        "item AS partner",
        "reach AS partner_reach",
        "int(4 * log2(reach)) AS tier",
    )
    rank = F.row_number().over(Window.partitionBy(*keys, "tier").orderBy("partner"))
    partners = tiered.withColumn("rank_tier", F.log(4.0, rank).cast("int"))
    bucket_keys = [*keys, "tier", "rank_tier"]
    bucket_bounds = partners.groupBy(*bucket_keys).agg(
        F.min("partner"), F.max("partner_reach")
    )

    can_qualify = _meets_threshold("least(reach, partner_reach)")
    probes = repartition_for_join(
        lookup(large_members.drop("reach"), bounds, ["item"]), [*keys, "item"]
    )
    item_buckets = lookup(
        probes,
        bucket_bounds.toDF(*bucket_keys, "partner", "partner_reach"),
        keys,
        "inner",
    ).filter(can_qualify)
    pairs = lookup(
        item_buckets.drop("partner", "partner_reach"), partners, bucket_keys, "inner"
    )
    return pairs.filter(f"item <> partner AND {can_qualify}").selectExpr(
        "item", "partner", "1L AS shared"
    )


def _complete_pair_counts(
    small_pairs: DataFrame,
    large_members: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Count shared large groups for pairs that could meet the threshold only with their small-group counts added."""
    partner_frequencies = bounds.selectExpr("item AS partner", "reach AS partner_reach")
    pairs = lookup(
        lookup(small_pairs, bounds, ["item"], "inner"),
        partner_frequencies,
        ["partner"],
        "inner",
    )
    upper_bound = "least(reach, partner_reach)"
    candidates = pairs.filter(
        f"{_meets_threshold(f'shared + {upper_bound}')} AND NOT {_meets_threshold(upper_bound)}"
    ).selectExpr(
        "item",
        "partner",
        "if(reach <= partner_reach, item, partner) AS rarer",
        "if(reach <= partner_reach, partner, item) AS commoner",
    )
    probes = lookup(
        candidates, large_members.selectExpr(*keys, "item AS rarer"), ["rarer"], "inner"
    )
    matches = lookup(
        probes,
        large_members.selectExpr(*keys, "item AS commoner"),
        [*keys, "commoner"],
        "left_semi",
    )
    return matches.selectExpr("item", "partner", "1L AS shared")


def _meets_threshold(count_expr: str) -> str:
    return f"(bar_shared IS NULL OR {count_expr} > bar_shared OR {count_expr} = bar_shared AND partner <= bar_partner)"


def _count_pairs(
    members: DataFrame, partners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    pairs = repartition_for_join(members.select(*keys, "item"), keys).join(
        partners.selectExpr(*keys, "item AS partner"), list(keys)
    )
    return (
        pairs.filter("item <> partner")
        .groupBy("item", "partner")
        .agg(F.count("*").alias("shared"))
    )


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts)
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )


def _select_top_pairs(pairs: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(pairs, ["item"], [F.desc("shared"), "partner"], size)
