"""Joins that tolerate arbitrary key skew."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.runtime import materialize_with_metric

# Broadcast limit for measured sizes. Spark's own threshold is lower to allow for inaccurate estimates.
MAX_BROADCAST_BYTES = 64 * 2**20
# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 50_000
# Only the most frequent keys are salted. Any other key has under 0.1% of the rows and is joined unsalted.
SALTED_KEYS = 1_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` with a table that has few rows per key, keeping the join eligible for AQE skew handling.

    Null keys never match. No broadcast is forced: Spark broadcasts ``lookup_df`` if its size is under the
    threshold. Otherwise adaptive query execution (AQE) splits skewed partitions of ``df`` across tasks,
    but only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. A plain join with a table that was just grouped by the same keys fails that condition.
    Null-safe equality partitions by different expressions, so the join always gets its own shuffles.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if how in ("inner", "left_semi"):
        df = df.filter(keys_not_null)
    return null_safe_join(df, lookup_df.filter(keys_not_null), keys, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )


def can_broadcast(spark: SparkSession, measured_bytes: float) -> bool:
    """Return whether the measured size is within the broadcast limit and the session has broadcasts enabled."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return measured_bytes <= MAX_BROADCAST_BYTES and not broadcast_disabled


class HotKeySalts:
    """The number of salt buckets for each hot key of a DataFrame, including null keys.

    AQE only splits partitions larger than hundreds of megabytes. Salting also balances smaller ones, at the
    cost of one scan of the key columns. This is worthwhile when the joined rows are wide.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._hash = f"xxhash64({', '.join(keys)}) AS _hash"
        key_counts = (
            df.selectExpr(self._hash)
            .groupBy("_hash")
            .count()
            .filter(f"count > {ROWS_PER_SALT}")
        )
        top_keys = key_counts.orderBy(F.desc("count"), "_hash").limit(SALTED_KEYS)
        salt_counts = top_keys.selectExpr(
            "_hash", f"ceil(count / {ROWS_PER_SALT}) AS _salts"
        )
        self._salts, self._hot_keys = materialize_with_metric(salt_counts, "count(*)")

    def lookup(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Run a salted left :func:`lookup`: each row gets one salt, and ``lookup_df`` is replicated for every salt."""
        left = self._salted(
            df, f"pmod(xxhash64({', '.join(df.columns)}), coalesce(_salts, 1))"
        )
        right = self._salted(
            lookup_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
        )
        return lookup(left, right, [*self._keys, "_salt"]).drop("_salt")

    def lookup_grouped(
        self, df: DataFrame, aggregate: Callable[..., DataFrame], lookup_df: DataFrame
    ) -> DataFrame:
        """Run a left :func:`lookup` of ``aggregate(df)`` in a table with one row per key, shuffling ``df`` once.

        ``aggregate`` must group by columns that include the keys, plus any passed as extra arguments.
        Rows of a non-skewed key are aggregated and joined in a single task. Rows of a hot key are aggregated
        across the cluster, and the matching ``lookup_df`` row is broadcast.
        """
        left = self._counted(df)
        right = self._counted(lookup_df)
        grouped = aggregate(left.filter("_salts IS NULL").repartition("_hash"), "_hash")
        aliases = {column: f"_other_{column}" for column in ["_hash", *self._keys]}
        # Equality predicates would turn the keys into join keys and trigger another shuffle.
        key_predicates = [
            f"{key} >= {aliases[key]} AND {key} <= {aliases[key]}" for key in self._keys
        ]
        condition = F.expr(
            " AND ".join([f"_hash = {aliases['_hash']}", *key_predicates])
        )
        joined = grouped.join(
            lookup_df.selectExpr("*", self._hash).withColumnsRenamed(aliases),
            condition,
            "left",
        )
        non_skewed = joined.drop("_hash", *aliases.values())
        if not self._hot_keys:
            return non_skewed
        hot_left, hot_right = (
            side.filter("_salts IS NOT NULL").drop("_hash", "_salts")
            for side in (left, right)
        )
        return non_skewed.unionByName(
            lookup(aggregate(hot_left), F.broadcast(hot_right), self._keys)
        )

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        return self._counted(df).selectExpr(*df.columns, f"{salt_expr} AS _salt")

    def _counted(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", self._hash).join(
            F.broadcast(self._salts), "_hash", "left"
        )


def repartition_for_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key across all cores before a join that is expensive relative to its input size.

    AQE coalesces partitions by input size and would otherwise run the join in only a few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)
