"""Compare two star schemas by key and column, for example before a cutover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import STAR_TABLES, TableSpec
from playmart.operators.joins import null_safe_join, lookup, union_all
from playmart.runtime import materialize, materialize_with_metric, map_concurrently
from playmart.sources.warehouse import Snapshot, Warehouse

# Rows from either ``side`` whose key is missing from the other or has ``differing_columns``. Keys and rows are JSON.
DIFFERENCES = TableSpec(
    "differences",
    {
        "table_name": "string",
        "key": "string",
        "differing_columns": "array<string>",
        "side": "string",
        "row": "string",
    },
    compression="zstd",
)
# Maximum number of rows per key to compare in a single task. Keys with more are treated as skewed.
GATHERED_ROWS = 256

# Bit flags for the sides that contain a row, value or key.
_STORED, _REBUILT, _BOTH = 1, 2, 3
_EXACT_JSON = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'false')"


def compare_star_schemas(
    stored: Snapshot, rebuilt: Snapshot, target: Warehouse
) -> DataFrame:
    """Write :data:`DIFFERENCES` to ``target``, and return counts of unmatched, shared and differing keys per column.

    A key differs in a column if the two sides have different sets of values, counting null as a value. Plays are
    matched on their unique columns, and their surrogate ids are ignored.

    Rows are shuffled once, by key. Only skewed keys are compared value by value, which shuffles one row
    per column but distributes the work across all tasks.
    """

    def compare_table(spec: TableSpec) -> tuple[DataFrame, DataFrame]:
        sides = [(stored[spec.name], _STORED), (rebuilt[spec.name], _REBUILT)]
        combined = union_all(
            df.selectExpr(*spec.columns, f"{side} AS sides") for df, side in sides
        )
        key = _get_key_and_value_columns(spec)[0]
        non_skewed, skewed = _split_skewed_keys(combined, key)
        non_skewed_results = materialize(_compare_collected_rows(spec, non_skewed))
        key_results = non_skewed_results.drop("unequal_rows")
        mismatches = non_skewed_results.select(
            *key_results.columns, F.inline("unequal_rows")
        )
        if skewed is not None:
            skewed_results = materialize(_compare_value_sets(spec, skewed))
            key_results = key_results.unionByName(skewed_results)
            mismatches = mismatches.unionByName(
                null_safe_join(
                    skewed, skewed_results.filter("differing <> 0"), key, "inner"
                )
            )
        return _format_differences(spec, mismatches), _summarise_comparison(
            spec, key_results
        )

    differences, counts = zip(
        *map_concurrently(target.spark, compare_table, STAR_TABLES)
    )
    target.table(DIFFERENCES).replace(union_all(differences))
    return union_all(counts)


def _get_key_and_value_columns(spec: TableSpec) -> tuple[tuple[str, ...], list[str]]:
    return spec.unique or spec.key, [
        column for column in spec.columns if column not in spec.key + spec.unique
    ]


def _split_skewed_keys(
    df: DataFrame, key: tuple[str, ...]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-skewed rows and the skewed rows, if any. Rows are counted by key hash rather than by full key."""
    hashed = df.withColumn("_hash", F.hash(*key))
    skewed_counts = hashed.groupBy("_hash").count().filter(f"count > {GATHERED_ROWS}")
    skewed_hashes, num_skewed = materialize_with_metric(
        skewed_counts.select("_hash"), "count(*)"
    )
    if not num_skewed:
        return df, None
    non_skewed, skewed = (
        lookup(hashed, skewed_hashes, ["_hash"], how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return non_skewed, skewed


def _compare_collected_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Compare the two sides by collecting each key's rows into arrays.

    Returns each key with its ``key_sides``, a ``differing`` column bitmask (zero unless the key is shared),
    and its rows if the sides do not match.
    """
    key, value_columns = _get_key_and_value_columns(spec)
    row_struct = (
        f"struct({', '.join(column for column in df.columns if column not in key)})"
    )
    by_key = df.repartition(*key).groupBy(*key)
    collected = by_key.agg(
        F.bit_or("sides").alias("key_sides"),
        F.expr(f"collect_list(if(sides = {_STORED}, {row_struct}, NULL)) AS stored"),
        F.expr(f"collect_list(if(sides = {_REBUILT}, {row_struct}, NULL)) AS rebuilt"),
    )

    def sets_differ_sql(column: str) -> str:
        # Adding zero normalises -0.0 to 0.0.
        template = (
            "transform({}.{}, value -> value + 0)"
            if spec.types[column] == "double"
            else "{}.{}"
        )
        stored, rebuilt = (
            template.format(side, column) for side in ("stored", "rebuilt")
        )
        return f"size(array_except({stored}, {rebuilt})) + size(array_except({rebuilt}, {stored})) > 0"

    bitmask_sql = " | ".join(
        f"if({sets_differ_sql(column)}, {1 << bit}L, 0L)"
        for bit, column in enumerate(value_columns)
    )
    compared = collected.selectExpr(
        "*", f"if(key_sides = {_BOTH}, {bitmask_sql}, 0L) AS differing"
    )
    mismatches_sql = f"if(key_sides = {_BOTH} AND differing = 0, NULL, concat(stored, rebuilt)) AS unequal_rows"
    return compared.selectExpr(*key, "key_sides", "differing", mismatches_sql)


def _compare_value_sets(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return each key with its ``key_sides`` and a ``differing`` bitmask of columns with a value on one side only."""
    key, value_columns = _get_key_and_value_columns(spec)
    # With one grouping set per column, grouping_id() has a zero bit for just that column.
    by_value = df.groupingSets(
        [(*key, column) for column in value_columns], *key, *reversed(value_columns)
    ).agg(
        F.bit_or("sides").alias("sides"),
        F.expr(f"grouping_id() ^ {2 ** len(value_columns) - 1} AS column_bit"),
    )
    differing = F.expr(f"bit_or(if(sides = {_BOTH}, 0, column_bit)) AS differing")
    return by_value.groupBy(*key).agg(F.bit_or("sides").alias("key_sides"), differing)


def _format_differences(spec: TableSpec, mismatches: DataFrame) -> DataFrame:
    key, value_columns = _get_key_and_value_columns(spec)
    names_sql = ", ".join(
        f"if({_column_differs_sql(bit)}, '{column}', NULL)"
        for bit, column in enumerate(value_columns)
    )
    return mismatches.selectExpr(
        f"'{spec.name}' AS table_name",
        f"to_json(struct({', '.join(key)}), {_EXACT_JSON}) AS key",
        f"array_compact(array({names_sql})) AS differing_columns",
        f"if(sides = {_STORED}, 'stored', 'rebuilt') AS side",
        f"to_json(struct({', '.join(spec.columns)}), {_EXACT_JSON}) AS row",
    )


def _summarise_comparison(spec: TableSpec, key_results: DataFrame) -> DataFrame:
    columns_sql = ", ".join(
        f"('{column}' AS column_name, count_if({_column_differs_sql(bit)}) AS differing_keys)"
        for bit, column in enumerate(_get_key_and_value_columns(spec)[1])
    )
    metrics = {"only_stored": _STORED, "only_rebuilt": _REBUILT, "shared_keys": _BOTH}
    counts = key_results.selectExpr(
        f"array({columns_sql}) AS columns",
        *(
            f"count_if(key_sides = {sides}) AS {name}"
            for name, sides in metrics.items()
        ),
    )
    by_column = counts.selectExpr(
        f"'{spec.name}' AS table_name", "inline(columns)", *metrics
    )
    return by_column.select("table_name", "column_name", *metrics, "differing_keys")


def _column_differs_sql(bit: int) -> str:
    return f"key_sides = {_BOTH} AND getbit(differing, {bit}) = 1"
