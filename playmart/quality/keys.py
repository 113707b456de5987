"""Checks of the star schema's primary, unique and foreign keys, which the storage layer does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.events import filter_matched
from playmart.functions.instants import timestamp_to_epoch_micros
from playmart.model import DIMENSIONS, SONG_KEYS, SONGPLAYS, STAR_TABLES, TableSpec
from playmart.operators.constraints import count_versions, drop_null_keys
from playmart.operators.joins import union_all
from playmart.runtime import map_concurrently
from playmart.sources.warehouse import Snapshot


def duplicate_keys(tables: Snapshot) -> DataFrame:
    """Return each duplicate key value with its row count (``copies``) and distinct row count (``versions``)."""

    def find_duplicates(constraint: tuple[TableSpec, Sequence[str]]) -> DataFrame:
        spec, key = constraint
        return count_versions(tables[spec.name], key).select(
            F.lit(spec.name).alias("table_name"),
            F.lit("|".join(key)).alias("key_name"),
            _format_key(spec, key).alias("key_value"),
            "copies",
            "versions",
        )

    constraints = [
        (spec, key) for spec in STAR_TABLES for key in (spec.key, spec.unique) if key
    ]
    return union_all(
        map_concurrently(
            tables[SONGPLAYS.name].sparkSession, find_duplicates, constraints
        )
    )


def dangling_keys(tables: Snapshot) -> DataFrame:
    """Return each orphaned foreign key value in the fact table with its play count and lowest ``songplay_id``."""
    songplays = tables[SONGPLAYS.name]

    def find_orphaned_keys(dimension: TableSpec) -> DataFrame:
        (column,) = dimension.key
        plays_with_key = (
            filter_matched(songplays, column)
            if column in SONG_KEYS
            else drop_null_keys(songplays, [column])
        )
        key_counts = plays_with_key.groupBy(column).agg(
            F.count("*").alias("plays"), F.min("songplay_id").alias("first_id")
        )
        return key_counts.join(
            tables[dimension.name].select(column).distinct(), column, "left_anti"
        ).select(
            F.lit(column).alias("column_name"),
            _format_key(dimension, [column]).alias("missing_value"),
            "plays",
            F.col("first_id").alias("first_songplay_id"),
        )

    return union_all(map(find_orphaned_keys, DIMENSIONS))


def _format_key(spec: TableSpec, key: Sequence[str]) -> Column:
    """Concatenate the key columns with ``|``, formatting timestamps as epoch microseconds."""
    values = [
        (
            timestamp_to_epoch_micros(column)
            if spec.types[column] == "timestamp_ntz"
            else F.col(column)
        )
        for column in key
    ]
    return F.concat_ws("|", *(value.cast("string") for value in values))
