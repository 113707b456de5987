"""Quarantine staged events that violate a star schema table's constraints, so one bad row doesn't fail a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.events import (
    CATALOGUE_RULES,
    PLAY_RULES,
    RULES_BY_TARGET,
    filter_user_events,
    build_length_rules,
)
from playmart.model import (
    REJECTED_EVENTS,
    SONG_KEYS,
    STAGING_LOGS,
    STAGING_SONGS,
    TableSpec,
)
from playmart.operators.constraints import (
    breaks_any,
    violations_expr,
    drop_null_keys,
    require_no_violations,
    find_violations,
)
from playmart.operators.merge import filter_new_rows
from playmart.operators.pruning import TimeRanges
from playmart.sources.tables import Draft
from playmart.sources.warehouse import Warehouse


def rejected_events(events: DataFrame, targets: Sequence[TableSpec]) -> DataFrame:
    """Return one row per event and target table whose rules it violates, using a single scan."""
    target_rules = {target.name: RULES_BY_TARGET[target.name] for target in targets}
    violation_structs = ", ".join(
        f"('{name}' AS target, {violations_expr(rules)} AS violations)"
        for name, rules in target_rules.items()
    )
    invalid_events = events.filter(" OR ".join(map(breaks_any, target_rules.values())))
    return invalid_events.selectExpr(
        f"inline(array({violation_structs}))", *STAGING_LOGS.columns
    ).filter("violations IS NOT NULL")


def draft_rejected_events(
    warehouse: Warehouse, events: DataFrame, targets: Sequence[TableSpec]
) -> Draft:
    """Prepare an uncommitted append of the rejected events that are not already quarantined."""
    table = warehouse.table(REJECTED_EVENTS)
    rejected = rejected_events(events, targets)
    if table.has_files:
        rejected = filter_new_rows(
            rejected, table.read(during=TimeRanges.of(events, "ts"))
        )
    return table.draft(rejected)


def require_sound_logs(logs: DataFrame, page: str | None) -> None:
    """Raise if a staged string exceeds its column length, or an event for ``page`` violates a fact table constraint."""
    require_no_violations(
        find_violations(logs, build_length_rules(STAGING_LOGS)),
        "a logged value is too long",
    )
    require_no_violations(
        find_violations(filter_user_events(logs, page), PLAY_RULES),
        "an event breaks a constraint",
    )


def require_sound_songs(songs: DataFrame) -> None:
    """Raise if a staged string exceeds its column length, or a song is missing a field required to match plays."""
    require_no_violations(
        find_violations(songs, build_length_rules(STAGING_SONGS)),
        "a value of a song is too long",
    )
    require_no_violations(
        find_violations(drop_null_keys(songs, SONG_KEYS), CATALOGUE_RULES),
        "a song lacks a required value",
    )
