"""Point-in-time joins of an event ledger to entities with a cutoff date.

``join_before_cutoff`` keeps every event strictly before the entity's cutoff on the same
key (not only the latest): an equi-join on the key with a residual date condition, which
Spark plans as a hash or sort-merge join, never a Cartesian product. ``latest_before``
is the as-of lookup: per entity, the single latest event before the cutoff, reduced with a
partial-aggregated ``max`` over a struct so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.skew import BROADCAST_ROWS, ROWS_PER_TASK, skew_join


def join_before_cutoff(
    events: DataFrame,
    entities: DataFrame,
    key: str,
    event_time: str,
    cutoff_time: str,
    event_columns: list[str],
    entity_columns: list[str],
    rows_per_task: int | None = ROWS_PER_TASK,
    salt_columns: list[str] | None = None,
    broadcast_rows: int | None = BROADCAST_ROWS,
) -> DataFrame:
    """Every event with ``event_time < cutoff_time`` of an entity sharing ``key``.

    Returns ``event_columns`` (taken from events) followed by ``entity_columns`` (taken from
    entities; they must not repeat event column names). NULL keys or times never match.
    Repeated events give repeated rows. Entities are broadcast when there are at most
    ``broadcast_rows`` of them; otherwise keys with more than ``rows_per_task`` events are
    split over enough tasks (``rows_per_task=None`` disables this), by a hash of
    ``salt_columns`` (an event id is enough and cheap to hash; all columns by default).
    See ``operators.skew``.
    """
    cond = F.col(f"e.{event_time}") < F.col(f"x.{cutoff_time}")
    joined = skew_join(
        events, entities, key, "inner", cond, rows_per_task=rows_per_task,
        salt_columns=salt_columns, left_alias="e", right_alias="x", broadcast_rows=broadcast_rows,
    )
    return joined.select(
        *[F.col(f"e.{c}").alias(c) for c in event_columns],
        *[F.col(f"x.{c}").alias(c) for c in entity_columns],
    )


def latest_before(
    events: DataFrame,
    entities: DataFrame,
    key: str,
    event_time: str,
    cutoff_time: str,
    entity_id: str,
    order_columns: list[str],
    value_columns: list[str],
    rows_per_task: int | None = ROWS_PER_TASK,
    salt_columns: list[str] | None = None,
    broadcast_rows: int | None = BROADCAST_ROWS,
) -> DataFrame:
    """As-of lookup: per entity, the event with the greatest ``order_columns`` (lexicographic,
    e.g. date then id) among events strictly before its cutoff on the same key.

    Returns ``entity_id`` followed by ``order_columns`` and ``value_columns`` of that event
    (NULL when there is none). One row per entity row of ``entities``.
    """
    fields = list(dict.fromkeys(order_columns + value_columns))
    matched = join_before_cutoff(
        events.select(key, *list(dict.fromkeys([event_time] + fields))),
        entities.select(entity_id, key, cutoff_time),
        key, event_time, cutoff_time,
        event_columns=fields,
        entity_columns=[entity_id],
        rows_per_task=rows_per_task,
        salt_columns=salt_columns,
        broadcast_rows=broadcast_rows,
    )
    best = matched.groupBy(entity_id).agg(
        F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    )
    return entities.select(entity_id).join(best, entity_id, "left").select(
        entity_id, *[F.col(f"_best.{c}").alias(c) for c in fields]
    )
