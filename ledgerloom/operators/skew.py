"""Joins that stay balanced when one key holds a large share of the rows.

A ledger is keyed by account, and one busy account may hold a third of all rows. A plain
shuffle join sends every row of that account to one task. ``skew_join`` avoids that in one
of two ways:

* If the right side has at most ``broadcast_rows`` rows (counted, not estimated), it is
  broadcast: the left side is never shuffled, so no key can concentrate in one task.
* Otherwise it finds the hot keys of the left side exactly (a partial-aggregated count
  per key, one column read): keys with more rows than one task should take. Each hot key's
  rows are spread over as many salts as its size needs, derived deterministically from
  the row's own values, while the right side's rows for that key are replicated once per
  salt. Other keys keep salt 0 and join exactly as before, so results are identical to
  the plain join.

The hot-key table has at most (left rows) / ``rows_per_task`` rows by construction, so
broadcasting it is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"

# Largest right side (in rows) that is broadcast instead of shuffled.
BROADCAST_ROWS = 1_000_000
# Rows of one key that one task should take at most; larger keys are split.
ROWS_PER_TASK = 2_000_000


def hot_keys(df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` with more than ``rows_per_task`` rows, each with the number of salts
    (``_buckets``) that brings its rows per task under that size.

    The counts are one partial-aggregated pass over the key column. The result has at
    most (rows of ``df``) / ``rows_per_task`` rows, so it stays small enough to broadcast:
    about 0.5 million rows per 10^12 input rows at the default size, and in practice a
    handful.
    """
    if rows_per_task < 1:
        raise ValueError("rows_per_task must be positive")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    buckets = F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int")
    return counts.where(F.col("_n") > rows_per_task).select(key, buckets.alias(BUCKETS))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    rows_per_task: int | None = ROWS_PER_TASK,
    salt_columns: list[str] | None = None,
    left_alias: str = "l",
    right_alias: str = "r",
    broadcast_rows: int | None = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key`` (plus an optional residual ``condition`` over
    the aliases) without letting a hot key of ``left`` land in one task.

    The right side is broadcast when it has at most ``broadcast_rows`` rows. Otherwise each
    key with more than ``rows_per_task`` left rows is split over enough salts to bring each
    task under that size (``rows_per_task=None`` plans the plain shuffle join).
    ``salt_columns`` are the left columns hashed to pick a salt (all of them by default);
    equal rows get equal salts, so recomputation after a lost task is stable. Supported
    ``how``: inner, left, left_semi, left_anti. Columns are referenced through
    ``left_alias`` and ``right_alias``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    l = left.alias(left_alias)
    r = right.alias(right_alias)
    cond = F.col(f"{left_alias}.{key}") == F.col(f"{right_alias}.{key}")
    if condition is not None:
        cond = cond & condition
    if broadcast_rows is not None and right.count() <= broadcast_rows:
        return l.join(F.broadcast(r), cond, how)
    if rows_per_task is None:
        return l.join(r, cond, how)

    marks = F.broadcast(hot_keys(left, key, rows_per_task))
    cols = salt_columns or left.columns
    salted_left = (
        left.join(marks, key, "left")
        .withColumn(
            SALT,
            F.when(
                F.col(BUCKETS).isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col(BUCKETS)),
            )
            # a NULL key matches nothing, so its rows may go anywhere
            .when(F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(2**30)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop(BUCKETS)
        .alias(left_alias)
    )
    replicated_right = (
        right.join(marks, key, "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(
                    F.col(BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(BUCKETS) - 1)
                ).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop(BUCKETS)
        .alias(right_alias)
    )
    cond = cond & (F.col(f"{left_alias}.{SALT}") == F.col(f"{right_alias}.{SALT}"))
    joined = salted_left.join(replicated_right, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(SALT)
    return joined.drop(F.col(f"{left_alias}.{SALT}")).drop(F.col(f"{right_alias}.{SALT}"))


def keep_matching_keys(
    df: DataFrame, other: DataFrame, key: str, broadcast_rows: int | None = BROADCAST_ROWS
) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``other``, when the distinct keys of ``other``
    number at most ``broadcast_rows`` (a broadcast semi join that never shuffles ``df``);
    otherwise ``df`` unchanged, leaving the work to the join that follows.

    Apply it to raw rows before expensive per-row projections such as cleaning: the
    optimizer does not move a semi join below a projection by itself.
    """
    keys = other.select(key).where(F.col(key).isNotNull()).distinct()
    if broadcast_rows is None or keys.count() > broadcast_rows:
        return df
    return df.join(F.broadcast(keys), key, "left_semi")
