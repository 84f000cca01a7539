"""Conditional aggregates.

These are plain Spark aggregate expressions, so they run as partial aggregation before the
shuffle: a hot group costs one partial row per map task, never one task holding the group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import exact_mean


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 when none."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: Column, type_: str = "bigint") -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast(type_)


def mean_if(cond: Column, value: Column, places: int, type_: str) -> Column:
    """Exact mean of ``value`` over rows where ``cond`` is true, rounded half away from zero
    to ``places``; NULL when none."""
    return exact_mean(F.when(cond, value), places, type_)


def exists_flag(col: Column) -> Column:
    """1 when an outer-joined column matched (is not NULL), else 0."""
    return F.when(col.isNotNull(), F.lit(1)).otherwise(F.lit(0))


def approx_distinct(col: Column, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values: a mergeable HyperLogLog sketch
    (DataSketches, 2^lg_k buckets; relative standard error about 0.8% at lg_k 14).

    The sketch is a compact binary buffer, so partial aggregation stays cheap however many
    columns are profiled at once. Accepts integers, strings and binary values; hash a
    combination of columns with ``F.xxhash64`` to count distinct tuples.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
