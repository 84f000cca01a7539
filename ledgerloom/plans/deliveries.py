"""What changed between two full deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import keep_one_per_key

C = F.col


def delivery_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Each ``key`` that only one of two deliveries has, or whose rows differ: 'added', 'removed' or
    'changed', and for the latter the names of the columns that differ, in table order.

    Values compare exactly, and NULL equals NULL only. The deliveries must have the same columns;
    rows that repeat a key count once. Each delivery is read once, and the two meet in one join.
    """
    values = [c for c in old.columns if c != key]
    before, after = (
        keep_one_per_key(side, [key]).withColumn("present", F.lit(True)).alias(name)
        for side, name in ((old, "before"), (new.select(*old.columns), "after"))
    )
    differing = F.concat_ws(",", *[F.when(~C(f"before.{c}").eqNullSafe(C(f"after.{c}")), F.lit(c)) for c in values])
    change = F.when(C("before.present").isNull(), "added").when(C("after.present").isNull(), "removed").otherwise("changed")
    was, is_now = C(f"before.{key}"), C(f"after.{key}")
    keyed = before.where(was.isNotNull()).join(after.where(is_now.isNotNull()), was == is_now, "full")
    # at most one row a side; matching NULLs in the join above would shuffle all rows once more
    keyless = before.where(was.isNull()).join(after.where(is_now.isNull()), was.eqNullSafe(is_now), "full")
    found = keyed.union(keyless).select(F.coalesce(was, is_now).alias(key), change.alias("change"), differing.alias("differing"))
    found = found.where((C("change") != "changed") | (C("differing") != ""))
    return found.select(key, "change", F.when(C("change") == "changed", C("differing")).alias("changed_columns"))
