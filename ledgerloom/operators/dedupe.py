"""Keeping each keyed record once, and upserting extracts into a stored table.

Duplicates in the extracts are identical copies, so one copy per key is kept with a
partial-aggregated ``dropDuplicates``: even a key with very many copies sends at most one
row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key (rows sharing a key are identical copies)."""
    return df.dropDuplicates(keys)


def upsert(target: DataFrame, extract: DataFrame, keys: list[str]) -> DataFrame:
    """The target after merging the extract: extract rows replace target rows with the same
    key and new keys are inserted. The extract is first reduced to one row per key, so
    merging the same extract again changes nothing."""
    incoming = keep_one_per_key(extract, keys)
    kept = target.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*target.columns))
