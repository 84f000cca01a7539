"""Column profiles for spotting dirty values at scale.

Both profiles are single aggregation passes: values are unpivoted inside the scan stage
and counted with partial aggregation, so a value held by most rows (such as NULL) never
concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.aggregates import approx_distinct


def value_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every distinct value of each column, NULL included: column_name, value, rows and
    bytes (UTF-8 length; NULL for NULL). Values compare exactly."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ]
        )
    ).alias("p")
    return (
        df.select(pairs)
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "value", "rows", F.octet_length("value").alias("bytes"))
    )


def column_profile_approx(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """One row per column: exact row and NULL counts and a HyperLogLog estimate of the
    distinct non-NULL values (see ``approx_distinct``), in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_n{i}"))
        distinct = approx_distinct(F.col(c), lg_k)
        if isinstance(df.schema[c].dataType, (T.StringType, T.BinaryType)):  # sketches skip empty values
            distinct += F.coalesce(F.max((F.octet_length(c) == 0).cast("bigint")), F.lit(0))
        aggs.append(distinct.alias(f"_d{i}"))
    one_row = df.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                    F.col(f"_d{i}").cast("bigint").alias("distinct_approx"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("e")
    return one_row.select(entries).select("e.*")
