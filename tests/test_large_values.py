"""Values that only large tables reach, and ledgers stored as folders of part files."""

import os
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.functions.numbers import decimal_from_text, exact_ratio, fits_int, int_from_text
from ledgerloom.operators.skew import skew_join


def test_numbers_beyond_int_never_become_zero(spark):
    values = spark.createDataFrame([("3000000000.00",), ("-3000000000.00",), ("x",), ("2147483647.4",)], "t string")
    assert [r[0] for r in values.select(fits_int(F.col("t"))).collect()] == [False, False, None, True]
    assert [r[0] for r in values.where("t in ('x', '2147483647.4')").select(int_from_text(F.col("t"))).collect()] == [0, 2147483647]
    for text in ("3000000000.00", "-3000000000.00", "1" * 30, "-" + "9" * 60 + ".5", "1e40"):
        for load in (int_from_text, decimal_from_text):
            if load is int_from_text or len(text) > 14:
                with pytest.raises(PySparkException):
                    spark.createDataFrame([(text,)], "t string").select(load(F.col("t"))).collect()


def test_ratio_with_a_large_divisor(spark):
    row = spark.range(1).select(exact_ratio(F.lit(Decimal("50000000000000")), F.lit(10**15).cast("decimal(20,0)"), 8, "decimal(20,8)"))
    assert row.first()[0] == Decimal("0.05000000")


@pytest.mark.parametrize(("top", "bottom", "places"), [
    ("100000000000000000.000001", "3", 8), ("999999999999999999", "7", 2), ("-2.5", "1000", 2), ("5", "-1000", 2), ("1", "999999999999999999", 12), ("0", "5", 4), ("5", "0", 4), ("-12345678901.3456", "0.01", 12),
])
def test_ratios_are_rounded_exactly(spark, top, bottom, places):
    getcontext().prec = 60
    exact = None if bottom == "0" else (Decimal(top) / Decimal(bottom)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
    got = spark.range(1).select(exact_ratio(F.lit(Decimal(top)), F.lit(Decimal(bottom)), places, f"decimal(38,{places})")).first()[0]
    assert got == exact


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_rows_without_a_key_are_spread(spark, how):
    left = spark.range(4000).select(F.when(F.col("id") % 4 == 0, F.col("id") % 7).alias("k"), "id")
    right = spark.range(3).select(F.col("id").alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew_join(left, right, "k", how, broadcast_rows=0, rows_per_task=100)
        rows = joined.select("l.id", "l.k", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {r["id"] for r in rows} == {r["id"] for r in left.join(right, "k", how).collect()}
    assert len({r["part"] for r in rows if r["k"] is None}) > 1


def test_streams_read_a_folder_of_part_files(spark, scratch):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    parts = os.path.join(scratch, "tables")
    spark.read.parquet(f"{source}/raw_trans.parquet").repartition(5).write.parquet(f"{parts}/raw_trans.parquet")
    rows = lambda df: sorted(map(tuple, df.collect()))
    for job in (jobs.stream_first_negative_balance, jobs.stream_ingest_trans):
        assert rows(job(spark, parts, scratch)) == rows(job(spark, source, scratch)) != []
    none = os.path.join(scratch, "none")
    spark.read.parquet(f"{source}/raw_trans.parquet").limit(20).withColumn("balance", F.lit("5.00")).write.parquet(f"{none}/raw_trans.parquet")
    assert jobs.stream_first_negative_balance(spark, none, scratch).count() == 0
