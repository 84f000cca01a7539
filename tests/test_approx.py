"""Approximate reports against exact brute-force counts on sf0.01."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.operators.profile import column_profile_approx
from ledgerloom.plans.cleaning import clean_trans
from ledgerloom.sources.raw import RawTables


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def close(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_profile_columns_approx(spark, folder):
    raw = RawTables(spark, folder)["trans"]
    got = {r.column_name: r for r in jobs.profile_columns_approx(spark, folder).collect()}
    assert sorted(got) == sorted(raw.columns)
    total = raw.count()
    for c in raw.columns:
        exact = raw.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert got[c].rows == total
        assert got[c].nulls == raw.where(F.col(c).isNull()).count()
        assert close(got[c].distinct_approx, exact), (c, got[c].distinct_approx, exact)


def test_empty_text_is_a_value(spark):
    rows = spark.createDataFrame([("", 1), ("a", None), ("b", 1), (None, 2)], "t string, n int")
    got = {r.column_name: r.distinct_approx for r in column_profile_approx(rows).collect()}
    assert got == {"t": 3, "n": 2}
    assert {r.distinct_approx for r in column_profile_approx(rows.limit(0)).collect()} == {0}


def test_distinct_counterparties_approx(spark, folder):
    trans = clean_trans(RawTables(spark, folder)["trans"])
    exact = {
        r.account_id: r.n
        for r in trans.where(F.col("account_id").isNotNull() & F.col("bank").isNotNull() & F.col("account").isNotNull())
        .groupBy("account_id").agg(F.countDistinct("bank", "account").alias("n")).collect()
    }
    got = {r.account_id: r.counterparties for r in jobs.distinct_counterparties_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(close(got[k], exact[k]) for k in exact)


def test_active_accounts_by_month_approx(spark, folder):
    trans = clean_trans(RawTables(spark, folder)["trans"]).where(
        F.col("account_id").isNotNull() & F.col("date").isNotNull()
    )
    exact = {
        (r.y, r.m): (r.rows, r.n)
        for r in trans.groupBy(F.year("date").alias("y"), F.month("date").alias("m"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("account_id").alias("n")).collect()
    }
    got = {(r.year, r.month): (r.rows, r.active_accounts) for r in jobs.active_accounts_by_month_approx(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows and close(got[k][1], n)


def test_balance_quantiles_by_label(spark, folder):
    history = jobs.transactions_before_loan(spark, folder)
    got = {r.status: r for r in jobs.balance_quantiles_by_label(spark, folder).collect()}
    for status, row in got.items():
        balances = sorted(r.balance for r in history.where(F.col("status") == status).select("balance").collect())
        n = len(balances)
        assert row.rows == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            first = balances.index(value) + 1
            last = n - balances[::-1].index(value)
            assert first - 0.01 * n <= target <= last + 0.01 * n
