"""Streaming ledger jobs, stopped and restarted as files arrive, end with the batch
results. The ledger is the copy with repeated rows, split in file order into parts."""

import os

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import reports as rep
from ledgerloom.plans.cleaning import clean_loan, clean_trans
from ledgerloom.sources.raw import RAW_SCHEMAS, RawTables
from ledgerloom.plans.histories import loan_arrears_by_month
from ledgerloom.streaming import ledger as streams
from ledgerloom.streaming.arrears import COLUMNS, loan_arrears

PARTS = 4


@pytest.fixture(scope="module")
def source(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = RawTables(spark, folder)
    ordered = raw["trans"].coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    parts = [
        ordered.where((F.col("_pos") >= i * n // PARTS) & (F.col("_pos") < (i + 1) * n // PARTS)).drop("_pos")
        for i in range(PARTS)
    ]
    return raw, parts


def land(parts, landing, upto):
    for i, part in enumerate(parts[:upto]):
        target = os.path.join(landing, f"part{i}")
        if not os.path.exists(target):
            part.coalesce(1).write.parquet(target)


def run_in_two_goes(spark, parts, scratch, job):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = streams.StreamPaths(spark, job.__name__, scratch)
    land(parts, landing, 2)
    job(streams.raw_trans_stream(spark, landing + "/*", "*.parquet"), paths)
    land(parts, landing, PARTS)
    return job(streams.raw_trans_stream(spark, landing + "/*", "*.parquet"), paths)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest(spark, source, scratch):
    raw, parts = source
    got = run_in_two_goes(spark, parts, scratch, lambda s, p: streams.ingest_trans(spark, s, p))
    assert rows(got) == rows(rep.dedupe_trans(clean_trans(raw["trans"])))


def test_monthly_totals(spark, source, scratch):
    raw, parts = source
    got = run_in_two_goes(spark, parts, scratch, lambda s, p: streams.account_monthly_totals(spark, s, p))
    assert rows(got) == rows(rep.account_monthly_summary(clean_trans(raw["trans"])))


def test_first_negative_balance(spark, source, scratch):
    raw, parts = source
    got = run_in_two_goes(spark, parts, scratch, lambda s, p: streams.first_negative_balance(spark, s, p))
    trans = clean_trans(raw["trans"]).where(
        F.col("account_id").isNotNull() & F.col("date").isNotNull() & (F.col("balance") < 0)
    )
    expected = trans.groupBy("account_id").agg(F.min(F.struct("date", "trans_id", "balance")).alias("f")).select(
        "account_id", "f.trans_id", "f.date", "f.balance"
    )
    assert rows(got) == rows(expected)


def test_latest_balance(spark, source, scratch):
    raw, parts = source
    got = run_in_two_goes(spark, parts, scratch, lambda s, p: streams.latest_balance(spark, s, p))
    trans = clean_trans(raw["trans"]).where(F.col("account_id").isNotNull() & F.col("date").isNotNull())
    expected = trans.groupBy("account_id").agg(F.max(F.struct("date", "trans_id", "balance")).alias("f")).select(
        "account_id", "f.trans_id", "f.date", "f.balance"
    )
    assert rows(got) == rows(expected)


def arrears(raw):
    """The same arrears from whole tables."""
    loan = clean_loan(raw["loan"])
    due = loan_arrears_by_month(raw["trans"], loan)
    paid = clean_trans(raw["trans"]).where("k_symbol = 'loanpmt'").select("account_id", "date", F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    last = due.join(loan.select("loan_id", "account_id"), "loan_id").join(paid, ["account_id", "year", "month"]).groupBy("loan_id").agg(F.max("date").alias("last_paid"))
    totals = due.groupBy("loan_id").agg(F.count("*").alias("instalments"), F.sum("due").alias("due"), F.sum("paid").alias("paid"), F.sum(F.col("due") - F.col("paid")).alias("arrears"))
    return totals.join(last, "loan_id", "left").select(*COLUMNS)


@pytest.mark.parametrize("loans_first", [True, False])
def test_loan_arrears_from_two_streams(spark, source, scratch, loans_first):
    """In one order half of the ledger arrives before any loan, in the other after all of them; a file
    a batch, a stop in between, and a snapshot after every second batch."""
    raw, parts = source
    loans = [raw["loan"].where(F.pmod("loan_id", F.lit(2)) == i) for i in range(2)]
    early, late = os.path.join(scratch, "trans"), os.path.join(scratch, "loan")
    os.makedirs(early), os.makedirs(late)
    paths = streams.StreamPaths(spark, "arrears", scratch)

    def run():
        return loan_arrears(spark, streams.raw_stream(spark, "loan", late + "/*", max_files=1), streams.raw_stream(spark, "trans", early + "/*", max_files=1), paths)

    land(loans, late, 2 if loans_first else 0)
    land(parts, early, 0 if loans_first else 2)
    for name in (early, late):  # a stream needs a folder to look into
        os.makedirs(os.path.join(name, "empty"), exist_ok=True)
    run()
    land(loans, late, 1)
    land(parts, early, 3)
    run()
    land(loans, late, 2)
    land(parts, early, PARTS)
    assert rows(run()) == rows(arrears(raw))
    assert rows(run()) == rows(arrears(raw))


def test_changelog_snapshots(spark, scratch):
    """With a snapshot every third batch, and the batch after it tried twice."""
    schema = spark.createDataFrame([], "k long, v long").schema
    log = streams.Changelog(os.path.join(scratch, "log"), ["k"], schema, snapshot_every=3)
    log.create(spark)
    for batch, values in enumerate([{1: 1, 2: 1}, {2: 2}, {3: 3}, {1: 4}, {3: 5}, {4: 6}, {4: 7}]):
        for _ in range(2):
            log.write_batch(spark.createDataFrame(list(values.items()), schema), batch)
    assert rows(log.current(spark, ["k", "v"])) == [(1, 4), (2, 2), (3, 5), (4, 7)]
    assert log.updates(spark).count() == 5 and sorted(log._snapshots(spark)) == [2, 5]


def test_monthly_totals_keep_no_state_in_memory(spark, scratch):
    """Three deliveries, one a batch, with a stop before the last: a late row, copies within a delivery and
    across deliveries, and undated rows. What was counted is in tables, so no state store is needed."""
    row = lambda i, account, date, type_, amount: (i, account, date, type_, "", amount, str(i), "", "", "")
    deliveries = [
        [row(1, 7, "930101", "PRIJEM", "10"), row(1, 7, "930101", "PRIJEM", "10"), row(2, 7, "930201", "VYDAJ", "4")],
        [row(1, 7, "930101", "PRIJEM", "10"), row(3, 7, "930131", "VYDAJ", "5"), row(4, 7, None, "VYDAJ", "5")],
        [row(3, 7, "930131", "VYDAJ", "5"), row(2, 7, "930201", "VYDAJ", "4"), row(5, 8, "930201", "PRIJEM", "6")],
    ]
    parts = [spark.createDataFrame(d, RAW_SCHEMAS["trans"]) for d in deliveries]
    landing = os.path.join(scratch, "landing")
    paths = streams.StreamPaths(spark, "totals", scratch)
    for upto in (2, 3):
        land(parts, landing, upto)
        got = streams.account_monthly_totals(spark, streams.raw_trans_stream(spark, landing, "*/*.parquet", max_files=1), paths)
    assert rows(got) == [(7, 1993, 1, 2, 10, 5, 1, 3), (7, 1993, 2, 1, 0, 4, 2, 2), (8, 1993, 2, 1, 6, 0, 5, 5)]
    assert "state" not in [name for _, folders, _ in os.walk(scratch) for name in folders]


def test_changelog_adds_up(spark, scratch):
    """Amounts to add, with a snapshot every second batch and every batch tried twice."""
    schema = spark.createDataFrame([], "k long, v long").schema
    add_up = lambda updates: updates.groupBy("k").agg(F.sum("v").alias("v"))
    log = streams.Changelog(os.path.join(scratch, "log"), ["k"], schema, snapshot_every=2, add_up=add_up)
    keys = streams.Changelog(os.path.join(scratch, "keys"), ["k"], schema, snapshot_every=2, kept=["k"])
    for batch, values in enumerate([{1: 1, 2: 1}, {2: 2}, {3: 3}, {1: 4}, {3: 5}]):
        for _ in range(2):
            for table in (log, keys):
                table.write_batch(spark.createDataFrame(list(values.items()), schema), batch)
    assert rows(log.current(spark, ["k", "v"])) == [(1, 5), (2, 3), (3, 8)]
    assert rows(keys.current(spark, ["k"])) == [(1,), (2,), (3,)]
    assert rows(keys.batch(spark, 3)) == [(1, 4)]
