"""Skew-safe joins give the same rows as plain joins, on rows made up for the test with
one key holding a third of the events, NULL keys and NULL dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.skew import hot_keys, skew_join
from ledgerloom.operators.timejoins import join_before_cutoff, latest_before


@pytest.fixture()
def events(spark):
    rows = []
    for i in range(300):
        key = 1 if i % 3 == 0 else (i % 17) + 2
        rows.append((i, key, dt.date(2000, 1, 1) + dt.timedelta(days=i % 50), i * 10))
    rows += [(1000, None, dt.date(2000, 1, 5), 1), (1001, 5, None, 2), (7, 1, dt.date(2000, 1, 8), 70)]
    return spark.createDataFrame(rows, "id long, k long, d date, v long")


@pytest.fixture()
def entities(spark):
    rows = [(10 + k, k, dt.date(2000, 1, 20 + k % 5)) for k in range(1, 22)]
    rows += [(99, None, dt.date(2000, 2, 1)), (98, 3, None)]
    return spark.createDataFrame(rows, "eid long, k long, cut date")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_keys_and_their_salts(events):
    hot = [tuple(r) for r in hot_keys(events, "k", 30).collect()]
    assert hot == [(1, 4)]
    total = events.where("k IS NOT NULL").count()
    assert hot_keys(events, "k", 5).count() <= total / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(events, entities, how):
    cond = F.col("l.d") < F.col("r.cut")
    cols = ["l.id", "l.k", "l.d"] if how in ("left_semi", "left_anti") else ["l.id", "r.eid"]
    salted = skew_join(events, entities, "k", how, cond, rows_per_task=30, broadcast_rows=0)
    broadcast = skew_join(events, entities, "k", how, cond)
    plain = events.alias("l").join(entities.alias("r"), (F.col("l.k") == F.col("r.k")) & cond, how)
    assert rows(salted.select(*cols)) == rows(plain.select(*cols)) == rows(broadcast.select(*cols))


def test_cutoff_join_brute_force(events, entities):
    got = join_before_cutoff(
        events, entities, "k", "d", "cut", ["id", "k", "v"], ["eid"], rows_per_task=30,
        broadcast_rows=0,
    )
    ev, en = events.collect(), entities.collect()
    expected = sorted(
        (e.id, e.k, e.v, x.eid)
        for e in ev for x in en
        if e.k is not None and e.k == x.k and e.d is not None and x.cut is not None and e.d < x.cut
    )
    assert rows(got) == expected


def test_as_of_brute_force(events, entities):
    got = latest_before(
        events, entities, "k", "d", "cut", "eid", ["d", "id"], ["v"], rows_per_task=30,
        broadcast_rows=0,
    )
    ev = events.collect()
    expected = []
    for x in entities.collect():
        before = [
            (e.d, e.id, e.v) for e in ev
            if e.k is not None and e.k == x.k and e.d is not None and x.cut is not None and e.d < x.cut
        ]
        best = max(before) if before else (None, None, None)
        expected.append((x.eid, *best))
    assert rows(got) == sorted(expected, key=lambda t: t[0])
