"""Payments against plain-Python computations of their definitions."""

import datetime as dt
import os
from collections import defaultdict
from math import ceil

import numpy as np
import pytest

from ledgerloom import jobs
from ledgerloom.plans.deliveries import delivery_changes
from ledgerloom.plans.flows import money_flow_ranking
from ledgerloom.sources.store import TableStore

LEDGER = "trans_id long, account_id long, date date, type string, operation string, amount int, balance int, k_symbol string, bank string, account string"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(request, spark):
    return jobs.clean_trans(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)).cache()


def usable(ledger):
    return list({r.trans_id: r for r in ledger.collect() if r.account_id is not None and r.date is not None}.values())


def median(values):
    return sorted(values)[ceil(len(values) / 2) - 1]


def test_changes_between_deliveries(spark):
    schema = "id long, a string, b string, n int"
    old = spark.createDataFrame([(1, "x", None, 1), (2, "x", "", 1), (3, "a", "b", 2), (4, "q", "Q", 3), (4, "q", "Q", 3), (5, None, None, None)], schema)
    new = spark.createDataFrame([(1, "x", "", 1), (2, "x", "", 1), (4, "Q", "Q", 4), (5, None, None, None), (6, "1:x", None, 0)], schema)
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    expected = {(1, "changed", "b"), (3, "removed", None), (4, "changed", "a,n"), (6, "added", None)}
    assert {tuple(r) for r in delivery_changes(old, new, "id").collect()} == expected
    assert {tuple(r) for r in delivery_changes(new, old, "id").collect()} == {(i, swap[c], x) for i, c, x in expected}
    assert delivery_changes(old, old, "id").count() == 0


def test_deliveries_are_compared_in_one_pass(spark):
    """No job runs before the result is asked for, and a missing key is a key like any other."""
    spark.sparkContext.setJobGroup("compare", "compare")
    old, new = (spark.createDataFrame([(None, x), (1, "a")], "id long, a string") for x in ("a", "b"))
    changes = delivery_changes(old, new, "id")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("compare")
    assert [tuple(r) for r in changes.collect()] == [(None, "changed", "a")]


def test_money_flow_ranking(spark, ledger, scratch):
    moves = defaultdict(float)
    for r in {r.trans_id: r for r in ledger.collect()}.values():
        if r.account_id is not None and r.bank is not None and r.amount > 0 and r.operation in ("transferin", "transferout"):
            ends = ("account", str(r.account_id)), ("bank", r.bank)
            moves[ends if r.operation == "transferout" else ends[::-1]] += r.amount
    nodes = sorted({n for move in moves for n in move})
    place = {n: i for i, n in enumerate(nodes)}
    flow = np.zeros((len(nodes),) * 2)
    for (u, v), total in moves.items():
        flow[place[v], place[u]] = total
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / len(nodes))
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    got = {(r.kind, r.node): r["rank"] for r in money_flow_ranking(ledger, TableStore(spark, "flow_test", scratch)).collect()}
    assert sorted(got) == nodes and np.allclose([got[n] for n in nodes], expected, rtol=1e-3)
    assert money_flow_ranking(ledger.limit(0), TableStore(spark, "flow_test", scratch)).count() == 0
