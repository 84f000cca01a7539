"""Overdraft spells, monthly balances, loan arrears, feature screening and pre-approval scores
against plain-Python computations of their definitions."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerloom import jobs
from ledgerloom.plans import histories

LEDGER = "trans_id long, account_id long, date date, balance int"


def by_account(rows):
    accounts = defaultdict(dict)
    for r in rows:
        if r["account_id"] is not None and r["date"] is not None:
            accounts[r["account_id"]][r["trans_id"]] = (r["date"], r["trans_id"], r["balance"])
    return {k: sorted(v.values()) for k, v in accounts.items()}


def episodes(rows):
    found = set()
    for account, ledger in by_account(rows).items():
        run = []
        for date, trans_id, balance in [*ledger, (None, None, 0)]:
            if balance < 0:
                run.append((date, trans_id, balance))
            elif run:
                days = (date - run[0][0]).days if date else None
                found.add((account, run[0][1], run[0][0], date, days, len(run), min(r[2] for r in run)))
                run = []
    return found


def panel(rows):
    accounts, found = by_account(rows), set()
    latest = max((r[0] for ledger in accounts.values() for r in ledger), default=None)
    for account, ledger in accounts.items():
        months, day, balance = defaultdict(list), ledger[0][0], None
        on_day = {r[0]: r[2] for r in ledger}
        while day <= latest:
            balance = on_day.get(day, balance)
            months[day.year, day.month].append(balance)
            day += dt.timedelta(1)
        for (year, month), held in months.items():
            n = sum((r[0].year, r[0].month) == (year, month) for r in ledger)
            mean = (Decimal(sum(held)) / len(held)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            found.add((account, year, month, n, held[-1], mean))
    return found


@pytest.fixture(scope="module", params=["made", "sf0.001", "odd"])
def ledger(request, spark):
    if request.param != "made":
        return jobs.clean_trans(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)).select("trans_id", "account_id", "date", "balance").cache()
    # Balances made up for the test: every pattern of signs over up to six rows, on one day and on several.
    rows, number = [(1, None, dt.date(1995, 1, 1), -5), (2, 7, None, -5)], 10
    for length in range(1, 7):
        for signs in range(2**length):
            for split in (1, 3, 9):
                number += 10
                rows += [(number + i, number, dt.date(1995, 1, 30) + dt.timedelta(i // split * 20), -1 - i if signs >> i & 1 else i) for i in range(length)]
    return spark.createDataFrame(rows + rows[:50], LEDGER).cache()


def test_overdraft_episodes(ledger):
    got = [tuple(r) for r in histories.overdraft_episodes(ledger).collect()]
    assert len(got) == len(set(got))
    assert set(got) == episodes(ledger.collect())


def test_monthly_balance_panel(ledger):
    got = [tuple(r) for r in histories.monthly_balance_panel(ledger).collect()]
    assert len(got) == len(set(got))
    assert set(got) == panel(ledger.collect())


def test_quiet_months_are_added_last(ledger):
    """Nothing is grouped after the quiet months are there, as groups are held in memory."""
    plan = histories.monthly_balance_panel(ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan and "Aggregate" not in plan[:plan.index("Generate explode")].split("scalar-subquery")[0]


def test_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER)
    assert histories.overdraft_episodes(empty).count() == 0
    assert histories.monthly_balance_panel(empty).count() == 0


def test_arrears(spark):
    # Payments made up for the test: a month missed, one paid twice (one row delivered again), one
    # in the month of the grant, and one without a number.
    raw = [
        (1, 5, "950110", "100.00", '"UVER"'), (2, 5, "950215", "60.25", '"UVER"'), (3, 5, "950420", "100.10", '"uver "'),
        (3, 5, "950420", "100.10", '"uver "'), (4, 5, "950421", "50.00", '"UVER"'), (5, 5, "950422", "9.00", '"SIPO"'), (6, 5, "950301", "", '"UVER"'), (7, 6, "950501", "1.00", ""),
    ]
    trans = spark.createDataFrame(raw, "trans_id long, account_id long, date string, amount string, k_symbol string")
    loan = spark.createDataFrame([(1, 5, dt.date(1995, 1, 31), 12, Decimal("60.25")), (2, 6, None, 12, Decimal(5))], "loan_id long, account_id long, date date, duration int, payments decimal(12,2)")
    got = [tuple(map(str, r)) for r in histories.loan_arrears_by_month(trans, loan).orderBy("instalment").collect()]
    assert got == [
        ("1", "1995", "2", "1", "60.25", "60.25", "0.00"), ("1", "1995", "3", "2", "60.25", "0.00", "60.25"),
        ("1", "1995", "4", "3", "60.25", "150.10", "-29.60"), ("1", "1995", "5", "4", "60.25", "0.00", "30.65"),
    ]


def auc(pairs):
    bad, good = ([v for v, label in pairs if label == k] for k in (1, 0))
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good)) if bad and good else None


def test_preapproval_scores_tell_held_out_defaults(spark, scratch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = {r.account_id: r.default_score for r in jobs.preapproval_scores(spark, folder, scratch).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    labels = jobs.loan_default_label(spark, folder).join(jobs.clean_loan(spark, folder).select("loan_id", "account_id"), "loan_id").where("loan_id % 2 = 1").collect()
    assert auc([(scores[r.account_id], r.label) for r in labels if r.account_id in scores]) >= 0.62
