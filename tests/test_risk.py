"""Risk reports and customer profiles against plain-Python computations of their definitions."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import chain, combinations
from math import log

import pytest

from ledgerloom import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def subsets(items):
    return chain.from_iterable(combinations(items, n) for n in range(len(items) + 1))


def test_survival_curves(spark, folder):
    accounts = {r.loan_id: r.account_id for r in jobs.clean_loan(spark, folder).collect()}
    overdrawn = {(r.account_id, r.date.year, r.date.month) for r in jobs.clean_trans(spark, folder).collect() if r.balance < 0 and r.date}
    loans = defaultdict(list)
    for r in jobs.loan_arrears_by_month(spark, folder).orderBy("instalment").collect():
        loans[r.loan_id].append((r.arrears > 0 and r.arrears >= 3 * r.due, (accounts[r.loan_id], r.year, r.month) in overdrawn))
    expected = {}
    for which, event in enumerate(("arrears", "overdraft")):
        survival, step = 1.0, 0
        while at_risk := [seen for seen in loans.values() if len(seen) > step and not any(s[which] for s in seen[:step])]:
            hit = sum(seen[step][which] for seen in at_risk)
            survival *= 1 - hit / len(at_risk)
            step += 1
            expected[event, step] = (len(at_risk), hit, pytest.approx(survival, abs=1e-12))
    got = {(r.event, r.instalment): tuple(r)[2:] for r in jobs.loan_survival_curves(spark, folder).collect()}
    assert got == expected and len(got) > 20


def test_default_patterns(spark, folder):
    marks, status = defaultdict(set), {}
    for r in jobs.transactions_before_loan(spark, folder).collect():
        marks[r.loan_id] |= {m for m in (r.operation, r.k_symbol, "overdrawn" if r.negbalflag else None) if m}
        status[r.loan_id] = r.status
    loans, defaults = Counter(), Counter()
    for loan_id, held in marks.items():
        for pattern in map("+".join, subsets(sorted(held))):
            loans[pattern] += 1
            defaults[pattern] += status[loan_id]
    rate = sum(status.values()) / len(status)
    expected = {p: (p.count("+") + 1, n, defaults[p], pytest.approx(defaults[p] / n / rate)) for p, n in loans.items() if p and n * 10 >= len(marks)}
    got = jobs.default_patterns(spark, folder).collect()
    assert len(got) == len(expected) and {r.pattern: tuple(r)[1:] for r in got} == expected


def test_customer_profiles(spark, folder):
    t = {n: getattr(jobs, f"clean_{n}")(spark, folder).collect() for n in ("client", "disp", "card", "loan", "trans", "payment_order", "district")}
    towns = {r.district_id: r.a2 for r in t["district"]}
    last = {r.account_id: r.balance for r in sorted((r for r in t["trans"] if r.date and r.account_id is not None), key=lambda r: (r.date, r.trans_id))}
    orders = list({r.order_id: r for r in t["payment_order"]}.values())
    got = {r.client_id: r for r in jobs.customer_profiles(spark, folder).collect()}
    assert len(got) == len(t["client"])
    for c in t["client"]:
        disps = [d for d in t["disp"] if d.client_id == c.client_id]
        own = {d.account_id for d in disps if d.type.strip().upper().startswith("OWNER")}
        loans = [r for r in t["loan"] if r.account_id in own]
        assert tuple(got[c.client_id]) == (
            c.client_id, c.gender, c.birth_date, towns.get(c.district_id), len(own), sum(last.get(a, 0) for a in own), sum(o.amount for o in orders if o.account_id in own),
            len(loans), sum(r.amount for r in loans), int(any((r.status or "").strip().upper() == "D" for r in loans)), sum(k.disp_id in {d.disp_id for d in disps} for k in t["card"]),
        )


def isotonic(points):
    """The rising least-squares fit by its max-min formula over all spans of values."""
    values = sorted({v for v, _ in points})
    sums = [[sum(y for v, y in points if v == x), sum(v == x for v, _ in points)] for x in values]

    def mean(i, j):
        return round(sum(s for s, _ in sums[i : j + 1]) / sum(n for _, n in sums[i : j + 1]), 12)

    n = len(values)
    return {x: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k, x in enumerate(values)}
