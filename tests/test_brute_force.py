"""Queries without a SQL statement, against plain-Python computations of their
definitions on collected rows."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from ledgerloom import jobs
from ledgerloom.plans import reports as rep


def half_away(value: Fraction, places: int) -> Decimal:
    scaled = abs(value) * 10**places
    whole = int(scaled) + (1 if scaled - int(scaled) >= Fraction(1, 2) else 0)
    result = Decimal(whole).scaleb(-places)
    return -result if value < 0 else result


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def monthly_ratios(history_rows):
    months = defaultdict(list)
    for r in history_rows:
        months[(r.loan_id, r.date.year, r.date.month)].append(r)
    per_loan = defaultdict(list)
    for (loan_id, _, _), rows in months.items():
        def mean4(values):
            return half_away(Fraction(sum(values), len(values)), 4) if values else None
        bal = mean4([r.balance for r in rows])
        dep = mean4([r.amount for r in rows if r.type == "deposit"])
        wd = mean4([r.amount for r in rows if r.type != "deposit"])
        pmt = max(r.payments for r in rows)
        cov = Fraction(bal) / Fraction(pmt) if pmt else None
        sol = Fraction(bal) / (Fraction(wd) + Fraction(pmt)) if wd is not None and (wd + pmt) != 0 else None
        per_loan[loan_id].append((rows[0], cov, sol, dep, wd))
    out = {}
    for loan_id, items in per_loan.items():
        def mean2(values):
            values = [v for v in values if v is not None]
            return half_away(sum(values, Fraction(0)) / len(values), 2) if values else None
        deps = [Fraction(d) for _, _, _, d, _ in items if d is not None]
        wds = [Fraction(w) for _, _, _, _, w in items if w is not None]
        dpwd = None
        if deps and wds and sum(wds) != 0:
            dpwd = half_away((sum(deps) / len(deps)) / (sum(wds) / len(wds)), 2)
        first = items[0][0]
        out[loan_id] = (
            first.dur * 12, first.status, mean2([c for _, c, _, _, _ in items]),
            mean2([s for _, _, s, _, _ in items]), dpwd, max(r[0].negbalflag for r in items),
        )
    return out


def test_loan_monthly_ratios(spark, folder):
    history = jobs.transactions_before_loan(spark, folder).collect()
    expected = monthly_ratios(history)
    got = {r.loan_id: tuple(r)[1:] for r in jobs.loan_monthly_ratios(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for loan_id, row in expected.items():
        dur, status, cov, sol, dpwd, neg = got[loan_id]
        assert (dur, status, neg) == (row[0], row[1], max(h.negbalflag for h in history if h.loan_id == loan_id))
        for a, b in ((cov, row[2]), (sol, row[3]), (dpwd, row[4])):
            assert (a is None) == (b is None)
            if a is not None:
                assert abs(a - b) <= Decimal("0.01")


def test_impute_null_ratios(spark, folder):
    ratios = jobs.loan_monthly_ratios(spark, folder).collect()
    got = {r.loan_id: r for r in jobs.impute_null_ratios(spark, folder).collect()}
    for name in ("loanpmtcovratio", "solvencyratio", "dpwdratio"):
        present = [r[name] for r in ratios if r[name] is not None]
        mean = half_away(sum(map(Fraction, present), Fraction(0)) / len(present), 2) if present else None
        for r in ratios:
            assert got[r.loan_id][name] == (r[name] if r[name] is not None else mean)


def test_balance_continuity_check(spark):
    # Ledger rows made up for the test: one account with a break, a same-day pair and a
    # repeated copy; one account with a consistent history.
    schema = "trans_id long, account_id long, date date, type string, operation string, amount int, balance int, k_symbol string, bank string, account string"
    d = dt.date
    rows = [
        (1, 1, d(2000, 1, 1), "deposit", None, 100, 100, None, None, None),
        (2, 1, d(2000, 1, 2), "withdrawal", None, 30, 70, None, None, None),
        (3, 1, d(2000, 1, 2), "deposit", None, 10, 90, None, None, None),
        (3, 1, d(2000, 1, 2), "deposit", None, 10, 90, None, None, None),
        (4, 1, d(2000, 1, 5), "cashwithdrawal", None, 5, 85, None, None, None),
        (5, 2, d(2000, 1, 1), "deposit", None, 50, 50, None, None, None),
        (6, 2, d(2000, 2, 1), "withdrawal", None, 20, 30, None, None, None),
        (7, None, d(2000, 2, 1), "withdrawal", None, 20, 30, None, None, None),
    ]
    trans = spark.createDataFrame(rows, schema)
    got = sorted(
        (r.trans_id, r.previous_balance, r.expected_balance) for r in rep.balance_continuity_check(trans).collect()
    )
    ordered = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[1], r[2], r[0]))
    expected = []
    for prev, cur in zip(ordered, ordered[1:]):
        if prev[1] != cur[1]:
            continue
        signed = cur[5] if cur[3] == "deposit" else -cur[5]
        if cur[6] != prev[6] + signed:
            expected.append((cur[0], prev[6], prev[6] + signed))
    assert got == sorted(expected) == [(3, 70, 80)]


def test_balance_trend_before_loan(spark, folder):
    history = jobs.transactions_before_loan(spark, folder).collect()
    ends = {}
    for r in history:
        m = r.date.year * 12 + r.date.month
        if r.ldate.year * 12 + r.ldate.month - m >= 12:
            continue
        key = (r.loan_id, m)
        if key not in ends or (r.date, r.trans_id) > ends[key][0]:
            ends[key] = ((r.date, r.trans_id), r.balance)
    per_loan = defaultdict(list)
    for (loan_id, m), (_, balance) in ends.items():
        per_loan[loan_id].append((m, balance))
    got = {r.loan_id: (r.months, r.balance_slope) for r in jobs.balance_trend_before_loan(spark, folder).collect()}
    assert got.keys() == per_loan.keys()
    for loan_id, points in per_loan.items():
        n = len(points)
        mx = sum(x for x, _ in points) / n
        my = sum(y for _, y in points) / n
        sxx = sum((x - mx) ** 2 for x, _ in points)
        slope = sum((x - mx) * (y - my) for x, y in points) / sxx if n >= 2 and sxx else None
        months, value = got[loan_id]
        assert months == n
        assert (value is None) == (slope is None)
        if slope is not None:
            assert abs(value - slope) <= 1e-6 * max(1.0, abs(slope))
