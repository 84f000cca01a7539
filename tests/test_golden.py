"""The tiny bank of tests/golden.py, read from delimited files with LF and CRLF endings,
through cleaning, intermediates and both training tables."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerloom import CORRECTED, REFERENCE
from ledgerloom.plans.cleaning import CleanTables
from ledgerloom.sources.delimited import read_delimited
from tests.golden import write_extracts


def read_bank(spark, folder, line_end):
    paths = write_extracts(folder, line_end)
    return {t: read_delimited(spark, p, t) for t, p in paths.items()}


@pytest.fixture()
def raw(spark, scratch):
    return read_bank(spark, scratch, "\n")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_line_endings_read_alike(spark, scratch, line_end):
    bank = read_bank(spark, scratch, line_end)
    assert bank["trans"].count() == 9
    cleaned = CleanTables(bank, REFERENCE)["disp"].collect()
    assert {r.type for r in cleaned} == {"OWNER", "DISPONENT"}


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_cleaning(raw):
    t = CleanTables(raw, REFERENCE)
    acc = by(t["account"], "account_id")
    assert [acc[i].frequency for i in (10, 20, 30, 40)] == ["monthly", "monthly", "aftertrx", "monthly"]
    assert acc[40].date == dt.date(2000, 1, 1)
    assert by(CleanTables(raw, CORRECTED)["account"], "account_id")[20].frequency == "weekly"

    cl = by(t["client"], "client_id")
    assert [(cl[i].gender, cl[i].birth_date) for i in range(1, 6)] == [
        ("f", dt.date(1970, 12, 13)), ("m", dt.date(1945, 2, 4)), ("f", dt.date(1979, 1, 1)),
        ("m", dt.date(1930, 9, 30)), ("m", dt.date(1960, 5, 5)),
    ]
    assert by(t["disp"], "disp_id")[1].type == "OWNER"

    order = by(t["order"], "order_id")
    assert [order[i].k_symbol for i in range(1, 7)] == ["household", "loan", "", "insurance", "leasing", None]
    assert order[1].account_to == "123"
    assert by(CleanTables(raw, CORRECTED)["order"], "order_id")[3].k_symbol is None

    tr = by(t["trans"], "trans_id")
    assert tr[2].account == "123"
    assert (tr[3].amount, tr[3].balance) == (501, 2500)
    assert (tr[9].balance, tr[9].operation, tr[9].bank, tr[9].account) == (0, None, None, None)

    dist = by(t["district"], "district_id")
    assert (dist[2].a12, dist[2].a15) == (Decimal("0.00"), 0)
    dist_c = by(CleanTables(raw, CORRECTED)["district"], "district_id")
    assert (dist_c[2].a12, dist_c[2].a15) == (None, None)


EXPECTED_100 = dict(
    status=0, dur=Decimal("24.0000"), loanpmt=Decimal("1000.00"), avgbal=Decimal("2125.0000"),
    minbal=1000, maxbal=3000, dcovratio=Decimal("2.12500000"), num_cashwd=1,
    avg_cashwd=Decimal("501.0000"), num_cashdep=1, avg_cashdep=Decimal("1000.0000"),
    num_trin=1, avg_trin=Decimal("2000.0000"), num_trout=0, avg_trout=None,
    sact_int_count=4, negbalcount=0, ccflag=1, acholders=4, yearswbank=365, gender="f",
    aplicant_age=26, agebracket=3, GDS=Decimal("0.10"), urbanratio=Decimal("60.00"),
    avgsal=10000, avgunemprate=Decimal("2.500000"), selfemprate=Decimal("0.120"),
)
EXPECTED_200 = dict(
    status=1, dur=Decimal("12.0000"), loanpmt=Decimal("2000.00"), avgbal=Decimal("-173.3333"),
    minbal=-420, maxbal=300, dcovratio=Decimal("-0.08666665"), num_cashwd=1,
    avg_cashwd=Decimal("20.0000"), num_cashdep=1, avg_cashdep=Decimal("300.0000"),
    num_trin=0, avg_trin=None, num_trout=1, avg_trout=Decimal("700.0000"),
    sact_int_count=3, negbalcount=1, ccflag=0, acholders=1, yearswbank=366, gender="f",
    aplicant_age=18, agebracket=2, GDS=Decimal("0.25"), urbanratio=Decimal("40.50"),
    avgsal=8000, avgunemprate=Decimal("2.250000"), selfemprate=Decimal("0.095"),
)
