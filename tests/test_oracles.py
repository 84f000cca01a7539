"""Every query with a DuckDB statement of its result matches it on sf0.01 and on the
table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from ledgerloom import jobs
from tests.compare import SQL_DIR, diff

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("name", NAMES)
def test_sf001(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    same_columns, missing, extra = diff(getattr(jobs, name)(spark, folder), folder, name)
    assert same_columns
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


@pytest.mark.parametrize("name", NAMES)
def test_odd(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    same_columns, missing, extra = diff(getattr(jobs, name)(spark, folder), folder, name)
    assert same_columns
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
