"""Properties of the point-in-time features and the cleaning."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from ledgerloom.functions.dates import birth_number_parts
from ledgerloom.plans.cleaning import clean_loan, clean_trans


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def encode(born: dt.date, female: bool) -> str:
    month = born.month + (50 if female else 0)
    return f"{born.year % 100:02d}{month:02d}{born.day:02d}"


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.dates(dt.date(1900, 1, 1), dt.date(1999, 12, 31)), st.booleans()),
        min_size=1, max_size=20,
    )
)
def test_birth_number_round_trip(spark, people):
    df = spark.createDataFrame([(encode(d, f),) for d, f in people], "bn string")
    gender, born = birth_number_parts(F.col("bn"))
    got = [tuple(r) for r in df.select(gender, born).collect()]
    assert got == [("f" if f else "m", d) for d, f in people]
