"""Date parsing for six-digit YYMMDD fields and Czech-style birth numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_from_yymmdd(text: Column) -> Column:
    """Parse YYMMDD text (already unquoted) into a DATE.

    Years 00-69 are 20xx and 70-99 are 19xx. NULL when the text is NULL, is not exactly six
    digits, or names an impossible day such as 30 February.
    """
    well_formed = text.rlike(r"^[0-9]{6}\z")
    century = F.when(F.substring(text, 1, 2) < F.lit("70"), F.lit("20")).otherwise(F.lit("19"))
    return F.when(well_formed, F.try_to_date(F.concat(century, text), "yyyyMMdd"))


def birth_number_parts(text: Column) -> tuple[Column, Column]:
    """Split a birth number YYMMDD (already unquoted) into (gender, birth_date).

    Characters 1-2 are the year, always 19xx; 3-4 the month; 5-6 the day (a single
    remaining digit is a day too). Women have 50 added to the month. A month above 12
    means 'f' and has 50 subtracted; anything else, NULL or non-numeric included, is 'm'.
    The date is NULL when any part is missing or not a number, or the day is impossible.
    """
    yy = F.substring(text, 1, 2)
    mm = F.substring(text, 3, 2)
    dd = F.substring(text, 5, 2)
    month = mm.try_cast("int")
    female = F.coalesce(month > 12, F.lit(False))
    gender = F.when(female, F.lit("f")).otherwise(F.lit("m"))
    month_fixed = F.when(female, month - 50).otherwise(month)
    parts_ok = yy.rlike(r"^[0-9]{2}\z") & mm.rlike(r"^[0-9]+\z") & dd.rlike(r"^[0-9]+\z")
    stamp = F.concat(
        F.lit("19"), yy, F.lpad(month_fixed.cast("string"), 2, "0"), F.lpad(dd, 2, "0")
    )
    birth_date = F.when(parts_ok, F.try_to_date(stamp, "yyyyMMdd"))
    return gender, birth_date
