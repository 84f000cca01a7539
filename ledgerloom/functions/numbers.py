"""Numeric coercion and exact decimal arithmetic.

Text fields load into typed columns the way the bank's loaders do: fractions round half
away from zero into integers and text that is not a number loads as 0. Means and ratios
are computed in decimals with enough scale that rounding to the published number of
places is exact.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide decimal used for sums before an exact division: 20 integer and 18 fraction digits.
WIDE = "decimal(38,18)"


#: A number as text, with an optional exponent.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _or_default(text: Column, value: Column, default, type_: str) -> Column:
    """``value``, or ``default`` where ``text`` is no number. A number that did not fit the type stops
    the job: no other value could stand for it."""
    beyond = F.raise_error(F.concat(F.lit(f"number beyond {type_}: "), text)).cast(type_)
    return F.when(value.isNotNull(), value).when(text.rlike(NUMBER_TEXT), beyond).otherwise(F.lit(default).cast(type_))


def int_from_text(text: Column, default: int | None = 0) -> Column:
    """Whole number from text, rounded half away from zero; ``default`` if not a number. A
    number beyond the int range stops the job."""
    return _or_default(text, F.round(text.try_cast("decimal(38,10)")).try_cast("int"), default, "int")


def fits_int(text: Column) -> Column:
    """Whether text that is a number rounds to one in the int range."""
    return F.round(text.try_cast("decimal(38,10)")).between(-(2**31), 2**31 - 1)


def decimal_from_text(text: Column, type_: str = "decimal(12,2)", default=0) -> Column:
    """Decimal from text, rounded half away from zero to the type's scale; ``default`` if
    not a number (None keeps NULL). A number beyond the type stops the job."""
    return _or_default(text, text.try_cast(type_), default, type_)


def account_number(text: Column) -> Column:
    """Digits read as a whole number of up to 20 digits and written back without leading
    zeros; NULL if empty or not a number."""
    return text.try_cast("decimal(20,0)").cast("string")


def exact_mean(value: Column, places: int, type_: str) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half away from zero to ``places``;
    NULL when there are none. Partial-aggregatable (a sum and a count)."""
    total = F.sum(value).cast(WIDE)
    count = F.count(value).cast("decimal(20,0)")
    return F.round(F.try_divide(total, count), places).cast(type_)


def exact_ratio(numerator: Column, denominator: Column, places: int, type_: str) -> Column:
    """numerator / denominator rounded half away from zero; NULL on a NULL or zero divisor.

    Both may carry up to 18 integer and 6 fraction digits, for up to 12 ``places``. They are
    divided as whole numbers of millionths, so the rounding is exact at any size. The result has
    room for 37 - 2 * ``places`` integer digits.
    """

    def millionths(value: Column) -> Column:
        return (F.abs(value.cast("decimal(24,6)")) * F.lit(10**6).cast("decimal(7,0)")).cast("decimal(24,0)")

    divisor = F.nullif(millionths(denominator), F.lit(0)).cast("decimal(24,0)")
    doubled = millionths(numerator) * F.lit(2 * 10**places).cast(f"decimal({places + 1},0)") + divisor
    steps = ((doubled - doubled % (divisor * 2)) / (divisor * 2)).cast(f"decimal({37 - places},0)")
    size = steps * F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places},{places})")
    return F.when((numerator < 0) != (denominator < 0), -size).otherwise(size).cast(type_)
