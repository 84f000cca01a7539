"""Text normalisation for fields read from semicolon-delimited bank extracts.

Raw fields may keep their enclosing double quotes and the carriage return (CR) that a
CRLF line ending leaves on the last field of a row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_cr(col: Column) -> Column:
    """Remove any trailing carriage returns."""
    return F.rtrim(col, F.lit("\r"))


def unquote(col: Column) -> Column:
    """Remove trailing CRs, then one enclosing pair of double quotes.

    Plain string functions rather than a regular expression: this runs on every text field
    of every raw row, and codegen'd prefix and suffix tests cost a fraction of a regex match.
    """
    text = strip_cr(col)
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.when(quoted, text.substr(F.lit(2), F.length(text) - 2)).otherwise(text)


def code_key(col: Column) -> Column:
    """The form in which codes are matched: unquoted, trimmed of spaces, upper case."""
    return F.upper(F.trim(unquote(col)))


def starts_with_ci(col: Column, prefix: str) -> Column:
    """True when the text starts with ``prefix``, ignoring case; NULL for NULL text."""
    return F.lower(col).startswith(prefix.lower())


def is_owner(disp_type: Column) -> Column:
    """A disposition grants ownership when its type, trimmed, starts with OWNER (any case)."""
    return F.coalesce(starts_with_ci(F.trim(disp_type), "OWNER"), F.lit(False))


def decode(col: Column, mapping: dict, default: Column | str | None = None) -> Column:
    """Map a code column through ``mapping`` (first match wins); ``default`` otherwise.

    Matching uses ``code_key`` so that case, quotes, CRs and surrounding spaces are ignored.
    """
    key = code_key(col)
    expr = None
    for code, value in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))
