"""Semicolon-delimited bank extracts, as the bank delivers them.

Each file has one header line and ``;`` between fields; columns are matched by position and
``\\N`` is a missing value. Every field is kept as the text in the file, enclosing quotes
included, so that the cleaning plans see exactly what the raw Parquet tables hold; ids are
cast to 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.raw import RAW_SCHEMAS

#: Extracts whose text fields are enclosed in double quotes and may hold a ``;`` there.
ENCLOSED = ("account", "client", "card")
#: A separator and the field after it: a quoted text with what follows it, or plain text.
ENCLOSED_FIELD = ';("[^"]*"[^;]*|[^;]*)'
MISSING = r"\N"


def read_delimited(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a delimited extract of ``table`` (a file or a folder of files) into its raw layout.

    A ``;`` inside double quotes belongs to the field in the extracts named in ``ENCLOSED``
    and separates fields in all others. Empty fields become empty text; fields missing at the
    end of a short line become NULL.
    """
    lines = (
        # the CSV reader skips each file's header; with a separator that no extract holds,
        # it returns whole lines
        spark.read.schema("line string")
        .option("header", True)
        .option("sep", "\u0001")
        .option("lineSep", "\n")
        .option("quote", "")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    if table in ENCLOSED:
        fields = F.regexp_extract_all(F.concat(F.lit(";"), "line"), F.lit(ENCLOSED_FIELD), F.lit(1))
    else:
        fields = F.split("line", ";")
    columns = []
    for i, field in enumerate(RAW_SCHEMAS[table]):
        text = F.nullif(F.get("fields", F.lit(i)), F.lit(MISSING))
        columns.append((text.try_cast("bigint") if isinstance(field.dataType, T.LongType) else text).alias(field.name))
    return lines.select(fields.alias("fields")).select(*columns)


class DelimitedTables:
    """Lazy access to the eight extracts of a folder, named ``account.asc``, ``trans.asc`` and so
    on. It can stand wherever ``sources.raw.RawTables`` can."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".asc"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix

    def __getitem__(self, table: str) -> DataFrame:
        return read_delimited(self.spark, f"{self.folder}/{table}{self.suffix}", table)
