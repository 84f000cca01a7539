"""Raw bank extracts: declared schemas and readers.

Each extract keeps every field as the text found in the file, except integer ids.
Tables are read with their declared schema (never inferred), so a reader touches only
the columns a plan needs and the Parquet scan receives pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*fields):
    return T.StructType([T.StructField(name, type_, True) for name, type_ in fields])


# Declared layouts of the eight raw extracts, in file column order.
RAW_SCHEMAS = {
    "account": _schema(("account_id", L), ("district_id", L), ("frequency", S), ("date", S)),
    "client": _schema(("client_id", L), ("birth_number", S), ("district_id", L)),
    "disp": _schema(("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)),
    "card": _schema(("card_id", L), ("disp_id", L), ("type", S), ("issued", S)),
    "order": _schema(
        ("order_id", L), ("account_id", L), ("bank_to", S), ("account_to", S),
        ("amount", S), ("k_symbol", S),
    ),
    "loan": _schema(
        ("loan_id", L), ("account_id", L), ("date", S), ("amount", S), ("duration", S),
        ("payments", S), ("status", S),
    ),
    "trans": _schema(
        ("trans_id", L), ("account_id", L), ("date", S), ("type", S), ("operation", S),
        ("amount", S), ("balance", S), ("k_symbol", S), ("bank", S), ("account", S),
    ),
    "district": _schema(("district_id", L), *[(f"a{i}", S) for i in range(2, 17)]),
}

# File name (without extension) of each extract.
RAW_NAMES = {
    "account": "raw_account",
    "client": "raw_client",
    "disp": "raw_disp",
    "card": "raw_card",
    "order": "raw_payment_order",
    "loan": "raw_loan",
    "trans": "raw_trans",
    "district": "raw_district",
}

# Names under which the clean tables are published.
CLEAN_NAMES = {
    "account": "account",
    "client": "client",
    "disp": "disp",
    "card": "card",
    "order": "bank_order",
    "loan": "loan",
    "trans": "trans",
    "district": "district",
}


def raw_path(folder: str, table: str) -> str:
    """Path of a raw extract stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{RAW_NAMES[table]}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw extract (Parquet) from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table))


class RawTables:
    """Lazy access to the raw extracts in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)
