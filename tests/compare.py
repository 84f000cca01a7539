"""Helpers comparing Spark results with DuckDB statements of the same query."""

import datetime
import decimal
from collections import Counter
from pathlib import Path

import duckdb

import ledgerloom

SQL_DIR = Path(ledgerloom.__file__).parent / "plans" / "sql"
RAW_TABLES = [
    "raw_account", "raw_client", "raw_disp", "raw_card", "raw_loan",
    "raw_payment_order", "raw_trans", "raw_district",
]


def norm(value):
    if value is None:
        return "\u0000NULL"
    if isinstance(value, bool):
        return str(int(value))
    if isinstance(value, decimal.Decimal):
        return str(value.normalize()) if value != 0 else "0"
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()[:10]
    return str(value)


def rows_of(records):
    return Counter(tuple(norm(v) for v in row) for row in records)


def oracle_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    result = con.execute((SQL_DIR / f"{name}.sql").read_text())
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def diff(spark_df, tables_dir: str, name: str):
    """(columns equal, missing rows, extra rows) of the Spark result against the oracle."""
    columns, expected = oracle_rows(tables_dir, name)
    got = spark_df.collect()
    exp, act = rows_of(expected), rows_of(got)
    return columns == spark_df.columns, exp - act, act - exp
