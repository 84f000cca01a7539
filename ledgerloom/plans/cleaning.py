"""Cleaning plans: one shuffle-free projection per raw extract.

Each function takes the raw DataFrame (layout of ``sources.raw.RAW_SCHEMAS``) and returns
the clean table, one row per input row. Text loses one enclosing pair of double quotes and
any trailing carriage return; codes are matched ignoring case and surrounding spaces.

``mode="reference"`` keeps the established decoding choices (the weekly statement code
read as monthly, unknown district measures loading as 0, a blank standing-order purpose
kept as an empty string); ``mode="corrected"`` fixes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import REFERENCE, check_mode
from ledgerloom.functions import codes
from ledgerloom.functions.dates import birth_number_parts, date_from_yymmdd
from ledgerloom.functions.numbers import account_number, decimal_from_text, int_from_text
from ledgerloom.functions.text import decode, unquote

C = F.col


def clean_account(raw: DataFrame, mode: str = REFERENCE) -> DataFrame:
    """Accounts: parse the opening date and decode the statement frequency."""
    mapping = (
        codes.ACCOUNT_FREQUENCY_REFERENCE
        if check_mode(mode) == REFERENCE
        else codes.ACCOUNT_FREQUENCY_CORRECTED
    )
    return raw.select(
        C("account_id"),
        C("district_id"),
        decode(C("frequency"), mapping, codes.ACCOUNT_FREQUENCY_OTHER).alias("frequency"),
        date_from_yymmdd(unquote(C("date"))).alias("date"),
    )


def clean_client(raw: DataFrame) -> DataFrame:
    """Clients: split the birth number into gender and birth date."""
    gender, birth_date = birth_number_parts(unquote(C("birth_number")))
    return raw.select(
        C("client_id"), gender.alias("gender"), birth_date.alias("birth_date"), C("district_id")
    )


def clean_disp(raw: DataFrame) -> DataFrame:
    """Dispositions: unquote the type, which keeps its case and is not translated."""
    return raw.select(C("disp_id"), C("client_id"), C("account_id"), unquote(C("type")).alias("type"))


def clean_card(raw: DataFrame) -> DataFrame:
    """Cards: unquote the type; the issue date is the first six characters of ``issued``."""
    return raw.select(
        C("card_id"),
        C("disp_id"),
        unquote(C("type")).alias("type"),
        date_from_yymmdd(F.substring(unquote(C("issued")), 1, 6)).alias("issued"),
    )


def order_symbol(raw_symbol, mode: str = REFERENCE):
    """Standing-order purpose: trimmed, codes replaced as substrings (case-sensitive), a
    one-byte result NULL. A blank value stays '' in reference mode and is NULL otherwise."""
    text = F.trim(unquote(raw_symbol))
    for code, value in codes.ORDER_SYMBOL_REPLACEMENTS:
        text = F.replace(text, F.lit(code), F.lit(value))
    nulled = F.octet_length(text) == 1
    if check_mode(mode) != REFERENCE:
        nulled = nulled | (F.octet_length(text) == 0)
    return F.when(nulled, F.lit(None).cast("string")).otherwise(text)


def clean_order(raw: DataFrame, mode: str = REFERENCE) -> DataFrame:
    """Standing (payment) orders: unquote, translate purposes, normalise payee accounts."""
    return raw.select(
        C("order_id"),
        C("account_id"),
        unquote(C("bank_to")).alias("bank_to"),
        account_number(unquote(C("account_to"))).alias("account_to"),
        decimal_from_text(unquote(C("amount")), "decimal(12,2)").alias("amount"),
        order_symbol(C("k_symbol"), mode).alias("k_symbol"),
    )


def clean_loan(raw: DataFrame) -> DataFrame:
    """Loans: parse the grant date, type the amounts and unquote the status."""
    return raw.select(
        C("loan_id"),
        C("account_id"),
        date_from_yymmdd(unquote(C("date"))).alias("date"),
        int_from_text(unquote(C("amount"))).alias("amount"),
        int_from_text(unquote(C("duration"))).alias("duration"),
        decimal_from_text(unquote(C("payments")), "decimal(12,2)").alias("payments"),
        unquote(C("status")).alias("status"),
    )


def clean_trans(raw: DataFrame) -> DataFrame:
    """Ledger: decode type, operation and symbol, parse the date, round money to whole
    units, and normalise the counterparty bank and account."""
    bank = unquote(C("bank"))
    account = unquote(C("account"))
    return raw.select(
        C("trans_id"),
        C("account_id"),
        date_from_yymmdd(unquote(C("date"))).alias("date"),
        decode(C("type"), codes.TRANS_TYPE, codes.TRANS_TYPE_OTHER).alias("type"),
        decode(C("operation"), codes.TRANS_OPERATION).alias("operation"),
        int_from_text(unquote(C("amount"))).alias("amount"),
        int_from_text(unquote(C("balance"))).alias("balance"),
        decode(C("k_symbol"), codes.TRANS_SYMBOL).alias("k_symbol"),
        F.when(F.length(bank) > 0, bank).alias("bank"),
        F.when(F.length(account) > 0, account_number(account)).alias("account"),
    )


DISTRICT_INT_COLUMNS = ("a4", "a5", "a6", "a7", "a8", "a9", "a11", "a14", "a15", "a16")
DISTRICT_DECIMAL_COLUMNS = ("a10", "a12", "a13")


def clean_district(raw: DataFrame, mode: str = REFERENCE) -> DataFrame:
    """Districts: unquote the name and region; type the measures. Text that is not a
    number (such as '?') loads as 0 in reference mode and as NULL in corrected mode."""
    default = 0 if check_mode(mode) == REFERENCE else None
    cols = [C("district_id"), unquote(C("a2")).alias("a2"), unquote(C("a3")).alias("a3")]
    for i in range(4, 17):
        name = f"a{i}"
        text = unquote(C(name))
        if name in DISTRICT_DECIMAL_COLUMNS:
            cols.append(decimal_from_text(text, "decimal(12,2)", default).alias(name))
        else:
            cols.append(int_from_text(text, default).alias(name))
    return raw.select(*cols)


CLEANERS = {
    "account": clean_account,
    "client": lambda raw, mode=REFERENCE: clean_client(raw),
    "disp": lambda raw, mode=REFERENCE: clean_disp(raw),
    "card": lambda raw, mode=REFERENCE: clean_card(raw),
    "order": clean_order,
    "loan": lambda raw, mode=REFERENCE: clean_loan(raw),
    "trans": lambda raw, mode=REFERENCE: clean_trans(raw),
    "district": clean_district,
}


class CleanTables:
    """Lazily cleaned views of a set of raw extracts, in one mode.

    ``raw`` maps a table name to its raw DataFrame (for example ``sources.raw.RawTables``).
    """

    def __init__(self, raw, mode: str = REFERENCE):
        self.raw = raw
        self.mode = check_mode(mode)

    def __getitem__(self, table: str) -> DataFrame:
        return CLEANERS[table](self.raw[table], self.mode)
