"""One profile per customer over all their products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import is_owner
from ledgerloom.operators.dedupe import keep_one_per_key

C = F.col


def customer_profiles(tables) -> DataFrame:
    """Per client: gender, birth date and home district; the number of accounts owned, and over these the
    latest balances, standing orders and loans; whether such a loan is in arrears; and the cards on
    any account, owned or used. ``tables`` maps names to clean tables.

    An account with two owners counts fully for both. The ledger is reduced to one row per account
    before anything is joined to it.
    """
    disp = tables["disp"]
    owned = disp.where(is_owner(C("type"))).select("client_id", "account_id").distinct()
    ledger = tables["trans"].where(C("account_id").isNotNull() & C("date").isNotNull())
    balances = ledger.groupBy("account_id").agg(F.max(F.struct("date", "trans_id", "balance"))["balance"].alias("balance"))
    orders = keep_one_per_key(tables["order"], ["order_id"]).groupBy("account_id").agg(F.sum("amount").alias("orders_amount"))
    behind = F.upper(F.trim("status")) == "D"
    loans = tables["loan"].groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount"), F.max(F.when(behind, 1).otherwise(0)).alias("in_arrears")
    )
    accounts = owned.join(balances, "account_id", "left").join(orders, "account_id", "left").join(loans, "account_id", "left")
    totals = accounts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum(C("balance").cast("bigint")).alias("balance"), F.sum("orders_amount").alias("orders_amount"),
        F.sum("loans").alias("loans"), F.sum("loan_amount").alias("loan_amount"), F.max("in_arrears").alias("in_arrears"),
    )
    cards = tables["card"].join(disp.select("disp_id", "client_id"), "disp_id").groupBy("client_id").agg(F.count(F.lit(1)).alias("cards"))
    homes = tables["district"].select("district_id", C("a2").alias("district"))
    clients = tables["client"].join(homes, "district_id", "left").join(totals, "client_id", "left").join(cards, "client_id", "left")

    def filled(name, type_="bigint"):
        return F.coalesce(C(name), F.lit(0)).cast(type_).alias(name)

    return clients.select(
        "client_id", "gender", "birth_date", "district", filled("accounts"), filled("balance"), filled("orders_amount", "decimal(22,2)"),
        filled("loans"), filled("loan_amount"), filled("in_arrears", "int"), filled("cards"),
    )
