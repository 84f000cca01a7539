"""Reports and inspections over the clean bank tables.

Every report is a declarative plan: filters and projections reach the Parquet scan,
aggregations run partially before their shuffle, approximate distinct counts and
quantiles use mergeable sketches, and joins on the skewed account key are either
pre-aggregated or salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import exact_mean, exact_ratio
from ledgerloom.functions.text import is_owner, starts_with_ci
from ledgerloom.operators.aggregates import approx_distinct, sum_if
from ledgerloom.operators.dedupe import keep_one_per_key
from ledgerloom.operators.profile import column_profile_approx, value_profile
from ledgerloom.operators.timejoins import latest_before
from ledgerloom.plans.features import default_label, transactions_before_loan

C = F.col


def dedupe_trans(trans: DataFrame) -> DataFrame:
    """The clean ledger with each transaction once."""
    return keep_one_per_key(trans, ["trans_id"])


def default_rate_by_district(loan: DataFrame, account: DataFrame) -> DataFrame:
    """Per account district: loans, defaults and the default rate."""
    return (
        loan.select("account_id", default_label(C("status")).alias("label"))
        .join(account.select("account_id", "district_id"), "account_id")
        .where(C("district_id").isNotNull())
        .groupBy("district_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("label").cast("bigint").alias("defaults"))
        .withColumn("default_rate", C("defaults").cast("double") / C("loans").cast("double"))
    )


def default_rate_by_age_bracket(brackets: DataFrame, loan: DataFrame) -> DataFrame:
    """Per applicant age bracket: distinct loans, defaults and the default rate. A loan
    whose owners fall in two brackets counts in both."""
    labels = loan.select("loan_id", default_label(C("status")).alias("label"))
    return (
        brackets.select("loan_id", "agebracket")
        .distinct()
        .join(labels, "loan_id")
        .groupBy("agebracket")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("label").cast("bigint").alias("defaults"))
        .withColumn("default_rate", C("defaults").cast("double") / C("loans").cast("double"))
    )


def loan_portfolio_summary(loan: DataFrame) -> DataFrame:
    """Loan book by grant year and status: loans, total principal, mean instalment."""
    return loan.groupBy(
        F.year("date").alias("year"), F.upper(F.trim("status")).alias("status")
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        exact_mean(C("payments"), 2, "decimal(14,2)").alias("avg_payments"),
    )


ORDER_PURPOSES = ("household", "loan", "insurance", "leasing")


def standing_order_profile(order: DataFrame) -> DataFrame:
    """Per account: standing orders, their total amount and the amount by purpose."""
    orders = keep_one_per_key(order, ["order_id"])
    k = C("k_symbol")
    known = F.coalesce(k.isin(*ORDER_PURPOSES), F.lit(False))
    money = "decimal(22,2)"
    return orders.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("amount").cast(money).alias("total_amount"),
        *[sum_if(k == F.lit(p), C("amount"), money).alias(f"{p}_amount") for p in ORDER_PURPOSES],
        sum_if(~known, C("amount"), money).alias("other_amount"),
    )


def counterparty_bank_flows(trans: DataFrame) -> DataFrame:
    """Per counterparty bank and direction: transfers, their value and distinct accounts."""
    op = C("operation")
    direction = (
        F.when(op == "transferin", F.lit("in")).when(op == "transferout", F.lit("out")).otherwise(F.lit("other"))
    )
    return (
        dedupe_trans(trans.where(C("bank").isNotNull()))
        .groupBy("bank", direction.alias("direction"))
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("amount").cast("bigint").alias("total_amount"),
            F.countDistinct("account_id").alias("accounts"),
        )
    )


TRANS_CODE_COLUMNS = ["type", "operation", "k_symbol", "bank"]


def profile_columns(trans: DataFrame) -> DataFrame:
    """Every distinct value of the decoded code columns with its row count and bytes."""
    return value_profile(trans, TRANS_CODE_COLUMNS)


def profile_columns_approx(raw_trans: DataFrame) -> DataFrame:
    """Per raw ledger column: exact rows and NULLs and an approximate distinct count."""
    return column_profile_approx(raw_trans)


def balance_quantiles_by_label(history: DataFrame) -> DataFrame:
    """Per default label: pre-loan rows and approximate 50th and 90th balance percentiles
    (mergeable quantile sketch, relative rank error 1e-4)."""
    q = F.percentile_approx("balance", [0.5, 0.9], 10000)
    return (
        history.groupBy("status")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("status", "rows", C("_q")[0].cast("int").alias("p50"), C("_q")[1].cast("int").alias("p90"))
    )


def distinct_counterparties_approx(trans: DataFrame) -> DataFrame:
    """Per account: approximate number of distinct (bank, account) counterparties."""
    return (
        trans.where(C("account_id").isNotNull() & C("bank").isNotNull() & C("account").isNotNull())
        .groupBy("account_id")
        .agg(approx_distinct(F.xxhash64("bank", "account")).alias("counterparties"))
    )


def active_accounts_by_month_approx(trans: DataFrame) -> DataFrame:
    """Per calendar month: ledger rows and approximate distinct active accounts."""
    return (
        trans.where(C("account_id").isNotNull() & C("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            approx_distinct(C("account_id")).alias("active_accounts"),
        )
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for a quick look."""
    return df.limit(n)


def loan_history_lookup(trans: DataFrame, loan: DataFrame, loan_id: int) -> DataFrame:
    """The complete pre-loan ledger of one loan. The loan filter is applied before the
    join, so only that loan's account is matched."""
    return transactions_before_loan(trans, loan.where(C("loan_id") == F.lit(loan_id)))


def transfers_out_before_loan(history: DataFrame) -> DataFrame:
    """Pre-loan ledger rows that are outgoing transfers."""
    return history.where(starts_with_ci(C("operation"), "transferou"))


def trans_missing_operation(trans: DataFrame) -> DataFrame:
    """Ledger rows whose operation is missing or undecodable."""
    return trans.where(C("operation").isNull())


def distinct_trans_symbols(trans: DataFrame) -> DataFrame:
    """The distinct decoded transaction symbols, NULL included."""
    return trans.select("k_symbol").distinct()


def order_symbol_lengths(order: DataFrame) -> DataFrame:
    """Standing-order purposes with their byte length and number of orders."""
    return order.groupBy("k_symbol").agg(F.count(F.lit(1)).alias("orders")).select(
        "k_symbol", F.octet_length("k_symbol").alias("bytes"), "orders"
    )


def top_negative_balance_months(monthly: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` loan-months with the most negative-balance rows (a per-partition top-k
    followed by a merge, never a full sort)."""
    return monthly.orderBy(F.desc("negc"), "loan_id", "year", "month").limit(n)


def client_account_links(disp: DataFrame) -> DataFrame:
    """Per client: accounts owned, accounts only used, and accounts in all."""
    per_pair = disp.groupBy("client_id", "account_id").agg(
        F.max(is_owner(C("type")).cast("int")).alias("_own"),
        F.max((~is_owner(C("type"))).cast("int")).alias("_use"),
    )
    return per_pair.groupBy("client_id").agg(
        F.sum("_own").cast("bigint").alias("owned"),
        F.sum("_use").cast("bigint").alias("used"),
        F.count("account_id").alias("accounts"),
    )


def latest_balance_before_loan(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Per dated loan: the last ledger row before the loan date (latest date, then largest
    trans_id) and its balance; NULLs when there is none."""
    events = trans.where(C("account_id").isNotNull() & C("date").isNotNull())
    loans = loan.where(C("date").isNotNull()).select("loan_id", "account_id", C("date").alias("ldate"))
    found = latest_before(
        events, loans, key="account_id", event_time="date", cutoff_time="ldate",
        entity_id="loan_id", order_columns=["date", "trans_id"], value_columns=["balance"],
        salt_columns=["trans_id"],
    )
    return found.select("loan_id", "trans_id", C("date").alias("trans_date"), "balance")


def account_monthly_summary(trans: DataFrame) -> DataFrame:
    """Per account and calendar month of the deduplicated ledger: rows, credit and debit
    totals and the balance range."""
    deposit = C("type") == F.lit("deposit")
    return (
        dedupe_trans(trans)
        .where(C("account_id").isNotNull() & C("date").isNotNull())
        .groupBy("account_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_trans"),
            sum_if(deposit, C("amount")).alias("credit_total"),
            sum_if(~deposit, C("amount")).alias("debit_total"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
    )


def balance_continuity_check(trans: DataFrame) -> DataFrame:
    """Ledger rows whose balance differs from the previous balance plus the signed amount.

    Rows of an account are ordered by date, then trans_id; deposits add and every other
    type subtracts. The previous row is found in two bounded steps so that a busy account
    is never one task: within each account-day by a window over that day's rows, and for a
    day's first row from the last balance of the account's previous active day (a window
    over one row per account and day).
    """
    rows = dedupe_trans(trans).where(C("account_id").isNotNull() & C("date").isNotNull())
    in_day = Window.partitionBy("account_id", "date").orderBy("trans_id")
    rows = rows.withColumn("_prev_in_day", F.lag("balance").over(in_day))
    days = rows.groupBy("account_id", "date").agg(F.max_by("balance", "trans_id").alias("_last"))
    by_day = Window.partitionBy("account_id").orderBy("date")
    days = days.select("account_id", "date", F.lag("_last").over(by_day).alias("_prev_day"))
    signed = F.when(C("type") == F.lit("deposit"), C("amount")).otherwise(-C("amount"))
    checked = (
        rows.join(days, ["account_id", "date"])
        .withColumn("previous_balance", F.coalesce(C("_prev_in_day"), C("_prev_day")))
        .withColumn("expected_balance", C("previous_balance") + signed)
    )
    return checked.where(C("balance") != C("expected_balance")).select(
        "trans_id", "account_id", "date", "type", "amount", "balance",
        "previous_balance", "expected_balance",
        (C("balance") - C("expected_balance")).alias("difference"),
    )


REFERENCES = [
    ("trans_account", "trans", "account_id", "account", "account_id"),
    ("loan_account", "loan", "account_id", "account", "account_id"),
    ("disp_account", "disp", "account_id", "account", "account_id"),
    ("disp_client", "disp", "client_id", "client", "client_id"),
    ("card_disp", "card", "disp_id", "disp", "disp_id"),
    ("order_account", "order", "account_id", "account", "account_id"),
    ("account_district", "account", "district_id", "district", "district_id"),
    ("client_district", "client", "district_id", "district", "district_id"),
]


def validate_references(tables) -> DataFrame:
    """Per relation: child rows, rows with a NULL key and rows whose key has no parent.

    Each child is first counted per key (partial aggregation), so only one row per
    distinct key, not every child row, is joined to the parent's keys.
    """
    parts = []
    for relation, child, key, parent, parent_key in REFERENCES:
        counts = tables[child].groupBy(C(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = tables[parent].select(C(parent_key).alias("_k")).distinct().withColumn("_found", F.lit(True))
        joined = counts.join(parents, "_k", "left")
        parts.append(
            joined.agg(
                F.sum("_n").alias("rows"),
                F.sum(F.when(C("_k").isNull(), C("_n"))).alias("null_keys"),
                F.sum(F.when(C("_k").isNotNull() & C("_found").isNull(), C("_n"))).alias("orphans"),
            ).select(
                F.lit(relation).alias("relation"),
                *[F.coalesce(C(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "null_keys", "orphans")],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loan_vintage_default_rate(loan: DataFrame) -> DataFrame:
    """Per grant-year quarter (vintage) and term in months: loans, defaults, default rate
    and principal. Comparing vintages of equal term shows whether newer lending defaults
    more often at the same age. A NULL grant date forms its own vintage."""
    label = default_label(C("status"))
    return loan.groupBy(
        F.year("date").alias("year"), F.quarter("date").alias("quarter"), "duration"
    ).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(label).cast("bigint").alias("defaults"),
        (F.sum(label) / F.count(F.lit(1))).cast("double").alias("default_rate"),
        F.sum("amount").cast("bigint").alias("total_amount"),
    )


def loan_debt_to_income(history: DataFrame) -> DataFrame:
    """Per loan with pre-loan ledger rows: the calendar months with activity, average
    monthly credits (deposit rows) and debits (all other rows) over those months, and the
    instalment as a share of average monthly credits (``dti``; NULL without credits).

    Two partial-aggregated levels: per loan and month, then per loan.
    """
    deposit = C("type") == F.lit("deposit")
    monthly = history.groupBy("loan_id", F.year("date"), F.month("date")).agg(
        F.sum(F.when(deposit, C("amount")).otherwise(0)).alias("_in"),
        F.sum(F.when(~deposit, C("amount")).otherwise(0)).alias("_out"),
        F.max("payments").alias("_pmt"),
    )
    per_loan = monthly.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("_in").alias("_in"),
        F.sum("_out").alias("_out"),
        F.max("_pmt").alias("payments"),
    )
    return per_loan.select(
        "loan_id",
        "months",
        exact_ratio(C("_in"), C("months"), 2, "decimal(22,2)").alias("avg_monthly_credit"),
        exact_ratio(C("_out"), C("months"), 2, "decimal(22,2)").alias("avg_monthly_debit"),
        "payments",
        exact_ratio(C("payments") * C("months"), C("_in"), 4, "decimal(14,4)").alias("dti"),
    )
