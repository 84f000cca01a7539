"""Account histories: balances over time, spells in overdraft and loan arrears.

A busy account may hold a large share of the ledger, so no window runs over all rows of an
account. Rows are first reduced within each account and day; windows over an account then see
a few rows per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.functions.dates import date_from_yymmdd
from ledgerloom.functions.numbers import decimal_from_text
from ledgerloom.functions.text import decode, unquote
from ledgerloom.operators.dedupe import keep_one_per_key
from ledgerloom.operators.skew import keep_matching_keys

C = F.col


def _dated(trans: DataFrame, *columns: str) -> DataFrame:
    """Each transaction once, without those that lack an account or a date."""
    rows = trans.select("trans_id", "account_id", "date", *columns)
    return keep_one_per_key(rows.where(C("account_id").isNotNull() & C("date").isNotNull()), ["trans_id"])


def overdraft_episodes(trans: DataFrame) -> DataFrame:
    """One row per unbroken run of ledger rows with a negative balance, in order of date and
    trans_id within an account.

    ``end_date`` is the date of the row that brought the balance back to 0 or more, and
    ``days`` the days until then; both are NULL for a spell that has not ended. Runs are
    formed within each day first. Negative runs between two others of their day are complete;
    the rest, at most four a day, are joined over days.
    """
    in_day = Window.partitionBy("account_id", "date").orderBy("trans_id")
    negative = C("balance") < 0
    rows = _dated(trans, "balance").select("*", negative.alias("negative"), (negative != F.lag(negative).over(in_day)).alias("turns"))
    rows = rows.withColumn("run", F.count_if("turns").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("account_id", "date", "run").agg(
        F.first("negative").alias("negative"), F.min("trans_id").alias("start_trans_id"),
        F.count(F.lit(1)).alias("n_trans"), F.min("balance").alias("lowest_balance"),
    )
    last = F.max("run").over(Window.partitionBy("account_id", "date"))
    runs = runs.withColumn("edge", F.least("run", last - C("run")))  # 0 for a day's first and last run

    result = ["account_id", "start_trans_id", "start_date", "end_date", F.date_diff("end_date", "start_date").alias("days"), "n_trans", "lowest_balance"]
    inside = runs.where(C("negative") & (C("edge") > 0)).withColumns({"start_date": C("date"), "end_date": C("date")}).select(*result)

    by_day = Window.partitionBy("account_id").orderBy("date", "run")
    open_runs = runs.where((C("edge") == 0) | (~C("negative") & (C("edge") == 1)))
    starts = C("negative") & ~F.lag("negative", 1, False).over(by_day)
    open_runs = open_runs.select("*", starts.alias("starts"), F.when(~F.lead("negative").over(by_day), F.lead("date").over(by_day)).alias("ends"))
    open_runs = open_runs.withColumn("episode", F.count_if("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    across = open_runs.where("negative").groupBy("account_id", "episode").agg(
        F.min_by("start_trans_id", "date").alias("start_trans_id"), F.min("date").alias("start_date"), F.max("ends").alias("end_date"),
        F.sum("n_trans").alias("n_trans"), F.min("lowest_balance").alias("lowest_balance"),
    )
    return inside.unionByName(across.select(*result))


def _month(date: Column) -> Column:
    return F.trunc(date, "month")


def monthly_balance_panel(trans: DataFrame) -> DataFrame:
    """Per account and calendar month, without gaps, from the account's first ledger date to the
    last of the whole ledger: its rows, its closing balance and its mean daily balance.

    ``sum_before`` adds up an account's daily balances before a date. A month's total is the
    difference between two such sums, read off its last day with rows and that of the month
    before it with rows. Quiet months are added last, so nothing is held in memory for them.
    """
    rows = _dated(trans, "balance")
    days = rows.groupBy("account_id", "date").agg(F.count(F.lit(1)).alias("n"), F.max_by("balance", "trans_id").alias("balance"))
    by_day = Window.partitionBy("account_id").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = days.select("*", _month(C("date")).alias("month"), F.lead("date").over(by_day).alias("next"), (F.lag("balance").over(by_day).cast("long") * F.date_diff("date", F.lag("date").over(by_day))).alias("held_before"))
    days = days.select("*", F.coalesce(F.sum("held_before").over(so_far), F.lit(0)).alias("sum_before"), F.sum("n").over(so_far).alias("n_so_far"), F.min("date").over(so_far).alias("first"))

    latest = trans.where(C("account_id").isNotNull()).agg(F.max("date")).scalar()
    ends = days.where(C("next").isNull() | (C("next") > F.last_day("date"))).withColumn("latest", latest)
    earlier = {c: F.lag(c).over(by_day) for c in ("date", "balance", "sum_before", "n_so_far")}
    sum_at_start = earlier["sum_before"] + earlier["balance"].cast("long") * F.date_diff("month", earlier["date"])
    end = F.least(F.last_day("date"), "latest")
    ends = ends.select(
        "account_id", "month", "balance", (C("n_so_far") - F.coalesce(earlier["n_so_far"], F.lit(0))).alias("n"),
        (C("sum_before") + C("balance").cast("long") * (F.date_diff(end, "date") + 1) - F.coalesce(sum_at_start, F.lit(0))).cast("decimal(20,0)").alias("total"),
        (F.date_diff(end, F.greatest("month", "first")) + 1).cast("decimal(10,0)").alias("held"),
        F.coalesce(F.add_months(_month(C("next")), -1), _month(C("latest"))).alias("until"),
    )
    months = ends.withColumnRenamed("month", "active").withColumn("month", F.explode(F.sequence("active", "until", F.expr("interval 1 month"))))
    active = C("month") == C("active")
    mean = F.when(active, F.round(C("total") / C("held"), 2)).otherwise(C("balance")).cast("decimal(14,2)")
    return months.select(
        "account_id", F.year("month").alias("year"), F.month("month").alias("month"),
        F.when(active, C("n")).otherwise(0).alias("n_trans"), C("balance").alias("closing_balance"), mean.alias("avg_balance"),
    )


def loan_arrears_by_month(raw_trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Per loan and month with an instalment due: the instalment, what the account paid on loans
    in that month, and the arrears so far (negative when paid ahead).

    ``raw_trans`` is the raw ledger, whose amounts have cents; ``loan`` holds clean loans. The
    instalments fall due in the months after the grant, up to the last month of the ledger.
    """
    date = date_from_yymmdd(unquote(C("date")))
    last_month = _month(raw_trans.where(C("account_id").isNotNull()).agg(F.max(date).alias("latest")).scalar())
    payments = keep_matching_keys(raw_trans, loan, "account_id").where(decode(C("k_symbol"), codes.TRANS_SYMBOL) == "loanpmt")
    payments = payments.select("trans_id", "account_id", date.alias("date"), decimal_from_text(unquote(C("amount")), "decimal(22,2)").alias("amount"))
    paid = _dated(payments, "amount").groupBy("account_id", _month(C("date")).alias("due_month")).agg(F.sum("amount").alias("paid"))

    due = loan.where(C("date").isNotNull() & (C("duration") > 0)).select(
        "loan_id", "account_id", "date", C("payments").alias("due"), F.explode(F.sequence(F.lit(1), "duration")).alias("instalment")
    )
    due = due.withColumn("due_month", F.add_months(_month(C("date")), C("instalment"))).where(C("due_month") <= last_month)
    joined = due.join(paid, ["account_id", "due_month"], "left").withColumn("paid", F.coalesce("paid", F.lit(0)).cast("decimal(22,2)"))
    so_far = Window.partitionBy("loan_id").orderBy("instalment").rowsBetween(Window.unboundedPreceding, 0)
    arrears = F.sum(C("due") - C("paid")).over(so_far).cast("decimal(22,2)")
    return joined.select("loan_id", F.year("due_month").alias("year"), F.month("due_month").alias("month"), "instalment", "due", "paid", arrears.alias("arrears"))
