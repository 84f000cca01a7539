"""Loan arrears kept current while loans and ledger both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.functions.dates import date_from_yymmdd
from ledgerloom.functions.numbers import decimal_from_text
from ledgerloom.functions.text import decode, unquote
from ledgerloom.plans.cleaning import clean_loan
from ledgerloom.streaming.ledger import BATCH, Changelog, StreamPaths, run_to_end

C = F.col
KEYS = ["kind", "loan_id", "account_id", "month"]
COLUMNS = ["loan_id", "instalments", "due", "paid", "arrears", "last_paid"]


def _facts(loans: DataFrame, trans: DataFrame) -> DataFrame:
    """Both raw streams reduced to what arrears need: each loan's terms, loan payments per account and
    month, and the latest ledger date, all updated as rows arrive in whatever order."""
    granted = clean_loan(loans).where(C("date").isNotNull())
    granted = granted.select(F.lit("loan").alias("kind"), "loan_id", "account_id", F.trunc("date", "month").alias("month"), "date", "duration", C("payments").cast("decimal(22,2)").alias("amount"))

    date = date_from_yymmdd(unquote(C("date")))
    amount = decimal_from_text(unquote(C("amount")), "decimal(22,2)")
    ledger = trans.select("trans_id", "account_id", date.alias("date"), decode(C("k_symbol"), codes.TRANS_SYMBOL).alias("symbol"), amount.alias("amount"))
    ledger = ledger.where(C("account_id").isNotNull() & C("date").isNotNull())
    no_id, no_number = F.lit(None).cast("bigint"), F.lit(None).cast("int")
    paid = ledger.where(C("symbol") == "loanpmt").dropDuplicates(["trans_id"])
    paid = paid.select(F.lit("paid").alias("kind"), no_id.alias("loan_id"), "account_id", F.trunc("date", "month").alias("month"), "date", no_number.alias("duration"), "amount")
    latest = ledger.select(F.lit("latest").alias("kind"), no_id.alias("loan_id"), no_id.alias("account_id"), F.lit(None).cast("date").alias("month"), "date", no_number.alias("duration"), F.lit(0).cast("decimal(22,2)").alias("amount"))

    # a loan delivered twice must not double its instalment
    amount = F.when(C("kind") == "loan", F.max("amount")).otherwise(F.sum("amount")).cast("decimal(22,2)")
    return granted.union(paid).union(latest).groupBy(*KEYS).agg(F.max("date").alias("date"), F.max("duration").alias("duration"), amount.alias("amount"))


def arrears_of(loans: DataFrame, paid: DataFrame, latest: DataFrame) -> DataFrame:
    """Arrears of ``loans`` with at least one instalment due by the month of the date in ``latest``, from
    the payments per account and month ``paid``."""
    months = F.months_between(F.trunc(latest.scalar(), "month"), "month").cast("int")
    due = loans.withColumn("instalments", F.least("duration", months)).where(C("instalments") > 0).alias("l")
    within = (C("p.month") > C("l.month")) & (C("p.month") <= F.add_months(C("l.month"), C("l.instalments")))
    joined = due.join(paid.alias("p"), (C("l.account_id") == C("p.account_id")) & within, "left")
    totals = joined.groupBy("l.loan_id", "l.instalments", (C("l.amount") * C("l.instalments")).cast("decimal(22,2)").alias("due")).agg(
        F.coalesce(F.sum("p.amount"), F.lit(0)).cast("decimal(22,2)").alias("paid"), F.max("p.date").alias("last_paid")
    )
    return totals.select("loan_id", C("instalments").cast("bigint").alias("instalments"), "due", "paid", (C("due") - C("paid")).cast("decimal(22,2)").alias("arrears"), "last_paid")


def loan_arrears(spark: SparkSession, loans: DataFrame, trans: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Per loan: instalments due so far, what was due and paid, the arrears, and the latest payment.

    ``loans`` and ``trans`` are streams of the raw tables. One query reads both, so a restart resumes both
    where they stood. After each batch the loans it concerns are computed anew: those of accounts
    with new payments or loans, and all once the ledger reaches a new month. Payments are kept for
    every account, as its loan may arrive later. A replayed batch overwrites its own rows.
    """
    facts = _facts(loans, trans)
    state = Changelog(f"{paths.output}/facts", KEYS, facts.schema)
    state.create(spark)
    result_schema = "loan_id bigint, instalments bigint, due decimal(22,2), paid decimal(22,2), arrears decimal(22,2), last_paid date"
    result = Changelog(f"{paths.output}/arrears", ["loan_id"], spark.createDataFrame([], result_schema).schema)
    result.create(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        state.write_batch(batch, batch_id)
        session = batch.sparkSession
        known = state.current(session, facts.columns)
        of_kind = lambda rows, kind: rows.where(C("kind") == kind)
        dates = of_kind(state.updates(session), "latest")
        before, now = (dates.where(part).agg(F.max("date")).first()[0] for part in (C(BATCH) < batch_id, C(BATCH) <= batch_id))
        if now is None:  # no ledger yet: nothing is due
            return
        concerned = of_kind(known, "loan")
        if before is not None and (before.year, before.month) == (now.year, now.month):
            touched = state.updates(session).where((C(BATCH) == batch_id) & C("account_id").isNotNull()).select("account_id").distinct()
            concerned = concerned.join(touched, "account_id", "left_semi")
        result.write_batch(arrears_of(concerned, of_kind(known, "paid"), of_kind(known, "latest").select("date")), batch_id)

    writer = facts.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint).foreachBatch(update)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_to_end(query)
    return result.current(spark, COLUMNS)
