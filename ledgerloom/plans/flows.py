"""Where transferred money gathers: a weighted ranking of accounts and counterparty banks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedupe import keep_one_per_key
from ledgerloom.sources.store import TableStore

C = F.col
#: Share of a node's rank that follows its money; the rest is spread evenly.
DAMPING = 0.85


def money_flow_ranking(trans: DataFrame, store: TableStore, tolerance: float = 1e-4) -> DataFrame:
    """Rank the accounts and banks that money is transferred between: each passes ``DAMPING`` of its rank
    on along its outgoing transfers, by their value. Ranks sum to 1, and each is within about
    ``tolerance`` of its exact value.

    Money only moves between an account and a bank, so the ranks of accounts follow from those of
    banks. A step therefore reads the accounts once, each with its totals per bank, and returns one
    number per bank; banks are known by short codes, so there are few. What nodes without outgoing
    transfers would spread evenly comes out by scaling the ranks to a sum of 1.
    """
    moves = keep_one_per_key(trans, ["trans_id"]).where(C("operation").isin("transferin", "transferout") & C("account_id").isNotNull() & C("bank").isNotNull() & (C("amount") > 0))
    totals = store.write(moves.groupBy("account_id", "bank", "operation").agg(F.sum("amount").cast("double").alias("total")), "transfer_totals")
    banks = [r["bank"] for r in totals.select("bank").distinct().orderBy("bank").collect()]
    if not banks:
        return trans.sparkSession.createDataFrame([], "kind string, node string, rank double")

    codes = trans.sparkSession.createDataFrame(list(enumerate(banks)), "place int, bank string")
    received = C("operation") == "transferin"
    from_bank = totals.where(received).groupBy("bank").agg(F.sum("total").alias("from_bank"))
    from_account = F.sum(F.when(~received, C("total"))).over(Window.partitionBy("account_id"))
    shares = totals.withColumn("from_account", from_account).join(F.broadcast(codes.join(from_bank, "bank", "left")), "bank")
    pair = F.struct("place", (C("total") / F.when(received, C("from_bank")).otherwise(C("from_account"))).alias("share"))
    accounts = store.write(
        shares.groupBy("account_id").agg(F.collect_list(F.when(received, pair)).alias("sources"), F.collect_list(F.when(~received, pair)).alias("targets")), "transfer_shares"
    )

    def ranked(weights: np.ndarray) -> DataFrame:
        """Accounts with their unscaled rank, given that of the banks."""
        follows = F.aggregate("sources", F.lit(0.0), lambda sum_, s: sum_ + s["share"] * F.get(F.lit(weights), s["place"]))
        return accounts.select("account_id", "targets", (1 + DAMPING * follows).alias("rank"))

    def step(weights: np.ndarray) -> np.ndarray:
        sent = ranked(weights).select("rank", F.inline("targets")).groupBy("place").agg(F.sum(C("rank") * C("share")).alias("got")).collect()
        after = np.ones(len(banks))
        for r in sent:
            after[r["place"]] += DAMPING * r["got"]
        return after

    kept = DAMPING**2  # of any error, after a step to the accounts and back
    weights = step(np.zeros(len(banks))) / (1 - kept)
    while True:
        after = step(weights)
        moved, weights = np.abs(after / weights - 1).max(), after
        if moved * kept / (1 - kept) < tolerance:
            break
    found = ranked(weights).select(F.lit("account").alias("kind"), C("account_id").cast("string").alias("node"), "rank")
    total = found.agg(F.sum("rank")).first()[0] + float(weights.sum())
    of_banks = trans.sparkSession.createDataFrame([("bank", b, float(w)) for b, w in zip(banks, weights, strict=True)], found.schema)
    return found.union(of_banks).withColumn("rank", C("rank") / total)
