"""Streaming jobs that keep ledger tables and features current as extract files arrive.

The raw ledger is read as a file stream (files in arrival order). Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes where it left off, and writes through an exactly-once sink:

* ``ingest_trans`` deduplicates trans_ids in the state store and appends to a Parquet file
  sink, whose commit log makes each micro-batch visible exactly once.
* The aggregate jobs run streaming aggregations in update mode. Each micro-batch's changed
  rows go to a changelog table partitioned by batch id; a replayed batch overwrites only its
  own partition, and the current result is the latest row per key. No watermark is used:
  late, backdated rows must still update their group, however late they arrive.
* ``account_monthly_totals`` has a group for every second transaction, too many for a state store. It
  keeps the rows it has counted in a table, and each micro-batch adds the totals of its new transactions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.operators.skew import keep_matching_keys
from ledgerloom.plans import features as feat
from ledgerloom.plans.cleaning import clean_trans
from ledgerloom.sources.raw import RAW_SCHEMAS
from ledgerloom.sources.store import shared_folder

C = F.col
BATCH = "_batch"


def raw_stream(spark: SparkSession, table: str, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """The raw ``table`` in ``folder`` as a stream, read with the declared raw schema. What
    matches ``file_glob`` may be files or folders of part files. A micro-batch takes all
    files that have arrived, or ``max_files`` of them."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob}")


def raw_trans_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """The raw ledger in ``folder`` as a stream (see ``raw_stream``)."""
    return raw_stream(spark, "trans", folder, file_glob, max_files)


class StreamPaths:
    """Output, changelog and checkpoint folders of one streaming job."""

    def __init__(self, spark: SparkSession, job: str, location: str | None = None):
        base = f"{shared_folder(spark, location)}/streams/{job}"
        self.output = f"{base}/output"
        self.checkpoint = f"{base}/checkpoint"


class Changelog:
    """A table of aggregate updates, one partition per micro-batch, with a snapshot of the latest row
    per key every ``snapshot_every`` batches.

    Readers take the newest complete snapshot and the batches after it, so what they read
    doesn't grow with the number of batches. Folders of earlier batches and snapshots are no longer
    read and may be deleted.

    With ``add_up``, updates are amounts to add instead of new values: it turns any updates into
    one row per key. Snapshots hold all columns, or only those in ``kept``.
    """

    def __init__(
        self,
        path: str,
        keys: list[str],
        schema: StructType,
        snapshot_every: int = 50,
        add_up: Callable[[DataFrame], DataFrame] | None = None,
        kept: list[str] | None = None,
    ):
        self.path = path
        self.keys = keys
        self.schema = StructType([*schema.fields, StructField(BATCH, LongType())])
        self.snapshot_every = snapshot_every
        self.add_up = add_up
        self.kept = kept or schema.fieldNames()

    def create(self, spark: SparkSession) -> None:
        """Make the table's folder, so that it can be read before the first update."""
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy(BATCH).parquet(self.path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the updates of a batch, replacing those of an earlier try, and a snapshot if one is due."""
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            latest = self.current(batch.sparkSession, self.kept, before=batch_id)
            latest.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{self.path}-snapshots/{batch_id}")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The stored updates of one batch."""
        return spark.read.schema(self.schema).parquet(self.path).where(C(BATCH) == batch_id).drop(BATCH)

    def _snapshots(self, spark: SparkSession) -> list[int]:
        """The batches after which a complete snapshot was stored."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}-snapshots/*/_SUCCESS")
        found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
        return [int(f.getPath().getParent().getName()) for f in found or ()]

    def updates(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest snapshot (of a batch earlier than ``before``, if given) and all updates after it."""
        log = spark.read.schema(self.schema).parquet(self.path)
        complete = [n for n in self._snapshots(spark) if before is None or n < before]
        if not complete:
            return log
        snapshot = spark.read.schema(self.schema).parquet(f"{self.path}-snapshots/{max(complete)}")
        return log.where(C(BATCH) > max(complete)).unionByName(snapshot)

    def current(self, spark: SparkSession, columns: list[str], before: int | None = None) -> DataFrame:
        """The latest row of every key (partial-aggregated ``max_by`` over batch ids), or the sum of its updates."""
        values = [c for c in columns if c not in self.keys]
        if self.add_up is not None:
            return self.add_up(self.updates(spark, before)).select(*columns)
        if not values:
            return self.updates(spark, before).select(*columns).distinct()
        latest = self.updates(spark, before).groupBy(*self.keys).agg(
            F.max_by(F.struct(*[C(c) for c in values]), C(BATCH)).alias("_row")
        )
        return latest.select(*[C(k) for k in self.keys], *[C(f"_row.{c}").alias(c) for c in values]).select(*columns)


def run_to_end(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest_trans(
    spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True
) -> DataFrame:
    """Clean the raw ledger stream and append each trans_id once to a Parquet table.

    Returns the stored table once all available input is processed (``available_now``);
    otherwise the query keeps running and the current contents are returned.
    """
    cleaned = clean_trans(stream).dropDuplicates(["trans_id"])
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(paths.output)
    if available_now:
        run_to_end(query)
    return spark.read.parquet(paths.output)


def _aggregate_to_changelog(
    spark: SparkSession,
    updates: DataFrame,
    keys: list[str],
    columns: list[str],
    paths: StreamPaths,
    available_now: bool = True,
) -> DataFrame:
    log = Changelog(paths.output, keys, updates.schema)
    log.create(spark)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(log.write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        run_to_end(query)
    return log.current(spark, columns)


MONTHLY_COLUMNS = [
    "account_id", "year", "month", "n_trans", "credit_total", "debit_total",
    "min_balance", "max_balance",
]


def _add_up_months(parts: DataFrame) -> DataFrame:
    """One row per account and month from totals of parts of its transactions."""
    return parts.groupBy("account_id", "year", "month").agg(
        *[F.sum(c).alias(c) for c in ("n_trans", "credit_total", "debit_total")],
        F.min("min_balance").alias("min_balance"),
        F.max("max_balance").alias("max_balance"),
    )


def _without_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is not in ``known``.

    The keys in question are looked for among the known ones first: if they are few, they are broadcast and
    the known keys are only scanned, never shuffled.
    """
    same = C(f"known.{key}").eqNullSafe(C(f"rows.{key}"))
    found = known.alias("known").join(rows.select(key).alias("rows"), same, "left_semi")
    return rows.alias("rows").join(found.alias("known"), same, "left_anti")


def account_monthly_totals(spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Per-account monthly ledger totals, each trans_id counted once, late rows updating
    their own month.

    Each batch is stored first. Its transactions that no earlier batch had are then added up by month, and
    these sums are stored too. A replayed batch overwrites its own rows and sums.
    """
    arriving = clean_trans(stream).select("trans_id", "account_id", "date", "type", "amount", "balance")

    def monthly(rows: DataFrame) -> DataFrame:
        once = rows.withColumn("deposit", C("type") == F.lit("deposit")).drop("type").dropDuplicates(["trans_id"])
        return _add_up_months(
            once.select(
                "account_id",
                F.year("date").alias("year"),
                F.month("date").alias("month"),
                F.lit(1).alias("n_trans"),
                F.when(C("deposit"), C("amount")).otherwise(0).alias("credit_total"),
                F.when(~C("deposit"), C("amount")).otherwise(0).alias("debit_total"),
                C("balance").alias("min_balance"),
                C("balance").alias("max_balance"),
            )
        )

    counted = Changelog(f"{paths.output}/rows", ["trans_id"], arriving.schema, kept=["trans_id"])
    totals = Changelog(f"{paths.output}/totals", ["account_id", "year", "month"], monthly(arriving).schema, add_up=_add_up_months)
    counted.create(spark)
    totals.create(spark)

    def update(batch: DataFrame, batch_id: int) -> None:
        # filtered here, not in the stream, where the filter would parse every date once more
        counted.write_batch(batch.where(C("account_id").isNotNull() & C("date").isNotNull()), batch_id)
        new = counted.batch(spark, batch_id)
        if batch_id > 0:
            earlier = counted.updates(spark, before=batch_id).where(C(BATCH) < batch_id)
            new = _without_known(new, earlier.select("trans_id"), "trans_id")
        totals.write_batch(monthly(new), batch_id)

    # a folder of its own: progress saved with a state store does not fit these tables
    writer = arriving.writeStream.option("checkpointLocation", f"{paths.checkpoint}/rows").foreachBatch(update)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        run_to_end(query)
    return totals.current(spark, MONTHLY_COLUMNS)


def first_negative_balance(spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Per account, the earliest ledger row with a negative balance (earliest date, then
    smallest trans_id). A late row with an earlier date replaces the earlier answer."""
    updates = (
        clean_trans(stream)
        .where(C("account_id").isNotNull() & C("date").isNotNull() & (C("balance") < 0))
        .groupBy("account_id")
        .agg(F.min(F.struct("date", "trans_id", "balance")).alias("_first"))
        .select("account_id", C("_first.trans_id"), C("_first.date"), C("_first.balance"))
    )
    return _aggregate_to_changelog(
        spark, updates, ["account_id"], ["account_id", "trans_id", "date", "balance"], paths, available_now
    )


def latest_balance(spark: SparkSession, stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> DataFrame:
    """Per account, the latest ledger row (latest date, then largest trans_id): its
    trans_id, date and balance. A late row replaces the answer only if it is later by
    that order, so the result never depends on arrival order."""
    updates = (
        clean_trans(stream)
        .where(C("account_id").isNotNull() & C("date").isNotNull())
        .groupBy("account_id")
        .agg(F.max(F.struct("date", "trans_id", "balance")).alias("_last"))
        .select("account_id", C("_last.trans_id"), C("_last.date"), C("_last.balance"))
    )
    return _aggregate_to_changelog(
        spark, updates, ["account_id"], ["account_id", "trans_id", "date", "balance"], paths, available_now
    )


def loan_behavior_features(
    spark: SparkSession,
    stream: DataFrame,
    loan: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
) -> DataFrame:
    """Corrected per-loan pre-loan features over the deduplicated ledger stream, joined to
    the (static, clean) loan table. A backdated row that arrives late still changes its
    loan's features.

    The stream keeps sums and counts per loan; means and ratios are derived from them
    when the current result is read, so they are exact whatever the batch boundaries.
    """
    terms = feat.loan_terms(loan)
    ledger = clean_trans(keep_matching_keys(stream, loan, "account_id")).dropDuplicates(["trans_id"])
    history = (
        ledger.join(terms, "account_id")
        .where(C("date") < C("ldate"))
        .withColumn("negbalflag", feat.negative_balance_flag(C("balance")))
    )

    def op(prefix):
        return F.lower(C("operation")).startswith(prefix)

    aggs = [
        F.max("dur").alias("_dur"),
        F.max("payments").alias("loanpmt"),
        F.sum("balance").alias("_bal_sum"),
        F.count("balance").alias("_bal_n"),
        F.min("balance").alias("minbal"),
        F.max("balance").alias("maxbal"),
    ]
    for name, prefix in (("cashwd", "cashwith"), ("cashdep", "cashdep"), ("trin", "transferi"), ("trout", "transferou")):
        aggs.append(F.count(F.when(op(prefix), F.lit(1))).alias(f"num_{name}"))
        aggs.append(F.sum(F.when(op(prefix), C("amount"))).alias(f"_{name}_sum"))
    aggs += [
        F.count(F.when(F.lower(C("k_symbol")).startswith("sanctio"), F.lit(1))).alias("sact_int_count"),
        F.max("negbalflag").alias("negbalcount"),
    ]
    updates = history.groupBy("loan_id", "status").agg(*aggs)
    state_columns = ["loan_id", "status"] + [a for a in updates.columns if a not in ("loan_id", "status")]
    state = _aggregate_to_changelog(spark, updates, ["loan_id", "status"], state_columns, paths, available_now)
    return finish_behavior_features(state)


def finish_behavior_features(state: DataFrame) -> DataFrame:
    """Turn streamed per-loan sums and counts into the feature columns."""
    from ledgerloom.functions.numbers import WIDE, exact_ratio

    def mean(total, count, places, type_):
        return F.round(F.try_divide(C(total).cast(WIDE), C(count).cast("decimal(20,0)")), places).cast(type_)

    out = state.select(
        "loan_id",
        "status",
        (C("_dur") * F.lit(12)).cast("decimal(14,4)").alias("dur"),
        "loanpmt",
        mean("_bal_sum", "_bal_n", 4, "decimal(14,4)").alias("avgbal"),
        "minbal",
        "maxbal",
        *[
            col
            for name in ("cashwd", "cashdep", "trin", "trout")
            for col in (
                C(f"num_{name}"),
                mean(f"_{name}_sum", f"num_{name}", 4, "decimal(14,4)").alias(f"avg_{name}"),
            )
        ],
        "sact_int_count",
        "negbalcount",
    )
    out = out.withColumn("dcovratio", exact_ratio(C("avgbal"), C("loanpmt"), 8, "decimal(20,8)"))
    return out.select(*feat.BEHAVIOR_COLUMNS)

