"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage before it
kept, and returns what stays with the columns of documents; the last returns the packing.
``docs`` is read several times, so it should be a stored table. Null and empty texts are documents
like any other, texts may have any length, and repeated rows are judged row by row. An empty
table gives an empty one. Columns whose names begin with ``_stage_`` are reserved.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import contamination, packing, simhash, toxicity
from ledgerloom.llm.exact_duplicates import exact_duplicates
from ledgerloom.llm.storage import discard, stored, written
from ledgerloom.operators.skew import skew_join

ROW = "_stage_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    net = toxicity.fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = toxicity.toxicity_scores(docs, net, "_stage_toxicity")
    return scored.where(F.col("_stage_toxicity") < toxicity.THRESHOLD).drop("_stage_toxicity")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as a doc_id may be missing or stand in several rows. A table
    read from Parquet files gives a row the same number each time; any other is stored first."""
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return stored(numbered, "numbered")
    return numbered


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts of numbered rows, for operators that tell rows apart by doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered ``docs`` without the rows whose numbers are in ``dropped``."""
    return skew_join(docs, stored(dropped.select(ROW).distinct(), "dropped"), ROW, "left_anti").drop(ROW)


def _first_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of each group (row number, group) of numbered ``docs``: that with the smallest
    doc_id, and one without a doc_id only if the group has no other."""
    members = stored(docs.select(ROW, "doc_id").join(groups, ROW), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    firsts = members.groupBy("group").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    return _without(docs, skew_join(members, firsts, "group", condition=F.col(f"l.{ROW}") != F.col("r.first")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id among equal texts."""
    docs = _numbered(docs)
    return _first_of_each(docs, exact_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    docs = _numbered(docs)
    groups = simhash.near_duplicate_groups(_by_row(docs), shingle_words=3, max_distance=2)
    return _first_of_each(docs, groups.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _numbered(docs)
    found = contamination.contaminated(_by_row(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _without(docs, found.select(F.col("doc_id").alias(ROW)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``. Each result is stored before the next stage,
    and deleted once that one's result is stored."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        result = stage(spark, docs, tables_dir)
        path = written(result, name.replace(" ", "-"))
        docs = spark.read.schema(result.schema).parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
