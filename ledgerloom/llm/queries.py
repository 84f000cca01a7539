"""The operators of this package over the tables of a folder, one function per query.

Each reads whole tables, most of them from (spark, tables_dir), and returns one row per
document, page or conversation, mostly with digests of the operator's output in place of
long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import chat_format, contamination, exact_duplicates, importance, language_model, main_text, packing, personal_data, repeated_passages, simhash, toxicity, web_archive, whitening


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the personal data in each document."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def find_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with each benchmark item that it contains, and the share of it."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it is in."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, whether it was held out of training, and the decision."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    net = toxicity.fit_toxicity(documents, _table(spark, tables_dir, "labels"))
    return toxicity.toxicity_scores(documents, net).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation of ``turns`` (conv_id, turn, role, text) as read back from its
    training text."""
    return chat_format.formatted_digests(chat_format.format_chats(chat_format.conversation_records(turns), "conv_id"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of each document under a model of the documents whose crc32 of doc_id
    modulo 7 is not 2, next to that of plain word counts."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scores = language_model.language_model_scores(_table(spark, tables_dir, "documents"), learn)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and the one document of it that stays."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in each document and how many were in repeated passages, with a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding on the first four principal components, at unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4)


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and its rank if it is drawn."""
    return importance.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def archive_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of the pages as read back from their web archives."""
    found = web_archive.archive_pages(_table(spark, tables_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
