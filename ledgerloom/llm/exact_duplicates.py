"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks, and equal blocks get equal integer names. Adjacent
names are then paired and the pairs named in the same way, until one name stands for each
document. A name comes from sorting: blocks go into 2^47 buckets by hash, and a block's name
is its bucket followed by its rank among the different blocks there. Blocks are compared
whole, so different blocks never share a name and equal identities mean equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.llm.storage import stored
from ledgerloom.operators.skew import skew_join

BLOCK_BYTES = 16384
#: Low bits of a name that hold the rank within a bucket.
RANK_BITS = 16


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]+", " ")


def with_names(rows: DataFrame, content: str, keep: list[str], step: str, buckets: int = 2**47) -> DataFrame:
    """The columns ``keep`` of ``rows`` with ``name``, an integer that is equal just where
    ``content`` is equal.

    Only buckets that hold different contents need ranks. They are found with one
    aggregation that sends each different content once per task, and are about n^2 / 2^48
    among n contents, none at all in most tables.
    """
    bucketed = rows.withColumn("bucket", F.pmod(F.xxhash64(content), F.lit(buckets)))
    different = bucketed.select("bucket", content).distinct()
    crowded = stored(different.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), f"{step}-crowded")
    name = F.shiftleft("bucket", RANK_BITS)
    if crowded.isEmpty():
        return bucketed.select(*keep, name.alias("name"))
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(content)) - 1
    rank = F.when(rank < 2**RANK_BITS, rank).otherwise(F.raise_error(F.lit("too many different blocks in a bucket")).cast("int"))
    among = skew_join(bucketed.select("bucket", content), crowded, "bucket", "left_semi").distinct()
    ranked = stored(among.select(F.col("bucket").alias("b"), F.col(content).alias("c"), rank.alias("rank")), f"{step}-ranks")
    # one row per bucket, its contents with their ranks; a bucket holds a handful
    ranks = ranked.groupBy(F.col("b").alias("bucket")).agg(F.collect_list(F.struct("c", "rank")).alias("ranks"))
    own = F.filter("ranks", lambda r: r["c"].eqNullSafe(F.col(content)))[0]["rank"]
    return skew_join(bucketed, ranks, "bucket", "left").select(*keep, (F.shiftleft(F.col("l.bucket"), RANK_BITS) + F.coalesce(own, F.lit(0))).alias("name"))


def document_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = 2**47) -> DataFrame:
    """Per row of ``documents``: row (a number of its own), doc_id, text_sha256, and
    ``identity``, equal just for rows whose normalised texts are equal."""
    text = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), normalized(F.col("text")).cast("binary").alias("bytes")
    )
    size = F.greatest(F.lit(1), F.ceil(F.octet_length("bytes") / block_bytes)).cast("int")
    cut = let(F.col("bytes"), lambda b: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(1), F.ceil(F.octet_length(b) / block_bytes)).cast("int") - 1),
        lambda i: F.substring(b, i * block_bytes + 1, F.lit(block_bytes)),
    ))
    blocks = text.select("row", "doc_id", F.sha2("bytes", 256).alias("text_sha256"), size.alias("left"), F.posexplode(cut).alias("place", "block"))
    named = stored(with_names(blocks, "block", ["row", "doc_id", "text_sha256", "left", "place"], "blocks", buckets), "names-0")
    whole = named.where("place = 0").select("row", "doc_id", "text_sha256", F.col("left").alias("blocks"))
    done, level = named.where("left = 1").select("row", "name"), 0
    rest = named.where("left > 1").select("row", "left", "place", "name")
    longest = named.agg(F.max("left")).first()[0] or 1
    while longest > 1:
        level, longest = level + 1, (longest + 1) // 2
        side = lambda k: F.max(F.when(F.col("place") % 2 == k, F.col("name")))
        pairs = rest.groupBy("row", "left", F.floor(F.col("place") / 2).cast("int").alias("pair")).agg(F.struct(side(0).alias("first"), side(1).alias("second")).alias("names"))
        pairs = pairs.select("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.col("pair").alias("place"), "names")
        named = stored(with_names(pairs, "names", ["row", "left", "place"], f"pairs-{level}", buckets), f"names-{level}")
        done = done.union(named.where("left = 1").select("row", "name"))
        rest = named.where("left > 1")
    # texts of different numbers of blocks are named at different levels
    return whole.join(done, "row").select("row", "doc_id", "text_sha256", F.struct("blocks", "name").alias("identity"))


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES, buckets: int = 2**47) -> DataFrame:
    """Per row of ``documents``: doc_id, ``keep_id`` (the smallest doc_id among the rows with
    an equal text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when they are identical after replacing each run of ASCII white space
    by one space; null counts as empty. Exactly one row of a group is kept, also where
    doc_ids repeat; a null doc_id is kept only if the group has no other. Other columns are
    ignored.
    """
    found = stored(document_identities(documents, block_bytes, buckets), "identities")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = found.groupBy("identity").agg(first.alias("first"), F.count("*").alias("group_size"))
    return skew_join(found, groups, "identity").select(
        F.col("l.doc_id"), F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("l.row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
