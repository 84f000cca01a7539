"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item counts as contained when at least ``containment`` of its distinct word shingles occur
in the document. Items are partitioned by size (powers of two of the number of shingles).
Each item is stood for by its smallest shingle hashes, as many as its size class needs: an
item of n shingles may miss (1 - containment) * n of them, so one more sample than the largest
such number in the class makes it certain that a document which contains the item has one of
the samples. A document is only compared with classes small enough for it. Documents
that share a sample are then compared shingle by shingle. Items of fewer words than a shingle
are looked up as exact phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.exact_duplicates import let
from ledgerloom.llm.storage import stored
from ledgerloom.operators.skew import skew_join

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text."""
    return F.filter(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(items: Column, size: int, combine) -> Column:
    """``combine`` over each run of ``size`` neighbours of an array; over all if it is shorter."""
    return let(items, lambda a: F.transform(F.sequence(F.lit(0), F.greatest(F.size(a) - size, F.lit(0))), lambda i: combine(a, i)))


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    hashed = F.transform(words(text), lambda w: F.xxhash64(w))
    return _windows(hashed, size, lambda a, i: F.xxhash64(*[F.get(a, i + k) for k in range(size)]))


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    return F.array_distinct(_windows(words(text), size, lambda a, i: F.array_join(F.slice(a, i + 1, F.lit(size)), " ")))


def item_samples(items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """The sampled hashes of every item with words: item_id, ``hash``, and ``least``, the
    number of shingles a document needs to contain an item of this size class."""
    hashed = items.select("item_id", F.array_distinct(shingle_hashes(F.col("text"), size)).alias("hashes")).where(F.size(words(F.col("text"))) > 0)
    top = F.pow(F.lit(2.0), F.floor(F.log2(F.size("hashes"))))
    samples = (F.floor((1 - containment) * (2 * top - 1) + 1e-9) + 1).cast("int")
    return hashed.select(
        "item_id", F.ceil(containment * top - 1e-9).cast("int").alias("least"), F.explode(F.slice(F.sort_array("hashes"), F.lit(1), samples)).alias("hash")
    )


def short_items_inside(documents: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame | None:
    """Documents that hold an item of fewer than ``size`` words as a phrase: doc_id, item_id. None if
    there is no such item, so that no document is read for them."""
    phrases = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words").between(1, size - 1))
    lengths = sorted(r[0] for r in phrases.select(F.size("words")).distinct().collect())  # less than ``size`` of them
    if not lengths:
        return None
    runs = lambda w: F.array_distinct(F.concat(*[_windows(w, n, lambda a, i, n=n: F.array_join(F.slice(a, i + 1, F.lit(n)), " ")) for n in lengths]))
    inside = documents.select("doc_id", F.explode(runs(words(F.col("text")))).alias("phrase"))
    wanted = phrases.select("item_id", F.array_join("words", " ").alias("phrase")).distinct()
    return skew_join(inside, wanted, "phrase").select("doc_id", "item_id")


def contaminated(documents: DataFrame, items: DataFrame, size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Per document and benchmark item that it contains: doc_id, item_id, ``n_shingles`` (the
    item's distinct shingles) and ``containment`` (the share of them in the document).

    Null and empty texts have no shingles and take no part. An item of fewer than ``size`` words
    is one shingle, which a document contains if it has these words one after another. Repeated rows of either table are reported once; rows without an id are
    left out, and other columns are ignored.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text")).where("item_id is not null")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id is not null")
    samples = stored(item_samples(items, size, containment).distinct(), "samples")
    hashed = documents.select("doc_id", shingle_hashes(F.col("text"), size).alias("hashes"))
    probes = hashed.select("doc_id", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    met = skew_join(probes, samples, "hash", condition=F.col("l.n") >= F.col("r.least")).select("doc_id", "item_id").distinct()
    candidates = stored(met, "candidates")

    wanted = candidates.groupBy("doc_id").agg(F.count("*").alias("n_items"))
    texts = skew_join(documents, wanted, "doc_id", "left_semi").select("doc_id", shingles(F.col("text"), size).alias("inside"))
    texts = stored(texts, "candidate-shingles")
    whole = items.join(candidates.select("item_id").distinct(), "item_id", "left_semi").select("item_id", shingles(F.col("text"), size).alias("wanted"))
    pairs = skew_join(candidates, whole, "item_id").select("doc_id", F.col("l.item_id").alias("item_id"), "wanted")
    found = pairs.join(texts, "doc_id").select(
        "doc_id", "item_id", F.size("wanted").cast("long").alias("n_shingles"), (F.size(F.array_intersect("wanted", "inside")) / F.size("wanted")).alias("containment")
    )
    found = found.where(F.col("containment") >= containment - 1e-9)
    short = short_items_inside(documents, items, size)
    if short is not None:
        found = found.union(short.select("doc_id", "item_id", F.lit(1).cast("long"), F.lit(1.0)))
    return found.groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("containment").alias("containment"))
