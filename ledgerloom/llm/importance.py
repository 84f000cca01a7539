"""Importance resampling: drawing the documents that look most like a target corpus.

Documents and target texts are described by hashed runs of one to three words. Separators are
first collapsed to single spaces. An overlapped regular-expression scan, held to word starts by
a look-behind, then gives the spans of the runs that start at each word, and the CRC of a span
picks its bucket. A bucket's gain is the logarithm of how much commoner it is in the target. A
document weighs the sum of its gains, and Gumbel noise added to that weight makes the highest
scores a random draw without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT_DRAWN = 5
SEED = 42

_SEPARATORS = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: The runs of up to three words at a word's start; each group goes on where the last one ended.
_RUNS = regex.compile(rb"(?<![^ ])([^ ]++)(?:( [^ ]++)( [^ ]++)?)?")


def word_run_buckets(text: str | None) -> tuple[np.ndarray, int]:
    """The bucket of each run of one to three words of ``text``, and the number of words."""
    line = _SEPARATORS.sub(b" ", (text or "").encode("utf-8", "surrogatepass").lower()).strip(b" ")
    found: list[int] = []
    add, words = found.append, 0
    for match in _RUNS.finditer(line, overlapped=True):
        words += 1
        one, two, three = match.groups()
        add(crc := crc32(one))
        if two:  # a CRC can be carried on from where the shorter run ended
            add(crc := crc32(two, crc))
            if three:
                add(crc32(three, crc))
    return np.array(found, dtype=np.int64) % BUCKETS, words


def with_buckets(texts: DataFrame) -> DataFrame:
    """Per row of ``texts``: doc_id, n_words and ``buckets``, those of all its runs as 16-bit
    integers. They are stored, as scanning a text takes far longer than reading them again."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_run_buckets(text.as_py()) for text in batch.column(1)]
            packed = pa.array([buckets.astype("<u2").tobytes() for buckets, _ in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for _, n in found], pa.int64()), packed], ["doc_id", "n_words", "buckets"])

    return stored(texts.mapInArrow(work, "doc_id long, n_words long, buckets binary"), "buckets")


def bucket_counts(runs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the ``buckets`` of all rows. Tasks count their own rows; the
    driver receives one number per bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column(0):
                total += np.bincount(np.frombuffer(packed.as_buffer(), "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in runs.select("buckets").mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm, rounded down, of its smoothed share of ``target`` over
    that of ``source``."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([floor(1000 * log(r)) for r in ratios], dtype=np.int64)


def weighted(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``runs``: doc_id, n_words, n_features and ``weight``, the sum of its gains."""
    shared = runs.sparkSession.sparkContext.broadcast(gains)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(shared.value[np.frombuffer(packed.as_buffer(), "<u2")].sum()) for packed in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    rows = runs.select("doc_id", "n_words", "buckets", (F.octet_length("buckets") / 2).cast("long").alias("n_features"))
    return rows.mapInArrow(work, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """1000 times a Gumbel variate, rounded down, that depends on the seed and the doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(rows: DataFrame, order: list[Column], drawn: int) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 and so on by ``order`` for the first ``drawn`` rows, null for
    the rest. Rows are laid out in ranges of the order, and each range counts on from the sizes
    of those before it, so no task sees more than its range."""
    placed = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = placed.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    numbered = placed.join(F.broadcast(starts), "part").withColumn("rank", rank)
    return numbered.select(*rows.columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per row of ``documents``: doc_id, n_features, ``weight``, ``score`` (weight and noise) and
    ``rank`` in the draw, null if it is not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` percent are drawn, highest
    scores first and smaller doc_ids first among equal ones; a null doc_id comes last. Both
    tables need a ``text``; a null or empty one has no words and weighs 0. Repeated rows count as
    often as they occur, and other columns are ignored. With an empty target, words that are rare
    in ``documents`` gain.
    """
    runs = with_buckets(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    wanted = with_buckets(target.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    scored = stored(weighted(runs, bucket_gains(bucket_counts(runs), bucket_counts(wanted))).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")
    long = scored.where(F.col("n_words") >= least_words)
    drawn = ranked(long, [F.desc("score"), F.asc_nulls_last("doc_id")], percent * long.count() // 100)
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
