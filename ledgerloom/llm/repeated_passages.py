"""Removal of passages of many words that occur more than once in a corpus.

A word is removed when some window of ``length`` consecutive words around it also occurs
elsewhere. Comparing every window with every other would shuffle several times the corpus,
so windows are first gathered into runs:

1. Each window is anchored at its smallest hash of ``ANCHOR_WORDS`` words. Equal windows have
   equal anchors, so only windows at anchors that occur again can repeat. Those anchors are
   kept in a bit filter of fixed size; a false hit costs work and changes no result.
2. Neighbouring windows with one anchor form a run. Runs that occur again repeat as a whole.
3. Only where different runs meet at an anchor are their windows counted one by one.

Windows are compared by two hashes of 64 bits each, one of the window and one of its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.storage import stored
from ledgerloom.operators.skew import skew_join

WINDOW_WORDS = 35
ANCHOR_WORDS = 24
#: Size of the filter as a power of two: 2^27 bits are 16 MB at any size of the corpus.
FILTER_BITS = 27
#: Words of more bytes are hashed one by one, shorter ones all at once.
LONG_WORD = 64

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)]))


def rolling_hashes(words: np.ndarray, size: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash of each run of ``size`` neighbours among word hashes, from prefix sums modulo 2^64."""
    up, down = powers
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * down[: len(words) - size + 1]


_WHITE = bytes([*range(9, 14), 32])
#: Translations of bytes: white space to 1 and all else to 0; white space to 0 and all else kept.
_IS_WHITE, _NO_WHITE = bytes(b in _WHITE for b in range(256)), bytes(0 if b in _WHITE else b for b in range(256))
_PLACES = _powers(_BASE, LONG_WORD)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between ASCII white space: the sum of its bytes, each times a
    factor for its place in the word, and of its length, mixed."""
    white = np.frombuffer(b" ".join((b"", text, b"")).translate(_IS_WHITE), np.bool_)
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    first = starts[0]
    place = np.arange(first, len(text)) - np.repeat(starts, np.diff(starts, append=len(text)))
    factors = _PLACES.take(place, mode="clip")
    factors *= np.frombuffer(text.translate(_NO_WHITE), np.uint8)[first:]
    hashed = _mixed(np.add.reduceat(factors, starts - first) + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        hashed[i] = xxh64_intdigest(text[starts[i] : ends[i]])
    return hashed


class Windows:
    """Window hashes and anchors of texts."""

    def __init__(self, length: int):
        self.length = length
        self.anchor_words = min(ANCHOR_WORDS, length)
        self.powers = _powers(_BASE, 4096), _powers(_INVERSE, 4096)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per window of a text its hash, the place of its anchor, and the anchor's hash."""
        hashed = word_hashes((text or "").encode("utf-8", "surrogatepass"))
        if len(hashed) < self.length:
            return (np.zeros(0, np.uint64),) * 3
        if len(hashed) >= len(self.powers[0]):
            self.powers = _powers(_BASE, 2 * len(hashed)), _powers(_INVERSE, 2 * len(hashed))
        small = _mixed(rolling_hashes(hashed, self.anchor_words, self.powers))  # so that the smallest is a random one
        around = np.lib.stride_tricks.sliding_window_view(small, self.length - self.anchor_words + 1)
        place = around.argmin(axis=1) + np.arange(len(around))
        return rolling_hashes(hashed, self.length, self.powers), place, small[place]


def _anchor_rows(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            found = []
            for text in batch.column(0):
                _, place, anchor = windows.of(text.as_py())
                found.append(anchor[np.flatnonzero(np.diff(place, prepend=-1))] if len(place) else anchor)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    return work


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """The filter of anchors that occur more than once, as 2^FILTER_BITS bits in 64-bit words."""
    anchors = texts.select("text").mapInArrow(_anchor_rows(length), "anchor long")
    again = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    words = again.groupBy(F.shiftright(bit, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    found = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    found[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return found


def _run_rows(length: int, shared):
    names = ["key", "anchor", "run", "start", "count", "windows"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, again = Windows(length), shared.value
        for batch in batches:
            parts: list[tuple] = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                hashes, place, anchor = windows.of(text.as_py())
                starts = np.flatnonzero(np.diff(place, prepend=-1)) if len(place) else np.zeros(0, np.int64)
                ends = np.append(starts[1:], len(place))[: len(starts)]
                bits = anchor[starts] >> np.uint64(64 - FILTER_BITS)
                hit = (again[(bits >> np.uint64(6)).astype(np.int64)] >> (bits & np.uint64(63)) & np.uint64(1)) > 0
                starts, ends = starts[hit], ends[hit]
                if len(starts):
                    # the first and the last window of a run overlap, so they tell all its words
                    run = hashes[starts] * _BASE ^ hashes[ends - 1]
                    inside = np.repeat(hit, np.diff(np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))))
                    parts.append((np.full(len(starts), key), anchor[starts], run, starts, ends - starts, hashes[inside]))
            if parts:
                key, anchor, run, start, count, inside = (np.concatenate(c) for c in zip(*parts, strict=True))
                offsets = np.append(0, np.cumsum(count)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), pa.array(anchor.view(np.int64)), pa.array(run.view(np.int64)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(inside.view(np.int64))),
                ], names)

    return work


def repeated_windows(texts: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per run of neighbouring windows of ``texts`` (key, text) that all occur more than once:
    key, ``start`` (the first window's first word) and ``count``."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_anchors(texts, length))
    runs = texts.select("key", "text").mapInArrow(_run_rows(length, shared), "key long, anchor long, run long, start int, count int, windows array<long>")
    runs = stored(runs, "runs")
    identity = ["anchor", "run", "count"]
    sizes = runs.groupBy(*identity).agg(F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("first"))
    sizes = stored(sizes.select("first.*", *identity, "n"), "run-sizes")
    often = sizes.where("n > 1").select(*identity)
    whole = runs.select("key", "start", *identity).join(often, identity, "left_semi").select("key", "start", "count")

    # A run that occurs once may share windows with other runs at its anchor, if there are any.
    # Of a run that occurs often, one copy stands for all.
    mixed = sizes.groupBy("anchor").agg(F.count("*").alias("runs"), F.min("n").alias("least")).where("runs > 1 and least = 1")
    place = F.xxhash64("key", "start").alias("at")
    copies = stored(sizes.join(mixed, "anchor", "left_semi").select(place, "start", "n"), "different-runs")
    different = skew_join(runs.select(place, "key", "anchor", "start", "windows"), copies, "at", condition=F.col("l.start") == F.col("r.start"))
    different = different.select("key", "anchor", F.col("l.start").alias("start"), "n", F.posexplode("windows").alias("place", "window"))
    single = stored(different, "different-windows")
    counted = single.groupBy("anchor", "window").agg(F.sum("n").alias("total")).where("total > 1").select("anchor", "window")
    parts = single.where("n = 1").join(counted, ["anchor", "window"], "left_semi").select("key", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("count"))
    return whole.union(parts)


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents``: doc_id, ``text`` (its kept words joined by one space), n_words
    and n_removed.

    Words are separated by ASCII white space and compared as they are. Every word within a
    window of ``length`` words that also starts anywhere else in the table goes, in all
    places, the first included. Null texts have no words; repeated rows repeat each other.
    Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("doc_id", "text"))
    found = repeated_windows(rows, length)
    spans = stored(found.groupBy("key").agg(F.collect_list(F.struct("start", "count")).alias("spans")), "spans")
    names = ["doc_id", "text", "n_words", "n_removed"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                total = len(words)
                if spans.is_valid:
                    starts, counts = (spans.values.field(k).to_numpy() for k in (0, 1))
                    edge = np.zeros(total + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + counts + length - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
                out.append((doc_id, b" ".join(words).decode("utf-8", "surrogatepass"), total, total - len(words)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True) if out else [[]] * 4, kinds, strict=True)], names)

    joined = rows.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(work, "doc_id long, text string, n_words long, n_removed long")
