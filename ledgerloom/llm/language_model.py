"""Log-probabilities of texts under an n-gram model, as a weighted backoff automaton.

The states are contexts: no words, one word, or several. An arc reads a word, adds its smoothed
log-probability and leads to the longest known context that ends in it. A state without an arc
for a word has a failure arc to the next shorter context, with a weight that keeps the
probabilities summing to one. Each text is read once, from left to right.

All n-grams of the training texts count, whatever their number. Texts are handled in chunks. A
chunk sends its different n-grams, as sorted keys of up to 64 bits, to the tasks that add up the counts
of a range of keys, and gets the totals back in the same order. From these it builds the part
of the automaton that its own texts can reach, so no task ever holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from ledgerloom.llm.storage import open_folder, written

ORDER = 3
#: What a context's shorter context weighs, in occurrences of the context.
PRIOR = 500.0
#: A chunk ends with the text that brings it to this many tokens.
CHUNK_TOKENS = 250_000
#: Bytes of text whose n-grams one task adds up.
RANGE_BYTES = 1 << 24
#: Keys have so many bits more than it takes to number the bytes of all texts. An n-gram then shares
#: its key with another one in fewer than one of ten million cases.
SPARE_BITS = 24
CACHED_WORDS = 1_000_000
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z lower-cased, and one end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


class WordHashes(dict):
    """64-bit hashes of words, made when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found


@dataclass
class Grams:
    """The different n-grams of one length in a chunk: their keys in order, where each first ends, and
    for every token the n-gram that ends there, -1 if its text had not enough words."""

    keys: np.ndarray
    first: np.ndarray
    at: np.ndarray


class Chunk:
    """Some texts, their tokens one after another, and the n-grams of up to ``order`` words, with keys of
    ``bits`` bits."""

    def __init__(self, texts: list[list[bytes]], hashes: WordHashes, order: int, bits: int = 64):
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        flat = np.fromiter((hashes[w] for t in texts for w in t), np.uint64, self.sizes.sum())
        place = np.arange(len(flat)) - np.repeat(self.starts, self.sizes)
        self.grams, mixed, cut = [], flat, np.uint64(64 - bits)
        keys = (flat >> cut) | np.uint64(1)  # odd keys are single words
        for k in range(1, order + 1):
            if k > 1:
                mixed = (np.roll(mixed, 1) * np.uint64(0x9E3779B97F4A7C15)) ^ flat
                mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                mixed ^= mixed >> np.uint64(29)
                keys = (mixed >> cut) & ~np.uint64(1)
            whole = np.flatnonzero(place >= k - 1)
            different, first, inverse = np.unique(keys[whole], return_index=True, return_inverse=True)
            at = np.full(len(flat), -1)
            at[whole] = inverse
            self.grams.append(Grams(different, whole[first], at))
        everything = np.concatenate([g.keys for g in self.grams])
        self.order = np.argsort(everything, kind="stable")
        self.keys = everything[self.order]

    def counts(self, learn: list[bool]) -> np.ndarray:
        """How often each of ``keys`` occurs in the texts to ``learn`` from."""
        weights = np.repeat(np.array(learn, dtype=float), self.sizes)
        each = [np.bincount(g.at[g.at >= 0], weights[g.at >= 0], len(g.keys)) for g in self.grams]
        return np.concatenate(each)[self.order].astype(np.int64)

    def by_length(self, totals: np.ndarray) -> list[np.ndarray]:
        """Values in the order of ``keys``, as an array for each length of n-gram."""
        placed = np.empty_like(totals)
        placed[self.order] = totals
        return np.split(placed, np.cumsum([len(g.keys) for g in self.grams])[:-1])


def _chunks(batches: Iterator[pa.RecordBatch], hashes: WordHashes, order: int, bits: int, size: int) -> Iterator[tuple[int, list, Chunk]]:
    """The number of each chunk of a task's rows (part, doc_id, text, learn), its rows and the chunk."""
    rows, texts, held, number = [], [], 0, 0
    for batch in batches:
        for part, doc_id, text, learn in zip(*batch.columns, strict=True):
            texts.append(tokens(text.as_py()))
            rows.append((doc_id.as_py(), learn.as_py()))
            held += len(texts[-1])
            if held >= size:
                yield (part.as_py() << 24) + number, rows, Chunk(texts, hashes, order, bits)
                rows, texts, held, number = [], [], 0, number + 1
    if rows:
        yield (part.as_py() << 24) + number, rows, Chunk(texts, hashes, order, bits)


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then their second bytes and so on."""
    return ZstdCompressor().compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _add_up(part: pd.DataFrame) -> pd.DataFrame:
    """Total counts for the keys that each chunk sent, and once the training tokens and different words."""
    sent = [_unpack_sorted(k) for k in part["keys"]]
    keys, inverse = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([_unpack(c) for c in part["counts"]])
    totals = np.bincount(inverse, counts, len(keys)).astype(np.int64)
    words = totals[(keys & np.uint64(1)) == 1]
    cuts = np.cumsum([len(k) for k in sent])[:-1]
    first = np.arange(len(part)) == 0
    return pd.DataFrame({
        "chunk": part["chunk"], "range": part["range"], "totals": [_pack(t) for t in np.split(totals[inverse], cuts)],
        "tokens": np.where(first, words.sum(), 0), "words": np.where(first, (words > 0).sum(), 0),
    })


class Automaton:
    """The states and arcs that the texts of a chunk can reach, from the training counts of its n-grams.

    State 0 has no words; the others, like the arcs, are numbered by their n-gram. ``arcs[k]`` has for
    each token the arc that reads it after k words, -1 if there is none.
    """

    def __init__(self, chunk: Chunk, counts: list[np.ndarray], total: int, different: int):
        starts = np.cumsum([1, *(len(c) for c in counts)])
        self.arcs, logs, leads, weights, fails, depths = [], [np.zeros(1)], [np.zeros(1, np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        for k, (grams, seen) in enumerate(zip(chunk.grams, counts, strict=True)):
            own = np.arange(len(seen))
            if k == 0:
                chance, suffix = (seen + 1) / (total + different + 1), np.zeros(len(seen), np.int64)
            else:
                before, after = chunk.grams[k - 1].at[grams.first - 1], chunk.grams[k - 1].at[grams.first]
                suffix = starts[k - 1] + after
                chance = (seen + PRIOR * chance[after]) / (counts[k - 1][before] + PRIOR)
            # without context any word can be read; an unknown one leads back to state 0
            known = (grams.at >= 0) & ((seen[grams.at] > 0) | (k == 0)) if len(seen) else grams.at >= 0
            self.arcs.append(np.where(known, starts[k] + grams.at, -1))
            logs.append(np.log10(chance))
            leads.append(suffix if k == len(counts) - 1 else np.where(seen > 0, starts[k] + own, 0))
            weights.append(np.log10(PRIOR / (seen + PRIOR)))
            fails.append(suffix)
            depths.append(np.full(len(seen), k + 1))
        self.logs, self.leads, self.weights, self.fails, self.depths = (np.concatenate(c).tolist() for c in (logs, leads, weights, fails, depths))

    def read(self, start: int, length: int) -> float:
        """The log10 probability of the text whose tokens begin at ``start``."""
        logs, leads, weights, fails, depths = self.logs, self.leads, self.weights, self.fails, self.depths
        state, score = 0, 0.0
        for arcs in zip(*(a[start : start + length].tolist() for a in self.arcs), strict=True):
            while (arc := arcs[depths[state]]) < 0:
                score += weights[state]
                state = fails[state]
            score += logs[arc]
            state = leads[arc]
        return score


def language_model_scores(documents: DataFrame, learn: Column, order: int = ORDER, chunk_tokens: int = CHUNK_TOKENS, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per row of ``documents``: doc_id, ``learned`` (whether the model learned from it, as ``learn`` says),
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all of those), ``base_score``
    (add-one unigrams) and ``score``, both log10 probabilities of the whole text.

    A null text counts as empty and has one token, its end; a null ``learn`` counts as true. Repeated
    rows get equal scores and are learned from as often as they occur. Other columns are ignored.
    ``documents`` is read twice and should be a stored table, so that its rows come in the same order.
    """
    spark = documents.sparkSession
    rows = documents.select(F.spark_partition_id().cast("long").alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(True)).alias("learn"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, ceil(size / range_bytes))
    bits = min(64, size.bit_length() + SPARE_BITS)
    edges = np.array([(i << bits) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts, chunk in _chunks(batches, WordHashes(), order, bits, chunk_tokens):
            cuts = np.searchsorted(chunk.keys, edges)
            keys, counts = np.split(chunk.keys, cuts), np.split(chunk.counts([learned for _, learned in texts]), cuts)
            yield pa.RecordBatch.from_arrays([
                pa.array([number] * ranges), pa.array(range(ranges)), pa.array(map(_pack_sorted, keys), pa.binary()), pa.array(map(_pack, counts), pa.binary()),
            ], ["chunk", "range", "keys", "counts"])

    sent = rows.mapInArrow(send, "chunk long, range long, keys binary, counts binary")
    added = sent.groupBy("range").applyInPandas(_add_up, "chunk long, range long, totals binary, tokens long, words long")
    totals = written(added.repartition("chunk"), "totals", by=("chunk",))
    schema = "range long, totals binary, tokens long, words long, chunk long"
    total, different = (v or 0 for v in spark.read.schema(schema).parquet(totals).agg(F.sum("tokens"), F.sum("words")).first())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(totals)
        for number, texts, chunk in _chunks(batches, WordHashes(), order, bits, chunk_tokens):
            back = pq.read_table(f"{root}/chunk={number}", columns=["range", "totals"], filesystem=system, partitioning=None).sort_by("range")
            counts = chunk.by_length(np.concatenate([_unpack(t.as_py()) for t in back["totals"]]))
            automaton = Automaton(chunk, counts, total, different)
            word = chunk.grams[0].at
            seen = counts[0][word]
            base = np.add.reduceat(np.log10((seen + 1) / (total + different + 1)), chunk.starts)
            scores = [automaton.read(start, length) for start, length in zip(chunk.starts, chunk.sizes, strict=True)]
            ids, learned = zip(*texts, strict=True)
            columns = [pa.array(ids, pa.int64()), pa.array(learned), pa.array(chunk.sizes), pa.array(np.add.reduceat((seen > 0).astype(np.int64), chunk.starts)), pa.array([total] * len(ids), pa.int64()), pa.array(base), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return rows.mapInArrow(score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
