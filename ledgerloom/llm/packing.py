"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt over partitions, and each partition packs its own by best-fit decreasing.
A lower bound from dual feasible functions certifies a partition that needs no fewer
sequences. The others have a gap: they give the documents of their unfilled sequences back,
and those are dealt anew over fewer partitions and packed again, as long as that saves
sequences.
"""

from __future__ import annotations

import os
import struct
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from ledgerloom.llm.storage import stored

CAPACITY = 1024
END_ID = 2
#: Pieces that one task packs.
PARTITION_PIECES = 100_000
CACHED_WORDS = 1_000_000

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class TokenBytes(dict):
    """Token ids of a word after a space, as little-endian 32-bit integers, made when first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        ranked = {b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranked, special_tokens={END_OF_TEXT: len(ranked)})

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all")
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.encoding.encode_ordinary(f" {word}")
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def text(self, text: str) -> bytes:
        """The ids of a whole text. Tokens never cross a space that follows a non-space and
        precedes one, so such words are looked up one by one."""
        words = text.split(" ")
        if END_OF_TEXT in text or not all(words) or any(w[0].isspace() or w[-1].isspace() for w in words):
            return self.encode(text)
        return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> TokenBytes:
    return TokenBytes(ranks)


def read_ranks(spark, path: str | None = None) -> bytes:
    """The vocabulary file (.tiktoken) at ``path``, by default byte_bpe_50k.tiktoken in the
    folder named by TOKENIZER_DIR. Spark ships its content, so executors need no copy."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Per piece of every row of ``documents``: row, doc_id, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).

    A document is its token ids and one end id. Only documents longer than ``capacity`` are
    cut; their first piece takes what full pieces leave. Null texts count as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    names = ["row", "doc_id", "piece", "start", "length", "ids"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _tokens(shared.value), struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for row, doc_id, text in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns), strict=True):
                    ids = tokens.text(text or "") + end
                    total = len(ids) // 4
                    first = total % capacity or capacity
                    cuts = [0, *range(first, total + 1, capacity)]
                    out += [(row, doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()], strict=True)], names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(work, "row long, doc_id long, piece long, start long, length long, ids binary")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For lengths in falling order the bin and the offset of each: it goes into the fullest
    bin with room. Bins are kept by free room, and the bits of an integer tell which rooms
    occur, so a step takes constant time."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - length:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins: the largest total of two families of dual feasible functions,
    which never let the items of one bin sum to more than one."""
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1].astype(np.int64)
    size = np.arange(capacity + 1)
    best = ceil(int(counts @ size) / capacity)
    for small in np.flatnonzero(counts[: capacity // 2 + 1]):
        # items beyond capacity - small fill a bin, those below small count as nothing
        value = np.where(size > capacity - small, capacity, np.where(size < small, 0, size))
        best = max(best, ceil(int(counts @ value) / capacity))
    for k in range(1, 50):
        # round x * (k + 1) down to a multiple of 1 / k, unless it is whole
        whole = size * (k + 1) % capacity == 0
        value = np.where(whole, size * k, size * (k + 1) // capacity * capacity)
        best = max(best, ceil(int(counts @ value) / (k * capacity)))
    return best


def _pack(part: pd.DataFrame, capacity: int) -> pd.DataFrame:
    part = part.sort_values(["length", "row", "piece"], ascending=[False, True, True], ignore_index=True)
    lengths = part["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    filled = np.bincount(bins, weights=lengths)
    gap = len(filled) - bins_needed(lengths, capacity)
    return pd.DataFrame({
        "row": part["row"], "piece": part["piece"], "length": lengths, "part": part["part"], "bin": bins, "offset": offsets,
        "open": (filled[bins] < capacity) & (gap > 0),
    })


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Per piece (row, piece, length) its ``sequence_id`` and its ``offset`` there. Each
    sequence holds at most ``capacity`` tokens without gaps."""
    schema = "row long, piece long, length long, part long, bin long, offset long, open boolean"
    sizes = pieces.select("row", "piece", "length")
    done, turn, opened = [], 0, None
    while True:
        total = sizes.count()
        parts = max(1, ceil(total / partition_pieces))
        dealt = sizes.withColumn("part", F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(parts)))
        packed = stored(dealt.groupBy("part").applyInPandas(lambda part: _pack(part, capacity), schema), f"packed-{turn}")
        named = packed.select("row", "piece", F.struct(F.lit(turn).alias("turn"), "part", "bin").alias("sequence"), "offset", "open", "length")
        used = named.where("open").select("sequence").distinct().count()
        if opened is not None:
            before, kept = opened
            saved = kept - packed.select("part", "bin").distinct().count()
            if saved <= 0:  # the exchange saved nothing: the sequences stay as they were
                done.append(before)
                break
        if used == 0 or parts == 1:
            done.append(named)
            break
        done.append(named.where("not open"))
        opened = named.where("open"), used
        sizes, turn = named.where("open").select("row", "piece", "length"), turn + 1
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    number = F.shiftleft(F.col("sequence.part"), 24) + F.col("sequence.bin")
    return result.select("row", "piece", (number * 64 + F.col("sequence.turn")).alias("sequence_id"), "offset")


def packed_documents(documents: DataFrame, ranks: bytes | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack the whole token ids of ``documents`` into as few sequences of ``capacity`` tokens as
    the search finds. Per piece: doc_id, piece, start, length, ``ids_crc32`` of its ids,
    sequence_id and offset.

    Null and empty texts are a single end id. Repeated rows are packed as often as they
    occur, and other columns are ignored.
    """
    found = token_pieces(documents, ranks or read_ranks(documents.sparkSession), capacity)
    pieces = stored(found.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    places = pack_sequences(pieces, capacity)
    return pieces.join(places, ["row", "piece"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ``ids``, the ids of its pieces in order."""
    parts = pieces.join(places, ["row", "piece"]).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda have, p: F.concat(have, p["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
