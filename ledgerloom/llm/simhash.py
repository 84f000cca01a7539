"""Near-duplicate documents by SimHash fingerprints.

A fingerprint sums up a document's word shingles in 64 bits; similar texts differ in few
bits. Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
linked documents form groups.

The search is a generalised pigeonhole: the bits are cut into partitions, each partition i
gets a threshold t_i with sum(t_i) = max_distance - partitions + 1, and two fingerprints
within the distance must agree up to t_i bits in at least one partition. Correlated bits go
into the same partition, and dynamic programming picks the thresholds for which the fewest
rows are shuffled. Where just two fingerprints meet, as chance meetings mostly do, they are
compared at once. Where more meet, they are verified exactly, through the points halfway
between them: two fingerprints are within distance d just when some 64-bit point is within
ceil(d/2) of one and floor(d/2) of the other. Few fingerprints lie that close to one point, so
even groups of many thousand near copies are linked in linear time, without making pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.storage import stored
from ledgerloom.operators.skew import skew_join

BITS = 64
SEED = 42
#: Distinct fingerprints that the bit correlations and candidate counts are estimated from.
SAMPLE = 4000


def simhash(text: str, shingle_words: int = 3) -> int:
    """The fingerprint of a whole text as an unsigned integer: bit i is set when it is set in
    more than half of the shingles' XXH64 hashes, repeated shingles included. Letters A-Z
    are lower-cased; words are separated by ASCII white space. A text with fewer words has
    one shingle, one without words the fingerprint zero."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[shingle_words - 1 :] or [len(joined)]
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), 1 << 16):
        part = ends[at : at + (1 << 16)]
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[at:], part)], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends), bitorder="little").tobytes(), "little")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the signed 64-bit ``bits`` of every row of ``documents``; a null text counts
    as empty."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_signed(simhash(t.as_py() or "", shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, bits long")


def group_bits(sample: np.ndarray, partitions: int) -> list[list[int]]:
    """Cut the bit positions into equal partitions, each seeded with the first free bit and
    filled with the free bits that correlate most with those it has."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    with np.errstate(all="ignore"):
        related = np.abs(np.nan_to_num(np.corrcoef(bits.T.astype(float)))) if len(sample) > 1 else np.eye(BITS)
    free, groups = list(range(BITS)), []
    for k in range(partitions):
        group = [free.pop(0)]
        while len(group) < (BITS * (k + 1)) // partitions - (BITS * k) // partitions:
            nearest = max(free, key=lambda b: (related[b, group].sum(), -b))
            free.remove(nearest)
            group.append(nearest)
        groups.append(sorted(group))
    return groups


def crowded_share(met: np.ndarray, probes: int) -> float:
    """The share of fingerprints that meet two others or more in one of ``probes`` probes, if each
    meets ``met`` in a probe on average."""
    return float(np.minimum(1, probes * (1 - np.exp(-met) * (1 + met))).mean())


def plan_search(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int]]:
    """The partitions to probe as (bit mask, threshold), estimated from a sample of ``total``
    distinct fingerprints. A threshold is priced by the rows that it makes Spark shuffle: its
    probes, and the points of the fingerprints that need exact verification, which are those that
    meet several others. Those within the distance don't count, as they are verified under any
    plan. -1 leaves the partition out at no cost."""
    points = ball_size(max_distance)
    blocks = range(0, len(sample), 512)
    close = np.concatenate([(np.bitwise_count(sample[at : at + 512, None] ^ sample[None, :]) <= max_distance).sum(axis=1) for at in blocks] or [np.zeros(0)])
    best: tuple[float, list[tuple[int, int]]] | None = None
    for partitions in range(1, max_distance + 3):
        masks = [sum(1 << b for b in g) for g in group_bits(sample, partitions)]
        costs = []
        for mask in masks:
            own, width = sample & np.uint64(mask), mask.bit_count()
            near = np.zeros((max_distance + 1, len(own)))
            for at in blocks:
                apart = np.bitwise_count(own[at : at + 512, None] ^ own[None, :])
                near[:, at : at + 512] = [(apart <= t).sum(axis=1) - close[at : at + 512] for t in range(max_distance + 1)]
            cost = [(0.0, 0.0)]
            for t in range(max_distance + 1):
                probes = comb(width, t)
                chance = total / 2.0 ** (width - t)
                met = np.maximum(near[t] * total / max(1, len(own)) / probes, chance) if len(own) else np.array([chance])
                cost.append((probes, crowded_share(met, probes)))
            costs.append(cost)
        # cheapest[s]: probes, crowded share and thresholds of the partitions so far, where sum(t + 1) = s
        price = lambda option: option[0] + points * min(1.0, option[1])  # a fingerprint is verified once
        cheapest: dict[int, tuple[float, float, list[int]]] = {0: (0.0, 0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, float, list[int]]] = {}
            for have, (rows, crowded, chosen) in cheapest.items():
                for more, (probes, share) in enumerate(cost):
                    option = (rows + probes, crowded + share, [*chosen, more - 1])
                    if have + more <= max_distance + 1 and (have + more not in step or price(option) < price(step[have + more])):
                        step[have + more] = option
            cheapest = step
        found = cheapest[max_distance + 1]
        if best is None or price(found) < best[0]:
            best = price(found), [(m, t) for m, t in zip(masks, found[2], strict=True) if t >= 0]
    return best[1]


def ball_size(max_distance: int) -> int:
    return sum(comb(BITS, r) for r in range((max_distance + 1) // 2 + 1))


def _flips(width: list[int], count: int) -> list[int]:
    return [_signed(sum(1 << b for b in chosen)) for chosen in combinations(width, count)]


def close_fingerprints(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all values of ``distinct`` (one column, bits) that are at
    most ``max_distance`` bits apart, directly or over other linked values. Every link
    joins two values that are within the distance of each other."""
    total = distinct.count()
    rows = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()
    sample = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    probes = []
    for mask, threshold in plan_search(sample, total, max_distance):
        # two values within t bits in a partition are equal once the right t bits are masked
        places = [b for b in range(BITS) if mask >> b & 1]
        kept = [_signed(mask) & ~flip for flip in _flips(places, threshold)]
        probes += kept
    probe = F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("part")) for m in probes]))
    met = distinct.select("bits", probe.alias("probe"))
    groups = met.groupBy("probe").agg(F.count("*").alias("n"), F.max("bits").alias("a"), F.min("bits").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    groups = stored(groups.where((F.col("n") > 2) | (F.col("n") == 2) & (apart <= max_distance)), "meetings")
    pairs = groups.where("n = 2").select("a", "b")
    candidates = skew_join(met, groups.where("n > 2").select("probe"), "probe", "left_semi").select("bits").distinct()

    flips = [(f, r) for r in range((max_distance + 1) // 2 + 1) for f in _flips(list(range(BITS)), r)]
    ball = F.array(*[F.struct(F.lit(f).alias("flip"), F.lit(r).alias("away")) for f, r in flips])
    points = candidates.select("bits", F.explode(ball).alias("at")).select(F.col("bits").bitwiseXOR(F.col("at.flip")).alias("point"), F.struct("at.away", "bits").alias("near"))
    gathered = points.groupBy("point").agg(F.sort_array(F.collect_list("near")).alias("near")).where(F.size("near") > 1)
    centre = F.col("near")[0]
    return (
        gathered.select(centre.alias("c"), F.explode("near").alias("o"))
        .where((F.col("c.bits") != F.col("o.bits")) & (F.col("c.away") + F.col("o.away") <= max_distance))
        .select(F.greatest("c.bits", "o.bits").alias("a"), F.least("c.bits", "o.bits").alias("b"))
        .union(pairs)
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row of ``documents``: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id that it reaches over links of at most ``max_distance`` bits.

    Null and empty texts have the fingerprint zero and are linked like any other. Rows with
    a null doc_id take part; a group of only such rows has a null component_id. Repeated
    rows stay, and other columns are ignored.
    """
    found = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = stored(connected_components(close_fingerprints(distinct.select("bits"), max_distance)), "roots")
    root = F.coalesce("root", "bits")
    grouped = distinct.join(roots, distinct["bits"] == roots["node"], "left").select("bits", "first_id", root.alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(grouped.join(smallest, "root").select("bits", "component_id"), "labels")
    return skew_join(found, labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex(F.col("l.bits")), 16, "0")).alias("fingerprint"), "component_id"
    )
