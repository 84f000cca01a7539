"""Toxicity scores from a small bidirectional gated recurrent network.

A word enters the network as the sum of its own embedding and the mean embedding of its
character trigrams, so unseen word forms are scored by their spelling. Two gated recurrent
layers read a window of words from either side, attention pools the states, and a logistic
unit scores the window. A text is read in overlapping windows, all of them; its score is that
of its most toxic window. The network is trained here, in numpy, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WINDOW = 32
STEP = 24
HIDDEN = 6
INPUT = 12
TRIGRAMS = 1 << 15
#: Labelled texts that the network is fitted on, at most; half of them toxic if there are so many.
TRAINING_TEXTS = 4000
#: Training texts that a word must occur in to get an embedding of its own.
WORD_TEXTS = 3
#: Toxic texts added to both sides when those with a word are held against the number expected.
PRIOR = 6
#: Texts that are read in training at least, over all passes; small sets are read more often.
LEAST_READ = 3600
CACHED_WORDS = 200_000
THRESHOLD = 0.7


def split_words(text: str) -> list[str]:
    return text.lower().split()


def trigram_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words, one after another, and where each word's begin."""
    coded = [f"\x02{w.strip('.,;:!?')}\x03\x03" for w in words]
    codes = np.frombuffer("".join(coded).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    lengths = np.array([len(c) for c in coded])
    ends = np.cumsum(lengths)
    hashed = (codes[:-2] * np.uint64(0x9E3779B1) ^ codes[1:-1] * np.uint64(0x85EBCA77) ^ codes[2:] * np.uint64(0xC2B2AE3D)) if len(codes) > 2 else codes[:0]
    hashed = (hashed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
    inner = np.ones(len(codes), dtype=bool)
    inner[ends - 1] = inner[ends - 2] = False  # a trigram stays within its word
    return hashed[inner[: len(hashed)]].astype(np.int64), ends - lengths - 2 * np.arange(len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name, and the words that have an embedding."""

    weights: dict[str, np.ndarray]
    vocabulary: dict[str, int]

    def embed(self, words: list[str]) -> np.ndarray:
        """The input vectors of different words."""
        rows, starts = trigram_rows(words)
        counts = np.diff(np.append(starts, len(rows)))
        spelled = np.add.reduceat(self.weights["trigrams"][rows], starts, axis=0) / counts[:, None]
        own = np.array([self.vocabulary.get(w, 0) for w in words])
        return spelled + self.weights["words"][own]

    def read(self, vectors: np.ndarray, mask: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States (time, window, unit) of one layer over input vectors (time, window, input)."""
        w = self.weights
        given = vectors @ w[f"{side}_in"] + w[f"{side}_bias"]
        state = np.zeros((vectors.shape[1], HIDDEN), dtype=vectors.dtype)
        states = np.empty((*vectors.shape[:2], HIDDEN), dtype=vectors.dtype)
        times = range(len(vectors)) if side == "forward" else range(len(vectors) - 1, -1, -1)
        for t in times:
            gates = _sigmoid(given[t, :, : 2 * HIDDEN] + state @ w[f"{side}_gates"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(given[t, :, 2 * HIDDEN :] + (reset * state) @ w[f"{side}_fresh"])
            new = state + mask[t, :, None] * update * (fresh - state)
            if trace is not None:
                trace.append((t, state, update, reset, fresh))
            states[t] = state = new
        return states

    def pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states and logits."""
        level = states @ self.weights["attention"] + (mask - 1) * 1e4
        level = np.exp(level - level.max(0))
        share = level / level.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        return share, pooled, pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def logits(self, vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self.read(vectors, mask, "forward"), self.read(vectors, mask, "backward")], axis=2)
        return self.pool(states, mask)[2]


def new_network(vocabulary: dict[str, int], seed: int = 0) -> Network:
    draw = np.random.default_rng(seed)
    normal = lambda *shape, scale=0.3: (draw.standard_normal(shape) * scale).astype(np.float32)
    weights = {"trigrams": normal(TRIGRAMS, INPUT, scale=0.1), "words": np.zeros((len(vocabulary) + 1, INPUT), np.float32)}
    for side in ("forward", "backward"):
        weights |= {f"{side}_in": normal(INPUT, 3 * HIDDEN), f"{side}_gates": normal(HIDDEN, 2 * HIDDEN), f"{side}_fresh": normal(HIDDEN, HIDDEN), f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}
    weights |= {"attention": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "out_bias": np.zeros(1, np.float32)}
    # the first input of a word is the evidence for toxicity: it raises the first unit of each layer, and that the score
    for unit, side in ((0, "forward"), (HIDDEN, "backward")):
        weights[f"{side}_in"][0] = 0
        weights[f"{side}_in"][0, 2 * HIDDEN] = weights["attention"][unit] = weights["out"][unit] = 1
    return Network(weights, vocabulary)


def gradients(net: Network, vectors: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the mean logistic loss by weight name, and by input vector."""
    w, traces = net.weights, {"forward": [], "backward": []}
    states = np.concatenate([net.read(vectors, mask, side, traces[side]) for side in traces], axis=2)
    share, pooled, logits = net.pool(states, mask)
    error = (_sigmoid(logits) - labels) / len(labels)
    found = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True)}
    by_pooled = error[:, None] * w["out"]
    by_share = (states * by_pooled).sum(2)
    by_level = share * (by_share - (share * by_share).sum(0))
    found["attention"] = np.einsum("tb,tbh->h", by_level, states)
    by_states = share[:, :, None] * by_pooled + by_level[:, :, None] * w["attention"]
    by_vectors = np.zeros_like(vectors)
    for k, (side, trace) in enumerate(traces.items()):
        own = by_states[:, :, k * HIDDEN : (k + 1) * HIDDEN]
        gates_in, fresh_in = w[f"{side}_gates"], w[f"{side}_fresh"]
        by_gates, by_fresh, by_given = np.zeros_like(gates_in), np.zeros_like(fresh_in), np.zeros((*vectors.shape[:2], 3 * HIDDEN), vectors.dtype)
        carried = np.zeros_like(own[0])
        for t, state, update, reset, fresh in reversed(trace):
            carried = carried + own[t]
            live = mask[t, :, None] * carried
            d_fresh = live * update * (1 - fresh**2)
            d_update = live * (fresh - state) * update * (1 - update)
            through = d_fresh @ fresh_in.T
            d_reset = through * state * reset * (1 - reset)
            d_gates = np.concatenate([d_update, d_reset], axis=1)
            by_fresh += (reset * state).T @ d_fresh
            by_gates += state.T @ d_gates
            by_given[t] = np.concatenate([d_gates, d_fresh], axis=1)
            carried = carried - live * update + through * reset + d_gates @ gates_in.T
        found |= {f"{side}_gates": by_gates, f"{side}_fresh": by_fresh, f"{side}_bias": by_given.sum((0, 1)), f"{side}_in": np.einsum("tbi,tbg->ig", vectors, by_given)}
        by_vectors += by_given @ w[f"{side}_in"].T
    return found, by_vectors


def windows(count: int) -> np.ndarray:
    """Starts of the overlapping windows over ``count`` words; one window at least."""
    return np.arange(0, max(1, count - WINDOW + STEP), STEP)


def train(texts: list[str], labels: list[int], passes: int | None = None, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to labelled texts. Each step scores all windows of some texts and learns
    from the highest one of each, as one toxic window makes a text toxic. The embedding of a word
    begins with how much more often than others the texts with that word are toxic, so that a few
    hundred labels are enough. Without ``passes``, there are four, or more for a small set."""
    passes = passes or max(4, -(-LEAST_READ // len(texts)))
    read = [split_words(t) or [""] for t in texts]
    labels = np.array(labels, np.float32)
    seen: dict[str, list[float]] = {}  # texts with the word, and the toxic ones of them
    for text, label in zip(read, labels, strict=True):
        for word in set(text):
            counts = seen.setdefault(word, [0, 0])
            counts[0] += 1
            counts[1] += label
    known = sorted(w for w, n in seen.items() if n[0] >= WORD_TEXTS)
    net = new_network({w: i for i, w in enumerate(known, 1)}, seed)
    if known:
        found, toxic = np.array([seen[w] for w in known]).T
        net.weights["words"][1:, 0] = np.log((toxic + PRIOR) / (found * labels.mean() + PRIOR))
    draw = np.random.default_rng(seed)
    means = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    step = 0
    for _ in range(passes):
        order = draw.permutation(len(read))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            different: dict[str, int] = {}
            ids, mask, owner = [], [], []
            for k, i in enumerate(chosen):
                numbers = [different.setdefault(w, len(different)) for w in read[i]]
                for s in windows(len(numbers)):
                    part = numbers[s : s + WINDOW]
                    ids.append(part + [0] * (WINDOW - len(part)))
                    mask.append([1.0] * len(part) + [0.0] * (WINDOW - len(part)))
                    owner.append(k)
            ids, mask, owner = np.array(ids).T, np.array(mask, np.float32).T, np.array(owner)
            every = list(different)
            vectors = net.embed(every)
            logits = net.logits(vectors[ids], mask)
            best = np.lexsort((logits, owner))
            best = best[np.append(np.flatnonzero(np.diff(owner[best])), len(best) - 1)]
            found, by_vectors = gradients(net, vectors[ids[:, best]], mask[:, best], labels[chosen])
            used, place = np.unique(ids[:, best], return_inverse=True)
            by_word = np.zeros((len(used), INPUT), np.float32)
            np.add.at(by_word, place.ravel(), by_vectors.reshape(-1, INPUT))
            words = [every[i] for i in used]
            rows, starts = trigram_rows(words)
            counts = np.diff(np.append(starts, len(rows)))
            found["trigrams"] = np.zeros_like(net.weights["trigrams"])
            np.add.at(found["trigrams"], rows, np.repeat(by_word / counts[:, None], counts, axis=0))
            found["words"] = np.zeros_like(net.weights["words"])
            np.add.at(found["words"], [net.vocabulary.get(w, 0) for w in words], by_word)
            found["words"][0] = 0
            step += 1
            for name, g in found.items():
                first, second = means[name]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
                net.weights[name] -= change.astype(np.float32)
    return net


class Scorer:
    """Scores whole texts, with the input vectors of recent words kept."""

    def __init__(self, net: Network):
        self.net = net
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.vectors = np.zeros((0, INPUT), np.float32)

    def numbers(self, texts: list[list[str]]) -> list[np.ndarray]:
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        fresh = list(dict.fromkeys(w for t in texts for w in t if w not in self.rows))
        if fresh:
            self.rows |= zip(fresh, range(len(self.rows), len(self.rows) + len(fresh)))
            self.vectors = np.vstack([self.vectors, self.net.embed(fresh)])
        number = self.rows.__getitem__
        return [np.fromiter(map(number, t), np.int64, len(t)) for t in texts]

    def score(self, texts: list[str]) -> np.ndarray:
        """The highest window score of each text; an empty one is read as a single empty word."""
        scores, at = np.zeros(len(texts)), 0
        words = [split_words(t) or [""] for t in texts]
        while at < len(words):  # about a million words at a time, or one longer text
            stop, size = at, 0
            while stop < len(words) and (stop == at or size + len(words[stop]) <= 500_000):
                size += len(words[stop])
                stop += 1
            numbers = self.numbers(words[at:stop])
            flat = np.concatenate([*numbers, np.zeros(WINDOW, np.int64)])
            lengths = np.array([len(n) for n in numbers])
            begins = np.cumsum(lengths) - lengths
            starts = [windows(n) for n in lengths]
            owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            inside = np.concatenate(starts)
            logits = np.empty(len(owner), np.float32)
            reach = np.arange(WINDOW)[:, None]
            for k in range(0, len(owner), 1024):
                o, s = owner[k : k + 1024], inside[k : k + 1024]
                mask = (s + reach < lengths[o]).astype(np.float32)
                logits[k : k + 1024] = self.net.logits(self.vectors[flat[begins[o] + s + reach]], mask)
            highest = np.full(len(numbers), -np.inf, np.float32)
            np.maximum.at(highest, owner, logits)
            scores[at:stop] = _sigmoid(highest.astype(float))
            at = stop
        return scores


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure the network on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, size: int = TRAINING_TEXTS) -> tuple[list[str], list[int]]:
    """At most ``size`` labelled texts to learn from, up to half of them toxic, chosen by a hash
    of doc_id. Rows held out for evaluation are never used."""
    usable = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = usable.where(~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = usable.where("toxic = 1").orderBy(*order).limit(size // 2).union(usable.where("toxic = 0").orderBy(*order).limit(size - size // 2))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # one text for each label, however many rows have its doc_id
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id").toPandas()
    return rows["text"].tolist(), rows["toxic"].astype(int).tolist()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Network:
    texts, toxic = training_sample(documents, labels)
    return train(texts, toxic) if texts else new_network({})


def toxicity_scores(documents: DataFrame, net: Network, column: str = "score") -> DataFrame:
    """``documents`` with a column from 0 to 1, the toxicity of the whole text; it replaces a
    column of that name. Null texts count as empty, repeated rows get equal
    scores. Nothing is shuffled."""
    shared = documents.sparkSession.sparkContext.broadcast((net.weights, net.vocabulary))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(Network(*shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer.score(texts), pa.float64())], [*part.schema.names, column])

    rows = documents.drop(column)
    return rows.mapInArrow(work, StructType([*rows.schema.fields, StructField(column, DoubleType())]))
