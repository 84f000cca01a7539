"""Whitening of embeddings: centred, turned onto their principal components, at unit variance.

Spark sums the covariance over partitions. Its eigenvectors come from spectral divide and
conquer: the polar factor of the covariance shifted by its mean eigenvalue tells the larger
eigenvalues from the smaller ones, which splits the space in two, and each part is split in the
same way until it has one eigenvalue. The polar factor is found by dynamically weighted Halley
steps with QR decompositions (QDWH). The resulting matrix is broadcast, and rows are whitened
where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.storage import stored

#: Steps per unit of an embedding's entries.
SCALE = 256
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a square matrix ``a``; for a symmetric
    one, the matrix with its eigenvectors and the signs of its eigenvalues.

    Every step maps the singular values, which lie in [low, 1], closer to 1. ``low`` starts from
    what double precision can tell from zero, so six steps or so suffice for any matrix.
    """
    n = len(a)
    x, low, eye = a / np.linalg.norm(a), EPS, np.eye(n)
    for _ in range(30):
        t = (4 * (1 - low**2) / low**4) ** (1 / 3)
        weight = np.sqrt(1 + t) + np.sqrt(8 - 4 * t + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + t))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        after = b / c * x + (weight - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        low = min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        moved, x = np.linalg.norm(after - x), after
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Orthonormal bases of the eigenvectors of ``a`` above and below ``shift``, and how far they
    are from being invariant."""
    n = len(a)
    above = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
    rank = min(n - 1, max(1, round(np.trace(above))))
    basis = np.random.default_rng(n).standard_normal((n, n))
    for _ in range(2):
        basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :rank], basis[:, rank:] - above @ basis[:, rank:]]))
    high, low = basis[:, :rank], basis[:, rank:]
    return high, low, float(np.linalg.norm(high.T @ a @ low))


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    size = np.linalg.norm(a)

    def solve(part: np.ndarray) -> np.ndarray:
        n = len(part)
        mean = np.trace(part) / n
        spread = np.linalg.norm(part - mean * np.eye(n))
        if n == 1 or spread <= n * EPS * size:  # one eigenvalue: all directions are alike
            return np.eye(n)
        # the mean lies between the extremes; other shifts are for an eigenvalue right at the mean
        tries = (_split(part, mean + step * spread / n) for step in (0, 0.3, -0.3, 0.1, -0.1, 0.7, -0.7))
        high, low, best = None, None, np.inf
        for one, other, error in tries:
            if error < best:
                high, low, best = one, other, error
            if best <= 10 * n * EPS * size:
                break
        halves = [side @ solve((m := side.T @ part @ side) / 2 + m.T / 2) for side in (high, low)]
        return np.hstack(halves)

    vectors, _ = np.linalg.qr(solve((a + a.T) / 2))
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_steps(embeddings: DataFrame) -> DataFrame:
    """Per row of ``embeddings`` with a usable vector: vec_id and ``x``, its entries times ``SCALE``
    as whole numbers, rounded down."""
    entry = F.col("embedding")
    broken = F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    x = F.transform(entry, lambda c: F.floor(c.cast("double") * SCALE))
    return embeddings.where(entry.isNotNull() & ~broken).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _covariance(vectors: DataFrame, mean: np.ndarray, turn: np.ndarray, n: int) -> np.ndarray:
    """The covariance of ``(x - mean) @ turn`` over ``vectors``. Each task sums its own rows; what
    is shuffled is one small matrix per task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((turn.shape[1],) * 2)
        for batch in batches:
            centred = (_matrix(batch.column(0), len(mean)) - mean) @ turn
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist(), pa.list_(pa.float64()))], ["i", "sums"])

    rows = vectors.select("x").mapInArrow(work, "i long, sums array<double>")
    sums = rows.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("i").collect()
    return np.array([r["sums"] for r in sums]) / n


@dataclass(frozen=True)
class Whitening:
    """What whitens vectors: fit on ``n`` different ones with the sums ``sums`` per dimension."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    explained: np.ndarray
    turn: np.ndarray
    identity_error: float | None


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on each different vector of ``vectors`` (column ``x``) once; None if there is none.

    Only the first ``components`` components are kept, by default all. One without variance has
    a zero column in ``turn``. The driver receives sums per dimension, never rows.
    """
    fit = stored(vectors.select("x").distinct(), "different-vectors")
    sums = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], tuple(int(r["s"]) for r in sums)
    mean = np.array([s / n for s in totals])
    covariance = _covariance(fit, mean, np.eye(len(mean)), n)
    values, directions = principal_components(covariance)
    values, directions = values[:components], directions[:, :components]
    total = np.trace(covariance)
    real = values > len(mean) * EPS * total
    turn = np.where(real, directions / np.sqrt(np.where(real, values, 1)), 0)
    error = np.abs(_covariance(fit, mean, turn[:, real], n) - np.eye(real.sum())).max() if real.any() else None
    return Whitening(n, totals, np.where(real, values, 0), np.where(real, values, 0) / (total or 1), turn, error if error is None else float(error))


def _deviations(x: np.ndarray, n: int, sums: tuple[int, ...]) -> list[int | None]:
    """Per row the exact sum of ``(n * x - sums) ** 2``, None beyond 64 bits."""
    largest = n * float(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums))
    if largest**2 * len(sums) < 2**62:
        return ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
    exact = (sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x.tolist())
    return [d if d < 2**63 else None for d in exact]


def whiten(embeddings: DataFrame, components: int | None = None) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding) and component, the first being 1: ``whitened``, the
    share of the variance that the component explains, the row's ``deviation`` from the mean, the
    number ``n`` of different vectors, and ``identity_error``, how far the covariance of the
    whitened different vectors is from the identity.

    Rows whose vector is null or empty, or holds null or non-finite entries, are left out, and so
    are vectors that are not of the commonest length (the longer one on a tie). Repeated rows give
    repeated results and count once in the fit. A component without variance has a null
    ``whitened``. Other columns are ignored; a table without vectors gives no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = whole_steps(embeddings)
    widths = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = widths["width"]
    rows = rows.where(F.size("x") == width)
    shared = embeddings.sparkSession.sparkContext.broadcast(fit_whitening(rows, components))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        k = len(fit.explained)
        mean = np.array([s / fit.n for s in fit.sums])
        for batch in batches:
            x = _matrix(batch.column(1), width)
            white = ((x - mean) @ fit.turn).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(white), fit.n)),
                pa.array([d for d in _deviations(x, fit.n, fit.sums) for _ in range(k)], pa.int64()),
                pa.array(white, mask=np.tile(fit.values == 0, len(x))),
                pa.array(np.tile(fit.explained, len(x))),
                pa.array([fit.identity_error] * len(white), pa.float64()),
            ], schema.replace(",", "").split()[::2])

    return rows.mapInArrow(work, schema)
