"""Whitening of embeddings, fitted on exact sums of whole numbers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchwatch.llm.stored import stored
from merchwatch.llm.texts import extended, extended_schema

#: Vectors squared at once, and the size from which numbers leave 64-bit arithmetic so that their sums stay exact.
ROWS, LARGE = 4096, 1 << 24


@dataclass
class Whitening:
    """What n distinct vectors tell: the sum of each dimension, and the components by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """The centred vectors along each component, in units of its standard deviation."""
        return (x - np.array([s / self.n for s in self.sums])) @ self.vectors / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The squared distance of n times each vector from the sums, exact, or null where it exceeds 64 bits.

        Numbers are multiplied modulo 2**64, so a result that fits is right whatever overflowed before.
        """
        low = np.array([(s + 2**63) % 2**64 - 2**63 for s in self.sums], np.int64)
        exact = ((self.n * x - low) ** 2).sum(1)
        about = ((self.n * x.astype(float) - np.array(self.sums, float)) ** 2).sum(1)
        return pa.array(exact, pa.int64(), mask=about > 2.0**63 * (1 - 1e-9))


def whole_numbers(vectors: DataFrame, vector_col: str, steps: int) -> DataFrame:
    """The rows whose vector holds finite numbers only, and it in steps of 1/steps, rounded down, as __x__."""
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(vector_col) > 0)
    return vectors.where(F.coalesce(sound, F.lit(False))).withColumn("__x__", F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps)))


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum(fit: DataFrame, part, kind: str) -> list:
    """Add up what part makes of all vectors; it maps a matrix to a row of numbers.

    Each task sends one total for each place of that row, and so many numbers reach the driver.
    """

    def add(batches):
        total = None
        for batch in batches:
            for first in range(0, len(batch), ROWS):
                more = part(matrix(batch.column("__x__").slice(first, ROWS))).astype(object)
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(len(total)), pa.int32()), "part": pa.array([str(t) for t in total])})

    parts = fit.mapInArrow(add, "place int, part string")
    return [r["total"] for r in parts.groupBy("place").agg(F.sum(F.col("part").cast(kind)).alias("total")).orderBy("place").collect()]


def _wide(x: np.ndarray) -> np.ndarray:
    return x.astype(object) if x.max() >= LARGE or x.min() <= -LARGE else x


def fit_whitening(fit: DataFrame, most: int) -> Whitening | None:
    """Fit on the whole-number vectors __x__ of a stored table, all of one length; None without any.

    The covariance of two dimensions follows from three variances: half of what the variance of their sum exceeds theirs
    by. So only squares are added up, of every dimension and of every sum of two, after the whole number nearest to the mean
    has been taken off. What it leaves of the mean is taken off the totals. All this is exact; only the quotients are rounded.
    Components whose variance is zero, or so small that it is rounding, are left out.
    """
    n = fit.count()
    if not n:
        return None
    sums = [int(s) for s in _sum(fit, lambda x: _wide(x).sum(0), "decimal(38,0)")]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], object)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    size = len(sums)

    def squares(x: np.ndarray) -> np.ndarray:
        x = _wide((_wide(x) - centre).astype(object if abs(centre).max() >= LARGE or x.dtype == object else np.int64))
        both = (x[:, i : i + 1] + x[:, i + 1 :] for i in range(size - 1))
        return np.concatenate([(x * x).sum(0), *((b * b).sum(0) for b in both)])

    totals = [int(t) for t in _sum(fit, squares, "decimal(38,0)")]
    own = [n * t - r * r for t, r in zip(totals, rest, strict=False)]
    covariance = np.diag([v / n**2 for v in own])
    for i, j, t in zip(*np.triu_indices(size, 1), totals[size:], strict=True):
        covariance[i, j] = covariance[j, i] = (n * t - (rest[i] + rest[j]) ** 2 - own[i] - own[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > 1e-13 * size * max(values.max(), 0)]
    return Whitening(n, sums, values[order], vectors[:, order], values[order] / covariance.trace())


def identity_error(fit: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, over the vectors fitted on."""
    count = len(fitted.variances)

    def products(x: np.ndarray) -> np.ndarray:
        w = fitted.whitened(x)
        return np.concatenate((w.sum(0), (w.T @ w).reshape(-1)))

    total = np.array(_sum(fit, products, "double")) / fitted.n
    mean, square = total[:count], total[count:].reshape(count, count)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(count)).max())


def whiten(vectors: DataFrame, keep: list[str] = ("vec_id",), vector_col: str = "embedding", components: int = 4, steps: int = 256) -> DataFrame:
    """Whitened coordinates of all vectors, fitted on each distinct vector once, so that copies don't weigh more.

    Vectors count in whole steps of 1/steps, rounded down; a number beyond 64 bits counts as the nearest that fits.
    Returns, for each row with a sound vector and each of the first components, the columns in keep, component (from 1, by
    falling variance), n (distinct vectors), deviation (squared distance of n times the vector from the sum of all; null
    beyond 64 bits), whitened, explained (the component's share of all variance) and identity_error (see there).

    Vectors that are null or empty, or hold a null or a non-finite number, are left out, and so are those that don't have
    the commonest length (of equally common ones the greatest). Rows with null or repeated ids are rows as any other. Where
    the vectors vary in fewer directions than components asks for, the rest has no rows; an empty table, or equal vectors
    only, give an empty result. A kept column named as a result is replaced by it.
    """
    keep = list(keep)
    rows = whole_numbers(vectors.select(*(f"`{k}`" for k in keep), vectors[vector_col].alias("__v__")), "__v__", steps).drop("__v__")
    fit = stored(rows.select("__x__").distinct(), "distinct-vectors")
    common = fit.groupBy(F.size("__x__").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    same = F.size("__x__") == (common["size"] if common else 0)
    fitted = fit_whitening(fit.where(same), components)
    schema = extended_schema(vectors, keep, "component int, n long, deviation long, whitened double, explained double, identity_error double")
    if fitted is None or not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error, count = identity_error(fit.where(same), fitted), len(fitted.variances)

    def project(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("__x__"))
            each = pa.array(np.repeat(np.arange(len(x)), count))
            more = {
                "component": pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(each), fitted.n), pa.int64()),
                "deviation": fitted.deviation(x).take(each),
                "whitened": pa.array(fitted.whitened(x).reshape(-1)),
                "explained": pa.array(np.tile(fitted.explained, len(x))),
                "identity_error": pa.array(np.full(len(each), error)),
            }
            yield extended(pa.RecordBatch.from_pydict({k: batch.column(k).take(each) for k in keep}), keep, more)

    return rows.where(same).mapInArrow(project, schema)
