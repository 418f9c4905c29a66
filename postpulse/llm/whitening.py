"""Whitening of embedding vectors from exact sums of squares.

Variances alone give all covariances: the variance of the sum of two dimensions is that
of both and twice their covariance.  So tasks add up squares of centred whole numbers, for
every dimension and every sum of two, and only these totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.staging import stage

COMPONENTS = 16
#: Vectors summed up at once: they bound the table of sums of two dimensions.
BLOCK = 1024
#: Share of the greatest eigenvalue below which a direction has no variance to speak of.
FLAT = 1e-12
LONGEST = 2**63 - 1

TOTALS = "size int, n long, first int, second int, total decimal(38,0)"
WHITE = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def whole_numbers(vector: Column, factor: int, shift: int = 0) -> Column:
    """Components as long: ``floor(factor * x) + shift``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + F.lit(shift).cast("long"))


class Fit(NamedTuple):
    """Count and sums of the vectors fitted, and the directions that whiten them.

    ``axes`` has a column for each component, scaled to variance 1, and ``explained``
    its share of the whole variance.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times the distance of vectors from the mean, exact."""
        greatest = self.n * (int(np.abs(vectors).max(initial=0)) + 1)
        if greatest >= 2**62:
            vectors = vectors.astype(object)
        return vectors * self.n - self.sums.astype(vectors.dtype)

    def project(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations.astype(np.float64) / self.n) @ self.axes


def by_size(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
    """Vectors as blocks of rows of one size, with their ids if there are any."""
    for batch in batches:
        for size, own in batch.groupby(batch["numbers"].map(len)):
            for start in range(0, len(own), BLOCK):
                part = own.iloc[start : start + BLOCK]
                ids = part["vec_id"].to_numpy() if "vec_id" in part else None
                yield int(size), np.stack(part["numbers"].to_list()).astype(np.int64), ids


def exact_sum(values: np.ndarray) -> np.ndarray:
    """Column sums of whole numbers, beyond the range of long too."""
    greatest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return (values if greatest * len(values) < LONGEST else values.astype(object)).sum(axis=0)


def squares(values: np.ndarray) -> np.ndarray:
    greatest = max(int(values.max(initial=0)), -int(values.min(initial=0)))
    return exact_sum((values if greatest**2 < LONGEST else values.astype(object)) ** 2)


def totals(vectors: DataFrame, measure) -> dict[int, tuple[int, dict[tuple[int, int], int]]]:
    """Sums over all vectors of one size of what ``measure`` gives for a block.

    ``measure`` takes a size and a block and yields dimension, second dimension and
    their sums.  A size has as many totals as it has pairs of dimensions, whatever the
    number of vectors.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list] = {}
        for size, block, _ in by_size(batches):
            found = [(first, second, np.asarray(total, object)) for first, second, total in measure(size, block)]
            known = sums.setdefault(size, [0, [0] * len(found), found])
            known[0] += len(block)
            known[1] = [a + total for a, (_, _, total) in zip(known[1], found)]
        for size, (n, added, found) in sums.items():
            first = np.concatenate([first for first, _, _ in found])
            yield pd.DataFrame({
                "size": size, "n": n, "first": first, "second": np.concatenate([second for _, second, _ in found]),
                "total": [Decimal(int(t)) for t in np.concatenate(added)],
            })

    summed = vectors.select("numbers").mapInPandas(add_up, TOTALS).groupBy("size", "first", "second")
    result: dict[int, tuple[int, dict]] = {}
    for r in summed.agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,0)").alias("total")).collect():
        result.setdefault(r["size"], (r["n"], {}))[1][r["first"], r["second"]] = int(r["total"])
    return result


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Fit]:
    """Whitening directions for every size of vector in ``numbers array<long>``."""

    def sums(size: int, block: np.ndarray):
        yield np.arange(size), np.full(size, -1), exact_sum(block)

    summed = {
        size: (n, np.array([total[i, -1] for i in range(size)], object)) for size, (n, total) in totals(vectors, sums).items()
    }
    middles = {size: np.array([int(round(t / n)) for t in total], np.int64) for size, (n, total) in summed.items()}

    def spreads(size: int, block: np.ndarray):
        centred = block - middles[size]
        yield np.arange(size), np.full(size, -1), squares(centred)
        for i in range(size - 1):
            yield np.full(size - i - 1, i), np.arange(i + 1, size), squares(centred[:, i + 1 :] + centred[:, i : i + 1])

    fits = {}
    for size, (n, total) in totals(vectors, spreads).items():
        sums_of = summed[size][1]
        rest = [int(s) - n * int(m) for s, m in zip(sums_of, middles[size])]
        # n * n times each variance, a whole number.
        own = [n * total[i, -1] - rest[i] ** 2 for i in range(size)]
        covariance = np.zeros((size, size))
        for i in range(size):
            covariance[i, i] = own[i] / n**2
            for j in range(i + 1, size):
                both = n * total[i, j] - (rest[i] + rest[j]) ** 2
                covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        used = values > FLAT * max(values[0], 0) if size else values > 0
        whole = sum(own) / n**2
        fits[size] = Fit(n, sums_of, axes[:, used] / np.sqrt(values[used]), values[used] / whole)
    return fits


def identity_error(vectors: DataFrame, fits: dict[int, Fit]) -> float:
    """Greatest difference between the covariance of the whitened vectors and the identity."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for size, block, _ in by_size(batches):
            white = fits[size].project(fits[size].deviations(block))
            sums[size] = sums.get(size, 0) + white.T @ white
        for size, total in sums.items():
            first, second = np.indices(total.shape)
            yield pd.DataFrame({"size": size, "first": first.ravel(), "second": second.ravel(), "total": total.ravel()})

    summed = vectors.select("numbers").mapInPandas(products, "size int, first int, second int, total double")
    rows = summed.groupBy("size", "first", "second").agg(F.sum("total").alias("total")).collect()
    return max((abs(r.total / fits[r["size"]].n - (r["first"] == r["second"])) for r in rows), default=0.0)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the directions of greatest variance, each scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``numbers array<long>``; null vectors and vectors that
    hold a null take no part.  Equal vectors count once in the fit, so copies don't bend
    it, but every row with an id is projected.  Vectors of different sizes are fitted apart; directions
    without variance are left out.  Returns, for every row and component (from 1, by falling
    variance), ``vec_id``, ``component``, the number ``n`` of vectors fitted, ``deviation``
    (the squared distance from the mean times ``n * n``, which ends at the greatest long),
    ``whitened``, the share of variance ``explained`` and the ``identity_error`` of the whole
    fit.  Other columns are left out.
    """
    usable = vectors.where("numbers is not null and size(numbers) > 0 and not exists(numbers, x -> x is null)")
    single = stage(usable.select("numbers").distinct(), "whitening-fit")
    fits = fit(single, components)
    error = identity_error(single, fits)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, block, ids in by_size(batches):
            own = fits[size]
            deviations, used = own.deviations(block), own.axes.shape[1]
            greatest = int(np.abs(deviations).max())
            exact = deviations if greatest**2 * size < LONGEST else deviations.astype(object)
            distance = np.minimum((exact**2).sum(axis=1), LONGEST).astype(np.int64)
            yield pd.DataFrame({
                "vec_id": np.repeat(ids, used), "component": np.tile(np.arange(1, used + 1), len(block)), "n": own.n,
                "deviation": np.repeat(distance, used), "whitened": own.project(deviations).ravel(),
                "explained": np.tile(own.explained, len(block)),
            })

    named = usable.where("vec_id is not null").select("vec_id", "numbers")
    return named.mapInPandas(project, WHITE).withColumn("identity_error", F.lit(error))
