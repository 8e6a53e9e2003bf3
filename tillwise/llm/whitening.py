"""Whitening of embeddings with their leading principal components.

The components are the leading eigenvectors of the vectors' covariance, which is never built: a pass
over the table multiplies it with a few directions at once. Jacobi-Davidson steers the passes. It takes
the best approximations within a growing subspace (Rayleigh-Ritz), asks of each what is missing, by
solving the correction equation beside all approximations with a few steps of MINRES, and adds the
answers to the subspace. Components whose residual is down to rounding are locked and left alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.textarrays import documents, keep_table
from tillwise.llm.vectors import matrix, summed, whole_vectors

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Directions for each wanted component that the subspace starts with, and may grow to.
START, WIDEST = 2, 16
INNER_STEPS, INNER_GAIN = 5, 0.02
_RESULTS = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def minres(operator: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int, gain: float) -> np.ndarray:
    """Approximate solutions of operator(x) = wanted, column by column, for a symmetric operator. All columns share each
    call of the operator. Ends after ``steps`` calls, or once no column has more than ``gain`` of its residual left."""
    tiny = np.finfo(float).tiny
    size = np.linalg.norm(wanted, axis=0)
    direction, before = wanted / np.maximum(size, tiny), np.zeros_like(wanted)
    x, update, earlier = np.zeros_like(wanted), np.zeros_like(wanted), np.zeros_like(wanted)
    left, link = size.copy(), np.zeros_like(size)
    cos, sin, cos_before, sin_before = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        image = operator(direction)
        weight = np.sum(direction * image, axis=0)
        image = image - direction * weight - before * link
        next_link = np.linalg.norm(image, axis=0)
        pivot = cos * weight - cos_before * sin * link
        first = np.maximum(np.hypot(pivot, next_link), tiny)
        second = sin * weight + cos_before * cos * link
        third = sin_before * link
        update, earlier = (direction - earlier * third - update * second) / first, update
        cos_before, sin_before, cos, sin = cos, sin, pivot / first, next_link / first
        x += update * (cos * left)
        left = -sin * left
        before, direction, link = direction, image / np.maximum(next_link, tiny), next_link
        if np.all(np.abs(left) <= gain * size):
            break
    return x


def _new_directions(block: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """Orthonormal directions for what a block adds to the ``known`` ones."""
    known = np.hstack(known)
    block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        block = block - known @ (known.T @ block)
        turned, size, _ = np.linalg.svd(block, full_matrices=False)
        block = turned[:, size > 1e-10]
    return block


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors (as columns) of a symmetric matrix without negative
    eigenvalues, of which only the ``product`` with some columns is known. Residuals are down to double precision."""
    count = min(count, dimensions)
    start = np.random.default_rng(1).standard_normal((dimensions, min(dimensions, START * count)))
    basis = np.linalg.qr(start)[0]
    images = product(basis)
    locked, values = np.zeros((dimensions, 0)), np.zeros(0)
    best, stalled = np.inf, 0
    while True:
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        open = count - len(values)
        residual = images[:, :open] - basis[:, :open] * ritz[:open]
        residual -= locked @ (locked.T @ residual)
        size = np.linalg.norm(residual, axis=0)
        exact = 4 * np.sqrt(dimensions) * np.finfo(float).eps * max([*values, ritz[0], 0.0])
        # rounding in the passes can keep a residual just above the bound: then it stays where it is
        stalled, best = (0, size.max()) if size.max() < best / 2 else (stalled + 1, best)
        done = size <= (exact if stalled < 4 else 100 * exact)
        if done.any():
            done = np.append(done, np.zeros(basis.shape[1] - open, dtype=bool))
            locked, values = np.hstack([locked, basis[:, done]]), np.append(values, ritz[done])
            residual, ritz = residual[:, ~done[:open]], ritz[~done]
            basis, images = basis[:, ~done], images[:, ~done]
            best, stalled = np.inf, 0
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        if basis.shape[1] > WIDEST * count:
            basis, images = basis[:, :START * count], images[:, :START * count]
        shift = ritz[:residual.shape[1]]
        beside = np.hstack([locked, basis[:, :residual.shape[1]]])

        def correction(block: np.ndarray) -> np.ndarray:
            block = product(block) - block * shift
            return block - beside @ (beside.T @ block)

        step = minres(correction, -residual, INNER_STEPS, INNER_GAIN)
        added = _new_directions(np.hstack([step, residual]), locked, basis)
        if added.shape[1]:
            basis, images = np.hstack([basis, added]), np.hstack([images, product(added)])


def whiten(df: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to variance one.

    Entries c count as x = floor(1024 * c) + 100000, and rows without a usable vector are left out (see
    :func:`tillwise.llm.vectors.whole_vectors`). One row for each remaining row and component, from 1 by falling
    variance: ``id``, ``component``, ``n`` (vectors in all), ``deviation`` (the sum over dimensions of
    (n * x - sum of x) squared; null beyond 64 bits), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of ``whitened`` is from the identity). Components without variance have
    no rows, so a table of equal vectors gives none. Repeated rows count, and appear, as often as they occur.
    """
    rows = keep_table(whole_vectors(df, id, vector, SCALE, SHIFT), "vectors")
    kind = rows.schema["id"].dataType.simpleString()
    first = rows.select("x").first()
    if first is None:
        return rows.sparkSession.createDataFrame([], f"id {kind}, {_RESULTS}")
    width = len(first.x)
    *total, n = summed(rows.select("x"), lambda b: np.append(matrix(b).sum(axis=0), b.num_rows), (width + 1,), "long")
    total, n = np.array(total), int(n)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (matrix(batch) * n - total) / n

    def product(block: np.ndarray) -> np.ndarray:
        def partial(batch):
            x = centred(batch)
            return x.T @ (x @ block)
        return summed(rows.select("x"), partial, block.shape) / n

    variance = float(summed(rows.select("x"), lambda b: np.square(centred(b)).sum(keepdims=True).reshape(1), (1,))[0]) / n
    values, directions = leading_eigenpairs(product, width, components)
    kept = values > variance * width * np.finfo(float).eps
    values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)
    count = len(values)

    def spread(batch):
        w = centred(batch) @ scaled
        return w.T @ w

    error = float(np.abs(summed(rows.select("x"), spread, (count, count)) / n - np.eye(count)).max()) if count else 0.0

    def project(batches):
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            apart = matrix(batch) * n - total
            deviation = np.square(apart).sum(axis=1)
            beyond = np.square(apart.astype(float)).sum(axis=1) >= 2.0 ** 63
            whitened = (apart / n) @ scaled
            each = np.repeat(np.arange(batch.num_rows), count)
            size = len(each)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(size, n)), pa.array(deviation[each], mask=beyond[each]), pa.array(whitened.ravel()),
                pa.array(np.tile(values / variance, batch.num_rows)), pa.array(np.full(size, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"id {kind}, {_RESULTS}")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding whitened along the eight leading components."""
    return whiten(documents(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")
