"""Whitening of embeddings from exact, bit-sliced covariances.

Whitened vectors have uncorrelated components of variance 1.  The covariance that
this takes is counted in whole numbers:

* Every entry becomes a number of fixed steps.  Each dimension is shifted to start
  at 0, and its numbers are cut into bit planes.  One plane holds one bit of every
  row, packed into bytes.
* The sum of products of two dimensions is the sum over their planes of the bits
  that both have set, each count weighted with the planes' place values.
* Tasks count their own rows; Spark adds the counts.  Only one number for each pair
  of dimensions reaches the driver, whatever the number of rows.  There the sums are
  centred as integers, so nothing is rounded before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 64  # whole numbers per unit
OFFSET = 1_000_000
COMPONENTS = 32
ROWS_SLICED = 8192  # rows whose planes are compared at a time
FLAT = 1e-12  # a component with less than this share of the variance has none


@dataclass(frozen=True)
class Whitening:
    """What turns a vector of whole numbers into whitened components."""
    n: int
    sums: list[int]          # of each dimension
    components: np.ndarray   # one unit vector per column, by falling variance
    variances: np.ndarray
    explained: np.ndarray    # share of the total variance


def countable(c: Column) -> Column:
    """True for a number whose steps fit 64 bits; false for NaN and infinity, null for null."""
    return F.abs(c.cast("double")) < 2.0 ** 56


def whole_numbers(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.when(countable(c), F.floor(STEPS * c.cast("double")).cast("long") + OFFSET))


def usable(vector: Column) -> Column:
    """True for a vector that is there and holds countable numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(countable(c), F.lit(False))), F.lit(False))


def _planes(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of non-negative numbers: (dimension * bit, packed rows) as 64-bit words."""
    rows, dims = shifted.shape
    planes = (shifted.T[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    packed = np.packbits(planes.astype(np.uint8).reshape(dims * bits, rows), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def cross_products(shifted: np.ndarray, bits: int) -> np.ndarray:
    """Exact sums of products of all pairs of dimensions, as Python integers."""
    dims = shifted.shape[1]
    planes = _planes(shifted, bits)
    weights = np.array([1 << k for k in range(bits)], object)
    total = np.zeros((dims, dims), object)
    for a in range(dims):
        own = planes[a * bits:(a + 1) * bits]
        both = np.zeros((bits, len(planes) - a * bits), np.int64)
        for k in range(bits):
            both[k] = np.bitwise_count(own[k] & planes[a * bits:]).sum(axis=1)
        total[a, a:] = (weights @ both.astype(object)).reshape(dims - a, bits) @ weights
    return np.triu(total) + np.triu(total, 1).T


def fit(numbers: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``numbers`` (``x``, arrays of whole numbers); None if there are no rows."""
    ranges = numbers.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(
        F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s"), F.min("x").alias("low"), F.max("x").alias("high"))
    found = {r["i"]: r for r in ranges.collect()}
    if not found:
        return None
    dims, n = len(found), found[0]["n"]
    low = np.array([found[i]["low"] for i in range(dims)])
    bits = max(max(int(r["high"]) - int(r["low"]) for r in found.values()).bit_length(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims), object)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dims) - low
            for first in range(0, len(x), ROWS_SLICED):
                total += cross_products(x[first:first + ROWS_SLICED], bits)
        i, j = np.triu_indices(dims)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([str(v) for v in total[i, j]])], ["i", "j", "s"])

    sums = numbers.select("x").mapInArrow(count, "i int, j int, s string").groupBy("i", "j").agg(
        F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    shifted = np.array([int(found[i]["s"]) - n * int(found[i]["low"]) for i in range(dims)], object)
    products = np.zeros((dims, dims), object)
    for r in sums:
        products[r["i"], r["j"]] = products[r["j"], r["i"]] = int(r["s"])
    covariance = ((n * products - np.outer(shifted, shifted)) / (n * n)).astype(float)
    variances, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    order = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > FLAT * trace]
    return Whitening(n, [int(found[i]["s"]) for i in range(dims)], vectors[:, order], variances[order],
                     variances[order] / trace if trace else variances[order])


def _projected(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """Each row's exact ``n * x - sum`` and its whitened components."""
    centred = x.astype(object) * model.n - np.array(model.sums, object) if _wide(x, model) else x * model.n - np.array(model.sums)
    return centred, (centred.astype(float) / model.n) @ model.components / np.sqrt(model.variances)


def _wide(x: np.ndarray, model: Whitening) -> bool:
    """Whether squares of centred numbers may pass 64 bits."""
    mean = [s / model.n for s in model.sums]
    reach = float(np.abs(x - np.array(mean)).max(initial=0)) + 1
    return (reach * model.n) ** 2 * x.shape[1] >= 2 ** 62 or float(np.abs(x).max(initial=0)) * model.n >= 2 ** 62


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of ``vectors`` (``vec_id``, ``vector``), one row for each vector and component.

    Rows whose vector is null, empty or holds a null or a number that isn't finite (or
    beyond 2^56, where steps no longer fit 64 bits) are left out, and so are vectors without the most frequent length (of equally
    frequent ones, the longest), since they can't be compared.  Equal rows count
    each.  Components are numbered from 1 by falling variance, ``components`` at
    most; one without variance has no row, so equal vectors only give no rows.

    Returns ``vec_id``, ``component``, ``n`` (vectors), ``deviation`` (decimal: the
    exact sum over the dimensions of ``(n * x - sum)^2``), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``:
    how far the covariance of the whitened vectors is from the identity.
    """
    sound = vectors.select("vec_id", "vector").where(usable(F.col("vector")))
    length = sound.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).agg(
        F.max(F.struct("n", "length"))["length"]).first()[0]
    numbers = sound.where(F.size("vector") == F.lit(length or 0)).select("vec_id", whole_numbers(F.col("vector")).alias("x"))
    model = fit(numbers, components)
    schema = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    shipped, width, dims = vectors.sparkSession.sparkContext.broadcast(model), len(model.variances), len(model.sums)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            w = _projected(batch.column("x").flatten().to_numpy().reshape(-1, dims), shipped.value)[1]
            total += w.T @ w
        i, j = np.indices((width, width)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "s"])

    spreads = numbers.select("x").mapInArrow(spread, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    error = spreads.agg(F.max(F.abs(F.col("s") / model.n - (F.col("i") == F.col("j")).cast("int")))).first()[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        for batch in batches:
            centred, w = _projected(batch.column("x").flatten().to_numpy().reshape(-1, dims), shipped.value)
            rows = len(w)
            deviation = pa.array([str(v) for v in (centred ** 2).sum(axis=1)]).cast(pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, width + 1), rows), pa.int32()),
                 pa.array(np.full(rows * width, shipped.value.n)), deviation.take(each), pa.array(w.ravel()),
                 pa.array(np.tile(shipped.value.explained, rows)), pa.array(np.full(rows * width, error))], names)

    return numbers.mapInArrow(project, schema)
