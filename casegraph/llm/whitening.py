"""PCA whitening of embeddings, using exact arithmetic until the components are known.

Embeddings are quantized to integers, so their scatter matrix is an exact sum: it is independent of partitioning
and loses no precision when the data is far from the origin. Tasks compute its characteristic polynomial modulo
many primes, and then each component from its eigenvalue; see :mod:`casegraph.llm.exact_spectrum`. Driver memory
depends only on the dimension, not on the row count.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, floor, forall

from casegraph.folders import materialize
from casegraph.llm.batches import map_batches
from casegraph.llm.exact_spectrum import (
    reconstruct_from_residues,
    find_largest_roots,
    compute_eigenvector,
    orthonormalize,
    characteristic_polynomial_mod,
    select_crt_primes,
)
from casegraph.llm.keys import unique_column_name
from casegraph.session import UsageError

# The difference between any two values below this magnitude fits in a long.
QUANTIZATION_LIMIT = 2.0**61

# Small enough that digit products sum exactly: as doubles within a batch, and as longs within a task.
_DIGIT_BITS = 12
_OPS_PER_TASK = 10**8


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: the vectors' ``count``, ``sums`` and summed outer ``products``.

    They are exact, so they support incremental updates: add the moments of a new batch, or subtract those of a
    deleted one, without rescanning the rest. The resulting fit is identical to a full fit on the remaining vectors.
    """

    count: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        if not len(self.sums) or not len(other.sums):
            return self if len(self.sums) else other
        if len(self.sums) != len(other.sums):
            raise UsageError(
                f"vectors of {len(self.sums)} and of {len(other.sums)} entries cannot share a fit"
            )
        return Moments(
            self.count + other.count,
            self.sums + other.sums,
            self.products + other.products,
        )

    def __sub__(self, other: "Moments") -> "Moments":
        return self + Moments(-other.count, -other.sums, -other.products)

    @property
    def scatter(self) -> np.ndarray:
        """The covariance matrix scaled by the square of the count."""
        return self.count * self.products - np.outer(self.sums, self.sums)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Moments":
        data = json.loads(text)
        sums = np.array(data["sums"], object)
        return cls(
            data["count"],
            sums,
            np.array(data["products"], object).reshape(len(sums), len(sums)),
        )


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors with the exact ``sums``.

    The rows of ``components`` are unit eigenvectors of the population covariance (divisor ``count``), in descending
    order of ``variances``. Zero-variance directions are omitted, so there may be fewer components than requested.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened rows. The integer part of the mean is subtracted before converting to doubles."""
        offsets, remainders = self._from_mean(vectors)
        return (
            (offsets - remainders / self.count)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each row's exact sum of ``(count * entry - sum) ** 2``, or null if it overflows a long."""
        offsets, remainders = self._from_mean(vectors)
        wrapped_sums = np.square(offsets * self.count - remainders).sum(axis=1)
        approx_sums = np.square(offsets * float(self.count) - remainders).sum(axis=1)
        return pa.array(
            wrapped_sums, mask=(approx_sums > 1.5 * 2**63) | (wrapped_sums < 0)
        )

    def to_json(self) -> str:
        """Serialize the model losslessly, so that new vectors, such as query embeddings, are whitened identically."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        data = json.loads(text)
        sums = tuple(data["sums"])
        variances = np.array(data["variances"], float)
        components = np.array(data["components"], float).reshape(
            len(variances), len(sums)
        )
        return cls(data["count"], sums, components, variances, data["total_variance"])

    def _from_mean(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean_floor, remainders = (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        return vectors - mean_floor, remainders


def quantize(
    embeddings: DataFrame, scale: int, offset: int = 0, column: str = "embedding"
) -> DataFrame:
    """Add or replace ``vector``, an array of longs computed as ``floor(scale * entry) + offset``.

    Rows are dropped if the embedding is null or has an entry that is null, non-finite, or would exceed
    ``QUANTIZATION_LIMIT`` once quantized.
    """
    entries = col(column).cast("array<double>")
    is_valid = forall(
        entries, lambda x: F.abs(x) < (QUANTIZATION_LIMIT - abs(offset)) / scale
    )
    return embeddings.filter(is_valid).withColumn(
        "vector", F.transform(entries, lambda x: floor(x * scale) + offset)
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate ``vector`` so that duplicates do not bias a fit. They are combined before the shuffle."""
    return materialize(vectors.select("vector").distinct())


def fit_whitening(vectors: DataFrame, num_components: int) -> Whitening:
    """Fit the leading principal components on all rows of an integer ``vector`` column.

    Repeated eigenvalues get a deterministic orthonormal basis of their eigenspace. Vectors that are null, empty or
    contain a null are excluded, as are those whose length differs from the most common one (ties go to the
    longest). With fewer than two distinct vectors, the model has no components.
    """
    return fit_whitening_from_moments(
        vectors.sparkSession, compute_integer_moments(vectors), num_components
    )


def fit_whitening_from_moments(
    spark: SparkSession, moments: Moments, num_components: int
) -> Whitening:
    """Fit the same model as :func:`fit_whitening` from precomputed moments."""
    count = moments.count
    sums = tuple(moments.sums)
    scatter = moments.scatter
    if num_components < 1 or not scatter.any():
        return Whitening(count, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)

    primes = select_crt_primes(scatter)
    residues = _compute_rows_in_parallel(
        spark,
        lambda i: characteristic_polynomial_mod(scatter, primes[i]),
        len(primes),
        len(sums),
    )
    roots = find_largest_roots(
        reconstruct_from_residues(primes, residues.astype(np.int64).tolist()),
        num_components,
    )
    eigenvectors = _compute_rows_in_parallel(
        spark,
        lambda i: compute_eigenvector(scatter, roots[i], i),
        len(roots),
        len(sums),
    )
    variances = np.array([float(root / count**2) for root in roots])
    return Whitening(
        count, sums, orthonormalize(eigenvectors), variances, scatter.trace() / count**2
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, with one entry per component, and ``deviation`` (see :meth:`Whitening.deviations`).

    Both are null if the vector is null, contains a null or does not match the model's dimension. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input gives empty output. Other columns
    are preserved unless they share a name with an output column.
    """

    @arrow_udf("struct<whitened: array<double>, deviation: long>")
    def transform(batch: pa.Array) -> pa.Array:
        valid_mask, rows = _as_matrix(batch, len(model.sums))
        list_offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(model.components)
        whitened = pa.ListArray.from_arrays(list_offsets, model.project(rows).ravel())
        results = pa.StructArray.from_arrays(
            [whitened, model.deviations(rows)], ["whitened", "deviation"]
        )
        return results.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))

    result_col = unique_column_name(vectors, "result")
    transformed = vectors.withColumn(result_col, transform("vector"))
    return transformed.withColumns(
        {name: col(result_col)[name] for name in ("whitened", "deviation")}
    ).drop(result_col)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for no vectors.

    On the training vectors this validates the model. On new vectors it measures embedding drift.
    """
    size = len(model.components) + 1

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gram = np.zeros((size, size))
        for batch in batches:
            rows = _prepend_ones_column(
                model.project(_as_matrix(batch["vector"], len(model.sums))[1])
            )
            gram += rows.T @ rows
        yield {"cell": np.arange(gram.size), "value": gram.ravel()}

    partial_sums = map_batches(
        vectors.select("vector"),
        compute_partial_gram,
        pa.schema({"cell": pa.int64(), "value": pa.float64()}),
    )
    moments = np.zeros((size, size))
    np.put(
        moments,
        *(
            column.to_numpy()
            for column in partial_sums.groupBy("cell").sum("value").toArrow().columns
        ),
    )
    if not moments[0, 0]:
        return 0.0
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(abs(covariance - np.eye(size - 1)).max(initial=0))


def compute_integer_moments(vectors: DataFrame) -> Moments:
    """Compute the exact moments of the rows that :func:`fit_whitening` would use.

    Vectors are centered on one of the input vectors, and each entry is split into as many fixed-width digits as
    needed, usually one. Each task multiplies the digits as doubles, and Spark sums the partial results by matrix
    cell and bit shift.
    """
    vectors = vectors.select("vector")
    valid_vectors = vectors.filter(
        "size(vector) > 0 AND forall(vector, entry -> entry IS NOT NULL)"
    )
    length_stats = (
        valid_vectors.groupBy(F.size("vector"))
        .agg(F.count("*"), F.min("vector"))
        .toDF("length", "rows", "example")
    )
    most_common = length_stats.orderBy(desc("rows"), desc("length")).first()
    if most_common is None:
        return Moments(0, np.zeros(0, object), np.zeros((0, 0), object))
    origin = np.array(most_common.example, np.int64)
    size = len(origin) + 1

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        gram_by_shift = defaultdict(lambda: np.zeros((size, size), np.int64))
        for batch in batches:
            digits = _split_signed_digits(
                _prepend_ones_column(
                    _as_matrix(batch["vector"], len(origin))[1] - origin
                )
            )
            for shift_a, shift_b in product(digits, repeat=2):
                gram_by_shift[shift_a + shift_b] += (
                    digits[shift_a].T @ digits[shift_b]
                ).astype(np.int64)
        for shift, gram in gram_by_shift.items():
            nonzero_cells = np.flatnonzero(np.triu(gram))
            yield {
                "cell": nonzero_cells,
                "shift": np.full(len(nonzero_cells), shift),
                "value": gram.ravel()[nonzero_cells],
            }

    partial_sums = map_batches(
        vectors,
        compute_partial_gram,
        pa.schema(dict.fromkeys(("cell", "shift", "value"), pa.int64())),
    )
    totals = (
        partial_sums.groupBy("cell", "shift")
        .agg(F.sum(col("value").cast("decimal(38, 0)")))
        .toArrow()
    )
    moments = np.zeros((size, size), object)
    for cell, shift, value in zip(*totals.to_pydict().values()):
        moments.flat[cell] += int(value) << shift
    moments += np.triu(moments, 1).T
    count = moments[0, 0]
    offset_sums = moments[0, 1:]
    exact_origin = origin.astype(object)
    sums = offset_sums + count * exact_origin
    return Moments(
        count,
        sums,
        moments[1:, 1:]
        + np.outer(offset_sums, exact_origin)
        + np.outer(exact_origin, sums),
    )


def _split_signed_digits(rows: np.ndarray) -> dict[int, np.ndarray]:
    """Decompose integers into signed digits, returned as arrays of doubles keyed by bit shift."""
    magnitudes = abs(rows)
    signs = np.sign(rows).astype(float)
    shifts = range(0, int(magnitudes.max(initial=0)).bit_length(), _DIGIT_BITS)
    return {
        shift: signs * (magnitudes >> shift & (1 << _DIGIT_BITS) - 1)
        for shift in shifts
    }


def _compute_rows_in_parallel(
    spark: SparkSession,
    compute_row: Callable[[int], np.ndarray],
    num_rows: int,
    dim: int,
) -> np.ndarray:
    """Evaluate ``compute_row`` over ``range(num_rows)``. The task count assumes ``dim ** 3`` operations per row."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {
                "id": batch["id"],
                "row": [compute_row(i).astype(float) for i in batch["id"].to_pylist()],
            }

    row_ids = spark.range(
        num_rows,
        numPartitions=max(
            1, min(num_rows, math.ceil(num_rows * dim**3 / _OPS_PER_TASK))
        ),
    )
    rows = map_batches(
        row_ids, evaluate, pa.schema({"id": pa.int64(), "row": pa.list_(pa.float64())})
    )
    return np.array(rows.toArrow().sort_by("id")["row"].to_pylist())


def _as_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with length ``dim`` and no nulls, and a matrix with those vectors as rows."""
    valid_mask = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    entries = vectors.filter(valid_mask).flatten()
    shape = (int(valid_mask.sum()), dim)
    non_null_mask = (
        entries.is_valid().to_numpy(zero_copy_only=False).reshape(shape).all(axis=1)
    )
    valid_mask[np.flatnonzero(valid_mask)] = non_null_mask
    return (
        valid_mask,
        entries.fill_null(0)
        .to_numpy()
        .astype(np.int64, copy=False)
        .reshape(shape)[non_null_mask],
    )


def _prepend_ones_column(rows: np.ndarray) -> np.ndarray:
    """Prepend a column of ones, so that the Gram matrix also contains the row count and the column sums."""
    return np.insert(rows, 0, 1, axis=1)
