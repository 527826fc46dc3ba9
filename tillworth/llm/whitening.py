"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Fitting takes two passes: one for the mean and one for the outer products of the centred vectors. Each task computes
partial sums that Spark then aggregates, so the driver collects only a d x d matrix for d-dimensional vectors. Its
eigendecomposition uses ``tillworth.llm.eigen``. Applying the model requires no shuffle.

A vector is valid if it is non-null, all its elements are finite with absolute value below ``MAX_MAGNITUDE``, and it
has the most common dimension among such vectors. Ties go to the larger dimension.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworth.llm.eigen import eigenpairs
from tillworth.llm.frames import store
from tillworth.sources import files

# Larger values could overflow the sums of squares.
MAX_MAGNITUDE = 1e140


@dataclass(frozen=True)
class WhiteningModel:
    """A model fitted to ``n`` vectors: the ``components`` (as columns), their ``variances`` and the total variance.

    Variances are population variances (divisor ``n``). The mean is ``origin + correction``. The two terms are stored
    separately because a single double would lose the precision needed for centring when the mean is far from zero.
    """

    n: int
    total_variance: float
    origin: np.ndarray
    correction: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of the input vectors."""
        return len(self.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of each row."""
        return (
            (vectors - self.origin - self.correction)
            @ self.components
            / np.sqrt(self.variances)
        )


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and all its elements are finite with absolute value below ``MAX_MAGNITUDE``."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < MAX_MAGNITUDE),
        F.lit(False),
    )


def distinct_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Deduplicate and materialize the finite vectors, so that heavily duplicated documents do not bias a fit."""
    return store(df.select(column).filter(is_finite(column)).distinct())


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit a model to all valid vectors, including duplicates, and keep the top ``n_components`` (all by default).

    Zero-variance directions are dropped, so an empty DataFrame, a single vector or zero-length vectors yield no
    components. Components of equal variance form an arbitrary orthonormal basis of their subspace. Other columns
    are ignored.
    """
    finite_df = df.select(F.col(column).alias("vector")).filter(is_finite("vector"))
    dim_counts = finite_df.groupBy(F.size("vector").alias("width")).count()
    n, dim = dim_counts.agg(F.max(F.struct("count", "width"))).first()[0] or (0, 0)
    origin, correction, scatter = _compute_moments(
        finite_df.filter(F.size("vector") == dim), dim
    )
    eigenvalues, components = eigenpairs(scatter, max(n - 1, 0))
    trace = float(scatter.trace())
    divisor = max(n, 1)
    top_k = slice(n_components)
    return WhiteningModel(
        n,
        trace / divisor,
        origin,
        correction,
        eigenvalues[top_k] / divisor,
        components[:, top_k],
    )


def with_whitened(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector's whitened coordinates, or null for invalid vectors.

    All rows are kept, including duplicates. An existing ``whitened`` column is replaced; other columns pass through.
    """

    def whiten(vectors: pa.Array) -> pa.Array:
        offsets = np.concatenate(
            [[0], np.cumsum(vectors.is_valid().to_numpy(False))]
        ) * len(model.variances)
        whitened = model.apply(_to_matrix(vectors, model.width))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), whitened.ravel(), mask=vectors.is_null()
        )

    valid_vector = F.when(
        is_finite(column) & (F.size(column) == model.width),
        F.col(column).cast("array<double>"),
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return df.withColumn(
        "whitened",
        F.arrow_udf(whiten, "array<double>").asNondeterministic()(valid_vector),
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    On the training vectors this is rounding error. On new vectors it measures drift.
    """
    whitened_df = (
        with_whitened(df.select(column), model, column)
        .select("whitened")
        .filter("whitened IS NOT NULL")
    )
    n_components = len(model.variances)
    products = _sum_outer_products(whitened_df.toDF("vector"), np.zeros(n_components))
    n = max(products[-1, -1], 1)
    sums = products[-1, :-1]
    covariance = (products[:-1, :-1] - np.outer(sums, sums) / n) / n
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def save_whitening(spark: SparkSession, path: str, model: WhiteningModel) -> None:
    """Write the model to a new JSON file at full precision, so that later vectors are projected into the same space."""
    files.create_text(spark, path, json.dumps(asdict(model), default=np.ndarray.tolist))


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``."""
    if not files.is_file(spark, path):
        raise FileNotFoundError(f"There is no whitening model at {path}.")
    n, total_variance, *array_fields = json.loads(files.read_text(spark, path)).values()
    origin, correction, variances, components = map(np.array, array_fields)
    return WhiteningModel(
        n,
        total_variance,
        origin,
        correction,
        variances,
        components.reshape(len(origin), len(variances)),
    )


def _compute_moments(
    vectors_df: DataFrame, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the mean, its correction and the scatter matrix by the corrected two-pass method (Chan et al. 1983)."""
    sums = _sum_over_batches(
        vectors_df, dim, lambda rows: np.append(rows.sum(axis=0), len(rows)), dim + 1
    )
    n = max(sums[-1], 1)
    products = _sum_outer_products(vectors_df, sums[:-1] / n)
    correction = products[-1, :-1] / n
    return (
        sums[:-1] / n,
        correction,
        products[:-1, :-1] - n * np.outer(correction, correction),
    )


def _sum_outer_products(vectors_df: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Sum the outer products of the vectors centred on ``origin``.

    Each centred vector is augmented with a trailing 1, so the last row and column hold their sum and count.
    """
    size = len(origin) + 1

    def compute_gram_tril(rows: np.ndarray) -> np.ndarray:
        centred = np.column_stack([rows - origin, np.ones(len(rows))])
        return (centred.T @ centred)[np.tri(size, dtype=bool)]

    products = np.zeros((size, size))
    products[np.tri(size, dtype=bool)] = _sum_over_batches(
        vectors_df, len(origin), compute_gram_tril, size * (size + 1) // 2
    )
    return products + np.tril(products, -1).T


def _sum_over_batches(
    vectors_df: DataFrame,
    dim: int,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    n_cells: int,
) -> np.ndarray:
    """Sum ``batch_fn`` over all batches of the ``vector`` column. Each task emits at most one partial sum per cell."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_fn(_to_matrix(batch.column(0), dim)) for batch in batches),
            np.zeros(n_cells),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = vectors_df.select(F.col("vector").cast("array<double>")).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(n_cells)
    total[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, dim)
