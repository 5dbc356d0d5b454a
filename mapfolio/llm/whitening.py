"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Fitting runs two aggregations over all vectors, one for the mean and one for the covariance. Only
the aggregates are collected to the driver, regardless of row count; :mod:`mapfolio.llm.spectrum`
computes the components from them. Applying a model requires no shuffle.
"""

import itertools
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from mapfolio.kernels.arrays import list_offsets, offsets, segment_ids, concat_ranges
from mapfolio.llm.batches import sliced_udf, split_by_size
from mapfolio.llm.spectrum import leading_eigenpairs
from mapfolio.sources.store import PublishedDirectory, publish_parquet

# At this dimension, the covariance matrix takes 128 MB in each task and on the driver.
MOST_DIMENSIONS = 4096
_ENTRIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Centroid:
    """The vector ``count`` and per-dimension ``sums``, which are exact for integer vectors."""

    count: int
    sums: tuple[int | float, ...]
    fill: int | float = 0

    def deviations(self, vectors: pa.ListArray) -> Iterator[np.ndarray]:
        """Yield the mean-centred vectors as matrices of bounded size. Null elements become NaN.

        The mean is subtracted in two steps, the nearest double and then the rounding residual, so
        that small deviations from a large mean keep their precision.
        """
        means = [Fraction(total) / self.count for total in self.sums]
        rounded_means = np.array(means, float)
        residuals = np.array(
            [mean - Fraction(x) for mean, x in zip(means, rounded_means)], float
        )
        for chunk in split_by_size(
            np.full(len(vectors), len(means) + 1), _ENTRIES_PER_BATCH
        ):
            yield self._filled(vectors[chunk]) - rounded_means - residuals

    def _filled(self, vectors: pa.ListArray) -> np.ndarray:
        row_offsets = list_offsets(vectors)
        dim = len(self.sums)
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(row_offsets)
        if (sizes == dim).all():
            return values.reshape(len(vectors), dim).astype(float)
        matrix = np.full((len(vectors), dim), float(self.fill))
        col_indices = concat_ranges(np.zeros_like(sizes), sizes)
        in_bounds = col_indices < dim
        matrix[segment_ids(row_offsets)[in_bounds], col_indices[in_bounds]] = values[
            in_bounds
        ]
        return matrix


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening model with unit-norm ``components`` as rows, by descending ``variances``."""

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, vector: Column) -> Column:
        """Return one whitened value per component, or null if :func:`is_valid_vector` is false.

        Short vectors are padded as during fitting, and extra dimensions are ignored.
        """
        scaled_components = self.components.T / np.sqrt(self.variances)
        centroid = self.centre
        projection = SparkSession.active().sparkContext.broadcast(scaled_components)

        def project(vectors: pa.ListArray) -> pa.Array:
            chunks = [
                matrix @ projection.value for matrix in centroid.deviations(vectors)
            ]
            row_offsets = offsets(np.full(len(vectors), projection.value.shape[1]))
            return pa.ListArray.from_arrays(row_offsets, np.concatenate(chunks).ravel())

        return F.when(
            is_valid_vector(vector), sliced_udf(project, "array<double>")(vector)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model so that new vectors and search queries get the same transform.

        Writes one Parquet row per ``component`` to ``path``, with its ``variance`` and ``axis``.
        """
        rows = zip(
            itertools.count(1), self.variances.tolist(), self.components.tolist()
        )
        df = spark.createDataFrame(
            rows, "component int, variance double, axis array<double>"
        )
        metadata = {
            "centre": asdict(self.centre),
            "total_variance": self.total_variance,
        }
        publish_parquet(df, path, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the latest model saved at ``path``. The round trip is bit-exact."""
        metadata = PublishedDirectory(spark, path).note()
        centroid = Centroid(
            **metadata["centre"] | {"sums": tuple(metadata["centre"]["sums"])}
        )
        rows = sorted(spark.read.parquet(path).collect())
        axes = np.reshape([row.axis for row in rows], (len(rows), len(centroid.sums)))
        return cls(
            centroid,
            axes,
            np.array([row.variance for row in rows]),
            metadata["total_variance"],
        )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers. Never returns null."""
    doubles = vector.cast("array<double>")
    # array_contains returns null instead of false when there is no match and the array has a null.
    non_finite = [
        F.array_contains(doubles, float(value)) for value in ("nan", "inf", "-inf")
    ]
    return (non_finite[0] | non_finite[1] | non_finite[2]).eqNullSafe(False)


def fit_whitening(
    df: DataFrame, column: str, num_components: int, fill: float = 0
) -> Whitening:
    """Fit up to ``num_components`` on the vectors in ``column`` that pass :func:`is_valid_vector`.

    ``column`` must be a numeric array. Duplicate rows count separately, and short vectors are
    padded with ``fill``. Zero-variance directions cannot be whitened and are dropped, so fewer than
    two distinct vectors yield no components. Components with equal variance are orthogonal.
    """
    centroid, covariance = compute_covariance(df, column, fill)
    variances, axes = leading_eigenpairs(covariance, num_components)
    return Whitening(centroid, axes, variances, float(np.trace(covariance)))


def identity_error(df: DataFrame, column: str) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    _, covariance = compute_covariance(df, column)
    return float(abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_covariance(
    df: DataFrame, column: str, fill: float = 0
) -> tuple[Centroid, np.ndarray]:
    """Return the centroid and population covariance matrix of the valid vectors."""
    vectors = df.select(F.col(column).alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    centroid = _compute_centroid(vectors, fill)
    dim = len(centroid.sums)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim, dim))
        for batch in batches:
            for matrix in centroid.deviations(batch["vector"]):
                products += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            {"cell": flat_indices, "product": products.ravel()[flat_indices]}
        )

    partial_sums = vectors.mapInArrow(sum_outer_products, "cell long, product double")
    flat_indices, products = (
        partial_sums.groupBy("cell").sum("product").toArrow().columns
    )
    upper = np.zeros((dim, dim))
    upper.flat[flat_indices.to_numpy()] = products.to_numpy() / centroid.count
    if not np.isfinite(upper).all():
        raise OverflowError(
            "the vectors are too large for their covariance to fit doubles"
        )
    return centroid, upper + np.triu(upper, 1).T


def _compute_centroid(vectors: DataFrame, fill: float) -> Centroid:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    sql_type, python_type = ("decimal(38,0)", int) if is_integral else ("double", float)
    value = F.col("col").cast(sql_type)
    # Prepend a null sentinel so that empty vectors are counted too.
    exploded = vectors.select(F.posexplode(F.concat(F.array(F.lit(None)), "vector")))
    totals = exploded.groupBy("pos").agg(
        F.count("*").alias("given"), F.sum(value).alias("total")
    )
    if not (rows := totals.orderBy("pos").take(MOST_DIMENSIONS + 2)):
        return Centroid(0, (), fill)
    count, dimensions = rows[0].given, rows[1:]
    if len(dimensions) > MOST_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MOST_DIMENSIONS} dimensions")
    sums = (python_type(row.total) + (count - row.given) * fill for row in dimensions)
    return Centroid(count, tuple(sums), fill)
