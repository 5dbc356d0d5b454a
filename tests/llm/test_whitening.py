from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapfolio.llm import plans, whitening
from mapfolio.llm.corpus import SCHEMAS
from mapfolio.llm.spectrum import Spectrum, leading_eigenpairs, positive_inertia
from mapfolio.llm.whitening import Whitening, fit_whitening, identity_error


def make_matrix_with_eigenvalues(eigenvalues, seed: int = 0) -> np.ndarray:
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def run_plan(spark, directory, rows: list[tuple]) -> list:
    df = spark.createDataFrame(rows, SCHEMAS["embeddings"]).withColumn(
        "vector", F.lit("x")
    )
    df.write.parquet(str(directory / "embeddings.parquet"))
    return plans.embedding_whitening(spark, str(directory)).collect()


def assert_matches_numpy(result: list, rows: list[tuple], num_components: int) -> None:
    """Check the plan's output against exact integer arithmetic and a dense eigensolver."""
    valid_rows = [row for row in rows if row[1] is not None and None not in row[1]]
    valid_rows = [
        (vec_id, vector) for vec_id, vector in valid_rows if all(map(isfinite, vector))
    ]
    dim = max(len(vector) for _, vector in valid_rows)
    n = len(valid_rows)
    padded = (
        [*np.float32(vector).tolist(), *[0] * (dim - len(vector))]
        for _, vector in valid_rows
    )
    x = np.array(
        [[floor(1024 * c) + 100_000 for c in vector] for vector in padded], object
    )
    scaled_deviations = n * x - x.sum(axis=0)
    centred = scaled_deviations.astype(float) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(result) == n * num_components
    for component in range(1, num_components + 1):
        component_rows = [row for row in result if row.component == component]
        whitened = (
            centred @ eigenvectors[:, -component] / np.sqrt(eigenvalues[-component])
        )
        expected = sorted(
            zip(
                (str(row[0]) for row in valid_rows),
                (scaled_deviations**2).sum(axis=1),
                whitened,
            )
        )
        actual = sorted(
            (str(row.vec_id), row.deviation, row.whitened) for row in component_rows
        )
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        actual, expected = (
            np.array([row[2] for row in side]) for side in (actual, expected)
        )
        assert actual * np.sign(actual @ expected) == pytest.approx(expected, abs=1e-10)
        ((count, explained),) = {(row.n, row.explained) for row in component_rows}
        assert count == n and explained == pytest.approx(
            eigenvalues[-component] / eigenvalues.sum(), rel=1e-12
        )
    (error,) = {row.identity_error for row in result}
    assert 0 <= error < 1e-12


@pytest.mark.parametrize("seed", range(20))
def test_positive_inertia_handles_zero_pivots(seed):
    entries = np.random.default_rng(seed).normal(size=(seed + 2,) * 2)
    matrix = entries + entries.T
    np.fill_diagonal(matrix, matrix.diagonal() * (seed % 2))
    assert positive_inertia(matrix) == (np.linalg.eigvalsh(matrix) > 0).sum()
    assert positive_inertia(np.diag([0.0, 2, -1, 0, 3])) == 2


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    "values",
    [
        np.linspace(2, 1, 64),
        [5, 5, 5, 2, 2, 1, 1, 1, 1, 0.5],
        [1 + 1e-9, 1 + 1e-13, 1, 1 - 1e-15, 0.3],
        [1e12, 1e9, 1e5, 1e3, 0, 0],
        [1e-200] * 12,
        [7],
    ],
    ids=["dense", "tied", "clustered", "graded", "all equal", "single"],
)
def test_eigenpairs_are_sorted_and_accurate_to_double_precision(values, seed):
    values = np.array(values, float)
    for matrix in (make_matrix_with_eigenvalues(values, seed), np.diag(values[::-1])):
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 8)
        assert len(eigenvalues) == min(8, np.count_nonzero(values))
        assert abs(eigenvalues - values[: len(eigenvalues)]).max() < 1e-14 * values[0]
        assert (
            abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            < 1e-14 * values[0]
        )
        assert (
            abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-14
        )


def test_spectrum_isolates_and_certifies_eigenvalue_and_converges_cubically():
    spectrum = Spectrum(make_matrix_with_eigenvalues(np.array([0.4, 0.3, 0.2, 0.1])))
    low, high = spectrum.isolate(2)
    assert 0.2 < low < 0.3 < high < 0.4
    assert spectrum.certifies(2, 0.3)
    assert not spectrum.certifies(2, 0.4) and not spectrum.certifies(2, 0.3 + 1e-9)
    residuals = [step[0] for step in spectrum.iterate(0.33, np.empty((0, 4)))][2:]
    # With an eigenvalue gap of 0.1, each iteration cubes the scaled residual (10 * residual).
    for before, after in zip(residuals, residuals[1:]):
        assert 10 * after <= 2 * (10 * before) ** 3 + 1e-14
    assert residuals[0] > 1e-4 and residuals[-1] < 1e-15


def test_model_keeps_precision_with_large_mean_and_whitens_unseen_vectors(spark):
    noise = np.random.default_rng(1).normal(size=(400, 3)) @ np.diag([3, 0.5, 0.01])
    df = spark.createDataFrame(
        [(row,) for row in (noise + 1e9).tolist()], "pos array<double>"
    )
    model = fit_whitening(df.repartition(5), "pos", 3)
    expected_variances = np.linalg.eigvalsh(np.cov((noise + 1e9 - 1e9).T, bias=True))[
        ::-1
    ]
    assert model.variances == pytest.approx(expected_variances, rel=1e-6)
    assert (
        identity_error(df.select(model.whiten(df.pos).alias("white")), "white") < 1e-6
    )
    assert identity_error(df, "pos") > 1

    mean = [total / 400 for total in model.centre.sums]
    unseen_rows = [(mean,), ([*mean, 5.0],), (None,), ([1.0, None, 1.0],), ([nan] * 3,)]
    unseen_df = spark.createDataFrame(unseen_rows, "col array<double>")
    whitened = [
        row[0] for row in unseen_df.select(model.whiten(unseen_df.col)).collect()
    ]
    assert whitened == [pytest.approx([0, 0, 0], abs=1e-4)] * 2 + [None] * 3


def test_saved_model_round_trips_and_overwrites_previous_model(spark, target):
    noise = np.random.default_rng(3).integers(1 << 40, size=(20, 4)) + (1 << 62)
    vectors = [*noise.tolist(), noise[0, :3].tolist(), None]
    df = spark.createDataFrame([(vector,) for vector in vectors], "axis array<long>")
    for train_df in (df, df.limit(0)):
        model = fit_whitening(train_df, "axis", 3, fill=1 << 62)
        model.save(spark, target)
        loaded = Whitening.load(spark, target)
        assert loaded.centre == model.centre
        assert loaded.explained.tolist() == model.explained.tolist()
        whitened_pairs = df.select(
            model.whiten(df.axis), loaded.whiten(df.axis)
        ).collect()
        assert all(before == after for before, after in whitened_pairs)
        assert len(whitened_pairs[0][1]) == (3 if train_df is df else 0)


def test_edge_case_vectors(spark, tmp_path):
    valid_rows = list(enumerate(np.random.default_rng(2).normal(size=(30, 5)).tolist()))
    rows = [
        *valid_rows,
        *valid_rows[:3],
        (None, valid_rows[4][1]),
        (40, [0.5, -0.25]),
        (41, []),
    ]
    rows += [
        (50, None),
        (51, [None] * 5),
        (52, [0.0, nan]),
        (53, [inf] * 9),
        (54, [-inf]),
    ]
    assert_matches_numpy(run_plan(spark, tmp_path, rows), rows, 5)


def test_drops_zero_variance_components(spark, tmp_path):
    rows = [(n, [1.0, n % 3 / 4, n % 3 / 2, 0.0]) for n in range(7)]
    assert_matches_numpy(run_plan(spark, tmp_path, rows), rows, 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0])] * 3])
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, tmp_path, rows):
    assert run_plan(spark, tmp_path, rows) == []


def test_handles_int64_overflow(spark, tmp_path):
    result = run_plan(
        spark, tmp_path, [(1, [1e12]), (2, [-1e12]), (3, [0.0]), (4, [1e30])]
    )
    assert {row.vec_id: row.deviation for row in result} == {1: None, 2: None, 3: 0}


def test_rejects_too_many_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MOST_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        fit_whitening(spark.sql("SELECT array(1, 2, 3) AS v"), "v", 1)


def test_plan_matches_dense_eigensolver(spark, data_dir, corpus):
    result = plans.embedding_whitening(spark, data_dir)
    assert result.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    rows = [(row["vec_id"], row["embedding"]) for row in corpus["embeddings"]]
    assert_matches_numpy(result.collect(), rows, 8)
