import math
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_size, lit

from casegraph.llm.exact_spectrum import (
    ROOT_PRECISION_BITS,
    reconstruct_from_residues,
    find_largest_roots,
    compute_eigenvector,
    orthonormalize,
    characteristic_polynomial_mod,
    select_crt_primes,
)
from casegraph.llm.queries import whitened_embeddings
from casegraph.llm.whitening import (
    Moments,
    Whitening,
    deduplicate_vectors,
    fit_whitening_from_moments,
    fit_whitening,
    identity_error,
    compute_integer_moments,
    quantize,
    whiten,
)
from casegraph.session import UsageError
from casegraph.sources.literals import literal_table
from tests.support.tables import physical_plan, collect_sorted


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier recurrence in integer arithmetic."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    coefficients, power = [1], identity * 0
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * identity)
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


def modular_characteristic_polynomial(matrix):
    primes = select_crt_primes(matrix)
    return reconstruct_from_residues(
        primes,
        [characteristic_polynomial_mod(matrix, prime).tolist() for prime in primes],
    )


def vectors(spark, rows, num_partitions=3):
    records = [
        (vec_id, None if row is None else list(row)) for vec_id, row in enumerate(rows)
    ]
    return literal_table(spark, records, "vec_id long, vector array<long>").repartition(
        num_partitions
    )


@pytest.mark.parametrize("seed", range(12))
def test_characteristic_polynomial_is_exact(seed):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 12, 2)
    factor = (
        rng.integers(-(2**40), 2**40, shape) * (rng.random(shape) < (0.2, 1)[seed % 2])
    ).astype(object)
    matrix = factor.T @ factor
    expected = reference_characteristic_polynomial(matrix)
    assert modular_characteristic_polynomial(matrix) == expected
    # A small prime modulus produces many zero pivots.
    assert characteristic_polynomial_mod(matrix, 3).tolist() == [
        coefficient % 3 for coefficient in expected
    ]


def test_finds_roots_with_multiplicity_regardless_of_separation():
    roots = [10**30 + 1, 10**30, 4096, 4096, 4096, 7, 7, 1]
    polynomial = modular_characteristic_polynomial(
        np.diag(np.array([0, *roots, 0], object))
    )
    estimates = find_largest_roots(polynomial, 99)
    assert len(estimates) == len(roots)
    assert all(
        abs(estimate - root) <= Fraction(root, 2**ROOT_PRECISION_BITS)
        for estimate, root in zip(estimates, roots)
    )
    assert (
        find_largest_roots(polynomial, 4) == estimates[:4]
        and find_largest_roots([0, 0, 1], 2) == []
    )


def test_resolves_eigenvectors_when_eigenvalues_tie_in_double_precision():
    matrix = np.array([[10**25, 1], [1, 10**25]], object)
    roots = find_largest_roots(modular_characteristic_polynomial(matrix), 2)
    first, second = orthonormalize(
        [compute_eigenvector(matrix, root, seed) for seed, root in enumerate(roots)]
    )
    assert (
        first == pytest.approx([math.sqrt(0.5)] * 2, abs=1e-15)
        and abs(second.sum()) < 1e-15
    )


def test_whitened_sample_matches_dense_solver(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:, :16]
        / np.sqrt(variances[:16])
    )

    df = whitened_embeddings(spark, sample_tables)
    result = df.toArrow().sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(len(quantized), 16)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 17)).all() and (
        actual["n"] == len(distinct)
    ).all()
    assert (
        actual["deviation"].T
        == np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    assert (
        abs(
            actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]) - expected
        ).max()
        < 1e-8
    )
    assert abs(actual["explained"] - variances[:16] / variances.sum()).max() < 1e-12
    assert actual["identity_error"].max() < 1e-13 and "Exchange" not in physical_plan(
        df
    )


def test_fit_is_bitwise_invariant_to_partitioning_and_translation(spark):
    rows = np.random.default_rng(1).integers(-(10**6), 10**6, (300, 6))
    baseline = fit_whitening(vectors(spark, rows.tolist(), 1), 6)
    shifted = fit_whitening(vectors(spark, (rows + 2**60).tolist(), 7), 6)
    assert (baseline.components == shifted.components).all() and (
        baseline.variances == shifted.variances
    ).all()
    assert shifted.sums == tuple(int(total) + 300 * 2**60 for total in rows.sum(axis=0))
    assert abs(baseline.project(rows) - shifted.project(rows + 2**60)).max() == 0


def test_whitens_data_with_ill_conditioned_covariance(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-(10**10), 10**10, (200, 1)) + rng.integers(-3, 4, (200, 3))
    df = vectors(spark, rows.tolist())
    model = fit_whitening(df, 3)
    assert (
        model.variances[0] / model.variances[2] > 1e18
        and identity_error(df, model) < 1e-5
    )
    assert collect_sorted(whiten(df, model).select("deviation").distinct()) == [(None,)]


def test_orthonormalizes_tied_components_and_drops_zero_variance_components(spark):
    vertices = [
        [5 * sign * (axis == i) for i in range(4)] + [9]
        for axis in range(4)
        for sign in (1, -1)
    ]
    df = vectors(spark, vertices)
    model = fit_whitening(df, 16)
    assert model.variances.tolist() == [6.25] * 4 and model.explained == [0.25] * 4
    assert identity_error(df, model) < 1e-14
    assert identity_error(
        vectors(spark, (2 * np.array(vertices)).tolist()), model
    ) == pytest.approx(3)


def test_handles_malformed_embeddings_and_column_name_collisions(spark):
    valid = [
        [0.0, 0.0],
        [0.26, -0.01],
        [0.3, -0.2],
        [0.3, -0.2],
        [1.0, 0.5],
        [],
        [1.0] * 50_000,
    ]
    invalid = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf], [1e30, 1.0]]
    records = [
        (vec_id or None, embedding)
        for vec_id, embedding in enumerate([*valid, *invalid])
    ]
    df = literal_table(spark, records, "vec_id long, embedding array<float>")
    quantized_df = quantize(
        df.select(
            "*",
            *(lit("clash").alias(name) for name in ("VECTOR", "whitened", "result")),
        ),
        4,
    )
    model = fit_whitening(deduplicate_vectors(quantized_df), 16)
    assert (model.count, model.sums) == (3, (5, 1))
    assert collect_sorted(
        whiten(quantized_df, model),
        "vec_id",
        array_size("whitened"),
        "deviation",
        "result",
    ) == [
        (None, 2, 26, "clash"),
        *((vec_id, 2, 20, "clash") for vec_id in (1, 2, 3)),
        (4, 2, 74, "clash"),
        *((vec_id, None, None, "clash") for vec_id in (5, 6)),
    ]


@pytest.mark.parametrize(
    "rows", [[], [None, [], [None, 1]], [[3, 4], [3, 4], [None, 0]]]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, rows):
    df = vectors(spark, rows)
    model = fit_whitening(df, 16)
    assert model.explained == [] and identity_error(df, model) == 0
    assert [row.whitened or None for row in whiten(df, model).collect()] == [
        None
    ] * len(rows)


def test_empty_table_returns_no_rows(spark, tmp_path):
    literal_table(spark, [], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_incremental_fit_from_serialized_moments_matches_full_fit(spark):
    rows = (np.random.default_rng(5).integers(-9000, 9000, (90, 5)) + 2**55).tolist()
    batches = (rows[:50], rows[50:], rows[:10], [])
    old, new, deleted, empty = (
        Moments.from_json(compute_integer_moments(vectors(spark, batch)).to_json())
        for batch in batches
    )
    merged = empty + old + new - deleted - empty
    remaining = np.array(rows[10:], object)
    assert merged.products.tolist() == (remaining.T @ remaining).tolist()
    assert (
        fit_whitening_from_moments(spark, merged, 3).to_json()
        == fit_whitening(vectors(spark, rows[10:]), 3).to_json()
    )
    with pytest.raises(UsageError, match="cannot share"):
        merged + compute_integer_moments(vectors(spark, [[1, 2]]))


@pytest.mark.parametrize(
    "rows", [[[1, 2**60], [5, 2**60 + 3], [9, 2**60 - 4]], [[1, 2]], []]
)
def test_model_json_round_trip_preserves_whitening_output(spark, rows):
    model = fit_whitening(vectors(spark, rows), 2)
    new_df = vectors(spark, [[3, 2**60 + 1], None])
    assert collect_sorted(
        whiten(new_df, Whitening.from_json(model.to_json()))
    ) == collect_sorted(whiten(new_df, model))
