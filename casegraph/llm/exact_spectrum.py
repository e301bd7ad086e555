"""Eigendecomposition of a positive semi-definite integer matrix, using its exact characteristic polynomial.

No rounding occurs before the eigenvalues are known, so the rank and any repeated eigenvalues are exact, and small
eigenvalues are as accurate as the largest. Matrices are NumPy arrays of Python integers, and polynomials are
lists of coefficients in ascending order of degree.
"""

import math
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal, localcontext
from fractions import Fraction
from functools import reduce
from itertools import accumulate, islice, pairwise

import numpy as np

ROOT_PRECISION_BITS = 128

_GUARD_DIGITS = 50
_INVERSE_ITERATIONS = 3


def select_crt_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice the magnitude of any characteristic polynomial coefficient.

    Each prime is small enough for a row's dot product to fit in 63 bits. The coefficients' absolute values sum to the
    product of all ``1 + eigenvalue``, which is largest when the eigenvalues are equal.
    """
    size = len(matrix)
    bound = 2 * (matrix.trace() // size + 2) ** size
    primes = []
    product = 1
    limit = 1 << (62 - size.bit_length()) // 2
    divisors = np.arange(3, math.isqrt(limit) + 1, 2)
    candidates = iter(range(limit - 1, math.isqrt(limit), -2))
    while product <= bound:
        primes.append(
            next(candidate for candidate in candidates if (candidate % divisors).all())
        )
        product *= primes[-1]
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``det(xI - matrix)`` modulo a prime, by recurrence over the leading minors of the Hessenberg form."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    subdiagonal_products = np.ones(size, np.int64)
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products[: k + 1] % prime
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - weights @ minors[: k + 1]) % prime
    return minors[size]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal in place, using similarity transforms to preserve the eigenvalues."""
    for column in range(len(matrix) - 2):
        row = column + 1
        trailing = slice(column + 2, None)
        pivot = row + int(np.argmax(matrix[row:, column] != 0))
        if pivot != row:
            matrix[[row, pivot]] = matrix[[pivot, row]]
            matrix[:, [row, pivot]] = matrix[:, [pivot, row]]
        if matrix[row, column]:
            factors = (
                matrix[trailing, column]
                * pow(int(matrix[row, column]), -1, prime)
                % prime
            )
            matrix[trailing, column:] = (
                matrix[trailing, column:]
                + np.outer(prime - factors, matrix[row, column:])
            ) % prime
            matrix[:, row] = (matrix[:, row] + matrix[:, trailing] @ factors) % prime
    return matrix


def reconstruct_from_residues(
    primes: Sequence[int], residues: Sequence[Sequence[int]]
) -> list[int]:
    """Return the integers of smallest magnitude with the given residues, using the Chinese remainder theorem."""
    values, modulus = np.zeros(len(residues[0]), object), 1
    for prime, prime_residues in zip(primes, residues):
        values += (
            (np.array(prime_residues, object) - values)
            % prime
            * pow(modulus, -1, prime)
            % prime
            * modulus
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def find_largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """Return up to ``count`` positive roots in descending order, repeated according to their multiplicity.

    Each root is accurate to ``ROOT_PRECISION_BITS`` significant bits. The polynomial must be monic, and all its roots
    must be real and non-negative.
    """
    n_zero_roots = next(
        power for power, coefficient in enumerate(polynomial) if coefficient
    )
    return list(islice(_iter_roots_descending(polynomial[n_zero_roots:]), count))


def _iter_roots_descending(polynomial: list[int]) -> Iterator[Fraction]:
    """Yield roots by bisecting intervals ``(low, high]``, upper half first, tracking the root count above each end."""
    degree = len(polynomial) - 1
    stack = [
        (Fraction(0), degree, Fraction(1 << polynomial[degree - 1].bit_length()), 0)
    ]
    while stack:
        low, n_above_low, high, n_above_high = stack.pop()
        n_roots = n_above_low - n_above_high
        mid = (low + high) / 2
        if not n_roots or (high - low) * (1 << ROOT_PRECISION_BITS) <= low:
            yield from [mid] * n_roots
            continue
        if n_roots == 1:
            # The polynomial's sign is (-1) ** (number of roots above), which tells which half has the isolated root.
            n_above_mid = n_above_high + (
                _evaluate_scaled(polynomial, mid) * (-1) ** n_above_high < 0
            )
        else:
            n_above_mid = _count_roots_above(polynomial, mid)
        stack += [
            (low, n_above_low, mid, n_above_mid),
            (mid, n_above_mid, high, n_above_high),
        ]


def _scale_polynomial(polynomial: list[int], point: Fraction) -> list[int]:
    """Scale the roots by the point's denominator (a power of two), returning coefficients highest degree first."""
    bits = point.denominator.bit_length() - 1
    return [
        coefficient << bits * i for i, coefficient in enumerate(reversed(polynomial))
    ]


def _evaluate_scaled(polynomial: list[int], point: Fraction) -> int:
    x = point.numerator
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        _scale_polynomial(polynomial, point),
    )


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count roots above ``point`` by Descartes' rule of signs on the shifted polynomial. Exact if all are real."""
    quotient = _scale_polynomial(polynomial, point)
    shifted = []
    x = point.numerator
    while quotient:
        quotient = list(
            accumulate(quotient, lambda acc, coefficient: acc * x + coefficient)
        )
        shifted.append(quotient.pop())
    return sum(
        sign != next_sign
        for sign, next_sign in pairwise(value > 0 for value in shifted if value)
    )


def compute_eigenvector(
    matrix: np.ndarray, eigenvalue: Fraction, seed: int
) -> np.ndarray:
    """Compute a unit eigenvector for ``eigenvalue`` by inverse iteration in high-precision decimal arithmetic.

    For a repeated eigenvalue, different seeds give linearly independent vectors in its eigenspace.
    """
    digits = _GUARD_DIGITS + math.ceil(
        math.log10(math.ceil(matrix.trace() / eigenvalue))
    )
    with localcontext(prec=digits):
        shift = Decimal(eigenvalue.numerator) / eigenvalue.denominator
        shifted = np.vectorize(Decimal, otypes=[object])(matrix)
        shifted[np.diag_indices(len(matrix))] -= shift
        permutation = _lu_factorize(shifted, least_pivot=shift.scaleb(-digits))
        rng = random.Random(seed)
        vector = np.array([Decimal(rng.gauss()) for _ in permutation])
        for _ in range(_INVERSE_ITERATIONS):
            vector = _lu_solve(shifted, vector[permutation])
            vector /= (vector @ vector).sqrt()
    return vector.astype(float)


def _lu_factorize(matrix: np.ndarray, least_pivot: Decimal) -> np.ndarray:
    """Compute the LU factorization in place with partial pivoting, and return the row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(abs(matrix[k:, k])))
        trailing = slice(k + 1, None)
        matrix[[k, pivot]], permutation[[k, pivot]] = (
            matrix[[pivot, k]],
            permutation[[pivot, k]],
        )
        matrix[k, k] = matrix[k, k] or least_pivot
        matrix[trailing, k] /= matrix[k, k]
        matrix[trailing, trailing] -= np.outer(matrix[trailing, k], matrix[k, trailing])
    return permutation


def _lu_solve(factors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for row in range(len(vector)):
        vector[row + 1 :] -= factors[row + 1 :, row] * vector[row]
    for row in reversed(range(len(vector))):
        vector[row] /= factors[row, row]
        vector[:row] -= factors[:row, row] * vector[row]
    return vector


def orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Orthonormalize the rows with Gram-Schmidt, making each row's largest-magnitude entry positive.

    Eigenvectors of distinct eigenvalues are already orthogonal, so only those of repeated eigenvalues are rotated.
    """
    basis = np.array(vectors, float)
    for i, vector in enumerate(basis):
        for _ in range(2):
            vector -= basis[:i] @ vector @ basis[:i]
        vector /= np.copysign(np.linalg.norm(vector), vector[np.argmax(abs(vector))])
    return basis
