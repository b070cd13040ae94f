"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes by reduction to Hessenberg form
and put together by Chinese remaindering. All its roots are real, so the sign
changes of its coefficients, shifted to a point, count the roots beyond that
point exactly; halving intervals isolates each root to many digits. Inverse
iteration in decimal arithmetic then finds the null space of the matrix less
the root. Made for up to a few hundred rows.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import comb

import numpy as np

#: Significant bits of the largest root, and primes handled at once.
ROOT_BITS, PRIMES_AT_ONCE = 112, 32


def _is_prime(n: int) -> bool:
    """Exact below 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        for _ in range(twos - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """1 / a modulo each prime, as a ** (p - 2)."""
    out, power, left = np.ones_like(a), a.copy(), p - 2
    while left.any():
        out = np.where(left & 1, out * power % p, out)
        power, left = power * power % p, left >> 1
    return out


def _polynomials(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients (constant first) of det(x - a[k]) modulo p[k], for a stack of matrices."""
    n, each = a.shape[1], np.arange(len(p))
    p2, p3 = p[:, None], p[:, None, None]
    for m in range(1, n - 1):  # to Hessenberg form by similar matrices
        pivot = m + (a[:, m:, m - 1] != 0).argmax(axis=1)
        a[each, m], a[each, pivot] = a[each, pivot], a[each, m].copy()
        a[each, :, m], a[each, :, pivot] = a[each, :, pivot], a[each, :, m].copy()
        factor = a[:, m + 1:, m - 1] * _inverse(a[:, m, m - 1], p)[:, None] % p2
        a[:, m + 1:] = (a[:, m + 1:] - factor[:, :, None] * a[:, m:m + 1] % p3) % p3
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1:] * factor[:, None, :] % p3).sum(axis=2)) % p2
    leading = np.zeros((n + 1, len(p), n + 1), np.int64)  # polynomials of the leading square parts
    leading[0, :, 0] = 1
    for k in range(n):
        leading[k + 1, :, 1:] = leading[k, :, :-1]
        leading[k + 1] = (leading[k + 1] - a[:, k, k, None] * leading[k] % p2) % p2
        below = np.ones_like(p)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % p
            leading[k + 1] = (leading[k + 1] - (a[:, i, k] * below % p)[:, None] * leading[i] % p2) % p2
    return leading[n]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients (constant first) of det(x - matrix) for integers (an object array) without negative eigenvalues."""
    n, trace = len(matrix), int(np.trace(matrix))
    # The k-th coefficient is the sum of products of k eigenvalues, at most comb(n, k) * (trace / n) ** k.
    bound = 2 * max(comb(n, k) * (trace // n + 1) ** k for k in range(n + 1)) + 1
    modulus, result, candidate = 1, np.zeros(n + 1, object), 2 ** 31 - 1
    while modulus <= bound:
        primes = []
        while len(primes) < PRIMES_AT_ONCE:
            if _is_prime(candidate):
                primes.append(candidate)
            candidate -= 2
        p = np.array(primes, np.int64)
        residues = _polynomials(np.stack([(matrix % q).astype(np.int64) for q in primes]), p)
        for q, residue in zip(primes, residues):
            step = (residue.astype(object) - result) * pow(modulus, -1, q) % q
            result, modulus = result + modulus * step, modulus * q
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in result]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``point``, repeated ones included."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, most: int) -> tuple[list[int], int]:
    """(roots, bits): the largest positive roots, falling and rounded down, each times 2 ** bits; none is over ``most``."""
    bits = max(0, ROOT_BITS - most.bit_length())
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    roots: list[int] = []
    high = (most + 1) << bits
    for k in range(1, min(count, roots_beyond(scaled, 0)) + 1):
        low = 0
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_beyond(scaled, middle) >= k else (low, middle)
        roots.append(low)
        high = low + 1
    return roots, bits


def _solve(a: np.ndarray, b: np.ndarray, tiny: Decimal) -> np.ndarray:
    """x of a @ x = b; a pivot of zero, as an exact root gives it, counts as ``tiny``."""
    a, b, n = a.copy(), b.copy(), len(a)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        factor = a[k + 1:, k] / a[k, k]
        a[k + 1:, k:] -= factor[:, None] * a[k, k:]
        b[k + 1:] -= factor[:, None] * b[k]
    for k in range(n - 1, -1, -1):
        b[k] = (b[k] - a[k, k + 1:] @ b[k + 1:]) / a[k, k]
    return b


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    done: list[np.ndarray] = []
    for column in columns.T:
        for _ in range(2):
            for other in done:
                column = column - (column @ other) * other
        done.append(column / (column @ column).sqrt())
    return np.stack(done, axis=1)


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors in rows), largest first; only positive eigenvalues, so perhaps fewer."""
    n, trace = len(matrix), int(np.trace(matrix)) if len(matrix) else 0
    if not trace:
        return np.zeros(0), np.zeros((0, n))
    roots, bits = largest_roots(characteristic_polynomial(matrix), count, trace)
    vectors = []
    with localcontext() as context:
        context.prec = 120
        exact = np.array([[Decimal(int(c)) for c in row] for row in matrix], object)
        unit = Decimal(2) ** -bits
        start = np.random.default_rng(0).integers(1, 1000, (n, count))
        while len(vectors) < len(roots):
            root = roots[len(vectors)]
            equal = sum(abs(r - root) <= 1 for r in roots)  # a repeated root has a space of vectors
            shifted = exact - np.diag([unit * root + unit / 3] * n)
            found = np.array([[Decimal(int(c)) for c in row[:equal]] for row in start], object)
            for _ in range(3):
                found = _orthonormal(_solve(shifted, found, unit * Decimal(10) ** -30))
            vectors.extend(found.T.astype(float))
        return np.array([float(unit * r) for r in roots]), np.array(vectors)
