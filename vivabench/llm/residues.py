"""Compute exact integer inner products with float32 matrix multiplication, using a residue number system.

A float32 represents every integer up to 2**24 exactly. Residues modulo a prime below 256 lie between -125 and 125, so a
sum of 1024 of their products is exact in any BLAS summation order. The Chinese remainder theorem combines the results.
"""

from __future__ import annotations

import numpy as np

# The largest primes below 256, limited so that their product stays below 2**63.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

_MAX_EXACT_TERMS = 1024


class ResidueMatrix:
    """A matrix of integer row vectors whose residues are computed lazily and cached per prime."""

    def __init__(self, vectors: np.ndarray):
        self._vectors, self._residues = vectors, {}
        self._longest = np.linalg.norm(vectors, axis=1).max(initial=0)

    def products(
        self, other: ResidueMatrix, other_rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return pairwise int64 inner products with the rows of ``other``, optionally limited to ``other_rows``."""
        total, modulus = 0, 1
        for prime in select_primes(self._longest * other._longest):
            residues = _congruent_products(
                self._modulo(prime), other._modulo(prime)[other_rows]
            )
            # Garner's algorithm: add the multiple of the running modulus that makes the total correct mod this prime.
            reduced_total = _fast_mod(total, prime) if modulus >> 32 else total
            total += (
                _fast_mod((residues - reduced_total) * pow(modulus, -1, prime), prime)
                * modulus
            )
            modulus *= prime
        return total - modulus * (total > modulus // 2)

    def _modulo(self, prime: int) -> np.ndarray:
        if prime not in self._residues:
            remainders = (self._vectors % prime).astype(np.float32)
            self._residues[prime] = np.where(
                remainders > prime // 2, remainders - prime, remainders
            )
        return self._residues[prime]


def select_primes(bound: float) -> tuple[int, ...]:
    """Return the fewest primes that uniquely represent all integers in ``[-bound, bound]``, with a rounding margin."""
    modulus = 1
    for count, prime in enumerate(PRIMES, 1):
        modulus *= prime
        if modulus > 2.000001 * bound:
            return PRIMES[:count]
    raise OverflowError(
        f"Inner products of up to {bound:.3g} do not fit 62 bits; use a smaller scale."
    )


def _congruent_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = (left[:, :_MAX_EXACT_TERMS] @ right[:, :_MAX_EXACT_TERMS].T).astype(
        np.int64
    )
    for start in range(_MAX_EXACT_TERMS, left.shape[1], _MAX_EXACT_TERMS):
        chunk = slice(start, start + _MAX_EXACT_TERMS)
        total += (left[:, chunk] @ right[:, chunk].T).astype(np.int64)
    return total


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime``. In NumPy, floor division by a constant is several times faster than modulo."""
    return values - values // prime * prime
