"""Exact inner products of integer vectors using float32 matrix multiplication in a residue number system.

Modulo a prime below 256, components lie in [-125, 125], so the sum of a thousand of their products is below
2**24 and is exact in float32 regardless of summation order. The Chinese remainder theorem then recovers the true
product from its residues modulo enough such primes.
"""

import math

import numpy as np

PRIMES = [
    number
    for number in range(255, 2, -2)
    if all(number % factor for factor in range(3, number))
]
DIMENSIONS_PER_PRODUCT = 2**24 // (PRIMES[0] // 2) ** 2
SATURATED = np.iinfo(np.int64).max


class ResidueProduct:
    """Pairwise inner products of the rows of ``left`` and ``right``, two integer matrices stored as doubles."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.moduli = _select_moduli(_max_row_norm(left) * _max_row_norm(right))
        self.left, self.right = (
            [_balanced_residues(matrix, modulus) for modulus in self.moduli]
            for matrix in (left, right)
        )

    def rows(self, row_slice: slice) -> np.ndarray:
        """Return the exact products for the given rows of ``left``, clamped to +/-``SATURATED`` on 64-bit overflow.

        Garner's algorithm converts the residues to mixed-radix digits. The digits are balanced around zero, so
        they evaluate directly to the signed product.
        """
        digits: list[np.ndarray] = []
        for modulus, left, right in zip(self.moduli, self.left, self.right):
            digit = _product_modulo(left[row_slice], right, modulus)
            for prev_modulus, prev_digit in zip(self.moduli, digits):
                digit = (digit - prev_digit) * pow(prev_modulus, -1, modulus) % modulus
            digits.append(digit - (digit > modulus // 2) * np.int32(modulus))
        exact = self._value(digits, np.int64)
        if math.prod(self.moduli) // 2 < SATURATED:
            return exact
        # Intermediate values may wrap around, but the result is correct whenever the final value fits in int64.
        approx = self._value(digits, np.float64)
        fits_int64 = np.abs(approx - exact) < 2.0**62
        return np.where(
            fits_int64,
            np.maximum(exact, -SATURATED),
            np.where(approx > 0, SATURATED, -SATURATED),
        )

    def _value(self, digits: list[np.ndarray], dtype: type) -> np.ndarray:
        value = np.zeros(digits[0].shape, dtype)
        for modulus, digit in reversed(list(zip(self.moduli, digits))):
            value *= modulus
            value += digit
        return value


def _max_row_norm(matrix: np.ndarray) -> float:
    return math.sqrt(np.square(matrix).sum(axis=1).max(initial=0))


def _select_moduli(bound: float) -> list[int]:
    """Return the fewest primes that uniquely represent all integers in ``[-bound, bound]``, with a rounding margin."""
    for count in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:count]) > 2.001 * bound:
            return PRIMES[:count]
    raise OverflowError(
        f"Products of up to {bound:.1e} are beyond the residue system; quantize with a smaller scale."
    )


def _balanced_residues(matrix: np.ndarray, modulus: int) -> np.ndarray:
    remainders = np.fmod(matrix, modulus)
    return (remainders - modulus * np.rint(remainders / modulus)).astype(np.float32)


def _product_modulo(left: np.ndarray, right: np.ndarray, modulus: int) -> np.ndarray:
    residues = np.zeros((len(left), len(right)), np.int32)
    for start in range(0, left.shape[1], DIMENSIONS_PER_PRODUCT):
        dim_slice = slice(start, start + DIMENSIONS_PER_PRODUCT)
        residues += (left[:, dim_slice] @ right[:, dim_slice].T).astype(np.int32)
        residues %= modulus
    return residues
