"""Cosine similarity search over a bounded set of vectors, using int8 dot products where possible.

A unit vector is quantized as ``scale * code + residual``, where ``code`` is int8 and ``error`` is
the norm of the residual. By the Cauchy-Schwarz inequality, the cosine similarity of two vectors
with errors ``e`` and ``f`` differs from the scaled dot product of their codes by at most
``e + f + e * f``. Only pairs within this bound of the threshold are recomputed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MAX_CODE = 127
# Added to every quantization error to cover all floating-point rounding in the scaled dot products.
_ROUNDING_TOLERANCE = 1e-6
_ROWS, _COLUMNS = 256, 1024
_RECOMPUTED_COMPONENTS = 2**18

Pairs = tuple[np.ndarray, np.ndarray]


class QuantizedVectors:
    """Int8 ``codes``, ``scales`` and ``errors`` for finite, non-zero ``vectors`` (one per row).

    ``recomputed`` is the number of pairs recomputed in full precision so far.
    """

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        # Scaling by a power of two is lossless and keeps the squares of any finite values in range.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self._vectors = np.ldexp(vectors, -exponents)
        self._squares = (self._vectors**2).sum(axis=1)
        normalized = self._vectors / np.sqrt(self._squares)[:, None]
        self.scales = (np.abs(normalized).max(axis=1) / _MAX_CODE).astype(np.float32)
        self.codes = np.rint(normalized / self.scales[:, None]).astype(np.int8)
        residuals = normalized - self.codes * self.scales[:, None].astype(np.float64)
        self.errors = np.linalg.norm(residuals, axis=1) + _ROUNDING_TOLERANCE
        self.recomputed = 0
        # NumPy's matmul is only fast for floats, which sum integers exactly up to a limit.
        fits_float32 = vectors.shape[1] * _MAX_CODE**2 < 2**24
        self._accumulator = np.float32 if fits_float32 else np.float64

    def links(self, rows: range, columns: range, threshold: float) -> Iterator[Pairs]:
        """Yield, per tile, the pairs with row < column and cosine similarity >= ``threshold``."""
        for column in range(columns.start, columns.stop, _COLUMNS):
            column_slice = slice(column, min(column + _COLUMNS, columns.stop))
            for row in range(rows.start, min(rows.stop, column_slice.stop), _ROWS):
                yield self._tile(
                    slice(row, min(row + _ROWS, rows.stop)), column_slice, threshold
                )

    def _tile(self, rows: slice, columns: slice, threshold: float) -> Pairs:
        left, right = (
            self.codes[side].astype(self._accumulator) for side in (rows, columns)
        )
        products = left @ right.T
        products *= self.scales[columns]
        # Prefilter using the largest column error: one comparison per pair prunes nearly all pairs.
        max_errors = _pair_error(self.errors[rows], self.errors[columns].max())
        cutoffs = ((threshold - max_errors) / self.scales[rows]).astype(
            self._accumulator
        )
        candidates = np.flatnonzero(products >= cutoffs[:, None])
        first, second = np.divmod(candidates, products.shape[1])
        first = first + rows.start
        second = second + columns.start

        margin = (
            products.ravel()[candidates] * self.scales[first].astype(np.float64)
            - threshold
        )
        error = _pair_error(self.errors[first], self.errors[second])
        is_match = (first < second) & (margin >= -error)
        borderline = np.flatnonzero(is_match & (margin < error))
        step = max(1, _RECOMPUTED_COMPONENTS // self.codes.shape[1])
        for start in range(0, len(borderline), step):
            idx = borderline[start : start + step]
            is_match[idx] = self._cosines(first[idx], second[idx]) >= threshold
        return first[is_match], second[is_match]

    def _cosines(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        self.recomputed += len(first)
        products = (self._vectors[first] * self._vectors[second]).sum(axis=1)
        return products / np.sqrt(self._squares[first] * self._squares[second])


def union_pairs(roots: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge pairs with union-find and return each element's root, its set's smallest member."""
    while (is_disjoint := roots[first] != roots[second]).any():
        first = roots[first[is_disjoint]]
        second = roots[second[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _pair_error(first: np.ndarray, second: np.ndarray | float) -> np.ndarray:
    return first + second + first * second
