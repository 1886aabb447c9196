"""Explicit feature maps whose inner products give a kernel. They depend only on parameters and a seed, not on data.

The linear kernel needs no map. The cubic kernel is computed exactly from weighted monomials, or approximated by
products of random projections when there are more monomials than ``components`` (Kar and Karnick, 2012). The RBF
kernel is approximated by orthogonal random Fourier features (Rahimi and Recht, 2007; Yu et al., 2016).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement

import numpy as np

from shelfcast.operators.splitting import SEED

KERNELS = ("rbf", "linear", "poly")
DEGREE = 3
# Entries per period in the sine/cosine lookup table, enough to keep the error below 5e-5.
TRIG_TABLE_SIZE = 2**16


@cache
def _enumerate_monomials(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of each monomial's three factors, and its multinomial coefficient."""
    monomials = list(combinations_with_replacement(range(width), DEGREE))
    return np.array(list(zip(*monomials))), np.array(
        [{1: 1, 2: 3, 3: 6}[len(set(factors))] for factors in monomials]
    )


@cache
def _build_trig_table(count: int) -> np.ndarray:
    """Build a cosine/sine lookup table over one period, scaled for a map with ``count`` projections."""
    return (
        np.exp(2j * np.pi * np.arange(TRIG_TABLE_SIZE) / TRIG_TABLE_SIZE) * count**-0.5
    ).astype(np.complex64)


@dataclass(frozen=True)
class KernelMap:
    """A kernel feature map. ``directions`` has one row per random projection and is empty for an exact map."""

    kernel: str
    gamma: float
    directions: np.ndarray

    @classmethod
    def draw(
        cls, kernel: str, gamma: float, components: int, width: int
    ) -> "KernelMap":
        """Sample a map from ``width`` input features to at most ``components`` output features."""
        rng = np.random.default_rng(SEED)
        directions = np.empty((0, width))
        if kernel == "rbf":
            count = max(components // 2, 1)
            rotations = np.linalg.qr(
                rng.normal(size=(math.ceil(count / width), width, width))
            ).Q
            norms = np.sqrt(2 * gamma * rng.chisquare(width, (count, 1)))
            directions = norms * rotations.transpose(0, 2, 1).reshape(-1, width)[:count]
        elif kernel == "poly" and math.comb(width + DEGREE - 1, DEGREE) > components:
            directions = rng.choice([-1.0, 1.0], (DEGREE * components, width))
        return cls(kernel, gamma, directions)

    def __call__(self, rows: np.ndarray, project: Callable = np.inner) -> np.ndarray:
        """Return the mapped features of each row."""
        if self.kernel == "linear":
            return rows
        if self.kernel == "rbf":
            # Single precision is many times faster, and its rounding error is far below the approximation error.
            count = len(self.directions)
            dtype = self.directions.dtype
            angles = project(rows.astype(dtype), self.directions).astype(
                np.float32, copy=False
            )
            features = np.empty((len(rows), 2 * count), dtype)
            np.cos(angles, out=features[:, :count], dtype=np.float32)
            np.sin(angles, out=features[:, count:], dtype=np.float32)
            features *= count**-0.5
            return features
        if len(self.directions):
            products = math.prod(np.hsplit(project(rows, self.directions), DEGREE))
            return products * math.sqrt(self.gamma**DEGREE / products.shape[1])
        factors, coefficients = _enumerate_monomials(rows.shape[1])
        products = math.prod(rows.T.take(factor, axis=0) for factor in factors)
        return np.multiply(
            products.T, np.sqrt(self.gamma**DEGREE * coefficients), order="C"
        )

    def row_by_row(self, rows: np.ndarray) -> np.ndarray:
        """Map rows without BLAS, whose rounding can depend on a row's position in the batch."""
        return self(rows, lambda left, right: np.einsum("ij,kj->ik", left, right))

    def to_json(self) -> dict:
        """Return the map as a JSON-serializable dict."""
        return {**vars(self), "directions": self.directions.tolist()}

    @classmethod
    def from_json(cls, data: dict) -> "KernelMap":
        """Restore a map from the output of ``to_json``."""
        return cls(data["kernel"], data["gamma"], np.array(data["directions"]))


class TabulatedRbfMap:
    """An RBF map for large scans. It reads each cosine/sine pair with one table lookup and leaves them interleaved."""

    def __init__(self, kernel_map: KernelMap):
        self.to_steps = np.ascontiguousarray(
            kernel_map.directions.T * (TRIG_TABLE_SIZE / math.tau), np.float32
        )

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Return the mapped features of each row in single precision."""
        angles = rows.astype(np.float32) @ self.to_steps
        indices = np.rint(angles, out=angles).astype(np.intp)
        indices &= TRIG_TABLE_SIZE - 1
        return (
            _build_trig_table(indices.shape[1])
            .take(indices, mode="clip")
            .view(np.float32)
        )

    @staticmethod
    def paired(weights: np.ndarray) -> np.ndarray:
        """Convert weights from ``KernelMap`` order to this map's interleaved order."""
        return weights.reshape(2, -1).T.ravel()

    @staticmethod
    def unpaired(values: np.ndarray) -> np.ndarray:
        """Convert interleaved features or weights to ``KernelMap`` order."""
        return np.hstack([values[..., ::2], values[..., 1::2]])
