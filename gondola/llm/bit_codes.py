"""Binary quantization of randomly rotated vectors, based on RaBitQ (Gao and Long, 2024).

Each vector is centred, randomly rotated and reduced to its sign bits. The inner product of the
signs with a rotated query, multiplied by a stored scale factor, is an unbiased estimate of the true
inner product. A second stored value bounds the estimation error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

MAX_ESTIMATE_CELLS = 1_000_000


def random_rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return a uniformly random, norm-preserving rotation matrix into `bits` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, dimension)))
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class QuantizedVectors:
    """Packed sign bits with a bias-correcting scale factor and standard error for each vector."""

    bits: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def encode(
    vectors: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
) -> QuantizedVectors:
    rotated = (vectors - centroid) @ rotation
    num_bits = rotated.shape[1]
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scales = np.divide(
        squared_norms, l1_norms, out=np.zeros(len(rotated)), where=l1_norms > 0
    )
    errors = np.sqrt(
        np.maximum(num_bits * scales**2 - squared_norms, 0) / (num_bits - 1)
    )
    return QuantizedVectors(np.packbits(rotated > 0, axis=1), scales, errors)


def estimate_inner_products(
    codes: QuantizedVectors,
    queries: np.ndarray,
    centroid: np.ndarray,
    rotation: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the estimated inner products of each unit-norm query with all quantized vectors."""
    signs = (
        np.unpackbits(codes.bits, axis=1, count=rotation.shape[1]).astype(np.float32)
        * 2
        - 1
    )
    batch_size = max(MAX_ESTIMATE_CELLS // len(signs), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        products = (batch @ rotation).astype(np.float32) @ signs.T
        yield from products * codes.scales + (batch @ centroid)[:, None]
