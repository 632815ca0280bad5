"""One-bit vector quantization with guaranteed inner product bounds.

Based on Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is randomly rotated to spread its norm
across all dimensions, and its code is the sign bits of the result, interpreted as a unit vector u.
The vector's norm and alignment (cosine similarity with u) are stored with the code. The vector is

    norm * (alignment * u + sqrt(1 - alignment^2) * r)

for some unit vector r orthogonal to u. A query's inner product with u is estimated using popcounts.
Its inner product with r is bounded by Cauchy-Schwarz rather than probabilistically, so a true
neighbour is never missed.
"""

from typing import NamedTuple

import numpy as np

_QUERY_BITS = 4
# Well above double-precision rounding error, even after taking a square root.
_ROUNDING_TOLERANCE = 1e-6


class Codes(NamedTuple):
    """Quantized vectors: sign `bits` packed into 64-bit words, `alignment` and `norm`."""

    bits: np.ndarray
    alignment: np.ndarray
    norm: np.ndarray

    def take(self, rows: np.ndarray) -> "Codes":
        return Codes(*(column[rows] for column in self))


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a seeded random orthogonal matrix that is reproducible across machines."""
    rotation, upper_triangular = np.linalg.qr(
        np.random.RandomState(seed).randn(dimensions, dimensions)
    )
    return rotation * np.sign(np.diag(upper_triangular))


def encode(vectors: np.ndarray, rotation: np.ndarray) -> Codes:
    rotated = vectors @ rotation
    norm = np.linalg.norm(rotated, axis=1)
    projection = np.abs(rotated).sum(axis=1) / np.sqrt(len(rotation))
    alignment = np.divide(projection, norm, out=np.ones(len(norm)), where=norm > 0)
    return Codes(_pack_bits(rotated > 0), alignment.clip(max=1.0), norm)


def inner_product_bounds(
    codes: Codes, query: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the query's inner product with each encoded vector."""
    rotated = query @ rotation
    query_norm = np.linalg.norm(rotated)
    projection, max_error = _estimate_inner_products(codes.bits, rotated)
    max_residual = np.sqrt(
        (query_norm**2 - (np.abs(projection) - max_error).clip(min=0) ** 2).clip(min=0)
    )
    centre = codes.alignment * projection
    radius = (
        codes.alignment * max_error
        + np.sqrt(1 - codes.alignment**2) * max_residual
        + _ROUNDING_TOLERANCE * query_norm
    )
    return codes.norm * (centre - radius), codes.norm * (centre + radius)


def _estimate_inner_products(
    bits: np.ndarray, rotated_query: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return inner product estimates from the query's bit planes, and their maximum error."""
    offset = rotated_query.min()
    scale = np.ptp(rotated_query) / (2**_QUERY_BITS - 1) or 1.0
    quantized = np.rint((rotated_query - offset) / scale).astype(np.uint8)
    dequantized = offset + scale * quantized
    masked_sums = offset * np.bitwise_count(bits).sum(axis=1)
    for bit_index in range(_QUERY_BITS):
        bit_plane = _pack_bits(quantized[None] >> bit_index & 1)
        masked_sums += (
            scale * 2**bit_index * np.bitwise_count(bits & bit_plane).sum(axis=1)
        )
    estimates = (2 * masked_sums - dequantized.sum()) / np.sqrt(len(rotated_query))
    return estimates, np.linalg.norm(rotated_query - dequantized)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    packed_bytes = np.packbits(flags, axis=1)
    words = np.zeros((len(flags), -(-packed_bytes.shape[1] // 8)), np.uint64)
    words.view(np.uint8)[:, : packed_bytes.shape[1]] = packed_bytes
    return words
