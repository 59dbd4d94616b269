"""Binary quantization of randomly rotated unit vectors, based on RaBitQ (Gao and Long, 2024).

Each vector's residual from its block centroid is rotated, and only the sign bits are stored. With
three scalars per vector, they give an unbiased estimate of any inner product and an error bound.
"""

from dataclasses import dataclass

import numpy as np

_QUERY_BITS = 4


def random_rotation(dimension: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows whose output dimension is a multiple of 64."""
    num_bits = -(-max(dimension, min_bits) // 64) * 64
    gaussian = np.random.default_rng([seed, dimension]).standard_normal(
        (num_bits, dimension)
    )
    q, r = np.linalg.qr(gaussian)
    # Normalize the signs so the result is consistent across linear algebra libraries.
    return (q * np.sign(np.diag(r))).T


@dataclass(frozen=True)
class BitCodes:
    """Quantized vectors, each with packed ``signs``, residual norm (``length``), residual-to-signs
    cosine (``alignment``), and the residual's inner product with ``centre`` (``along_centre``).
    """

    centre: np.ndarray
    signs: np.ndarray
    length: np.ndarray
    alignment: np.ndarray
    along_centre: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, rotation: np.ndarray) -> "BitCodes":
        """Quantize the rows of ``unit_vectors``."""
        centroid = unit_vectors.mean(axis=0)
        residuals = unit_vectors - centroid
        rotated = residuals @ rotation
        norms = np.linalg.norm(residuals, axis=1)
        sign_projection = np.abs(rotated).sum(axis=1) / np.sqrt(rotation.shape[1])
        alignment = np.divide(
            sign_projection, norms, out=np.ones_like(norms), where=norms > 0
        )
        return cls(
            centroid,
            _pack_bits(rotated > 0).ravel(),
            norms,
            alignment,
            residuals @ centroid,
        )

    def estimate(
        self, queries: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard error for each query-vector pair."""
        num_bits = rotation.shape[1]
        signs = self.signs.reshape(len(self.length), -1).view(np.uint64)
        residuals = queries - self.centre
        rotated = residuals @ rotation
        min_value = rotated.min(axis=1, keepdims=True)
        step = np.ptp(rotated, axis=1, keepdims=True) / (2**_QUERY_BITS - 1)
        quantized = np.rint((rotated - min_value) / np.where(step > 0, step, 1)).astype(
            np.uint8
        )

        quantized_dot = np.zeros((len(queries), len(signs)), np.int32)
        sign_words = signs.T.copy()
        for bit_plane in reversed(range(_QUERY_BITS)):
            quantized_dot <<= 1
            for query_word, sign_word in zip(
                _pack_bits(quantized >> bit_plane & 1).view(np.uint64).T, sign_words
            ):
                quantized_dot += np.bitwise_count(query_word[:, None] & sign_word)
        masked_sum = step * quantized_dot + min_value * np.bitwise_count(signs).sum(
            axis=1
        )
        total_sum = step * quantized.sum(axis=1, keepdims=True) + min_value * num_bits
        scale = self.length / self.alignment
        estimate = (2 * masked_sum - total_sum) * (scale / np.sqrt(num_bits))
        estimate += self.along_centre + (queries @ self.centre)[:, None]

        orthogonal_variance = np.maximum(1 - self.alignment**2, 0) / (num_bits - 1)
        variance = (residuals**2).sum(
            axis=1, keepdims=True
        ) * orthogonal_variance + step**2 / 12
        return estimate, scale * np.sqrt(variance)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.int64)
