"""Binary quantization of unit vectors for unbiased inner product estimation (Gao and Long, 2024).

Each vector is randomly rotated and quantized to its sign bits. The stored `factor` is the inner
product of the rotated vector with its normalized sign vector, and dividing by it corrects the bias.
The other operand is quantized to four bits per coordinate with unbiased stochastic rounding.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from beatbook.llm.texts import get_bytes_and_offsets

CODE_SCHEMA = (
    "struct<signs: binary, factor: float, levels: binary, low: float, step: float>"
)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(map(np.ndarray.tobytes, matrix), pa.binary(), size=len(matrix))


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(values)[0].reshape(len(values), -1)


class Encoder:
    """Quantizes fixed-size vectors. Codes with the same `dimensions` and `seed` are comparable."""

    def __init__(self, dimensions: int, seed: int) -> None:
        rng = np.random.default_rng([seed, dimensions])
        padded_dims = -(-dimensions // 64) * 64
        q, r = np.linalg.qr(rng.standard_normal((padded_dims, dimensions)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(padded_dims)

    def encode(self, unit_vectors: np.ndarray) -> pa.Array:
        """Encode each row of `unit_vectors` as a `CODE_SCHEMA` struct."""
        rotated = unit_vectors @ self._rotation
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        low = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / 15
        levels = ((rotated - low[:, None]) / step[:, None] + self._dither).astype(
            np.uint8
        )
        fields = {
            "signs": _to_binary_array(np.packbits(rotated > 0, axis=1)),
            "factor": factor.astype(np.float32),
            "levels": _to_binary_array(levels[:, 0::2] << 4 | levels[:, 1::2]),
            "low": low.astype(np.float32),
            "step": step.astype(np.float32),
        }
        return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class Codes:
    """A batch of equal-length codes, unpacked for matrix multiplication."""

    signs: np.ndarray
    factor: np.ndarray
    rounded: np.ndarray
    step: np.ndarray

    @classmethod
    def from_arrow(cls, codes: pa.StructArray) -> "Codes":
        factor, low, step = (
            codes.field(name).to_numpy() for name in ("factor", "low", "step")
        )
        bits = np.unpackbits(_to_byte_matrix(codes.field("signs")), axis=1).astype(
            np.float32
        )
        levels = np.stack(np.divmod(_to_byte_matrix(codes.field("levels")), 16), axis=2)
        dequantized = low[:, None] + step[:, None] * levels.reshape(bits.shape)
        return cls((2 * bits - 1) / bits.shape[1] ** 0.5, factor, dequantized, step)

    def estimate(self, other: "Codes") -> np.ndarray:
        """Estimate the pairwise cosine similarities between this batch and `other`."""
        return self.signs / self.factor[:, None] @ other.rounded.T

    def may_reach(
        self, other: "Codes", min_cosine: float, deviations: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound is at least `min_cosine`.

        The false negative probability per pair is at most about exp(-deviations**2 / 2).
        """
        sign_variance = (
            (1 - self.factor**2) * (1 - min_cosine**2) / (self.signs.shape[1] - 1)
        )
        variance = np.add.outer(sign_variance, other.step**2 / 4)
        margin = np.sqrt(variance) * (deviations / self.factor[:, None])
        return self.estimate(other) + margin >= min_cosine
