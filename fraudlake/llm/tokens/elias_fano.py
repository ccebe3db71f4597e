"""Elias-Fano encoding, which stores ``n`` sorted integers below ``u`` in about ``2 + log2(u / n)`` bits each."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<QQ"
_HEADER_SIZE = struct.calcsize(_HEADER)
_SAMPLE_INTERVAL = 256
_SAMPLE_TYPE = np.dtype("<u4")


def encode_elias_fano(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of between one and a billion unsigned 64-bit integers.

    The header holds the count and the number of low bits. It is followed by a select index, the high bits in unary
    (value ``i`` sets bit ``i + high``) and the raw low bits. The index samples the position of every 256th set
    bit, so any value can be located without scanning the whole bit vector.
    """
    low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    set_positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
    high = np.zeros(set_positions[-1] + 1, bool)
    high[set_positions] = True
    low = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )[:, :low_bits]
    samples = np.append(set_positions[::_SAMPLE_INTERVAL], len(high)).astype(
        _SAMPLE_TYPE
    )
    parts = (
        samples,
        np.packbits(high, bitorder="little"),
        np.packbits(low, bitorder="little"),
    )
    return struct.pack(_HEADER, len(values), low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """A read-only sequence that decodes the output of :func:`encode_elias_fano` on demand."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, _SAMPLE_TYPE, -(-self._count // _SAMPLE_INTERVAL) + 1, _HEADER_SIZE
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_SIZE + self._samples.nbytes
        )
        self._high, self._low = np.split(bits, [-(-int(self._samples[-1]) // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is outside of {self._count} numbers")
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(
            self._low, start * self._low_bits, stop * self._low_bits
        ).reshape(stop - start, self._low_bits)
        return high << self._low_bits | low @ (
            np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Return the positions of the set high bits with ranks in ``[start, stop)``."""
        sample_index, offset = divmod(start, _SAMPLE_INTERVAL)
        first_bit = int(self._samples[sample_index])
        end_bit = int(self._samples[-(-stop // _SAMPLE_INTERVAL)])
        return (
            first_bit
            + np.flatnonzero(_unpack_bits(self._high, first_bit, end_bit))[
                offset : offset + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
