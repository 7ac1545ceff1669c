"""Whole numbers stored in a fixed number of bits each."""

from __future__ import annotations

import numpy as np

_AT_A_TIME = 1 << 16  # values unpacked to single bits at once; a multiple of 8, so parts end at whole bytes


def bits_for(largest: int) -> int:
    """The fewest bits, at least one, that hold every number from 0 to ``largest``."""
    return max(1, int(largest).bit_length())


def _container(bits: int) -> int:
    """Bytes of the smallest unsigned type of at least ``bits`` bits."""
    return next(size for size in (1, 2, 4, 8) if 8 * size >= bits)


def pack_bits(values: np.ndarray, bits: int) -> bytes:
    """``values`` one after another, ``bits`` bits each, highest bit first; the last byte is filled up with zeros."""
    size = _container(bits)
    held = np.ascontiguousarray(values, f">u{size}")
    if bits == 8 * size:
        return held.tobytes()
    parts = []
    for start in range(0, len(held), _AT_A_TIME):
        single = np.unpackbits(held[start : start + _AT_A_TIME].view(np.uint8).reshape(-1, size), axis=1)
        parts.append(np.packbits(single[:, 8 * size - bits :]).tobytes())
    return b"".join(parts)


def unpack_bits(packed: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` numbers of :func:`pack_bits`, as unsigned integers of the smallest type that holds them."""
    size = _container(bits)
    if bits == 8 * size:
        return np.frombuffer(packed, f">u{size}", count).astype(f"=u{size}")
    data = np.frombuffer(packed, np.uint8)
    found = np.empty(count, f"=u{size}")
    for start in range(0, count, _AT_A_TIME):
        many = min(_AT_A_TIME, count - start)
        single = np.unpackbits(data[start * bits // 8 : ((start + many) * bits + 7) // 8], count=many * bits)
        padded = np.zeros((many, 8 * size), np.uint8)
        padded[:, 8 * size - bits :] = single.reshape(many, bits)
        found[start : start + many] = np.packbits(padded, axis=1).view(f">u{size}").ravel()
    return found
